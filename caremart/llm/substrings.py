"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of (window + 1) // 2 words. Any duplicate run of `window` words
contains a complete block of its source document, so three steps find every duplicate:

1. Probe. Index the blocks by hash, and look up every rolling window of the same length.
2. Extend. Expand each hit into every window of `window` words that contains it. Group these by
   hash, and mark all but those from the earliest document as duplicates. Hits are never compared
   pairwise, so the cost is linear in the number of documents that share a passage.
3. Cut. Merge overlapping duplicate windows into maximal spans, and remove them.

Documents are partitioned into shards and hashes into the same number of buckets, both of bounded
size. Each shard resolves its local duplicates first, then sends each bucket one compressed message
instead of a row per word. All steps form one lazy plan, so Spark can recompute the partitions of
a lost executor.
"""

from collections.abc import Iterator
from itertools import chain, compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from caremart.llm.batches import as_utf8
from caremart.llm.words import (
    coverage_mask,
    group_starts,
    find_true_runs,
    mix64,
    valid_window_mask,
    window_hashes,
)

_MESSAGE_SCHEMA = "target int, sender long, parcel binary"
_RESULT_SCHEMA = (
    "identity long, doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>"
)

# Flags in a probe's two lowest bits: is an indexed block; occurs more than once in the shard.
_BLOCK, _TWICE = 1, 2
# Sentinel hash for an extended window that is already known to be a duplicate.
_SETTLED = 0
_MAX_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, shard_bytes: int = 2**23
) -> DataFrame:
    """Remove every run of `window` words that also appears in a document with a smaller ID.

    Words are split on ASCII whitespace and compared verbatim, using hashes of more than 64 bits.
    Duplicates are detected against the original input; repetition within a single document is
    kept. Each output row has `doc_id`, `n_words`, `n_removed`, `repeats` (maximal duplicate spans
    as word offsets, end exclusive) and `text` (the remaining words joined by single spaces). A
    task needs about 20 times `shard_bytes` of memory; the result does not depend on this setting.

    Null and empty texts have no words and produce an empty `text`. Rows that share an ID are never
    deduplicated against each other, and a null ID counts as the largest. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = docs.select(col("doc_id").cast("long"), as_utf8().alias("text"))
    texts_df = texts_df.withColumn("identity", xxhash64("doc_id", "text"))
    sizes_df = texts_df.groupBy("identity").agg(
        F.sum(length("text") + 16).alias("size"), count("*").alias("copies")
    )
    # Safe to collect: each hot key exceeds a shard's size, so there are fewer hot keys than shards.
    hot_keys_agg = collect_list(
        expr(f"if(copies > 1 AND size > {shard_bytes}, identity, NULL)")
    )
    total_bytes, hot_keys = sizes_df.agg(F.sum("size"), hot_keys_agg).first()

    # Rows with the same ID and text hash to one shard. Process one row per hot key to avoid skew.
    is_hot_key = col("identity").isin(hot_keys)
    skewed_df = texts_df.filter(is_hot_key)
    steps = _Steps(window, ceil((total_bytes or 1) / shard_bytes))
    deduped_df = _deduplicate_shards(
        texts_df.filter(~is_hot_key).union(skewed_df.distinct()), steps
    )
    restored_df = skewed_df.select("identity").join(
        deduped_df.filter(is_hot_key), "identity"
    )
    return deduped_df.filter(~is_hot_key).unionByName(restored_df).drop("identity")


def _deduplicate_shards(texts_df: DataFrame, steps: "_Steps") -> DataFrame:
    def shuffle(df: DataFrame, partition_col: str = "target") -> GroupedData:
        """Assign one shard or bucket per task, regardless of the session's partition count."""
        return df.repartitionById(steps.buckets, partition_col).groupBy(partition_col)

    shard_id = pmod("identity", lit(steps.buckets)).cast("int")
    shards = shuffle(texts_df.withColumn("shard", shard_id), "shard")
    probes = shuffle(
        shards.applyInArrow(lambda shard: steps.probe(shard), _MESSAGE_SCHEMA)
    )
    hits = shuffle(
        probes.applyInArrow(lambda bucket: steps.look_up(bucket), _MESSAGE_SCHEMA)
    )
    extended = shuffle(
        shards.cogroup(hits).applyInArrow(
            lambda shard, replies: steps.extend(shard, replies), _MESSAGE_SCHEMA
        )
    )
    duplicates = shuffle(
        extended.applyInArrow(lambda bucket: steps.compare(bucket), _MESSAGE_SCHEMA)
    )
    return shards.cogroup(duplicates).applyInArrow(
        lambda shard, replies: steps.cut(shard, replies), _RESULT_SCHEMA
    )


class _Steps:
    """The deduplication steps, each applied to one document shard or hash bucket."""

    def __init__(self, window: int, n_buckets: int):
        self.window = window
        self.block = (window + 1) // 2
        self.buckets = n_buckets

    def probe(self, shard: pa.Table) -> pa.Table:
        """Send the key and flags of each distinct block-length window in a shard to its bucket."""
        hashes, row_indices, row_offsets = _hash_words(_sort_shard(shard))
        is_block = (
            np.arange(len(row_indices)) - row_offsets[row_indices]
        ) % self.block == 0
        keys = self._keys(hashes)
        probes = np.sort(
            (keys << 2 | is_block[: len(keys)])[
                valid_window_mask(row_indices, self.block)
            ]
        )
        probes = _merge_probes(probes)
        return _encode_messages(shard["shard"][0].as_py(), probes >> 32, probes)

    def look_up(self, bucket: pa.Table) -> pa.Table:
        """Reply to each shard with its keys that match an indexed block and are not unique."""
        senders, (probes,) = _open(bucket, 1)
        index = _merge_probes(np.sort(probes))
        is_hit = _is_in(probes >> 2, index[index & 3 == _BLOCK | _TWICE] >> 2)
        return _encode_messages(
            bucket["target"][0].as_py(), senders[is_hit], probes[is_hit] >> 2
        )

    def extend(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Emit (position, doc_id, hash) for each full-length window that contains a hit."""
        shard = _sort_shard(shard)
        hashes, row_indices, _ = _hash_words(shard)
        _, (hit_keys,) = _open(replies, 1)
        hits = np.flatnonzero(_is_in(self._keys(hashes), hit_keys))
        is_valid = valid_window_mask(row_indices, self.window)
        max_offset = self.window - self.block
        starts = np.flatnonzero(
            coverage_mask(hits - max_offset, max_offset + 1, len(is_valid)) & is_valid
        )

        doc_ids = shard["doc_id"].fill_null(_MAX_ID).to_numpy()[row_indices[starts]]
        extended_hashes = window_hashes(hashes, self.window)[starts].clip(_SETTLED + 1)
        # Bucket by an independent hash, so more bits must match for two windows to collide.
        bucket_ids = window_hashes(mix64(hashes), self.window)[starts] % self.buckets
        # Only the shard's earliest document with a given window needs a global check. The rest
        # could skew a bucket, so route them by shard ID with a sentinel in place of the hash.
        shard_id = shard["shard"][0].as_py()
        is_local_duplicate = _is_later_duplicate(extended_hashes, doc_ids)
        extended_hashes[is_local_duplicate], bucket_ids[is_local_duplicate] = (
            _SETTLED,
            shard_id,
        )
        return _encode_messages(shard_id, bucket_ids, starts, doc_ids, extended_hashes)

    def compare(self, bucket: pa.Table) -> pa.Table:
        """Reply to each shard with the positions of windows that appear in an earlier document."""
        senders, (starts, doc_ids, extended_hashes) = _open(bucket, 3)
        is_duplicate = (extended_hashes == _SETTLED) | _is_later_duplicate(
            extended_hashes, doc_ids.view(np.int64)
        )
        return _encode_messages(
            bucket["target"][0].as_py(), senders[is_duplicate], starts[is_duplicate]
        )

    def cut(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        shard = _sort_shard(shard)
        _, (starts,) = _open(replies, 1)
        results = self._cut_texts(
            shard["text"].to_pylist(), np.sort(starts.view(np.int64))
        )
        *columns, duplicate_spans = zip(*results)
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.table(
            [
                shard["identity"],
                shard["doc_id"],
                *columns,
                pa.array(duplicate_spans, spans_type),
            ],
            ["identity", "doc_id", "text", "n_words", "n_removed", "repeats"],
        )

    def _cut_texts(self, texts: list[bytes], starts: np.ndarray) -> Iterator[tuple]:
        offset = 0
        for words in map(bytes.split, texts):
            remaining_words, duplicate_spans = words, []
            lo, hi = starts.searchsorted((offset, offset + len(words)))
            if lo < hi:
                is_duplicate = coverage_mask(
                    starts[lo:hi] - offset, self.window, len(words)
                )
                remaining_words = list(compress(words, (~is_duplicate).tolist()))
                duplicate_spans = list(zip(*find_true_runs(is_duplicate)))
            text = b" ".join(remaining_words).decode(errors="replace")
            yield text, len(words), len(words) - len(remaining_words), duplicate_spans
            offset += len(words)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each block-length window's bucket ID (high bits) and 30-bit hash into a key.

        False positives from hash collisions are eliminated once hits are extended.
        """
        rolling_hashes = window_hashes(hashes, self.block)
        return ((rolling_hashes >> 32) * self.buckets >> 32) << 30 | rolling_hashes & (
            2**30 - 1
        )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard so that word positions match across steps, regardless of input row order."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_words(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash and row index, and the offset of each row's first word."""
    hashes_by_row = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        for words in map(bytes.split, shard["text"].to_pylist())
    ]
    word_counts = [len(row) for row in hashes_by_row]
    row_indices = np.repeat(np.arange(len(hashes_by_row), dtype=np.int32), word_counts)
    return np.concatenate(hashes_by_row), row_indices, np.cumsum([0, *word_counts])


def _merge_probes(probes: np.ndarray) -> np.ndarray:
    """Deduplicate sorted probes by key, merging their flags and setting `_TWICE` on duplicates."""
    starts = group_starts(probes >> 2)
    merged = np.bitwise_or.reduceat(probes, starts)
    merged[np.diff(starts, append=len(probes)) > 1] |= _TWICE
    return merged


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _is_later_duplicate(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose hash also occurs with a smaller document ID."""
    group_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(hashes), _MAX_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _encode_messages(
    sender: int, targets: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Serialize the 64-bit `columns` into one compressed message per target.

    Payloads are delta-encoded and split into byte planes, so ascending values compress well.
    """
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts = group_starts(targets[order])
    entries = np.stack([column.view(np.uint64)[order] for column in columns], axis=1)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for part in np.split(entries, starts)[1:]:
        planes = np.diff(part, axis=0, prepend=np.uint64(0)).view(np.uint8).T
        stream = compressor.compressobj(planes.size)
        blocks = (
            (
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            )
            for plane in planes
        )
        payloads.append(b"".join(chain.from_iterable(blocks)) + stream.flush())
    return pa.table(
        {
            "target": targets[order[starts]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _open(messages: pa.Table, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages, returning each entry's sender and the `n_columns` value columns."""
    parts = []
    for data in map(
        zstandard.ZstdDecompressor().decompress, messages["parcel"].to_pylist()
    ):
        planes = np.frombuffer(data, np.uint8).reshape(8 * n_columns, -1)
        parts.append(np.ascontiguousarray(planes.T).view(np.uint64).cumsum(axis=0))
    senders = np.repeat(messages["sender"].to_numpy(), [len(part) for part in parts])
    entries = np.concatenate([np.empty((0, n_columns), np.uint64), *parts])
    return senders, np.ascontiguousarray(entries.T)
