"""Near-duplicate detection using SimHash fingerprints and a Gray-code-ordered index.

The index has two tiers. In Spark, distinct fingerprints are grouped by masked bit pattern, and
oversized groups are split recursively so that no task holds more than `group_size` fingerprints
from one group. Within a task, `GrayIndex` extends the hierarchy down to individual fingerprints.
Tasks return spanning trees instead of all matching pairs, which preserves connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from caremart.llm.batches import as_text, as_utf8, with_computed_columns
from caremart.llm.gray_index import GrayIndex
from caremart.operators.frames import union_all
from caremart.operators.graph import connected_components
from caremart.operators.joins import lookup, optional
from caremart.sources.scratch import Scratch

SHINGLE_WORDS, MAX_BITS, GROUP_SIZE = 4, 4, 8192
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half the XXH64 shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return `doc_id`, the signed `fingerprint` and `component_id` for each row.

    Rows are connected if their fingerprints are within Hamming distance `max_bits`, and
    `component_id` is the smallest ID in the connected component. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with a null ID
    are matched too, but `component_id` is null only if every ID in the component is null. Other
    columns are ignored. The result does not depend on `group_size`.
    """
    clustered_df = _with_representatives(docs, shingle_words, max_bits, group_size)
    return clustered_df.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns.

    The row with the smallest ID is kept, nulls last. Ties are broken deterministically by content.
    """
    clustered_df = _with_representatives(docs, shingle_words, max_bits, GROUP_SIZE)
    join_keys = {"id_hash": xxhash64("row.doc_id"), "text_hash": col("row.text_hash")}
    representatives_df = clustered_df.filter(col("row") == col("leader")).withColumns(
        join_keys
    )
    keyed_df = docs.select(
        _row_identity().alias("row"), struct("*").alias("document")
    ).withColumns(join_keys)
    tiebreaker = to_json(
        col("document").withField("text", col("document.text").isNull())
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
    keyed_df = keyed_df.join(
        representatives_df, list(join_keys), "left_semi"
    ).withColumn("copy", row_number)
    return keyed_df.filter(col("copy") == 1).select("document.*")


def find_spanning_edges(
    fingerprints_df: DataFrame, scratch: Scratch, max_bits: int, group_size: int
) -> DataFrame:
    """Return spanning edges (`a`, `b`) between distinct `fingerprint` values.

    The edges produce the same connected components as all pairs within `max_bits` would.
    """
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must be from 0 to 63")
    groups_df = _build_candidate_groups(
        fingerprints_df, scratch, max_bits, max(group_size, 2**max_bits)
    )
    sorted_df = groups_df.repartition("mask", "pattern").sortWithinPartitions(
        "mask", "pattern", gray_rank(col("fingerprint"))
    )
    return sorted_df.mapInArrow(
        partial(_find_edges_in_groups, max_bits=max_bits), "a long, b long"
    )


def gray_rank(bits: Column) -> Column:
    """Return a 64-bit pattern's rank in reflected Gray code order, offset into the signed range."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(2**63)))


def _row_identity() -> Column:
    """Build a row key that distinguishes texts sharing an ID and sorts by ID, nulls last."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64(as_text()).alias("text_hash"))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_bits: int, group_size: int
) -> DataFrame:
    """Return each row's key (`row`), `fingerprint` and its component's smallest key (`leader`)."""

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    scratch = Scratch(docs.sparkSession, "simhash")
    df = with_computed_columns(
        docs.select("doc_id", "text"),
        as_utf8(),
        compute_fingerprints,
        "fingerprint long",
    )
    df = scratch.keep(df.select(_row_identity().alias("row"), "fingerprint"))
    with Scratch(docs.sparkSession, "simhash-search") as search_scratch:
        aggregations = F.min("row").alias("first"), count("*").alias("copies")
        distinct_df = search_scratch.keep(df.groupBy("fingerprint").agg(*aggregations))
        edges_df = find_spanning_edges(
            distinct_df, search_scratch, max_bits, group_size
        )
        components_df = connected_components(edges_df, search_scratch).toDF(
            "fingerprint", "component"
        )
        # Most rows are singletons and represent themselves, so only duplicates need a lookup.
        duplicates_df = search_scratch.keep(
            distinct_df.join(components_df, "fingerprint", "left")
            .filter((col("copies") > 1) | col("component").isNotNull())
            .withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives_df = duplicates_df.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        mapping_df = lookup(
            duplicates_df, optional(representatives_df, "component")
        ).select("fingerprint", "leader")
        df = lookup(df, optional(scratch.keep(mapping_df), "fingerprint"))
    return df.withColumn("leader", coalesce("leader", "row"))


def _build_candidate_groups(
    fingerprints_df: DataFrame, scratch: Scratch, max_bits: int, group_size: int
) -> DataFrame:
    """Build (`mask`, `pattern`, `fingerprint`) rows so every near-duplicate pair shares a group.

    A group's varying bits are partitioned into max_bits + 1 subsets. By the pigeonhole principle,
    two fingerprints within `max_bits` match exactly on at least one subset. Each split fixes more
    bits, so the loop terminates.
    """
    root_masks_df = fingerprints_df.sparkSession.sql("SELECT -1L AS varying").select(
        _submasks(max_bits)
    )
    members_df = fingerprints_df.select(
        "fingerprint", root_masks_df.scalar().alias("submasks")
    )
    completed_dfs = []
    while True:
        members_df = members_df.select("fingerprint", explode("submasks").alias("mask"))
        members_df = members_df.withColumn(
            "pattern", col("fingerprint").bitwiseAND(col("mask"))
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_df = scratch.keep(
            members_df.groupBy("mask", "pattern")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > group_size)
            .select("mask", "pattern", _submasks(max_bits).alias("submasks"))
        )
        if oversized_df.isEmpty():
            return union_all([*completed_dfs, members_df])
        members_df = scratch.keep(
            lookup(members_df.distinct(), optional(oversized_df, "mask", "pattern"))
        )
        completed_dfs.append(
            members_df.filter(col("submasks").isNull()).drop("submasks")
        )
        members_df = members_df.filter(col("submasks").isNotNull())


def _submasks(max_bits: int) -> Column:
    """Build max_bits + 1 masks, each with all fixed bits and a disjoint subset of `varying`."""
    return expr(f"""
        transform(sequence(0, {max_bits}), part -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1),
                (bit, place) -> place % {max_bits + 1} = part
            ),
            ~varying,
            (mask, bit) -> mask | shiftleft(1L, bit)
        ))""")


def _find_edges_in_groups(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, group_ids in _rebatch_by_group(batches):
        roots = fingerprints[
            GrayIndex(fingerprints.view(np.uint64), group_ids).roots(max_bits)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": roots[is_non_root], "b": fingerprints[is_non_root]})


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to group boundaries, yielding fingerprints and ascending group IDs."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in ("mask", "pattern", "fingerprint")
        ]
        buffer = np.concatenate((buffer, columns), axis=1)
        group_ids = np.cumsum(np.diff(buffer[:2], prepend=buffer[:2, :1]).any(axis=0))
        last_group_start = group_ids.searchsorted(group_ids[-1])
        yield buffer[2, :last_group_start], group_ids[:last_group_start]
        buffer = buffer[:, last_group_start:]
    yield buffer[2], np.zeros_like(buffer[2])
