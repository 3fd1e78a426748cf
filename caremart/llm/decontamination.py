"""Benchmark contamination detection using BM25 retrieval and n-gram overlap verification.

The benchmark index is shipped to the tasks, so documents are searched without being shuffled. Every
passage of every document is a query, and every item above the score threshold is verified.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    xxhash64,
)

from caremart.llm.batches import decode_strings, as_text, as_utf8, with_computed_columns
from caremart.llm.bm25 import Bm25Index, CollectionStats
from caremart.llm.words import (
    Characters,
    Words,
    coverage_mask,
    valid_window_mask,
    window_hashes,
)
from caremart.operators.frames import total, union_all
from caremart.operators.joins import lookup, optional
from caremart.sources.scratch import Scratch

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, score: double, question_overlap: double, "
    "answer_overlap: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Settings and thresholds for deciding whether a benchmark item leaked into a document."""

    # Words per index term. Unigrams work, but their long posting lists limit WAND pruning.
    term_words: int = 3
    # Items are indexed in chunks of this many terms. Passages are twice as long and overlap by
    # half, so each copied chunk is fully contained in one passage.
    piece_terms: int = 64
    # Minimum fraction of a chunk's BM25 weight that a passage must match to trigger verification.
    min_score: float = 0.15
    # An item has leaked if matching terms cover this fraction and number of the words in its
    # question, its answer or both combined. Shorter items must be fully covered.
    min_overlap: float = 0.6
    min_covered_words: int = 10
    # An item has also leaked if this many consecutive words are copied verbatim.
    verbatim_words: int = 13
    # Shorter items are skipped because they can match by chance.
    min_item_words: int = 5


class Leak(NamedTuple):
    item_id: int | None
    score: float
    question_overlap: float | None
    answer_overlap: float | None
    start: int
    end: int


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer` (the last sentence or line, if it has several)."""
    question = regexp_extract(as_text(), r"(?s)^(.*(?:[.?!] |\n))(?=\s*+\S)", 1)
    question = coalesce(nullif(question, lit("")), as_text())
    answer = substr(as_text(), length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = 2**22,
) -> DataFrame:
    """Add a `leaks` column listing the items (`item_id`, `question`, `answer`) found in `text`.

    Each leak has the item's id, its best passage's `score`, the question and answer overlap ratios
    (null for a part without words), and the `start` and `end` offsets of the matched text in code
    points. Matching ignores case, accents and punctuation. Leaks are sorted by item id, and ties
    between passages go to the first.

    Each index holds about `index_bytes` of items. Larger benchmarks are sharded, and the documents
    are scanned once per shard; only the leaks are materialized between passes. Term weights are
    computed over the whole benchmark, so the result does not depend on `index_bytes`.

    Null texts, empty texts and empty benchmarks produce no leaks. Null questions and answers are
    treated as empty, and items are deduplicated. Duplicate documents get identical results.
    Other columns pass through, except that an existing `leaks` column is replaced.
    """
    docs_df = docs.select(struct("*").alias("row"), as_utf8().alias("text"))
    docs_df = docs_df.withColumn("content", unhex(sha2("text", 256)))
    result_df, previous_leak_dfs = None, []
    for finder in _build_leak_finders(items, rules, index_bytes):
        if result_df is not None:
            # Materialize each pass before the next so a task holds only one index in memory.
            leaks_df = result_df.select("content", "leaks").filter(size("leaks") > 0)
            previous_leak_dfs.append(
                Scratch(docs.sparkSession, "leaks").keep(leaks_df.distinct())
            )
        result_df = with_computed_columns(
            docs_df, col("text"), finder.measure, _LEAKS_SCHEMA
        )

    leaks = col("leaks")
    if previous_leak_dfs:
        leaks_df = union_all(previous_leak_dfs).groupBy("content")
        leaks_df = leaks_df.agg(flatten(collect_list("leaks")).alias("earlier"))
        result_df = lookup(result_df, optional(leaks_df, "content"))
        leaks = coalesce(concat("earlier", leaks), leaks)
    row_with_leaks = col("row").withField("leaks", sort_array(leaks))
    return result_df.select(row_with_leaks.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all input columns."""
    checked_df = find_leaks(
        docs.select(struct("*").alias("document"), "text"), items, rules
    )
    return checked_df.filter(size("leaks") == 0).select("document.*")


def _build_leak_finders(
    items: DataFrame, rules: LeakRules, index_bytes: int
) -> Iterator["LeakFinder"]:
    """Yield one finder per shard of items (at least one), each using global BM25 statistics."""
    text_cols = as_text("question").alias("question"), as_text("answer").alias("answer")
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    text = concat_ws("\n", "question", "answer").cast("binary")

    def extract_terms(texts: pa.Array) -> dict[str, pa.Array]:
        words = Words(Characters(decode_strings(texts)))
        terms, chunk_ids, chunk_to_item = _split_into_chunks(
            words.hashes, words.bounds, rules
        )
        terms_by_chunk = pa.ListArray.from_arrays(
            chunk_ids.searchsorted(np.arange(len(chunk_to_item) + 1)),
            terms.view(np.int64),
        )
        item_offsets = chunk_to_item.searchsorted(np.arange(len(texts) + 1))
        return {"pieces": pa.ListArray.from_arrays(item_offsets, terms_by_chunk)}

    with Scratch(items.sparkSession, "benchmark") as scratch:
        chunked_df = scratch.keep(
            with_computed_columns(
                items, text, extract_terms, "pieces array<array<long>>"
            )
        )
        size_cols = length(text) + 8, size("pieces"), size(flatten("pieces"))
        n_bytes, n_chunks, n_terms = chunked_df.agg(*map(total, size_cols)).first()
        n_shards = n_bytes // index_bytes + 1
        chunked_df = chunked_df.withColumn(
            "share", pmod(xxhash64(*items.columns), lit(n_shards))
        )
        chunk_terms = flatten(transform("pieces", array_distinct))
        doc_freqs_df = scratch.keep(
            chunked_df.select("share", explode(chunk_terms).alias("term"))
            .groupBy("share", "term")
            .count()
            .withColumn("count", F.sum("count").over(Window.partitionBy("term")))
        )
        for shard in range(n_shards):
            doc_freqs = doc_freqs_df.filter(col("share") == shard).toArrow()
            term_order = np.argsort(doc_freqs["term"].to_numpy().view(np.uint64))
            stats = CollectionStats(
                n_chunks, n_terms, doc_freqs["count"].to_numpy()[term_order]
            )
            shard_items = (
                chunked_df.filter(col("share") == shard)
                .select(*items.columns)
                .collect()
            )
            yield LeakFinder(shard_items, rules, stats)


def _split_into_chunks(
    word_hashes: np.ndarray, offsets: np.ndarray, rules: LeakRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk the items delimited by `offsets`; return (terms, chunk per term, item per chunk)."""
    lengths = np.diff(offsets)
    item_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.flatnonzero(valid_window_mask(item_indices, rules.term_words))
    positions = positions[lengths[item_indices[positions]] >= rules.min_item_words]
    item_indices = item_indices[positions]
    n_terms = np.bincount(item_indices, minlength=len(lengths))
    n_chunks = -(-n_terms // rules.piece_terms)
    local_chunk_ids = (
        (positions - offsets[item_indices])
        * n_chunks[item_indices]
        // n_terms[item_indices]
    )
    return (
        window_hashes(word_hashes, rules.term_words)[positions],
        (np.cumsum(n_chunks) - n_chunks)[item_indices] + local_chunk_ids,
        np.repeat(np.arange(len(lengths)), n_chunks),
    )


class LeakFinder:
    """A BM25 index over a shard of items (id, question, answer), with word hashes to verify hits."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str, str]],
        rules: LeakRules,
        stats: CollectionStats,
    ):
        self._rules = rules
        self._ids = [item_id for item_id, _, _ in items]
        words = Words(Characters([part for _, *parts in items for part in parts]))
        self._words = words.hashes
        self._bounds = words.bounds
        terms, chunk_ids, self._item_of_piece = _split_into_chunks(
            self._words, self._bounds[::2], rules
        )
        self._index = Bm25Index(terms, chunk_ids, part_of=stats)

    def measure(self, texts: pa.Array) -> dict[str, list[list[Leak]]]:
        characters = Characters(decode_strings(texts))
        words = Words(characters)
        stride = self._rules.piece_terms
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row_idx, start, item_idx, score in self._retrieve(words):
            # Widen the passage, since the rest of the item may lie on either side of the chunk.
            margin = self._bounds[2 * item_idx + 2] - self._bounds[2 * item_idx]
            window_start = max(words.bounds[row_idx], start - margin)
            window_end = min(words.bounds[row_idx + 1], start + 2 * stride + margin)
            if verified := self._verify(
                item_idx, words.hashes[window_start:window_end]
            ):
                n_covered, overlaps, (first_word, last_word) = verified
                span = (
                    words.starts[window_start + first_word],
                    words.ends[window_start + last_word],
                )
                leak = Leak(
                    self._ids[item_idx],
                    min(1.0, round(score, 6)),
                    *overlaps,
                    *span - characters.bounds[row_idx],
                )
                if (n_covered, leak.score) > best_matches[row_idx].get(
                    item_idx, (0, 0)
                )[:2]:
                    best_matches[row_idx][item_idx] = n_covered, leak.score, leak
        return {
            "leaks": [
                [leak for _, _, leak in matches.values()] for matches in best_matches
            ]
        }

    def _retrieve(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row index, passage start, item index, score) for each chunk above the threshold."""
        rules = self._rules
        positions, terms = self._index.known(
            window_hashes(words.hashes, rules.term_words)
        )
        is_valid = valid_window_mask(words.owners, rules.term_words)[positions]
        positions = positions[is_valid]
        terms = terms[is_valid]
        # Passages are keyed by the offset of their first word. Each term belongs to two passages.
        text_starts = words.bounds[words.owners[positions]]
        passage_starts = positions - (positions - text_starts) % rules.piece_terms
        passage_ids = np.concatenate(
            (
                passage_starts,
                np.maximum(passage_starts - rules.piece_terms, text_starts),
            )
        )
        hits = self._index.search_all(passage_ids, np.tile(terms, 2), rules.min_score)
        for start, chunk_id, score in hits:
            yield words.owners[start], start, self._item_of_piece[chunk_id], score

    def _verify(self, item_idx: int, passage: np.ndarray) -> tuple | None:
        """Return (covered word count, overlap ratios, match span) if the item leaked, else None."""
        rules, width = self._rules, self._rules.term_words
        start, answer_start, end = self._bounds[2 * item_idx : 2 * item_idx + 3]
        item_words = self._words[start:end]
        item_terms = window_hashes(item_words, width)
        passage_terms = window_hashes(passage, width)
        covered = coverage_mask(
            np.flatnonzero(np.isin(item_terms, passage_terms)), width, len(item_words)
        )
        part_masks = np.split(covered, [answer_start - start])

        def has_min_overlap(mask: np.ndarray) -> bool:
            return mask.sum() >= max(
                rules.min_covered_words, rules.min_overlap * len(mask)
            )

        def has_verbatim_match() -> bool:
            item_ngrams, passage_ngrams = (
                window_hashes(words, rules.verbatim_words)
                for words in (item_words, passage)
            )
            return np.isin(item_ngrams, passage_ngrams).any()

        if not (
            covered.all()
            or any(map(has_min_overlap, (covered, *part_masks)))
            or has_verbatim_match()
        ):
            return None
        # Keep only the largest cluster of matches so that isolated terms do not extend the span.
        matches = np.flatnonzero(np.isin(passage_terms, item_terms))
        matches = max(
            np.split(matches, np.flatnonzero(np.diff(matches) > 4 * width) + 1), key=len
        )
        overlaps = [mask.mean() if len(mask) else None for mask in part_masks]
        return covered.sum(), overlaps, (matches[0], matches[-1] + width - 1)
