"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

Abusive language varies by corpus and language, so the model learns a lexicon from its labels in
addition to the static word lists. Cross-fitting prevents label leakage: the trees are trained on
features from out-of-fold lexicons, and the calibration is fitted on out-of-fold margins.
Training texts stay in Spark; only term counts and feature rows are collected, both bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from caremart.llm.batches import (
    bounded_sample,
    iter_chunks,
    decode_strings,
    as_utf8,
    with_computed_columns,
)
from caremart.llm.boosting import BoostedTrees, Isotonic
from caremart.llm.toxic_features import (
    FEATURES,
    STEM_LENGTHS,
    Lexicon,
    features,
    tokenize_words,
    compute_term_hashes,
)
from caremart.llm.words import Characters
from caremart.sources.scratch import Scratch

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
FOLDS = 4

# A term's support counts distinct matching words per toxic row, minus a penalty for non-toxic rows.
MIN_SUPPORT, HARMLESS_PENALTY = 3, 2
# Limits for lexicon selection: total candidate terms, and highest-support words per row.
MAX_CANDIDATES, MAX_CLUES_PER_ROW = 20_000, 64
# A toxic row counts as covered once the lexicon matches this many of its words.
EXPLAINING_WORDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    listed: Lexicon
    learned: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.calibration(
            self.trees.margins(features(texts, self.listed, self.learned))
        )


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on at most `max_rows` documents, using `labels` (`doc_id`, `toxic`).

    Rows are sampled by a hash of their ID. Null labels and IDs are ignored, conflicting labels
    resolve to toxic, and if several texts share an ID, the one that sorts first is used. If there
    are no toxic examples, every score is 0.
    """
    labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    static_lexicon = Lexicon.of_word_lists()
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        labels_df = bounded_sample(scratch.keep(labels_df), "doc_id", max_rows)
        # Assign folds by text hash so that exact duplicates cannot leak across folds.
        sample_df = scratch.keep(
            docs.select("doc_id", as_utf8().alias("text"))
            .join(broadcast(labels_df), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
            .withColumn("fold", pmod(xxhash64("text"), lit(FOLDS)))
        )
        *fold_lexicons, learned_lexicon = _fit_lexicons(sample_df)
        feature_matrix, targets, folds = _build_training_features(
            sample_df, static_lexicon, fold_lexicons
        )

    margins = np.zeros(len(feature_matrix))
    for fold in range(FOLDS):
        trees = BoostedTrees.fit(feature_matrix[folds != fold], targets[folds != fold])
        margins[folds == fold] = trees.margins(feature_matrix[folds == fold])
    return ToxicityModel(
        static_lexicon,
        learned_lexicon,
        BoostedTrees.fit(feature_matrix, targets),
        Isotonic.fit(margins, targets),
    )


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a 0-1 `score` for the full `text`, and `predicted` (1 if `score` >= `threshold`).

    Null and empty texts are scored as having no words, and duplicate rows get identical scores.
    Other columns pass through unread; existing columns with the same name as an output column
    are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": model.scores(decode_strings(texts))}

    scored_df = with_computed_columns(docs, as_utf8(), score_batch, "score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `score` is below `threshold`, preserving all columns."""
    scored_df = score(
        docs.select(struct("*").alias("document"), "text"), model, threshold
    )
    return scored_df.filter(col("predicted") == 0).select("document.*")


def _fit_lexicons(sample_df: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""
    terms, support = _candidate_terms(sample_df)
    vocabulary = Lexicon(terms, np.arange(1.0, len(terms) + 1))
    # Candidate IDs start at 1; ID 0 is reserved for out-of-vocabulary terms and has no support.
    support = np.vstack((np.zeros(FOLDS + 1, int), support))

    def extract_term_ids(texts: pa.Array) -> dict[str, list]:
        words = tokenize_words(Characters(decode_strings(texts)))
        term_ids = np.array(
            [vocabulary.look_up(hashes) for hashes in compute_term_hashes(words)],
            np.int32,
        ).T
        rows = (
            np.unique(row[row.any(axis=1)], axis=0)
            for row in np.split(term_ids, words.bounds[1:-1])
        )
        ranked = (
            row[np.argsort(-support[row].max(axis=(1, 2)), kind="stable")]
            for row in rows
        )
        return {"clues": [row[:MAX_CLUES_PER_ROW].ravel() for row in ranked]}

    toxic_rows = with_computed_columns(
        sample_df.filter("toxic"), col("text"), extract_term_ids, "clues array<int>"
    )
    toxic_rows = (
        toxic_rows.select("doc_id", "fold", "clues").toArrow().sort_by("doc_id")
    )
    term_id_lists = toxic_rows["clues"].combine_chunks()
    terms_per_word = 1 + len(STEM_LENGTHS)
    term_ids = term_id_lists.flatten().to_numpy().reshape(-1, terms_per_word)
    row_indices = term_id_lists.value_parent_indices().to_numpy()[::terms_per_word]
    folds = toxic_rows["fold"].to_numpy()[row_indices]

    def fit_lexicon(held_out_fold: int) -> Lexicon:
        is_train = folds != held_out_fold
        counts = support[:, held_out_fold]
        selected_ids = _select_covering_terms(
            np.where(counts[term_ids[is_train]] > 0, term_ids[is_train], 0),
            row_indices[is_train],
        )
        return Lexicon.of(
            {
                int(terms[term_id - 1]): np.log(counts[term_id])
                for term_id in selected_ids
            }
        )

    return [fit_lexicon(held_out_fold) for held_out_fold in range(FOLDS + 1)]


def _candidate_terms(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted term hashes and their support per lexicon (0 if below `MIN_SUPPORT`)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, batch["text"])
        ):
            words = tokenize_words(Characters(decode_strings(chunk["text"])))
            occurrences = {
                "word": words.hashes,
                "row": words.owners,
                "at": np.arange(len(words.owners)),
            }
            first_positions = pa.table(occurrences).group_by(
                ["word", "row"], use_threads=False
            )
            first_positions = first_positions.aggregate([("at", "min")])[
                "at_min"
            ].to_numpy()
            terms = compute_term_hashes(words)[:, first_positions].view(np.int64)
            term_types, word_indices = np.nonzero(
                np.vstack((np.ones(len(first_positions), bool), terms[1:] != terms[0]))
            )
            rows = pa.table(
                chunk.select(["fold", "toxic"]).take(
                    words.owners[first_positions[word_indices]]
                )
            )
            rows = rows.append_column("term", pa.array(terms[term_types, word_indices]))
            grouped = rows.group_by(rows.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    def compute_support(held_out_fold: int) -> Column:
        weighted_count = when(col("toxic"), 1).otherwise(-HARMLESS_PENALTY) * col(
            "count_all"
        )
        support = F.sum(when(col("fold") != held_out_fold, weighted_count))
        return when(support >= MIN_SUPPORT, support).otherwise(0)

    top_terms = (
        sample_df.mapInArrow(
            count_terms, "fold long, toxic boolean, term long, count_all long"
        )
        .groupBy("term")
        .agg(array(*map(compute_support, range(FOLDS + 1))).alias("support"))
        .filter(array_max("support") > 0)
        .orderBy(array_max("support").desc(), "term")
        .take(MAX_CANDIDATES)
    )
    terms = np.array([term for term, _ in top_terms], np.int64).view(np.uint64)
    counts = np.array([counts for _, counts in top_terms], int).reshape(-1, FOLDS + 1)
    return np.sort(terms), counts[np.argsort(terms)]


def _select_covering_terms(
    term_ids: np.ndarray, row_indices: np.ndarray
) -> Iterator[int]:
    """Select terms by greedy set cover of the toxic rows. `term_ids` has one row per word.

    This excludes benign words that near-duplicates of a single toxic text happen to share.
    """
    words_needed = np.full(row_indices.max(initial=0) + 1, EXPLAINING_WORDS)
    while len(term_ids):
        # A short word's stems can equal the word itself, so count that term only once.
        gains = np.bincount(
            np.append(term_ids[:, 0], term_ids[term_ids != term_ids[:, :1]])
        )
        gains[0] = 0
        if gains.max() < MIN_SUPPORT:
            break
        # Short stems also match benign words, so prefer the most specific term with a similar gain.
        by_specificity = term_ids[:, [0, *range(len(STEM_LENGTHS), 0, -1)]].ravel("F")
        yield (
            term_id := by_specificity[
                np.argmax(gains[by_specificity] >= 0.8 * gains.max())
            ]
        )
        is_covered = (term_ids == term_id).any(axis=1)
        np.subtract.at(words_needed, row_indices[is_covered], 1)
        is_remaining = ~is_covered & (words_needed[row_indices] > 0)
        term_ids = term_ids[is_remaining]
        row_indices = row_indices[is_remaining]


def _build_training_features(
    sample_df: DataFrame, static_lexicon: Lexicon, fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, labels and folds, using each row's out-of-fold lexicon."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                for chunk in iter_chunks(fold_batch, fold_batch["text"]):
                    values = features(
                        decode_strings(chunk["text"]), static_lexicon, lexicon
                    )
                    yield chunk.drop_columns("text").append_column(
                        "values", pa.array(list(values))
                    )

    schema = (
        sample_df.drop("text")
        .withColumn("values", array(lit(None).cast("double")))
        .schema
    )
    table = sample_df.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    feature_matrix = (
        table["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return (
        feature_matrix,
        table["toxic"].to_numpy().astype(float),
        table["fold"].to_numpy(),
    )
