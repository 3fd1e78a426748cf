"""Quality filters comparing character and common-word distributions with per-language references.

Uses only built-in Spark functions. Histograms are computed within each row, so only partially
aggregated word counts and per-language sums are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_replace,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from caremart.llm.batches import as_text
from caremart.operators.joins import lookup, optional
from caremart.sources.scratch import Scratch

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 8

# Each character counts in its first matching class. Two more bins hold whitespace and the rest.
CHARACTER_CLASSES = {
    "plain_lower": "a-z",
    "upper": r"\p{Lu}",
    "other_letter": r"\p{L}\p{M}",
    "digit": r"\p{N}",
    "pause": ".,;:'\"()’“”«»。、，-",
    "exclamation": "!?¡¿",
    "symbol": SYMBOLS,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`. Distances are Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.3
    max_word_distance: float = 0.3
    # Number of most frequent words per language that get their own histogram bin.
    common_words: int = 24
    # Histograms are unreliable for shorter texts and for languages with fewer valid documents.
    min_characters_compared: int = 100
    min_words_compared: int = 50
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each (`doc_id`, `text`, `lang`) row.

    A row is `base_failed` if it has too few words or too many in repeated n-grams. Otherwise it
    is kept unless its `character_distance` or `word_distance` from the language reference exceeds
    the threshold, which is raised to allow for the sampling noise expected at that text length.
    Below the minimum sample sizes, the distance is null and the check passes. `reason` names the
    first failed rule. The output also includes `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words`.

    A reference is the mean histogram of a language's documents that pass the base rules, taken
    from `trusted` if provided and from `docs` otherwise. Rows with a null `lang` form one group,
    compared by characters only. Null and empty texts have no words and fail. Duplicate rows are
    all counted and returned. Ties among common words are broken by code point order.
    Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    vocabulary = scratch.keep(
        _get_common_words(docs if trusted is None else trusted, rules)
    )
    profiles = scratch.keep(_build_document_profiles(docs, vocabulary, rules))
    baseline = (
        profiles
        if trusted is None
        else _build_document_profiles(trusted, vocabulary, rules)
    )
    references = scratch.keep(_build_reference_profiles(baseline, rules))

    def get_distance(hist_col: str, size_col: str, min_size: int) -> Column:
        return when(
            col(size_col) >= min_size,
            jensen_shannon_distance(col(hist_col), col(f"usual_{hist_col}")),
        )

    def is_outlier(
        distance_col: str, hist_col: str, size_col: str, threshold: float
    ) -> Column:
        sampling_noise = try_divide(size(hist_col) - 1, 8 * log(2) * col(size_col))
        return col(distance_col) > sqrt(threshold**2 + sampling_noise)

    scored = lookup(profiles, optional(references, "language")).withColumns(
        {
            "character_distance": get_distance(
                "characters", "n_chars", rules.min_characters_compared
            ),
            "word_distance": get_distance("words", "n_words", rules.min_words_compared),
        }
    )
    is_character_outlier = is_outlier(
        "character_distance", "characters", "n_chars", rules.max_character_distance
    )
    reason = (
        when(col("n_words") < rules.min_words, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(is_character_outlier, "characters")
        .when(
            is_outlier("word_distance", "words", "n_words", rules.max_word_distance),
            "words",
        )
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "character_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays, each summing to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, x: acc + x)))


def _words() -> Column:
    return array_remove(split(as_text(), f"[{WHITE_SPACE}]"), "")


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("language")


def _get_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    words = docs.select(_language(), explode(_words()).alias("word"))
    counts = words.filter(col("language") != "").groupBy("language", "word").count()
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    # Spark applies this limit within each task before it shuffles by language.
    top_words = counts.withColumn("place", rank).filter(
        col("place") <= rules.common_words
    )
    return top_words.groupBy("language").agg(
        sort_array(collect_list("word")).alias("common")
    )


def _build_document_profiles(
    docs: DataFrame, vocabulary: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each row's base counts and normalised `characters` and `words` histograms."""
    df = docs.select("doc_id", _language(), as_text().alias("text"))
    df = lookup(df, optional(vocabulary, "language")).withColumns(
        {
            "n_chars": length("text"),
            "tokens": _words(),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
            ),
        }
    )
    df = df.withColumns(
        {"n_words": size("tokens").cast("long"), "rest": concat_ws("", "tokens")}
    )
    df = df.withColumn("word_chars", length("rest").cast("long"))
    # Count each class by removing its characters, so only the first pattern scans the full text.
    counts, remaining = {}, col("word_chars")
    for name, characters in CHARACTER_CLASSES.items():
        df = df.withColumn("rest", regexp_replace("rest", f"[{characters}]+", ""))
        df = df.withColumn(f"after_{name}", length("rest").cast("long"))
        counts[name], remaining = remaining - col(f"after_{name}"), col(f"after_{name}")
    char_counts = F.array(
        *counts.values(), col("n_chars") - col("word_chars"), remaining
    )

    n_words = col("n_words")
    df = df.withColumn("hashes", transform("tokens", lambda word: xxhash64(word)))
    df = df.withColumn(
        "n_repeat_words", _count_repeated_words(col("hashes")).cast("long")
    )
    df = _with_common_word_counts(df, rules.common_words)
    word_counts = array_append(
        "hits", aggregate("hits", n_words, lambda acc, x: acc - x)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return df.select(
        *("doc_id", "language", "n_chars", "n_words", "word_chars", "n_repeat_words"),
        counts["symbol"].alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        transform(char_counts, lambda count: try_divide(count, "n_chars")).alias(
            "characters"
        ),
        transform(word_counts, lambda count: try_divide(count, n_words)).alias("words"),
    )


def _with_common_word_counts(df: DataFrame, top_k: int) -> DataFrame:
    """Add `hits`, the number of occurrences of each `common` word in the word `hashes`.

    Counts are derived from a word's position from each end of the sorted hashes. These searches
    support Spark codegen, whereas a lambda over all words per common word would be interpreted.
    """

    def count_word(word: Column) -> Column:
        pos_sum = sum(
            array_position(order, xxhash64(word)) for order in ("rising", "falling")
        )
        return when(word.isNotNull(), pmod(-pos_sum, col("n_words") + 2))

    counts = array_compact(
        F.array(*(count_word(get("common", i)) for i in range(top_k)))
    )
    return (
        df.withColumn("rising", sort_array("hashes"))
        .withColumn("falling", reverse("rising"))
        .withColumn("hits", when(col("common").isNotNull(), counts))
    )


def _build_reference_profiles(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    def average_histogram(hist_col: str, n_bins: int) -> Column:
        bin_means = F.array(*(avg(get(hist_col, i)) for i in range(n_bins)))
        return when(F.count(hist_col) > 0, array_compact(bin_means)).alias(
            f"usual_{hist_col}"
        )

    valid_by_language = profiles.filter(~col("base_failed")).groupBy("language")
    references = valid_by_language.agg(
        F.count("*").alias("documents"),
        average_histogram("characters", len(CHARACTER_CLASSES) + 2),
        average_histogram("words", rules.common_words + 1),
    )
    return references.filter(col("documents") >= rules.min_reference_documents)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def _zip_with_offset(
    values: Column, offset: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each pair of elements `offset` apart; requires at least `offset` elements."""

    def zip_slices(array: Column) -> Column:
        count = size(array) - offset
        return zip_with(
            F.slice(array, 1, count), F.slice(array, 1 + offset, count), func
        )

    return _evaluate_once(values, zip_slices)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, which are compared by 64-bit hash."""
    ngrams, n = words, 1
    while n < REPEAT_WINDOW:
        offset = min(n, REPEAT_WINDOW - n)
        ngrams = _zip_with_offset(ngrams, offset, lambda a, b: xxhash64(a, b))
        n = n + offset

    def get_duplicate_starts(a: Column, b: Column) -> Column:
        return when(a["hash"] == b["hash"], F.array(a["start"], b["start"]))

    def count_covered(hashes: Column) -> Column:
        indexed = transform(
            hashes, lambda h, start: struct(h.alias("hash"), start.alias("start"))
        )
        pairs = array_compact(
            _zip_with_offset(sort_array(indexed), 1, get_duplicate_starts)
        )
        starts = sort_array(flatten(pairs))
        increments = _zip_with_offset(
            starts, 1, lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        covered = aggregate(increments, lit(REPEAT_WINDOW), lambda acc, x: acc + x)
        return when(size(array_distinct(hashes)) < size(hashes), covered).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, _evaluate_once(ngrams, count_covered)
    ).otherwise(0)
