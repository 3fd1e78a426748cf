"""Licence detection by TF-IDF template matching, falling back to the nearest ancestor licence file.

Uses only built-in Spark functions. Sparse vectors are stored as one row per term, and cosine
similarity uses a broadcast join with the small template index. File contents are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    inline_outer,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from caremart.llm.batches import as_text
from caremart.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from caremart.operators.joins import lookup, optional, required
from caremart.sources.scratch import Scratch

MIN_COSINE = 0.6
MAX_TEMPLATE_CHARACTERS = 2**23

# Assigned to a directory whose licence file matches no template.
UNRECOGNISED = "NOASSERTION"

LICENCE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser|lib))?\z"

# A line or paragraph containing one of these keywords is a candidate licence header.
HEADER_CUES = "(?i)licen[cs]|rights reserved|public domain|permission (?:is|to)|redistribut|creative commons"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the `licence` of each (`doc_id`, `path`, `text`) row from (licence, text) `templates`.

    Each template is compared with every line and paragraph containing a licence keyword, and with
    the full text of files named LICENSE, COPYING or similar. The highest cosine similarity of at
    least `min_cosine` determines the file's own licence; ties are broken by licence name. A file
    with no match inherits from the best-matching licence file in the nearest enclosing directory
    that has one. If that licence file is unrecognised, the result is NOASSERTION.

    Returns `doc_id`, `path`, `licence`, `cosine`, `origin` (header, licence_file or inherited)
    and the source `licence_path`; the last four are null if no licence is found. Files with null
    or empty text can only inherit, and a null path belongs to no directory. Rows with a duplicate
    ID and path are all returned, each with the best match among them. Other columns are ignored.
    """
    files = files.select(
        struct("doc_id", "path").alias("file"), as_text().alias("text")
    )
    scratch = Scratch(files.sparkSession, "licences")
    postings = scratch.keep(_build_template_postings(files.sparkSession, templates))
    detected = scratch.keep(_detect_file_licences(files, postings, min_cosine))
    file_dirs = files.select("file", _normalized_directory().alias("directory"))
    inherited = scratch.keep(
        _resolve_inherited_licences(file_dirs.select("directory").distinct(), detected)
    )

    df = lookup(file_dirs, optional(inherited, "directory"), optional(detected, "file"))
    origin = (
        when(col("own").isNotNull() & _is_licence_file(), "licence_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
    )
    df = df.select(
        "file.*", coalesce("own", "inherited").alias("found"), origin.alias("origin")
    )
    return df.select(
        "doc_id",
        "path",
        "found.licence",
        "found.cosine",
        "origin",
        "found.licence_path",
    )


def _is_licence_file() -> Column:
    return coalesce(col("file.path").rlike(LICENCE_FILE), lit(False))


def _normalized_directory() -> Column:
    """Return the file's directory without empty or "." segments; the root is the empty string."""
    parts = split("file.path", "/")
    parts = F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda part: ~part.isin("", ".")
    )
    return array_join(parts, "/")


def _compute_term_frequencies(df: DataFrame) -> DataFrame:
    """Return one row per distinct `term` in each `text`, with its sublinear `frequency`.

    `squares` is the sum of the text's squared frequencies. Terms are counted within each row by
    sorting. Versions such as 2.0 are normalised to 2, and all forms of "licence" to one term.
    """
    cleaned = regexp_replace(
        lower("text"), r"(licen)[cs](?:e[ds]?|ing)\b|(?<=\d)\.0\b", "$1"
    )
    terms = sort_array(regexp_extract_all(cleaned, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0))
    df = df.withColumn("terms", terms).drop("text")
    run_starts = transform(
        "terms", lambda term, i: when(~term.eqNullSafe(get("terms", i - 1)), i)
    )
    df = df.withColumn("starts", array_compact(run_starts))

    def build_entry(start: Column, i: Column) -> Column:
        count = coalesce(get("starts", i + 1), size("terms")) - start
        return struct(
            get("terms", start).alias("term"), (1 + log(count)).alias("frequency")
        )

    df = df.withColumn("vector", transform("starts", build_entry)).drop(
        "terms", "starts"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x["frequency"] ** 2
    )
    # Use inline_outer so Spark does not recompute the vector for an inferred size filter.
    return (
        df.withColumn("squares", squared_norm)
        .select("*", inline_outer("vector"))
        .drop("vector")
    )


def _build_template_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Index each `term` with its IDF across licences (`rarity`) and L2-normalised `postings`."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters"
        )
    pairs = posexplode(lit([list(template) for template in templates]))
    df = spark.range(1, numPartitions=1).select(pairs.alias("template", "pair"))
    terms = _compute_term_frequencies(
        df.selectExpr("template", "pair[0] AS licence", "pair[1] AS text")
    )
    doc_freq = size(collect_set("licence").over(Window.partitionBy("term")))
    n_licences = len({licence for licence, _ in templates})
    terms = terms.dropna().withColumn(
        "rarity", 1 + log((1 + n_licences) / (1 + doc_freq))
    )
    weight = col("frequency") * col("rarity")
    terms = terms.withColumn(
        "weight", weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    postings = collect_list(struct("template", "licence", "weight"))
    return terms.groupBy("term", "rarity").agg(postings.alias("postings"))


def _detect_file_licences(
    files: DataFrame, postings: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best match as `own` for each `file` that states a licence or is a licence file."""

    def find_headers(separator: str) -> Column:
        return F.filter(
            split("text", separator), lambda passage: passage.rlike(HEADER_CUES)
        )

    headers = when(
        col("text").rlike(HEADER_CUES),
        concat(find_headers("\n"), find_headers(r"\n[ \t\r]*\n")),
    )
    full_text = when(_is_licence_file(), array("text"))
    passages = array_distinct(flatten(array_compact(array(headers, full_text))))
    passages = files.select("file", explode_outer(passages).alias("text")).dropna(
        subset="text"
    )
    terms = _compute_term_frequencies(passages.withColumn("passage", xxhash64("text")))
    postings = broadcast(postings)
    terms = terms.join(postings, "term", "left_semi").distinct().repartition("file")

    # Out-of-vocabulary terms, such as author names, get the minimum IDF weight.
    weight = col("frequency") * col("rarity")
    delta = when(col("place") == 0, weight**2 - col("frequency") ** 2)
    dot_products = (
        terms.join(postings, "term")
        .select("*", posexplode("postings").alias("place", "posting"))
        .groupBy("file", "passage", "squares", "posting.template", "posting.licence")
        .agg(
            F.sum(weight * col("posting.weight")).alias("product"),
            F.sum(delta).alias("extra"),
        )
    )
    norm = sqrt(
        col("squares") + F.sum("extra").over(Window.partitionBy("file", "passage"))
    )
    similarities = dot_products.select(
        "file", "licence", F.round(col("product") / norm, 6).alias("cosine")
    )
    unrecognised = files.filter(_is_licence_file()).select(
        "file", lit(UNRECOGNISED).alias("licence")
    )
    candidates = similarities.filter(col("cosine") >= min_cosine).unionByName(
        unrecognised, allowMissingColumns=True
    )
    candidate = struct("licence", "cosine", col("file.path").alias("licence_path"))
    return candidates.groupBy("file").agg(_best_match(candidate).alias("own"))


def _best_match(candidate: Column) -> Column:
    sort_key = struct(
        (candidate["licence"] == UNRECOGNISED).alias("unrecognised"),
        (candidate["licence"] == ALL_RIGHTS_RESERVED).alias("reserved"),
        (-candidate["cosine"]).alias("distance"),
        candidate.alias("finding"),
    )
    return F.min(sort_key)["finding"]


def _resolve_inherited_licences(
    directories: DataFrame, detected: DataFrame
) -> DataFrame:
    """Return the nearest licence file match at or above each `directory`, if any, as `inherited`."""
    declared = detected.filter(_is_licence_file()).groupBy(
        _normalized_directory().alias("ancestor")
    )
    declared = declared.agg(_best_match(col("own")).alias("declared"))
    depth = when(col("directory") == "", 0).otherwise(size(split("directory", "/")))
    ancestors = directories.dropna().withColumn(
        "depth", explode(sequence(lit(0), depth))
    )
    ancestors = ancestors.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    nearest = F.max(struct("depth", "declared"))["declared"]
    return (
        lookup(ancestors, required(declared, "ancestor"))
        .groupBy("directory")
        .agg(nearest.alias("inherited"))
    )
