"""`(spark, folder)` entry points that run each operator over the full tables in a corpus folder.

Large outputs are reduced to digests so that results are easy to compare across runs or engines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from caremart.llm import (
    bpe,
    decontamination,
    extraction,
    quality,
    secret_scan,
    simhash,
    substrings,
    toxicity,
    warc,
)
from caremart.llm.corpus import Corpus, is_held_out
from caremart.sources.scratch import Scratch


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a model trained on labels derived from markup."""
    pages = Corpus(spark, folder).pages()
    model = extraction.train(extraction.label_by_markup(pages))
    return extraction.extract_text(pages.select("page_id", "url", "html"), model).drop(
        "html"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for known patterns."""
    scanned = secret_scan.find_secrets(
        Corpus(spark, folder).documents(), whole_matches=True
    )
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = secret_scan.SecretSpan._fields
        return array_join(
            transform(spans, lambda span: concat_ws(":", *map(span.getField, fields))),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlaps."""
    corpus = Corpus(spark, folder)
    return decontamination.find_leaks(corpus.documents(), corpus.test_items()).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join("leaks.item_id", ",").alias("item_ids"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language reference and `kept` flag."""
    return quality.evaluate_quality(Corpus(spark, folder).documents())


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return bpe.round_trip(
        Corpus(spark, folder).documents(), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    corpus = Corpus(spark, folder)
    scored = toxicity.score(corpus.documents(), corpus.toxicity_model())
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    df = substrings.remove_duplicate_substrings(Corpus(spark, folder).documents())
    return df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read them back."""
    archive_path = Scratch(spark, "archives").path("pages")
    warc.write_archives(Corpus(spark, folder).pages(), archive_path)
    return warc.read_archives(spark, archive_path).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicates(Corpus(spark, folder).documents())
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
