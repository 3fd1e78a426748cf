"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, corpus directory) and processes the full output of the previous
stage. All but the last preserve the input columns. Null and empty texts are treated as having no
words, and empty input produces empty output. The corpus directory provides the toxicity labels
and the benchmark.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from caremart.llm import bpe, decontamination, secret_scan, simhash, toxicity
from caremart.llm.corpus import Corpus
from caremart.session import build_session
from caremart.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic by a model trained on the corpus labels."""
    return toxicity.drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item from the corpus benchmark."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).test_items())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", zeroifnull(length("text")).cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's `token_ids` and `n_tokens`."""
    return bpe.encode(docs, bpe.Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in shared storage and read back by the next,
    so losing an executor only reruns that executor's tasks. A stage's files are deleted once
    the next stage completes.
    """
    docs = Corpus(spark, sf_dir).documents()
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder for the kept documents and their tokens"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
