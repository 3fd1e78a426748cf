"""Corpus directory reader: one `<name>.parquet` each for documents, pages, labels and benchmark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from caremart.llm import decontamination, toxicity


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


class Corpus:
    def __init__(self, spark: SparkSession, corpus_dir: str):
        self._spark, self._folder = spark, corpus_dir

    def documents(self) -> DataFrame:
        return self._table("documents")

    def pages(self) -> DataFrame:
        return self._table("pages")

    def test_items(self) -> DataFrame:
        """Return the benchmark items as (`item_id`, `question`, `answer`)."""
        return decontamination.split_questions_and_answers(self._table("benchmark"))

    def toxicity_model(self) -> toxicity.ToxicityModel:
        """Train a toxicity model, excluding the held-out labels."""
        return toxicity.train(
            self.documents(), self._table("labels").filter(~is_held_out())
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")
