"""Intermediate results, materialized on shared storage so they survive executor loss."""

import re

from pyspark.sql import DataFrame, SparkSession

from caremart.sources.files import TemporaryChild, TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which a session with executors must have.

    A session that is one single process may leave it unset, and then uses its SQL warehouse.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


class Scratch:
    """A private temporary folder on shared storage.

    It is deleted by `close`, or on exit when used as a context manager. Otherwise it remains
    until Spark exits, because lazily evaluated DataFrames may still read from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark), label)
        self._kept: dict[DataFrame, TemporaryChild] = {}

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage.

        Unlike a checkpoint, Parquet provides size statistics and supports column pruning.
        """
        temp_dir = self._folder.new_child()
        df.write.parquet(temp_dir.path)
        materialized_df = self._spark.read.schema(df.schema).parquet(temp_dir.path)
        self._kept[materialized_df] = temp_dir
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of `keep` results that are no longer needed; ignore other DataFrames."""
        for df in dfs:
            if temp_dir := self._kept.pop(df, None):
                temp_dir.close()

    def release_all_but(self, *retained_dfs: DataFrame) -> None:
        self.release(*(self._kept.keys() - retained_dfs))

    def close(self) -> None:
        self._folder.close()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()
