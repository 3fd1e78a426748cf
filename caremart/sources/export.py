"""Reader for an export folder containing one `<name>.parquet` file or folder per table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from caremart.schemas import EXPORTED_TABLES

_SPECS = {spec.name: spec for spec in EXPORTED_TABLES}


class Export(Mapping[str, DataFrame]):
    """Exported tables by name, each loaded on first access with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(_SPECS[name].schema)
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(_SPECS)

    def __len__(self) -> int:
        return len(_SPECS)
