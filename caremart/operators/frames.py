"""Helpers for building, combining and aggregating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to `schema` by name, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    if unknown_columns := existing_columns.difference(schema.names):
        raise ValueError(
            f"the table has no column {', '.join(sorted(unknown_columns))}"
        )
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return df.withColumns(missing_columns).to(schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
