"""Cast columns to their declared types. Invalid values are set to null, never truncated."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType

from caremart.functions.dates import from_day_key
from caremart.schemas import Field, TableSpec

TOO_LONG = "too_long"
IMPOSSIBLE_DATE = "impossible_date"
WRONG_TYPE = "wrong_type"


class _CastResult(NamedTuple):
    """A cast expression that is null for invalid values, and its failure reason if it can fail."""

    value: Column
    problem: str | None


def _cast_field(field: Field, source_type: DataType) -> _CastResult:
    raw_col = col(field.name)
    typed_col = raw_col if source_type == field.type else raw_col.try_cast(field.type)
    if isinstance(field.type, DateType) and isinstance(source_type, IntegralType):
        return _CastResult(from_day_key(raw_col.try_cast("int")), IMPOSSIBLE_DATE)
    if field.is_day_key:
        return _CastResult(
            when(from_day_key(typed_col).isNotNull(), typed_col), IMPOSSIBLE_DATE
        )
    if field.max_length:
        return _CastResult(
            when(length(typed_col) <= field.max_length, typed_col), TOO_LONG
        )
    return _CastResult(typed_col, None if source_type == field.type else WRONG_TYPE)


def _cast_fields(df: DataFrame, spec: TableSpec) -> dict[str, _CastResult]:
    source_types = {column.name: column.dataType for column in df.schema}
    return {
        field.name: _cast_field(field, source_types[field.name])
        for field in spec.fields
        if field.name in source_types
    }


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types, including numbers to strings and day keys to dates."""
    return df.select(
        *(cast.value.alias(name) for name, cast in _cast_fields(df, spec).items())
    )


def find_invalid_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value that `conform` sets to null, with the full value as a string."""
    casts = {
        name: cast for name, cast in _cast_fields(df, spec).items() if cast.problem
    }
    any_invalid, errors = lit(False), []
    for name, cast in casts.items():
        is_invalid = col(name).isNotNull() & cast.value.isNull()
        any_invalid |= is_invalid
        error = struct(lit(name), lit(cast.problem), col(name).cast("string"))
        errors.append(when(is_invalid, error))
    error_array = array(*errors).cast(
        "array<struct<column_name: string, problem: string, bad_value: string>>"
    )
    return df.filter(any_invalid).select(
        lit(spec.name).alias("table_name"),
        col(spec.key).try_cast("bigint").alias("row_id"),
        inline(array_compact(error_array)),
    )
