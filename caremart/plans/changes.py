"""Read and apply the change data capture (CDC) log.

Changes may arrive late or be duplicated, so only `cambio_id`, the commit sequence, determines
their order. Inserts and updates contain the full new row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from caremart.schemas import CDC_TABLES, Tables, TableSpec

INSERT, UPDATE, DELETE = "I", "U", "D"

# Column holding the changed row's primary key, regardless of its source table.
ROW_KEY = "row_key"


def operation_is(operation: str) -> Column:
    return col("operacion") == operation


def filter_by_table(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    return change_log.filter(col("tabla") == spec.name)


def _row_key() -> Column:
    return coalesce(
        *(when(col("tabla") == spec.name, col(spec.key)) for spec in CDC_TABLES)
    )


def find_invalid_changes(change_log: DataFrame) -> DataFrame:
    """Return deduplicated changes that have a null key or an unknown table."""
    return change_log.filter(_row_key().isNull()).dropDuplicates(["cambio_id"])


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest change per table and key, with a `row_key` column added."""
    return (
        change_log.withColumn(ROW_KEY, _row_key())
        .dropna(subset=ROW_KEY)
        .groupBy("tabla", ROW_KEY)
        .agg(max_by(struct(*change_log.columns), "cambio_id").alias("change"))
        .select(ROW_KEY, "change.*")
    )


def get_upserted_rows(latest_changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows inserted or updated by one table's latest changes."""
    return latest_changes.filter(~operation_is(DELETE)).select(spec.columns)


def edited(source: Tables, change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the full change log to one table, removing deleted rows and upserting the rest."""
    return apply_latest_changes(
        source[spec.name], get_latest_changes(filter_by_table(change_log, spec)), spec
    )


def apply_latest_changes(
    df: DataFrame, latest_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply one table's changes from the output of `get_latest_changes` to `df`."""
    table_changes = filter_by_table(latest_changes, spec)
    return df.join(table_changes.select(spec.key), spec.key, "left_anti").unionByName(
        get_upserted_rows(table_changes, spec)
    )


def get_insert_changes(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's insert changes, deduplicated by `cambio_id`."""
    return (
        filter_by_table(change_log, spec)
        .filter(operation_is(INSERT))
        .dropDuplicates(["cambio_id"])
    )


def get_upsert_changes(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the new row and `cambio_id` of a table's inserts and updates with non-null keys."""
    upserts = filter_by_table(change_log, spec).filter(
        ~operation_is(DELETE) & col(spec.key).isNotNull()
    )
    return upserts.select(*spec.columns, "cambio_id")
