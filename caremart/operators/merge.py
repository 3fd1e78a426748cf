"""Key-based upserts and inserts of incoming rows into existing rows. Rows are never deleted.

Both sides have one row per key, so these joins cannot be skewed. Rows are compared as structs
to distinguish a missing row from a row with null values.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from caremart.operators.joins import prefilter_by_keys

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "retained"


def _get_non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in keys]


def _join_old_and_new(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `old` and `new` structs per key, built after the join to reduce shuffle size."""
    value_columns = _get_non_key_columns(existing, keys)

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        values = (col(name).alias(f"_{side}_{name}") for name in value_columns)
        return df.select(lit(True).alias(f"_{side}"), *keys, *values)

    def build_struct(side: str) -> Column:
        values = (col(f"_{side}_{name}").alias(name) for name in value_columns)
        return when(col(f"_{side}"), struct(*values)).alias(side)

    joined = prefix_columns(existing, "old").join(
        prefix_columns(incoming, "new"), list(keys), "full"
    )
    return joined.select(*keys, build_struct("old"), build_struct("new"))


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite the `update` columns of matched keys, even with nulls.

    By default all non-key columns are overwritten; with `update=()` existing rows never change.
    An added `action` column records the outcome for each key: inserted, updated, unchanged, or
    retained if the key is not in `incoming`.
    """
    update = _get_non_key_columns(existing, keys) if update is None else update
    old, new = col("old"), col("new")
    new_or_old = coalesce(new, old)
    old_or_new = coalesce(old, new)
    is_unchanged = lit(True)
    for column in update:
        is_unchanged &= old[column].eqNullSafe(new[column])
    action = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), RETAINED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    merged_columns = [
        (
            column
            if column in keys
            else (new_or_old if column in update else old_or_new)[column].alias(column)
        )
        for column in existing.columns
    ]
    return _join_old_and_new(existing, incoming, keys).select(
        *merged_columns, action.alias(ACTION)
    )


def unseen(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return incoming rows with new keys, as inserted by `INSERT ... ON CONFLICT DO NOTHING`."""
    return incoming.join(
        prefilter_by_keys(existing.select(*keys), incoming, *keys),
        list(keys),
        "left_anti",
    )


def deduplicate_batch(
    batch: DataFrame, key: str, order_by: str, update: Collection[str]
) -> DataFrame:
    """Deduplicate a batch to one row per key, equivalent to upserting its rows in order.

    The first row inserts and later rows update, so the `update` columns come from the last
    row and the others from the first.
    """
    value_columns = _get_non_key_columns(batch, [key, order_by])
    insert_only_columns = [column for column in value_columns if column not in update]
    first_and_last = batch.groupBy(key).agg(
        min_by(struct(*insert_only_columns), order_by).alias("first"),
        max_by(struct(*update), order_by).alias("last"),
    )
    return first_and_last.select(key, "first.*", "last.*").select(key, *value_columns)
