"""Apply CDC changes, inserts, upserts and backfills to the operational tables."""

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from caremart.jobs.steps import logger, step
from caremart.jobs.views import update_catalog
from caremart.operators.frames import total, union_all
from caremart.operators.joins import prefilter_by_keys
from caremart.operators.merge import ACTION, deduplicate_batch, unseen, upsert
from caremart.plans.changes import (
    DELETE,
    ROW_KEY,
    get_latest_changes,
    get_upserted_rows,
    filter_by_table,
    operation_is,
    find_invalid_changes,
)
from caremart.plans.links import backfill_proposals
from caremart.schemas import CDC_TABLES, RECORDS, TableSpec
from caremart.session import run_concurrently
from caremart.sources.database import Database, Transaction
from caremart.sources.scratch import Scratch

APPLIED_CHANGES = "applied_changes"
QUARANTINED_CHANGES = "quarantined_changes"
REJECTED_KEYS = "refused_keys"
BACKFILL_PROPOSALS = "backfill_proposals"


class InsertOutcome(NamedTuple):
    """Key validation counts for a batch. A key can be both duplicated and already in the table."""

    table_name: str
    batch_rows: int
    null_keys: int
    repeated_keys: int
    taken_keys: int

    @property
    def committed(self) -> bool:
        return not (self.null_keys or self.repeated_keys or self.taken_keys)


def apply_changes(operational: Database, changes_df: DataFrame) -> None:
    """Apply a CDC log of inserts, updates and deletes, and commit all six tables atomically.

    The log may be split into batches, arrive out of order or be replayed. Changes with a
    null key or an unknown table are written to `quarantined_changes`.
    """

    def quarantine_invalid_changes() -> None:
        invalid_df = find_invalid_changes(changes_df)
        if QUARANTINED_CHANGES in tables:
            invalid_df = unseen(tables[QUARANTINED_CHANGES], invalid_df, ["cambio_id"])
        tables.append(QUARANTINED_CHANGES, invalid_df)

    with operational.transaction() as tables:
        new_changes_df = record_new_changes(tables, changes_df)
        tasks = [
            partial(edit_table, tables, spec, new_changes_df) for spec in CDC_TABLES
        ]
        run_concurrently(tables.spark, [*tasks, quarantine_invalid_changes])


def record_new_changes(tables: Transaction, changes_df: DataFrame) -> DataFrame:
    """Append each row's latest change to `applied_changes` if newer than the last one applied.

    Returns the appended changes. Deletes are recorded as tombstones, so a late-arriving
    older change cannot restore a deleted row.
    """
    latest_df = get_latest_changes(changes_df)
    if APPLIED_CHANGES in tables:
        applied_df = get_last_applied_ids(
            prefilter_by_keys(tables[APPLIED_CHANGES], latest_df, "tabla", ROW_KEY)
        )
        is_new = coalesce(col("cambio_id") > col("last_cambio_id"), lit(True))
        joined_df = latest_df.join(applied_df, ["tabla", ROW_KEY], "left")
        latest_df = joined_df.filter(is_new).drop("last_cambio_id")
    with step("pick the newest changes"):
        return tables.append(APPLIED_CHANGES, latest_df)


def get_last_applied_ids(applied_df: DataFrame) -> DataFrame:
    """Return the highest applied change ID per `tabla` and `row_key` as `last_cambio_id`."""
    return applied_df.groupBy("tabla", ROW_KEY).agg(
        F.max("cambio_id").alias("last_cambio_id")
    )


def edit_table(tables: Transaction, spec: TableSpec, fresh: DataFrame) -> None:
    """Apply the changes from `record_new_changes` that target the given table."""
    changes_df = filter_by_table(fresh, spec)
    with step(f"edit {spec.name}"):
        deletes_df = changes_df.filter(operation_is(DELETE))
        tables.put(
            spec.name,
            get_upserted_rows(changes_df, spec),
            [spec.key],
            removed=deletes_df,
        )


def compact_tables(database: Database) -> None:
    """Rewrite every edited table in full so that reads become plain scans again."""

    def compact_table(table: str) -> None:
        with step(f"fold {table}"):
            tables.fold(table)

    with database.transaction() as tables:
        run_concurrently(
            tables.spark,
            [partial(compact_table, name) for name in tables if tables.is_edited(name)],
        )
    if tables.namespace:
        update_catalog(tables)


def append_batch(operational: Database, spec: TableSpec, batch_df: DataFrame) -> None:
    """Append a batch containing any subset of the table's declared columns, in any order.

    The table schema evolves to include new columns without rewriting existing files. New
    columns are null for existing rows, and columns missing from the batch are null for its rows.
    """
    batch_schema = StructType(
        [field for field in spec.schema if field.name in batch_df.columns]
    )
    with operational.transaction() as tables, step(f"append to {spec.name}"):
        tables.ensure(spec.name, batch_schema)
        for field in batch_schema:
            if field.name not in tables.schema(spec.name).names:
                tables.add_column(spec.name, field.name, field.dataType)
        tables.append(spec.name, batch_df)


def upsert_batch(
    operational: Database,
    spec: TableSpec,
    batch_df: DataFrame,
    order_by: str,
    update_cols: Collection[str],
) -> None:
    """Upsert rows as if applied sequentially by `order_by`; matches update only `update_cols`."""
    deduped_df = deduplicate_batch(batch_df, spec.key, order_by, update_cols)
    with operational.transaction() as tables, step(f"upsert into {spec.name}"):
        tables.edit(
            spec.name,
            deduped_df.select(spec.key),
            lambda target_df: upsert(
                target_df, deduped_df, [spec.key], update_cols
            ).drop(ACTION),
        )


def insert_with_key_checks(
    operational: Database, batches: Mapping[TableSpec, DataFrame]
) -> list[InsertOutcome]:
    """Append each batch, rejecting it entirely if any key is null, duplicated or already exists.

    Rejecting one table's batch doesn't affect the others. `refused_keys` lists the invalid keys.
    """

    def insert_batch(spec: TableSpec) -> tuple[InsertOutcome, DataFrame]:
        with step(f"insert into {spec.name}"):
            outcome, rejected_df = _check_batch_keys(
                batches[spec], tables, spec, scratch
            )
            if outcome.committed:
                tables.append(spec.name, batches[spec])
            else:
                logger.warning("batch refused: %s", outcome)
        return outcome, rejected_df

    with operational.transaction() as tables, Scratch(
        tables.spark, "insert"
    ) as scratch:
        results = run_concurrently(
            tables.spark, [partial(insert_batch, spec) for spec in batches]
        )
        tables.replace(
            REJECTED_KEYS, union_all(rejected_df for _, rejected_df in results)
        )
    return [outcome for outcome, _ in results]


def _check_batch_keys(
    batch_df: DataFrame, tables: Transaction, spec: TableSpec, scratch: Scratch
) -> tuple[InsertOutcome, DataFrame]:
    """Count and list a batch's primary key violations in a single pass."""
    key = col(spec.key).alias("key_value")
    keys_df = (
        batch_df.groupBy(key)
        .agg(count("*").alias("occurrences"))
        .join(
            tables[spec.name].select(key, lit(True).alias("taken")), "key_value", "left"
        )
        .fillna({"taken": False})
    )
    is_null = col("key_value").isNull()
    is_duplicate = col("occurrences") > 1
    observation = Observation()
    observed_df = keys_df.observe(
        observation,
        total("occurrences").alias("batch_rows"),
        total(when(is_null, col("occurrences"))).alias("null_keys"),
        count_if(~is_null & is_duplicate).alias("repeated_keys"),
        count_if("taken").alias("taken_keys"),
    )
    violations_df = observed_df.filter(is_null | is_duplicate | col("taken"))
    rejected_df = scratch.keep(
        violations_df.select(lit(spec.name).alias("table_name"), "*")
    )
    return InsertOutcome(spec.name, **observation.get), rejected_df


def backfill_record_patients(operational: Database) -> DataFrame:
    """Backfill missing patient IDs on records whose legacy link resolves to exactly one patient.

    Returns the result for every record missing a patient, also stored in `backfill_proposals`.
    """
    with operational.transaction() as tables, step("backfill record patients"):
        proposals_df = tables.replace(BACKFILL_PROPOSALS, backfill_proposals(tables))
        resolved_df = proposals_df.select(RECORDS.key, "id_paciente").dropna()
        tables.edit(
            RECORDS.name,
            resolved_df.select(RECORDS.key),
            lambda records_df: records_df.drop("id_paciente").join(
                resolved_df, RECORDS.key
            ),
        )
    return proposals_df
