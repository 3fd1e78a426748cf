"""Initial load and refresh jobs for the star schema warehouse.

Dimensions are written before the fact table, and all five tables are validated and published
as one version. If any step fails, readers still see the previous version and the job can be rerun.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from caremart.jobs.steps import logger, step
from caremart.jobs.views import resolve_namespace, update_catalog
from caremart.operators import constraints
from caremart.operators.frames import create_dataframe, union_all
from caremart.operators.merge import (
    ACTION,
    INSERTED,
    RETAINED,
    UNCHANGED,
    UPDATED,
    upsert,
)
from caremart.plans.star import (
    REFRESHED_FACT_COLUMNS,
    StarSchema,
    flagged_initial_facts,
    flagged_refresh_facts,
)
from caremart.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    WAREHOUSE_TABLES,
    Tables,
    TableSpec,
)
from caremart.session import run_concurrently
from caremart.sources.database import Database, Snapshot, Transaction
from caremart.sources.scratch import Scratch

# Facts whose patient or doctor has no dimension row. They are retried on every refresh.
QUARANTINE = "quarantined_facts"
REFRESH_LOG = "refresh_log"
VIOLATIONS = "constraint_violations"

# State kept by the fact stream between refreshes: doctor charges, applied changes and
# quarantined changes. A refresh supersedes all three.
STREAM_TABLES = ("doctor_charges", "streamed_changes", "quarantined_fact_changes")

# Counter that records the operational database version used by the last load or refresh.
SOURCE_VERSION = "source_version"

CONSTRAINTS = constraints.declared(WAREHOUSE_TABLES)
_REFRESH_LOG_SCHEMA = (
    "run int, table_name string, incoming bigint, inserted bigint, updated bigint,"
    " unchanged bigint, quarantined bigint, rows_after bigint"
)
_VALIDATION_RESULT_SCHEMA = (
    "table_name string, column_name string, kind string, rows_checked bigint,"
    " violations bigint, published boolean"
)


class MergeCounts(NamedTuple):
    """Row counts for one table's refresh. `incoming` is the sum of the next four fields."""

    table_name: str
    incoming: int
    inserted: int
    updated: int
    unchanged: int
    quarantined: int
    rows_after: int

    @classmethod
    def of(
        cls, table: str, action_counts: dict[str, int], quarantined: int = 0
    ) -> "MergeCounts":
        incoming = (
            action_counts[INSERTED] + action_counts[UPDATED] + action_counts[UNCHANGED]
        )
        return cls(
            table_name=table,
            incoming=incoming,
            inserted=action_counts[INSERTED] - quarantined,
            updated=action_counts[UPDATED],
            unchanged=action_counts[UNCHANGED],
            quarantined=quarantined,
            rows_after=incoming - quarantined + action_counts[RETAINED],
        )


def initial_load(
    source: Tables, warehouse: Database, namespace: str | None = None
) -> None:
    """Run a full load of the warehouse, replacing any existing contents.

    Tables and report views are registered in the catalog under `namespace` and updated on every
    later publish. Defaults to the existing namespace, or a unique one if there is none.
    """
    star_schema = StarSchema(source)

    def load_dimension(spec: TableSpec) -> None:
        with step(f"load {spec.name}"):
            txn.append(spec.name, star_schema[spec.name])

    txn = warehouse.begin()
    txn.namespace = resolve_namespace(warehouse, namespace or txn.namespace)
    txn.drop_all()
    for spec in WAREHOUSE_TABLES:
        txn.create(spec.name, spec.schema)
    run_concurrently(txn.spark, [partial(load_dimension, spec) for spec in DIMENSIONS])
    with step(f"load {FACTS.name}"), Scratch(txn.spark, "charges") as scratch:
        _insert_facts(txn, flagged_initial_facts(source, txn, scratch))
    _validate_and_publish(txn, source)


def refresh(source: Tables, warehouse: Database) -> list[MergeCounts]:
    """Upsert the source into the warehouse, which may be empty, and log every step.

    Rows are never deleted, and refreshing from the same source is idempotent.
    """
    star_schema = StarSchema(source)

    def refresh_dimension(spec: TableSpec) -> MergeCounts:
        with step(f"refresh {spec.name}"):
            return merge_dimension(txn, spec, star_schema[spec.name])

    txn = warehouse.begin()
    for spec in WAREHOUSE_TABLES:
        txn.ensure(spec.name, spec.schema)
    merge_counts = run_concurrently(
        txn.spark, [partial(refresh_dimension, spec) for spec in DIMENSIONS]
    )
    with step(f"refresh {FACTS.name}"), Scratch(txn.spark, "charges") as scratch:
        merge_counts.append(
            _merge_facts(txn, flagged_refresh_facts(source, txn, scratch))
        )

    run_id = txn.counters[REFRESH_LOG] = txn.counters.get(REFRESH_LOG, 0) + 1
    log_rows = [(run_id, *counts) for counts in merge_counts]
    txn.append(REFRESH_LOG, create_dataframe(txn.spark, log_rows, _REFRESH_LOG_SCHEMA))
    _validate_and_publish(txn, source)
    for counts in merge_counts:
        logger.info("refresh %d: %s", run_id, counts)
    return merge_counts


def merge_dimension(
    txn: Transaction, spec: TableSpec, incoming_df: DataFrame
) -> MergeCounts:
    """Upsert a dimension (SCD Type 1), writing only inserted and updated rows.

    The date dimension is insert-only.
    """
    update_columns = () if spec == DIM_DATE else None
    merged_df, observation = _observe_action_counts(
        upsert(txn[spec.name], incoming_df, [spec.key], update_columns)
    )
    changed_df = merged_df.filter(col(ACTION).isin(INSERTED, UPDATED)).drop(ACTION)
    if spec == DIM_DATE:
        txn.append(spec.name, changed_df)
    else:
        txn.put(spec.name, changed_df, [spec.key])
    return MergeCounts.of(spec.name, observation.get)


def publish_if_valid(candidate: Tables, warehouse: Database) -> DataFrame:
    """Publish an externally built star schema if it satisfies all constraints.

    Nothing is quarantined. If validation fails, the warehouse tables are left unchanged and the
    violating rows are written to `constraint_violations`. Returns one row per constraint.
    """
    staging_txn = warehouse.begin()
    for spec in WAREHOUSE_TABLES:
        staging_txn.create(spec.name, spec.schema)
    writes = [
        partial(staging_txn.append, spec.name, candidate[spec.name])
        for spec in WAREHOUSE_TABLES
    ]
    run_concurrently(staging_txn.spark, writes)

    results = constraints.check(staging_txn, CONSTRAINTS)
    if violated := [result.constraint for result in results if result.violations]:
        with warehouse.transaction() as txn:
            txn.replace(
                VIOLATIONS,
                union_all(_build_violation_report(staging_txn, c) for c in violated),
            )
    else:
        staging_txn.drop(VIOLATIONS)
        _drop_stream_tables(staging_txn)
        publish(staging_txn)
    result_rows = [
        (
            constraint.table.name,
            constraint.field.name,
            constraint.kind,
            rows_checked,
            violations,
            not violated,
        )
        for constraint, rows_checked, violations in results
    ]
    return create_dataframe(staging_txn.spark, result_rows, _VALIDATION_RESULT_SCHEMA)


def publish(txn: Transaction) -> None:
    """Commit the warehouse transaction and update its catalog namespace."""
    with step("publish warehouse"):
        txn.namespace = resolve_namespace(txn.database, txn.namespace)
        txn.commit()
    update_catalog(txn)


def _build_violation_report(
    tables: Tables, constraint: constraints.Constraint
) -> DataFrame:
    return constraints.violating_rows(tables, constraint).select(
        lit(constraint.table.name).alias("table_name"),
        lit(constraint.field.name).alias("column_name"),
        lit(constraint.kind).alias("kind"),
        to_json(struct("*")).alias("row"),
    )


def _observe_action_counts(merged_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an Observation that counts merge actions during the write, avoiding an extra pass."""
    observation = Observation()
    actions = (INSERTED, UPDATED, UNCHANGED, RETAINED)
    count_exprs = [count_if(col(ACTION) == action).alias(action) for action in actions]
    return merged_df.observe(observation, *count_exprs), observation


def _merge_facts(txn: Transaction, flagged_df: DataFrame) -> MergeCounts:
    """Update existing facts and insert or quarantine new ones in a single write.

    An existing fact keeps its patient and doctor, so it never inherits the `dangling` flag.
    """
    existing_df = txn[FACTS.name].select(*FACTS.columns, lit(False).alias("dangling"))
    merged_df, observation = _observe_action_counts(
        upsert(existing_df, flagged_df, [FACTS.key], REFRESHED_FACT_COLUMNS)
    )
    txn.create(FACTS.name, FACTS.schema)
    quarantined_count = _insert_facts(txn, merged_df)
    return MergeCounts.of(FACTS.name, observation.get, quarantined_count)


def _insert_facts(txn: Transaction, flagged_df: DataFrame) -> int:
    """Append facts, quarantining those flagged `dangling`, and return the quarantined count."""
    observation = Observation()
    flagged_df = flagged_df.observe(observation, count_if("dangling").alias("facts"))
    txn.create(QUARANTINE, FACTS.schema)
    txn.append_split(FACTS.name, flagged_df, aside=QUARANTINE, when=col("dangling"))
    return observation.get["facts"]


def _drop_stream_tables(txn: Transaction) -> None:
    for table in STREAM_TABLES:
        txn.drop(table)


def _validate_and_publish(txn: Transaction, source: Tables) -> None:
    with step("check constraints"):
        constraints.enforce(txn, CONSTRAINTS)
    _drop_stream_tables(txn)
    if isinstance(source, Snapshot):
        txn.counters[SOURCE_VERSION] = source.version
    publish(txn)
