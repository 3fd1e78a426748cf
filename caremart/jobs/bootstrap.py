"""Bootstrap the operational database from an export."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from caremart.jobs.steps import step
from caremart.operators import constraints
from caremart.operators.conform import conform
from caremart.operators.frames import union_all
from caremart.plans.quality import dangling_references, misfit_values
from caremart.schemas import OPERATIONAL_TABLES, OPERATIONAL_FACTS, Tables, TableSpec
from caremart.session import run_concurrently
from caremart.sources.database import Database, Transaction
from caremart.sources.export import Export

NULLED_VALUES = "nulled_values"
DANGLING_REFERENCES = "dangling_references"

_ALL_TABLES = (*OPERATIONAL_TABLES, OPERATIONAL_FACTS)
_PRIMARY_KEYS = [constraints.primary_key(spec) for spec in OPERATIONAL_TABLES]


def register_export(export: Export, operational: Database) -> None:
    """Initialize the database from the export's files without copying or validating them.

    Later jobs write only to the database directory, but the export must not be moved or deleted.
    """
    with operational.transaction() as tables:
        _recreate_tables(tables)
        for spec in OPERATIONAL_TABLES:
            tables.create(spec.name, spec.schema, export.path(spec.name))


def bootstrap(source: Tables, operational: Database) -> None:
    """Recreate the database and load all source rows.

    Values that don't fit their column type are stored as null and reported in `nulled_values`.
    Dangling foreign keys are stored unchanged and reported in `dangling_references`. A
    null or duplicate primary key fails the load.
    """
    with operational.transaction() as tables:
        load_conformed(tables, source)
        with step("check keys and references"):
            run_concurrently(
                tables.spark,
                [
                    partial(constraints.enforce, tables, _PRIMARY_KEYS),
                    lambda: tables.append(
                        DANGLING_REFERENCES, dangling_references(tables)
                    ),
                ],
            )


def load_conformed(tables: Transaction, source: Tables) -> None:
    """Recreate the tables, load the conformed source rows and record which values were nulled."""

    def load_table(spec: TableSpec) -> None:
        with step(f"load {spec.name}"):
            tables.append(spec.name, conform(source[spec.name], spec))

    _recreate_tables(tables)
    tasks = [partial(load_table, spec) for spec in OPERATIONAL_TABLES]
    tasks.append(lambda: tables.append(NULLED_VALUES, misfit_values(source)))
    run_concurrently(tables.spark, tasks)


def load_summary(tables: Tables) -> DataFrame:
    """Return per-table counts of stored rows, nulls and data quality issues after a bootstrap."""

    def profile_table(spec: TableSpec) -> DataFrame:
        row_count = count("*")
        return tables[spec.name].agg(
            lit(spec.name).alias("table_name"),
            row_count.alias("row_count"),
            sum(row_count - count(column) for column in spec.columns).alias(
                "null_values"
            ),
        )

    def count_issues(report_table: str, alias: str) -> DataFrame:
        return tables[report_table].groupBy("table_name").agg(count("*").alias(alias))

    return (
        union_all(map(profile_table, _ALL_TABLES))
        .join(count_issues(NULLED_VALUES, "values_nulled"), "table_name", "left")
        .join(
            count_issues(DANGLING_REFERENCES, "dangling_references"),
            "table_name",
            "left",
        )
        .fillna(0)
    )


def _recreate_tables(tables: Transaction) -> None:
    tables.drop_all()
    for spec in _ALL_TABLES:
        tables.create(spec.name, spec.schema)
