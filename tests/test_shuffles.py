"""Shuffle volume tests on a synthetic clinic whose large tables exceed the broadcast threshold."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from caremart.jobs import warehouse
from caremart.jobs.steps import StepFailedError
from caremart.jobs.views import REPORT_VIEWS
from caremart.operators.frames import align_to_schema
from caremart.queries import streams, streams_sql
from caremart.schemas import EXPORTED_TABLES
from caremart.session import overridden
from caremart.sources.export import Export
from tests.compare import assert_matches_sql, sorted_rows

VISITS, DOCTORS, CHANGES = 40_000, 20, 6_000

_VISIT_EXPRS = (
    "int(20240101 + id div 20 % 28 + id div 560 % 12 * 100) AS fecha",
    "md5(string(id)) AS motivo",
    "'atendida' AS estado",
    f"id % {DOCTORS} AS id_doctor",
    "id AS id_ficha_consulta",
)
_TABLES = {
    "persona": (
        200,
        "id AS id_persona",
        "'Ana' || id % 9 AS nombre",
        "'Paz' AS apellido",
    ),
    "paciente": (200, "id AS id_paciente", "id AS id_persona"),
    "doctores": (DOCTORS, "id AS id_doctor", "id AS id_persona"),
    "facturas": (
        VISITS,
        "id AS id_factura",
        "id AS monto",
        "id % 20 AS doctores_id_doctor",
    ),
    "tratamientos": (38, "id AS id_tratamientos", "id % 20 AS doctores_id_doctor"),
    "cita": (VISITS, "id + 1 AS id_cita", *_VISIT_EXPRS),
    "ficha_consulta": (
        VISITS,
        "id AS id_ficha_consulta",
        "nullif(id % 200, 0) AS id_paciente",
        "'Ana' || id % 200 % 9 AS nombre",
        "'Paz' AS apellido",
    ),
    "raw_appointments": (
        30,
        "id AS seq",
        f"string({2 * VISITS} + id) AS id_cita",
        "'1' AS id_paciente",
        "'1' AS id_doctor",
        "if(id % 2 = 0, '20240501', '2024-05-01') AS fecha",
        "'pendiente' AS estado",
    ),
    "cambios": (
        CHANGES,
        "id AS cambio_id",
        "'cita' AS tabla",
        "'U' AS operacion",
        "id + 2 AS id_cita",
        *_VISIT_EXPRS,
    ),
}


class Exchange(NamedTuple):
    is_broadcast: bool
    columns: set[str]
    rows: int


def collect_exchanges(df: DataFrame) -> list[Exchange]:
    """Execute a DataFrame and return the shuffle and broadcast exchanges in its final plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    exchanges = []
    stack[0].execute().count()
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name in ("Exchange", "BroadcastExchange"):
            metric = "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
            columns = set(node.schema().fieldNames())
            count = node.metrics().apply(metric).value()
            exchanges.append(Exchange(name != "Exchange", columns, count))
    return exchanges


def get_shuffle_row_counts(exchanges: list[Exchange], *columns: str) -> list[int]:
    """Return the row count of each shuffle that includes any of `columns`."""
    return [
        ex.rows
        for ex in exchanges
        if not ex.is_broadcast and ex.columns.intersection(columns)
    ]


@pytest.fixture
def little_broadcast(spark):
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "16k"):
        yield


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("clinic")
    for spec in EXPORTED_TABLES:
        num_rows, *exprs = _TABLES.get(spec.name, (0, f"id AS {spec.key}"))
        df = spark.range(num_rows, numPartitions=1).selectExpr(*exprs)
        align_to_schema(df, spec.schema).write.parquet(
            f"{export_dir}/{spec.name}.parquet"
        )
    return str(export_dir)


@pytest.fixture
def moved(monkeypatch) -> list[Exchange]:
    """Record the exchanges of every DataFrame a test writes to Parquet."""
    exchanges = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        exchanges.extend(collect_exchanges(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return exchanges


def test_large_batch_shuffles_only_affected_facts(
    spark, clinic, little_broadcast, moved
):
    facts_df = streams.stream_fact_upsert(spark, clinic)
    assert CHANGES <= sum(get_shuffle_row_counts(moved, "stored")) < 2 * CHANGES
    assert_matches_sql(facts_df, streams_sql.STREAM_FACT_UPSERT, clinic)


def test_initial_load_shuffles_appointments_once(
    spark, clinic, database, little_broadcast, moved
):
    # AQE only detects that the charges are small if their stage happens to finish first.
    with overridden(spark, "spark.sql.adaptive.enabled", "false"):
        warehouse.initial_load(Export(spark, clinic), database)
    assert get_shuffle_row_counts(moved, "motivo") == [VISITS]


def test_read_after_large_upsert_shuffles_few_unchanged_rows(
    spark, database, little_broadcast
):
    txn = database.begin()
    txn.append(
        "notes", spark.range(200_000).selectExpr("nullif(id div 2, 1) AS key", "id")
    )
    updates_df = spark.range(8_000).selectExpr(
        "nullif(id * 13, 26) AS key", "-id AS id"
    )
    txn.put("notes", updates_df, ["key"], removed=spark.range(5, 500).toDF("key"))
    assert sum(get_shuffle_row_counts(collect_exchanges(txn["notes"]), "id")) < 50_000
    rows_with_broadcast = sorted_rows(txn["notes"])
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert rows_with_broadcast == sorted_rows(txn["notes"])


def test_refresh_shuffles_incoming_visit_reasons_once(
    spark, clinic, database, no_broadcast, moved
):
    warehouse.initial_load(Export(spark, clinic), database)
    moved.clear()
    *_, fact_stats = warehouse.refresh(Export(spark, clinic), database)
    assert get_shuffle_row_counts(moved, "motivo", "_new_motivo").count(VISITS) == 1
    assert fact_stats == ("hechos_citas", VISITS, 200, 35_800, 4_000, 0, VISITS)


def test_large_refresh_rejects_null_primary_key(
    spark, clinic, database, little_broadcast
):
    source = dict(Export(spark, clinic))
    source["cita"] = source["cita"].replace(7, None, "id_cita")
    with pytest.raises(StepFailedError) as excinfo:
        warehouse.refresh(source, database)
    assert (
        str(excinfo.value.__cause__)
        == "1 rows break the primary_key on hechos_citas.cita_id"
    )


def test_views_aggregate_by_month_before_shuffling(spark, clinic, database):
    warehouse.initial_load(Export(spark, clinic), database, namespace="monthly_sums")
    for view in REPORT_VIEWS:
        exchanges = collect_exchanges(spark.table(f"monthly_sums.{view}"))
        assert (
            0 < sum(get_shuffle_row_counts(exchanges, "doctor_id")) <= 2 * 12 * DOCTORS
        )
