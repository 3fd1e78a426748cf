"""End-to-end CLI tests, from an export to SQL on the warehouse. All data is synthetic."""

from caremart.cli import main
from caremart.schemas import CHANGES, FACTS, PATIENT_FORMS
from caremart.sources.database import Database
from tests.exports import small_clinic, write_export, write_rows


def test_fact_stream_runs_initial_load_once(spark, tmp_path):
    export = write_export(tmp_path / "export", **small_clinic())
    operational, live, inbox = (
        str(tmp_path / name) for name in ("op", "live", "inbox")
    )
    assert main(["bootstrap", export, operational, "--in-place"]) == 0
    for key in (8, 9):
        booking = {
            "tabla": "cita",
            "operacion": "I",
            "id_cita": key,
            "id_ficha_consulta": 1,
        }
        write_rows(
            tmp_path / "inbox" / f"{key}.parquet",
            CHANGES,
            [{"cambio_id": key, **booking}],
        )
        assert main(["stream", "facts", inbox, live, "--operational", operational]) == 0
    assert Database(spark, live).snapshot()[FACTS.name].count() == 9


def test_lists_named_queries_and_writes_query_output(spark, tmp_path, capsys):
    assert main(["queries"]) == 0 and "monthly_revenue" in capsys.readouterr().out
    export = write_export(tmp_path / "export", **small_clinic())
    output = str(tmp_path / "out")
    assert main(["query", "patient_dimension_listing", export, "--output", output]) == 0
    assert spark.read.parquet(output).filter("`Dirección` LIKE 'Sendero%'").count() == 7
