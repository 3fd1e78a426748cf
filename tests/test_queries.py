"""Compare each named query with its reference SQL on sample, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from caremart.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.exports import write_export

ORDERED_QUERIES = {"monthly_revenue", "medical_efficiency", "appointment_details"}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, awkward, tmp_path_factory):
    """Run the selected comparisons concurrently, since they are mostly idle on small data."""
    export_dirs = {
        "sample": str(samples / "sf0.001"),
        "awkward": awkward,
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, export_name: str) -> None:
        session = spark.newSession()
        export_dir = export_dirs[export_name]
        if export_name == "awkward":
            # Disable broadcast joins so the hot keys exercise the salted and tiled joins.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result = QUERIES[name](session, export_dir)
        assert_matches_sql(
            result, get_reference_sql(name), export_dir, ordered=name in ORDERED_QUERIES
        )

    cases = [
        (test.callspec.params["name"], test.callspec.params["export_name"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export_name", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, export_name):
    comparisons[name, export_name].result()


def test_only_approximate_and_prediction_queries_lack_reference_sql():
    for name, query in QUERIES.items():
        is_inexact = name.startswith("approx_") or query.__module__.endswith(
            "predictions"
        )
        assert (get_reference_sql(name) is None) == is_inexact, name
