import os
from pathlib import Path

import pytest

from caremart.jobs.bootstrap import register_export
from caremart.session import build_session, overridden
from caremart.sources.database import Database
from caremart.sources.export import Export
from caremart.sources.scratch import Scratch
from tests.exports import generate_edge_case_tables, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        # Let sessions started by tests and streaming queries share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample exports", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a factory that builds an export from rows keyed by table name."""
    return lambda **tables: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), **tables)
    )


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Return an empty database at a path that requires URI escaping."""
    return Database(spark, str(tmp_path / "data base 100%"))


@pytest.fixture
def operational(spark, export, tmp_path_factory):
    """Return a factory that builds an operational database from rows keyed by table name."""

    def build_database(**tables) -> Database:
        db = Database(spark, str(tmp_path_factory.mktemp("operational")))
        register_export(export(**tables), db)
        return db

    return build_database


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that jobs use the same code paths as at scale."""
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
