from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import LongType

from caremart.jobs.edits import compact_tables
from caremart.operators.frames import create_dataframe
from caremart.sources.database import Database
from caremart.sources.scratch import Scratch, get_shared_folder
from tests.compare import sorted_rows


def test_commits_are_atomic_and_snapshots_are_isolated(spark, database):
    empty_snapshot = database.snapshot()
    with database.transaction() as txn:
        txn.append("a", spark.range(2))
        txn.append("b", spark.range(3))
        assert list(database.snapshot()) == []
    first_snapshot = Database(spark, database.root).snapshot()
    with database.transaction() as txn:
        txn.replace("a", txn["a"].filter("id > 0"))
        txn.drop("b")
    assert list(empty_snapshot) == []
    assert {name: df.count() for name, df in first_snapshot.items()} == {"a": 2, "b": 3}
    assert {name: df.count() for name, df in database.snapshot().items()} == {"a": 1}


def test_failed_transaction_commits_nothing(spark, database):
    with pytest.raises(ZeroDivisionError), database.transaction() as txn:
        txn.append("a", spark.range(2))
        raise ZeroDivisionError
    assert list(database.snapshot()) == []


def test_second_concurrent_commit_is_rejected(database):
    first, second = database.begin(), database.begin()
    first.counters["writer"], second.counters["writer"] = 1, 2
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert database.snapshot().counters == {"writer": 1}


def test_finds_latest_version_when_old_manifests_are_missing(database):
    for version in range(12):
        assert database.snapshot().version == version
        database.begin().commit()
    Path(urlsplit(database.manifest_path(1)).path).unlink()
    assert database.snapshot().version == 12


def test_added_column_reads_as_null_without_rewriting_files(spark, database):
    with database.transaction() as txn:
        old_df = create_dataframe(spark, [(1, "a")], "id int, name string")
        old_files = txn.append("t", old_df).inputFiles()
        txn.add_column("t", "owner", LongType())
        txn.append("t", create_dataframe(spark, [(7, 2)], "owner bigint, id int"))
        with pytest.raises(ValueError, match="no column colour"):
            txn.append("t", create_dataframe(spark, [("red",)], "colour string"))
        with pytest.raises(ValueError, match="already has"):
            txn.add_column("t", "owner", LongType())
    stored_df = database.snapshot()["t"]
    assert sorted_rows(stored_df) == [(1, "a", None), (2, None, 7)]
    assert set(old_files) < set(stored_df.inputFiles())


def test_edit_writes_only_changed_rows_when_keys_span_files(spark, database):
    with database.transaction() as txn:
        df = spark.range(4000, numPartitions=4).withColumn("value", lit(0))
        old_files = set(txn.append("t", df).inputFiles())
    for _ in range(2):
        with database.transaction() as txn:
            keys_df = spark.range(0, 4000, 1000)
            txn.edit(
                "t",
                keys_df,
                lambda matched: matched.withColumn("value", matched.value + 1),
            )
    stored_df = database.snapshot()["t"]
    assert sorted_rows(stored_df) == [
        (key, 0 if key % 1000 else 2) for key in range(4000)
    ]
    assert old_files < set(stored_df.inputFiles())
    written_df = spark.read.parquet(f"{database.root}/data/t", recursiveFileLookup=True)
    assert written_df.count() <= 4000 + 2 * 8


def test_deleted_keys_can_be_reinserted_and_compaction_preserves_rows(spark, database):
    def create_df(*rows):
        return create_dataframe(spark, rows, "id int, name string")

    with database.transaction() as txn:
        txn.append("t", create_df((1, "old"), (2, "old"), (3, "old"), (4, "old")))
        txn.put(
            "t", create_df((1, None)), ["id"], removed=create_df((2, None), (3, None))
        )
        txn.append("t", create_df((2, "back")))
        with pytest.raises(ValueError, match="by the key id"):
            txn.put("t", create_df(), ["name"])
    expected = [(1, None), (2, "back"), (4, "old")]
    assert sorted_rows(txn["t"]) == expected
    assert sorted_rows(spark.sql(txn.select_statement("t"))) == expected

    compact_tables(database)
    assert not database.snapshot().is_edited("t")
    assert sorted_rows(database.snapshot()["t"]) == expected


def test_append_split_routes_rows_by_condition(spark, database):
    with database.transaction() as txn:
        for name in ("kept", "aside"):
            txn.create(name, spark.range(0).schema)
        txn.append_split("kept", spark.range(3), "aside", nullif("id", lit(0)) == 2)
    assert sorted_rows(txn["kept"]) == [(0,), (1,)]
    assert sorted_rows(txn["aside"]) == [(2,)]


def test_scratch_uses_shared_folder_and_deletes_only_its_own_directory(spark):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    with Scratch(spark, "test") as scratch:
        scratch_dir = Path(urlsplit(scratch.path("")).path)
        stale_df = scratch.keep(spark.range(2))
        active_df = scratch.keep(spark.range(3))
        scratch.release(stale_df)
        assert (
            scratch_dir.parent == shared_dir
            and len(list(scratch_dir.iterdir())) == 1
            and active_df.count() == 3
        )
    assert shared_dir.is_dir() and not scratch_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    def mock_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(mock_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session({}))
