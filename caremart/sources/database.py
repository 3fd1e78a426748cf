"""Versioned Parquet tables with atomic multi-table commits.

Spark commits one write at a time, but a person must become visible together with their
patient row, and a fact with its dimensions. Each write therefore goes to a new folder, and a
small versioned manifest lists the paths that make up each table:

    <root>/data/<table>/<unique name>/part-*.parquet
    <root>/versions/0000000007.json

Readers use the latest manifest and never see partial writes. Files are never overwritten or
deleted. A single writer is assumed; if another writer commits first, the later commit fails
and has no effect.

Edits are merge-on-read: each appends the new rows for the affected keys with an increasing
sequence number. Readers resolve the latest version of each key with one anti join, until
`fold` compacts the table.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from os.path import commonprefix
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, StructType

from caremart.operators.frames import align_to_schema, create_dataframe
from caremart.operators.joins import split_by_bloom_filter
from caremart.sources.files import FileSystem

# Metadata columns on edit rows: the edit's sequence number, and a tombstone flag for key-only
# rows that delete earlier rows with that key.
_EDIT, _KEY_ONLY = "_edit", "_key_only"

# Every table version is retained on disk, so use a codec with a high compression ratio.
_CODEC = "zstd"


class Database:
    """A set of versioned tables stored under `root`, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self, self._latest_version())

    def begin(self) -> "Transaction":
        """Begin a transaction whose changes are invisible to other readers until `commit`."""
        return Transaction(self, self._latest_version())

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def new_folder(self, table: str) -> str:
        return f"{self.root}/data/{table}/{uuid4().hex}"

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        latest_manifest = self.files.last_match(f"{self.root}/versions/[0-9]*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0


class Snapshot(Mapping[str, DataFrame]):
    """One database version: tables by name, job `counters` and an optional catalog `namespace`."""

    def __init__(self, database: Database, version: int):
        self.database = database
        self.spark = database.spark
        self.version = version
        path = database.manifest_path(version)
        manifest = json.loads(database.files.read_text(path)) if version else {}
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.counters: dict[str, int] = manifest.get("counters", {})
        self.namespace: str | None = manifest.get("namespace")
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def is_edited(self, table: str) -> bool:
        """Return whether the table has uncompacted edits."""
        return "edits" in self._tables[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"{self.database.root} has no table {table}")
        entry = self._tables[table]
        base_df = self._read(self.schema(table), entry["paths"])
        if not self.is_edited(table):
            return base_df
        edits_df = self._read(self._edit_schema(table), entry["edits"])
        candidates_df, unaffected_df = split_by_bloom_filter(
            base_df, edits_df, *entry["key"]
        )
        versions_df = candidates_df.withColumn(_EDIT, lit(0)).union(
            edits_df.filter(~col(_KEY_ONLY)).drop(_KEY_ONLY)
        )
        latest_df = (
            versions_df.alias("own")
            .join(edits_df.alias("later"), expr(self._superseded(table)), "left_anti")
            .drop(_EDIT)
        )
        return latest_df if unaffected_df is None else unaffected_df.union(latest_df)

    def select_statement(self, table: str) -> str:
        """Return Spark SQL that reads this version of a table directly from its Parquet paths."""
        entry = self._tables[table]
        schema = self.schema(table)
        columns = ", ".join(schema.names)
        if entry["paths"]:
            base_sql = f"SELECT {columns} FROM {_read_parquet_sql(entry['paths'])}"
        else:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            base_sql = f"SELECT {', '.join(null_columns)} WHERE false"
        if not self.is_edited(table):
            return base_sql
        return f"""
            WITH edits AS (SELECT * FROM {_read_parquet_sql(entry["edits"])})
            SELECT {columns} FROM (
                SELECT *, 0 AS {_EDIT} FROM ({base_sql})
                UNION ALL SELECT {columns}, {_EDIT} FROM edits WHERE NOT {_KEY_ONLY}
            ) own ANTI JOIN edits later ON {self._superseded(table)}"""

    def __contains__(self, table: object) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def _edit_schema(self, table: str) -> StructType:
        return self.schema(table).add(_EDIT, "integer").add(_KEY_ONLY, "boolean")

    def _superseded(self, table: str) -> str:
        key_conditions = (
            f"own.{key} = later.{key}" for key in self._tables[table]["key"]
        )
        return " AND ".join([*key_conditions, f"own.{_EDIT} < later.{_EDIT}"])

    def _read(self, schema: StructType, paths: list[str]) -> DataFrame:
        """Read Parquet paths, reusing the DataFrame since file listing is slow on large tables."""
        if not paths:
            return create_dataframe(self.spark, [], schema)
        cache_key = (schema.json(), *paths)
        if cache_key not in self._opened:
            reader = self.spark.read.schema(schema)
            self._opened[cache_key] = reader.parquet(*paths, recursiveFileLookup=True)
        return self._opened[cache_key]


class Transaction(Snapshot):
    """A transaction that reads its own writes. Different tables may be written concurrently."""

    def create(self, table: str, schema: StructType, *paths: str) -> None:
        """Create or replace a table, empty or backed by existing Parquet paths (not copied)."""
        self._tables[table] = {
            "schema": schema.toNullable().jsonValue(),
            "paths": [self.database.files.absolute(path) for path in paths],
        }

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self.create(table, schema)

    def drop(self, table: str) -> None:
        self._tables.pop(table, None)

    def drop_all(self) -> None:
        self._tables.clear()
        self.counters.clear()

    def add_column(self, table: str, column: str, data_type: DataType) -> None:
        """Add a nullable column without rewriting files. It reads as null for existing rows."""
        schema = self.schema(table)
        if column in schema.names:
            raise ValueError(f"{table} already has a column {column}")
        self._tables[table]["schema"] = schema.add(column, data_type).jsonValue()

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` by column name, creating the table if needed, and return the written rows."""
        self.ensure(table, df.schema)
        if self.is_edited(table):
            return self.put(table, df, self._tables[table]["key"])
        folder = self.database.new_folder(table)
        align_to_schema(df, self.schema(table)).write.parquet(
            folder, compression=_CODEC
        )
        self._tables[table]["paths"].append(folder)
        return self._read(self.schema(table), [folder])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, which may be derived from the same table."""
        self.create(table, self.schema(table) if table in self else df.schema)
        return self.append(table, df)

    def append_split(self, table: str, df: DataFrame, aside: str, when: Column) -> None:
        """Append rows matching `when` to `aside` and the rest to `table`, in a single pass."""
        if self.is_edited(table) or self.is_edited(aside):
            raise ValueError(f"fold the edits of {table} and {aside} first")
        folder = self.database.new_folder(table)
        flagged_df = df.select(
            *self.schema(table).names, when.eqNullSafe(True).alias("aside")
        )
        flagged_df.write.partitionBy("aside").parquet(folder, compression=_CODEC)
        for name, partition_path in (
            (table, f"{folder}/aside=false"),
            (aside, f"{folder}/aside=true"),
        ):
            if self.database.files.exists(partition_path):
                self._tables[name]["paths"].append(partition_path)

    def put(
        self,
        table: str,
        df: DataFrame,
        key_columns: list[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df` by `key_columns`, deleting existing rows whose key is in `removed`.

        Writes only `df` and tombstones, without reading the table. Returns the upserted rows.
        """
        entry = self._tables[table]
        schema = self._edit_schema(table)
        if entry.get("key", key_columns) != key_columns:
            raise ValueError(
                f"{table} is being edited by the key {', '.join(entry['key'])}"
            )
        edit_paths = [*entry.get("edits", []), self.database.new_folder(table)]
        df = df.withColumn(_KEY_ONLY, lit(False))
        if removed is not None:
            tombstones_df = removed.select(*key_columns, lit(True).alias(_KEY_ONLY))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        edit_df = align_to_schema(df.withColumn(_EDIT, lit(len(edit_paths))), schema)
        edit_df.write.parquet(edit_paths[-1], compression=_CODEC)
        entry.update(key=key_columns, edits=edit_paths)
        return (
            self._read(schema, edit_paths[-1:])
            .filter(~col(_KEY_ONLY))
            .drop(_EDIT, _KEY_ONLY)
        )

    def edit(
        self,
        table: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the rows matching `keys_df` using `transform`, which may add or drop rows."""
        updated_df = transform(self[table].join(keys_df, keys_df.columns, "left_semi"))
        return self.put(table, updated_df, keys_df.columns, removed=keys_df)

    def fold(self, table: str) -> None:
        """Compact a table by rewriting it in full, so readers no longer need to merge its edits."""
        self.replace(table, self[table])

    def commit(self) -> None:
        """Commit atomically. Raises `FileExistsError` if another writer committed first."""
        manifest = {
            "tables": self._tables,
            "counters": self.counters,
            "namespace": self.namespace,
        }
        path = self.database.manifest_path(self.version + 1)
        self.database.files.create_text(path, json.dumps(manifest))
        self.version += 1


def _read_parquet_sql(paths: list[str]) -> str:
    """Return a FROM clause table reference that reads all `paths` through one glob pattern."""
    parent = commonprefix(paths).rpartition("/")[0]
    pattern = f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in paths)}}}"
    return f"parquet.`{pattern.replace('`', '``')}`"
