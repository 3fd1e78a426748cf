"""Temporary databases for running jobs on an export."""

from uuid import uuid4

from pyspark.sql import SparkSession

from caremart.jobs.bootstrap import register_export
from caremart.jobs.edits import apply_changes
from caremart.jobs.warehouse import initial_load
from caremart.session import run_concurrently
from caremart.sources.database import Database
from caremart.sources.export import Export
from caremart.sources.scratch import Scratch


class Sandbox:
    """Create databases in a new scratch directory with the initial state a job requires."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.export = Export(spark, folder)
        self.scratch = Scratch(spark, "sandbox")

    def empty(self, name: str) -> Database:
        return Database(self.spark, self.scratch.path(name))

    def operational(self, name: str = "operational") -> Database:
        """Create an operational database from the unmodified export."""
        database = self.empty(name)
        register_export(self.export, database)
        return database

    def edited(self) -> Database:
        """Create an operational database and apply the export's change log."""
        database = self.operational()
        apply_changes(database, self.export["cambios"])
        return database

    def warehouse(self, name: str = "warehouse") -> Database:
        """Create a warehouse in a new catalog namespace and run its initial load."""
        database = self.empty(name)
        initial_load(self.export, database, namespace=f"{name}_{uuid4().hex[:12]}")
        return database

    def due_for_refresh(self) -> tuple[Database, Database]:
        """Return the operational database with changes applied, and the stale warehouse."""
        operational_db, warehouse_db = run_concurrently(
            self.spark, [self.edited, self.warehouse]
        )
        return operational_db, warehouse_db
