"""Streaming file ingestion with exactly-once commits of each micro-batch to a database."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from caremart.jobs.views import update_catalog
from caremart.schemas import TableSpec
from caremart.sources.database import Database, Transaction
from caremart.sources.files import FileSystem
from caremart.sources.scratch import Scratch


def read_inbox(spark: SparkSession, inbox: str, spec: TableSpec) -> DataFrame:
    """Read `inbox` as a stream. Each delivery is a Parquet directory, moved in atomically."""
    return spark.readStream.schema(spec.schema).parquet(inbox, recursiveFileLookup=True)


def maintain(
    stream: DataFrame,
    database: Database,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch in its own transaction.

    `every` is the trigger interval. If omitted, the query processes the available data and
    stops. Restarting with the same `name` resumes from the checkpoint. The batch ID is
    committed with the batch's changes, so a batch that Spark retries after a crash isn't
    applied twice. If the database has a catalog namespace, it is updated after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = database.begin()
        if batch_id > txn.counters.get(name, -1):
            with Scratch(database.spark, name) as scratch:
                apply_batch(txn, scratch.keep(batch_df))
            txn.counters[name] = batch_id
            txn.commit()
        if txn.namespace:
            update_catalog(txn)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start(checkpointLocation=f"{database.root}/streams/{name}")
    )


def replay(
    df: DataFrame,
    spec: TableSpec,
    start_query: Callable[[DataFrame], StreamingQuery],
    order: Column,
    deliveries: int = 3,
    inbox: str | None = None,
) -> None:
    """Replay a backlog through a streaming job in similarly sized deliveries, by ascending `order`.

    `start_query` must return a query that stops after processing the available data. It is
    restarted for each delivery and resumes from its checkpoint. To continue with another
    backlog later, pass the same `inbox` to both calls; the default is a temporary directory.
    """
    spark = df.sparkSession
    sort_key_df = df.withColumn("_place", order)
    quantiles = [i / deliveries for i in range(deliveries)]
    bounds = sort_key_df.agg(percentile_approx("_place", quantiles)).first()[0] or []
    # The bounds are approximate, so the first and last ranges are open-ended.
    delivery_id = sum(
        ((col("_place") > bound).cast("int") for bound in bounds[1:]), lit(0)
    )

    with Scratch(spark, "replay") as scratch:
        backlog_dir, inbox = scratch.path("backlog"), inbox or scratch.path("inbox")
        fs = FileSystem(spark, inbox)
        backlog_df = sort_key_df.select(*spec.columns, delivery_id.alias("delivery"))
        backlog_df.write.partitionBy("delivery").parquet(backlog_dir)
        partition_dirs = [f"{backlog_dir}/delivery={i}" for i in range(deliveries)]
        if not bounds:
            df.write.parquet(partition_dirs[0])
        for partition_dir in filter(fs.exists, partition_dirs):
            fs.move(partition_dir, f"{inbox}/{uuid4().hex}")
            start_query(read_inbox(spark, inbox, spec)).awaitTermination()
