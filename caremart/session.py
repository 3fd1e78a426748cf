"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only improve performance and stability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE detect and split mildly skewed partitions that are not worth salting.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh runs several hundred generated classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression makes plans six times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("caremart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that large tables do not block small ones.

    Returns results in input order. If an action fails, its error is raised after the rest finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
