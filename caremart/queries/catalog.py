"""Registry of queries, for lookup by name at runtime."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from caremart.queries import (
    analyses,
    edits,
    intake,
    listings,
    loads,
    predictions,
    quality,
    recovery,
    star,
    streams,
)

_MODULES = (
    intake,
    star,
    listings,
    quality,
    edits,
    loads,
    recovery,
    streams,
    analyses,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
