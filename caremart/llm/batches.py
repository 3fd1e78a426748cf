"""Helpers for processing text in size-bounded Arrow batches and sampling training data."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Approximate chunk size for text processing. A longer text starts a new chunk and is not split.
CHUNK_BYTES = 2**19

# Maps a batch of UTF-8 texts to one sequence of values per output column.
BatchFunction = Callable[[pa.Array], Mapping[str, Sequence]]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def as_text(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def as_utf8(column: str = "text") -> Column:
    return as_text(column).cast("binary")


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to Python strings, replacing invalid byte sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def with_computed_columns(
    df: DataFrame, source: Column, batch_fn: BatchFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed by applying `batch_fn` to `source`.

    Only `source` is serialized to Python and there is no shuffle. All rows and columns are
    preserved, except that an output column replaces an input column of the same name.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for results in map(batch_fn, iter_chunks(batch, batch)):
                arrays = [pa.array(results[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_struct = compute_columns(source)
    return df.withColumns({name: result_struct[name] for name in schema.names})


def iter_chunks(batch: Rows, values: pa.Array) -> Iterator[Rows]:
    """Slice `batch` so the texts or lists in `values` total about CHUNK_BYTES per chunk."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest key hashes, independent of partitioning.

    Rows are prefiltered by hash, so the final sort sees about twice `max_rows` rows
    rather than `max_rows` from every partition.
    """
    fraction = (2 * max_rows + 100) / max(1, df.count())
    key_hash = pmod(xxhash64(key, lit("sample")), lit(2**52))
    return (
        df.where(key_hash < fraction * 2**52)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )
