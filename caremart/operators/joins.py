"""Skew-aware equi-joins that stay parallel when one key holds a large share of the rows.

Typical skewed keys are the duty desk, the unidentified visitor and null. Adaptive query
execution (AQE) is not enough for them: it cannot split a join whose other side comes directly
from an aggregation, and it sizes tasks by their input rather than their output.

No input table is forced to broadcast. Spark broadcasts a side it estimates to be small enough;
otherwise the join is shuffled with skewed keys salted. Results equal those of a plain join.
"""

from collections import defaultdict
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from caremart.sources.scratch import Scratch

# Target sample size and minimum sampling fraction for skew detection.
SAMPLE_BYTES = 4 * 2**20
MIN_SAMPLE_FRACTION = 0.001

# Each salt bucket of a skewed key holds at most this fraction of an average partition.
SALT_PARTITION_FRACTION = 0.25

# Approximate number of rows per side in each tile of a many-to-many join.
TILE_ROWS = 1_000

# A Bloom filter has as many indexed 64-bit words as fit the broadcast threshold, up to this limit.
MAX_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_WORD_BYTES = 16


class JoinSpec(NamedTuple):
    """A lookup table (one row per key, or at most a few), its join keys and the join type."""

    table: DataFrame
    keys: tuple[str, ...]
    how: str


def required(table: DataFrame, *keys: str) -> JoinSpec:
    """Build an inner join spec, which drops rows without a match in `table`."""
    return JoinSpec(table, keys, "inner")


def optional(table: DataFrame, *keys: str) -> JoinSpec:
    """Build a left join spec, which fills in nulls for rows without a match in `table`."""
    return JoinSpec(table, keys, "left")


def absent(table: DataFrame, *keys: str) -> JoinSpec:
    """Build a left anti join spec, which keeps only rows without a match in `table`."""
    return JoinSpec(table, keys, "left_anti")


def existence_flag(table: DataFrame, key: str, flag_column: str) -> JoinSpec:
    """Build a left join spec that adds `flag_column`: true if the key is in `table`, else null."""
    return optional(table.select(key, lit(True).alias(flag_column)), key)


def lookup(df: DataFrame, *specs: JoinSpec, broadcast: bool = True) -> DataFrame:
    """Join `df` to each lookup table in `specs`, salting skewed keys where needed.

    Every join key must be a column of `df` itself. When both sides are too large to broadcast,
    a single job first samples the key columns to detect skew. For best performance, pass all
    specs in one call and start from a base table rather than a join result.

    Spark estimates a side's size from its input files. Disable `broadcast` when a side is much
    larger than its input, such as after an explode, so that neither side is broadcast.
    """
    if not broadcast:
        specs = [spec._replace(table=spec.table.hint("merge")) for spec in specs]
    large_specs = [
        spec for spec in specs if not (broadcast and is_broadcastable(spec.table))
    ]
    skewed_keys = (
        {}
        if not large_specs or is_broadcastable(df)
        else _find_skewed_keys(df, large_specs)
    )
    joined = df
    for spec in specs:
        if hashes_by_salt_count := skewed_keys.get(spec.keys):
            key_hash = _key_hash(df, spec)
            salt_counts = (
                when(key_hash.isin(hashes), count)
                for count, hashes in hashes_by_salt_count.items()
            )
            joined = _salted_join(joined, spec, coalesce(*salt_counts, lit(1)))
        else:
            table = (
                prefilter_by_keys(spec.table, df, *spec.keys)
                if broadcast
                else spec.table
            )
            joined = joined.join(table, list(spec.keys), spec.how)
    return joined


def lookup_by_key(df: DataFrame, key: str, *specs: JoinSpec) -> DataFrame:
    """Run `lookup` on a wide DataFrame whose unique, non-null `key` is the next join key.

    Only key columns are shuffled for joins to large lookup tables. The other columns are
    shuffled once, by `key`, and the next join reuses that partitioning.
    """
    large_specs = [spec for spec in specs if not is_broadcastable(spec.table)]
    if not large_specs:
        return lookup(df, *specs)
    foreign_keys = dict.fromkeys(name for spec in large_specs for name in spec.keys)
    enriched_keys = lookup(df.select(key, *foreign_keys), *large_specs)
    small_specs = (spec for spec in specs if is_broadcastable(spec.table))
    return lookup(df.drop(*foreign_keys).join(enriched_keys, key), *small_specs)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to the keys of a small batch; otherwise return the table unchanged.

    An outer or anti join cannot broadcast its preserved side, and would shuffle the whole
    table for a few rows. This semi join can broadcast the batch, so the table is only scanned.
    """
    if is_broadcastable(table) or not is_broadcastable(batch):
        return table
    return table.join(batch.select(*keys), list(keys), "left_semi")


class BloomSplit(NamedTuple):
    """Possible key matches (`near`) and definite non-matches (`far`, or None if not split)."""

    near: DataFrame
    far: DataFrame | None


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, *keys: str, force: bool = False
) -> BloomSplit:
    """Split a large table, without shuffling it, using a Bloom filter of the batch's keys.

    Intended for batches too large for `prefilter_by_keys`. `near` contains every matching row
    plus false positives, so an exact join must follow. The filter size is bounded, so larger
    batches cause more false positives. The split is skipped if either side is broadcastable,
    unless `force` is set (for example, for exploded rows).
    """
    num_words = min(
        MAX_BLOOM_FILTER_WORDS,
        _get_broadcast_threshold(table) // _BLOOM_FILTER_WORD_BYTES,
    )
    if num_words < 1 or (
        not force and (is_broadcastable(batch) or is_broadcastable(table))
    ):
        return BloomSplit(table, None)
    key_hash = _key_hash(table, required(batch, *keys))
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    mask = lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = F.broadcast(
        batch.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return BloomSplit(
        table.join(bloom_filter, may_match, "left_semi"),
        table.join(bloom_filter, may_match, "left_anti"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    tile: int = TILE_ROWS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, splitting large key groups into tiles.

    A key with m left and n right rows becomes a grid of about (m / tile) by (n / tile) tiles
    that are joined independently. Each side needs a column that distinguishes its rows. Output
    size dominates the cost, so tiles are spread across all shuffle partitions even for small
    inputs; neither a broadcast nor AQE coalescing can undo this partitioning.
    """
    tile_keys = [*keys, "_left", "_right"]
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    tile_counts = (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            F.ceil(count_if("is_left") / tile).alias("_left"),
            F.ceil(count_if(~col("is_left")) / tile).alias("_right"),
        )
    )
    grids = materialize_if_large(
        tile_counts.filter(greatest("_left", "_right") > 1), scratch
    )

    def assign_tiles(
        df: DataFrame, tile_column: str, other_tile_column: str
    ) -> DataFrame:
        return (
            lookup(df.dropna(subset=list(keys)), optional(grids, *keys))
            .fillna(1, [tile_column, other_tile_column])
            .filter(col(other_tile_column) > 0)
            .withColumn(tile_column, pmod(xxhash64(*df.columns), tile_column))
            .withColumn(
                other_tile_column, explode(sequence(lit(0), col(other_tile_column) - 1))
            )
            .repartition(_get_shuffle_partitions(df), *tile_keys)
        )

    pairs = (
        assign_tiles(left, "_left", "_right")
        .hint("merge")
        .join(assign_tiles(right, "_right", "_left"), tile_keys)
    )
    return pairs.drop("_left", "_right")


def materialize_if_large(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize a reused DataFrame if it is large; a small one is cheap to recompute."""
    return (
        df
        if is_broadcastable(df)
        else (scratch or Scratch(df.sparkSession, "reused")).keep(df)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size fits the session's broadcast threshold."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's total input size. Spark reports unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(df: DataFrame, spec: JoinSpec) -> Column:
    """Hash the join keys, cast to their types in `df` so equal keys hash the same on both sides."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in spec.keys))


def _find_skewed_keys(
    df: DataFrame, specs: list[JoinSpec]
) -> dict[tuple[str, ...], dict[int, list[int]]]:
    """Return the hashes of each spec's skewed keys, grouped by salt count.

    A key is skewed if it would fill more than half an average partition. At most two hashes
    per partition are collected per spec, regardless of the key distribution. A null key
    counts as skewed only if the join preserves it.
    """

    def shuffle_key_hash(spec: JoinSpec) -> Column:
        key_hash = _key_hash(df, spec)
        for key in spec.keys if spec.how == "inner" else ():
            key_hash = when(col(key).isNotNull(), key_hash)
        return key_hash

    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(1, _estimate_input_bytes(df)))
    )
    sample = df.sample(fraction, seed=0)
    # Add a sentinel key shared by all rows: it ranks first and its count is the sample size.
    hashes = array(*map(shuffle_key_hash, specs), lit(0))
    sampled_hashes = sample.select(posexplode(hashes).alias("link", "hash"))
    counts = sampled_hashes.dropna().groupBy("link", "hash").count()
    num_partitions = _get_shuffle_partitions(df)
    top_keys = counts.orderBy(desc("count")).take(2 * num_partitions * len(specs) + 1)

    skewed_keys = defaultdict(lambda: defaultdict(list))
    for spec_index, key_hash, count in top_keys:
        partition_load = num_partitions * count / top_keys[0]["count"]
        if spec_index < len(specs) and count > 1 and partition_load > 0.5:
            skewed_keys[specs[spec_index].keys][
                2 ** ceil(log2(partition_load / SALT_PARTITION_FRACTION))
            ].append(key_hash)
    return skewed_keys


def _salted_join(df: DataFrame, spec: JoinSpec, salt_count: Column) -> DataFrame:
    """Join with each key split into `salt_count` buckets, replicating its lookup rows to each.

    The salt is derived from the input partition ID. It is stable across task retries and,
    unlike a row hash, also distributes identical rows.
    """
    salted = df.withColumn("_salt", spark_partition_id() % salt_count)
    replicated = spec.table.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*spec.keys, "_salt"], spec.how).drop("_salt")
