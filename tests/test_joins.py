import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from caremart.operators.joins import absent, lookup, optional, tiled_join, required
from caremart.session import overridden
from tests.compare import sorted_rows


@pytest.fixture
def uncoalesced(spark):
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def create_skewed_df(spark, hot_key, rows=6000):
    """Create a DataFrame in which half of the rows have `hot_key` as their join key."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 500)
    return spark.range(rows, numPartitions=32).withColumn("key", key.cast("int"))


def parents(spark):
    """Build a lookup table from an aggregation, so AQE cannot split this side of a join."""
    return (
        spark.range(400).groupBy(col("id").alias("key")).agg(F.sum("id").alias("value"))
    )


def max_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, 450, None])
@pytest.mark.parametrize("link", [required, optional, absent])
def test_lookup_matches_plain_join(spark, no_broadcast, link, hot_key):
    rows = create_skewed_df(spark, hot_key)
    lookup_df = parents(spark)
    expected_df = rows.join(lookup_df, "key", link(lookup_df, "key").how)
    assert sorted_rows(lookup(rows, link(lookup_df, "key"))) == sorted_rows(expected_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcast, uncoalesced, hot_key
):
    rows = create_skewed_df(spark, hot_key)
    lookup_df = parents(spark)
    value_filter = coalesce("value", "id") >= 0
    with overridden(spark, "spark.sql.shuffle.partitions", "32"):
        assert (
            max_partition_fraction(
                rows.join(lookup_df, "key", "left").filter(value_filter)
            )
            > 0.5
        )
        assert (
            max_partition_fraction(
                lookup(rows, optional(lookup_df, "key")).filter(value_filter)
            )
            < 0.12
        )


def test_lookup_salts_each_join_by_its_own_keys(spark, no_broadcast):
    rows = create_skewed_df(spark, 7).withColumns({"a": lit("x"), "b": col("id") % 3})
    lookup_df = spark.range(2).select(
        lit("x").alias("a"), col("id").alias("b"), lit("found")
    )
    joined_df = lookup(
        rows, required(parents(spark), "key"), optional(lookup_df, "a", "b")
    )
    expected_df = rows.join(parents(spark), "key").join(lookup_df, ["a", "b"], "left")
    assert sorted_rows(joined_df) == sorted_rows(expected_df)


@pytest.mark.parametrize("link", [optional, absent])
def test_small_batch_prefilters_large_table_with_broadcast_semi_join(
    spark, link, capsys
):
    batch_df = spark.range(-2, 3).toDF("key")
    lookup_df = spark.range(3_000_000).select(col("id").alias("key"), lit("found"))
    joined_df = lookup(batch_df, link(lookup_df, "key"))
    joined_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert sorted_rows(joined_df) == sorted_rows(
        batch_df.join(lookup_df, "key", link(lookup_df, "key").how)
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(
    spark, no_broadcast, uncoalesced
):
    left = create_skewed_df(spark, 7, rows=600)
    right = create_skewed_df(spark, 7, rows=200).toDF("other", "key")
    joined_df = tiled_join(left, right, "key", tile=20)
    assert sorted_rows(joined_df) == sorted_rows(left.join(right, "key"))
    assert max_partition_fraction(joined_df) < 0.3


def test_tiled_join_distributes_small_high_fanout_inputs_by_default(spark):
    left = spark.range(20_000, numPartitions=1).selectExpr("id", "id div 20000 AS key")
    right = spark.range(3_000, numPartitions=1).selectExpr(
        "id AS other", "id div 3000 AS key"
    )
    assert max_partition_fraction(tiled_join(left, right, "key")) < 0.3
