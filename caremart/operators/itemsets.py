"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few identical baskets of 40 items would produce
2**40 itemsets. This implementation extends itemsets one item at a time up to the requested size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
)

from caremart.operators.frames import union_all
from caremart.operators.joins import lookup, required
from caremart.sources.scratch import Scratch


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support_count: Callable[[int], int],
    max_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` items in (`basket`, `item`) rows.

    `min_support_count` maps the total basket count to the frequency threshold. The result has
    the sorted `items`, the number of `baskets` containing them, and their relative `support`.

    Infrequent items are dropped before baskets are collected. With a minimum support of 1/k,
    a basket is then at most k times the mean basket size, regardless of its original size.
    """
    basket_items = scratch.keep(
        basket_items.select("basket", "item").dropna().distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    is_frequent = col("baskets") >= min_support_count(basket_count)
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )

    # In each row, `baskets` counts the baskets with the prefix `items` and the suffix `rest`.
    candidates = (
        lookup(basket_items, required(frequent_items.select("item"), "item"))
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .withColumns({"items": F.slice("rest", 1, 0), "baskets": lit(1)})
    )
    itemset_dfs = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        if size < max_size:
            candidates = scratch.keep(candidates)
        frequent_itemsets = scratch.keep(
            candidates.select("items", explode("rest").alias("item"), "baskets")
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )
        itemset_dfs.append(frequent_itemsets)
        candidates = _prune_candidates(candidates, frequent_itemsets)

    scratch.release_all_but(*itemset_dfs)
    itemsets = union_all(itemset_dfs).select(
        array_append("items", col("item")).alias("items"), "baskets"
    )
    return itemsets.withColumn("support", col("baskets") / basket_count)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend `items` with each item of `rest` in turn, keeping only the later items in `rest`."""
    suffix_size = F.size("rest")
    extensions = candidates.filter(suffix_size > 1).select(
        "*", posexplode(F.slice("rest", 1, suffix_size - 1)).alias("position", "item")
    )
    return extensions.groupBy(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("position") + 2, suffix_size).alias("rest"),
    ).agg(F.sum("baskets").alias("baskets"))


def _prune_candidates(candidates: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Drop infrequent extensions of `items` from `rest`, as their supersets cannot be frequent."""
    extensions = frequent_itemsets.groupBy("items").agg(
        collect_list("item").alias("partners")
    )
    return lookup(candidates, required(extensions, "items")).select(
        "items",
        sort_array(array_intersect("rest", "partners")).alias("rest"),
        "baskets",
    )
