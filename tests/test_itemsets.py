import random
from collections import Counter
from itertools import combinations

from caremart.operators.frames import create_dataframe
from caremart.operators.itemsets import find_frequent_itemsets
from tests.compare import sorted_rows


def test_frequent_itemsets_match_brute_force_counts(spark, scratch, no_broadcast):
    rng = random.Random(5)
    baskets = [
        rng.choices("aaabbbccddefghijkl", k=rng.randrange(1, 9)) for _ in range(300)
    ]
    counts = Counter(
        items
        for basket in [*baskets, "abcdefghijkl"]
        for size in (2, 3, 4)
        for items in combinations(sorted(set(basket)), size)
    )
    # Add skew: one basket holds most rows, with every common item and thousands of unique ones.
    baskets.append([*"abcdefghijkl", *(f"rare {n}" for n in range(3000))])
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += [(None, "a"), (999, None)]

    df = create_dataframe(spark, rows, "basket int, item string")
    itemsets = sorted_rows(
        find_frequent_itemsets(df, lambda total: total // 30, 4, scratch)
    )
    assert itemsets == sorted(
        (list(items), n, n / 301) for items, n in counts.items() if n >= 10
    )
    assert {len(items) for items, _, _ in itemsets} == {2, 3, 4}
