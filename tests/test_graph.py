import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from caremart.operators.frames import create_dataframe
from caremart.operators.graph import connected_components, page_rank
from tests.compare import sorted_rows


def test_connected_components_on_long_chain_star_and_small_graphs(spark, scratch):
    groups = [
        range(300),
        range(1000, 1400),
        range(-5, -3),
        range(2**60, 2**60 + 3),
        range(-1, 0),
    ]
    chain, star, pair, cycle, (isolated_node,) = groups
    edges = [
        *pairwise(chain),
        *((star[7], leaf) for leaf in star),
        tuple(pair),
        tuple(pair)[::-1],
    ]
    edges += [*pairwise([*cycle, cycle[0]]), (isolated_node, isolated_node)]

    members = defaultdict(list)
    labels_df = connected_components(
        create_dataframe(spark, edges, "a bigint, b bigint"), scratch
    )
    for node, component in sorted_rows(labels_df):
        members[component].append(node)
    assert sorted(members.values()) == sorted(map(list, groups))


def test_page_rank_matches_dense_power_iteration(spark, scratch):
    rng, size, iterations = random.Random(3), 12, 7
    weights = np.zeros((size, size))
    for _ in range(30):
        weights[rng.randrange(8), rng.randrange(2, 11)] += 1
    transitions = np.array(
        [row / row.sum() if row.any() else np.full(size, 1 / size) for row in weights]
    )
    expected = np.full(size, 1 / size)
    for _ in range(iterations):
        expected = 0.15 / size + 0.85 * expected @ transitions

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges = create_dataframe(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    ranks = sorted_rows(
        page_rank(spark.range(size).toDF("node"), edges, scratch, iterations)
    )
    assert [score for _, score in ranks] == pytest.approx(expected, rel=1e-12)


def test_intermediate_checkpoints_are_deleted(spark, scratch):
    connected_components(spark.range(50).selectExpr("id AS a", "id + 1 AS b"), scratch)
    assert len(list(Path(urlsplit(scratch.path("")).path).iterdir())) == 1
