import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, shiftleft

from caremart.llm import simhash
from caremart.llm.gray_index import GrayIndex, Level
from caremart.operators.frames import create_dataframe
from tests.compare import rows_of, sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_docs_with_ids,
    with_conflicting_columns,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def generate_clustered_fingerprints(count, seed=0):
    rng = Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = (rng.sample(range(64), rng.randrange(7)) for _ in range(count))
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@given(st.text("abAÉ \n\x0b\x1c🙂"))
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_gray_rank_sorts_in_gray_code_order(spark):
    codes_df = spark.range(64).select(shiftleft("id", 58).alias("code"))
    sorted_codes = [
        code for (code,) in rows_of(codes_df.orderBy(simhash.gray_rank(col("code"))))
    ]
    assert sorted_codes == [signed((n ^ n >> 1) << 58) for n in range(64)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 700])
def test_index_close_pairs_match_brute_force_within_groups(count):
    fingerprints = generate_clustered_fingerprints(count)
    groups = np.arange(len(fingerprints)) // 300
    batches = GrayIndex(np.array(fingerprints, np.uint64), groups).close_pairs(4)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if groups[a] == groups[b] and distance(fingerprints[a], fingerprints[b]) <= 4
    ]


def test_index_prunes_most_pairwise_comparisons(monkeypatch):
    ranks = np.sort(np.random.default_rng(0).integers(0, 2**64, 8000, np.uint64))
    pair_counts = []
    original_differences = Level.differences
    monkeypatch.setattr(
        Level,
        "differences",
        lambda *args: pair_counts.append(len(args[1])) or original_differences(*args),
    )
    GrayIndex(ranks ^ ranks >> 1, np.zeros(8000)).roots(2)
    assert sum(pair_counts) < 0.25 * 8000**2 / 2


@pytest.mark.parametrize(("max_bits", "group_size"), [(4, 8192), (2, 25), (0, 5)])
def test_splitting_oversized_groups_preserves_components(
    spark, scratch, max_bits, group_size
):
    fingerprints = list(map(signed, generate_clustered_fingerprints(500)))
    fingerprints_df = create_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = rows_of(
        simhash.find_spanning_edges(fingerprints_df, scratch, max_bits, group_size)
    )
    close_pairs = (
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= max_bits
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_components_match_brute_force_on_chains_duplicates_and_edge_cases(
    spark, no_broadcast
):
    words = generate_prose(700).split()
    overlapping_texts = [" ".join(words[n : n + 600]) for n in range(0, 100, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[generate_prose(50, 1)] * 40,
        generate_prose(80_000, 2),
        *(generate_prose(30, n) for n in range(20)),
    ]
    Random(0).shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    components = reference_connected_components(
        doc_ids,
        (
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 4
        ),
    )
    result_df = simhash.near_duplicates(
        with_conflicting_columns(documents(spark, texts), "fingerprint", "component_id")
    )
    assert sorted_rows(result_df) == [
        (doc_id, fingerprints[doc_id], min(components[doc_id])) for doc_id in doc_ids
    ]
    assert any(
        distance(fingerprints[doc_id], fingerprints[min(components[doc_id])]) > 4
        for doc_id in doc_ids
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_prose(40, seed) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, a.replace(" ", "\n")),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, ""),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_docs_with_ids(spark, rows), "leader", "copy"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in rows_of(deduplicated_df)) == Counter(
        [(5, a), (5, b), (None, c), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()
