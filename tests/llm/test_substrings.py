from collections import Counter
from math import inf
from random import Random

import pytest

from caremart.llm.substrings import remove_duplicate_substrings
from tests.compare import rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_docs_with_ids,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, window):
    tokenised = [
        (inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenised):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenised):
        starts = (
            n
            for n in range(len(words))
            if first_seen.get(tuple(words[n : n + window]), inf) < sort_key
        )
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, deduplicated.decode(), len(words), len(removed_indices)


def assert_matches_reference(spark, rows, window=13, **options):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(create_docs_with_ids(spark, rows), "n_words"),
        window,
        **options,
    )
    assert Counter(rows_of(result_df.drop("repeats"))) == Counter(
        reference_substring_dedup(rows, window)
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 2**23), (13, 500), (8, 2000), (1, 2000)]
)
def test_finds_repeats_of_any_length_and_alignment(spark, window, shard_bytes):
    rng = Random(window)
    rows = [
        (rng.randrange(-50, 2**40), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(150)
    ]
    assert_matches_reference(spark, rows, window, shard_bytes=shard_bytes)


def test_frequent_passage_in_varied_contexts_matches_reference(spark):
    passage = generate_prose(9, "hot")
    rows = [
        (
            n,
            f"{generate_prose(n % 11, n % 40)} {passage} {generate_prose(n % 7, n % 23)}",
        )
        for n in range(900)
    ]
    assert_matches_reference(spark, rows, shard_bytes=20_000)


def test_handles_edge_cases_long_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_prose(120_000)
    shared_text = generate_prose(20, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (51, long_text[400_000:]),
        (None, shared_text),
        (None, None),
    ]
    rows += [
        (60, shared_text),
        (60, shared_text),
        (61, shared_text),
        (70, "same " * 99),
        (71, "same " * 12),
    ]
    assert_matches_reference(spark, rows, shard_bytes=300_000)


def test_removes_substrings_from_identical_rows_without_dropping_rows(spark):
    shared_text = generate_prose(20, 1)
    rows = [
        (1, shared_text),
        *[(2, f"{shared_text} {generate_prose(30, 2)}")] * 200,
        (3, generate_prose(30, 2)),
    ]
    assert_matches_reference(spark, [*rows, *[(None, None)] * 300], shard_bytes=2000)


def test_overlapping_windows_merge_into_maximal_repeats(spark):
    first = generate_prose(30, 1)
    second = generate_prose(13, 2)
    result_df = remove_duplicate_substrings(
        documents(spark, [first, second, f"x {first} y z {second}"])
    )
    (row,) = result_df.filter("doc_id = 2").collect()
    assert row.repeats == [(1, 31), (33, 46)] and row.text == "x y z"


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
