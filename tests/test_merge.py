import random

import pytest

from caremart.operators.frames import create_dataframe
from caremart.operators.merge import deduplicate_batch, unseen, upsert
from tests.compare import sorted_rows

SCHEMA = "key bigint, kept string, moving string"


@pytest.fixture
def stored(spark):
    return create_dataframe(
        spark, [(1, "a", "a"), (2, "b", None), (3, "c", "c")], SCHEMA
    )


@pytest.fixture
def incoming(spark):
    return create_dataframe(
        spark, [(1, None, None), (2, "B", None), (4, None, None)], SCHEMA
    )


def test_upsert_overwrites_with_nulls_and_never_deletes(stored, incoming):
    assert sorted_rows(upsert(stored, incoming, ["key"])) == [
        (1, None, None, "updated"),
        (2, "B", None, "updated"),
        (3, "c", "c", "retained"),
        (4, None, None, "inserted"),
    ]


def test_upsert_updates_only_specified_columns(stored, incoming):
    assert sorted_rows(upsert(stored, incoming, ["key"], ["moving"]))[:2] == [
        (1, "a", None, "updated"),
        (2, "b", None, "unchanged"),
    ]


def test_insert_ignore_preserves_existing_rows(stored, incoming):
    merged_df = upsert(stored, incoming, ["key"], update=()).drop("action")
    assert sorted_rows(merged_df) == [*sorted_rows(stored), (4, None, None)]
    assert sorted_rows(unseen(stored, incoming, ["key"])) == [(4, None, None)]


def test_out_of_order_batch_with_duplicates_matches_sequential_upserts(spark):
    rng = random.Random(2)
    initial_state = {key: ("stored", "stored") for key in range(10)}
    changes = [
        (rng.randrange(5, 25), f"k{n}", rng.choice([f"m{n}", None]), n)
        for n in range(80)
    ]
    expected = dict(initial_state)
    for key, immutable, mutable, _ in changes:
        expected[key] = (expected.get(key, [immutable])[0], mutable)

    batch_df = create_dataframe(
        spark, rng.sample(changes * 2, len(changes) * 2), f"{SCHEMA}, change bigint"
    )
    target_df = create_dataframe(
        spark, [(key, *row) for key, row in initial_state.items()], SCHEMA
    )
    merged_df = upsert(
        target_df,
        deduplicate_batch(batch_df, "key", "change", ["moving"]),
        ["key"],
        ["moving"],
    )
    assert {
        key: (immutable, mutable)
        for key, immutable, mutable, _ in sorted_rows(merged_df)
    } == expected
