import random
from itertools import combinations

import pytest

from caremart.operators.frames import create_dataframe
from caremart.operators.similarity import SHORT_TEXT_LENGTH, find_similar_text_pairs
from tests.compare import sorted_rows


def edit_distance(first: str, second: str) -> int:
    costs = list(range(len(second) + 1))
    for row, a in enumerate(first, 1):
        prev_costs, costs = costs, [row]
        for col, b in enumerate(second):
            costs.append(
                min(prev_costs[col] + (a != b), prev_costs[col + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "a", "ñ", "𠮷"])
        text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("crowded_at", [0, 10**6], ids=["deletions", "thirds"])
def test_similar_pairs_match_brute_force_within_each_block(spark, scratch, crowded_at):
    rng = random.Random(4)
    lengths = [
        0,
        1,
        2,
        3,
        5,
        8,
        13,
        *range(SHORT_TEXT_LENGTH - 1, SHORT_TEXT_LENGTH + 4),
        70,
    ]
    originals = ["".join(rng.choices("abñ𠮷 ", k=length)) for length in lengths]
    texts = {
        (rng.randrange(2), add_typos(text, rng))
        for text in originals
        for _ in range(25)
    }
    sorted_texts = sorted(texts, key=lambda entry: (len(entry[1]), entry[1]))
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(sorted_texts, 2)
        if block == other_block
        and len(b) - len(a) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
    pairs_df = find_similar_text_pairs(
        create_dataframe(spark, texts, "block int, text string"), scratch, crowded_at
    )
    assert len(expected) > 300
    assert sorted_rows(pairs_df) == sorted(expected)
