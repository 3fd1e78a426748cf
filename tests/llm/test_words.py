import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from caremart.llm.batches import bounded_sample
from caremart.llm.words import Characters, Words, window_hashes
from tests.compare import sorted_rows


@given(st.lists(st.text("abAB1 .\n")))
def test_word_spans_match_regex_and_hashes_are_unique_per_word(texts):
    characters = Characters(texts)
    words = Words(characters)
    expected = [
        (n, *match.span(), match[0].lower())
        for n, text in enumerate(texts)
        for match in re.finditer(r"\w+", text)
    ]
    text_offsets = characters.bounds[words.owners]
    spans = zip(words.owners, words.starts - text_offsets, words.ends - text_offsets)
    assert list(spans) == [entry[:3] for entry in expected]
    tokens = [entry[3] for entry in expected]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_ignores_accents_and_zero_width_characters_and_splits_ideographs():
    words = Words(Characters(["Café café CA​FE, 中文"]))
    assert len(set(words.hashes[:3])) == 1
    assert list(zip(words.starts, words.ends)) == [
        (0, 4),
        (5, 10),
        (11, 16),
        (18, 19),
        (19, 20),
    ]


def test_window_hashes_are_order_sensitive_and_require_full_window():
    hashes = window_hashes(np.array([1, 2, 1, 2], np.uint64), 2)
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(window_hashes(np.array([1], np.uint64), 3)) == 0


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [
        sorted_rows(bounded_sample(spark.range(5000, numPartitions=n), "id", 40))
        for n in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
    assert bounded_sample(spark.range(9), "id", 40).count() == 9
