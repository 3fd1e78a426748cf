import json
import os
import tracemalloc
from itertools import pairwise
from pathlib import Path
from time import process_time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caremart.llm import bpe
from caremart.operators.frames import create_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def own(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    return lambda text: encoder.encode(["'", text, "s"])[1].as_py()


@pytest.fixture(scope="module")
def stepwise(vocabulary):
    return bpe.Encoder(vocabulary, stretch=2)


@pytest.fixture(scope="module")
def library(folder):
    tokenizer = Tokenizer.from_file(str(folder / bpe.DEFAULT_FILE))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


FRAGMENTS = [
    *"a aa ' 's 'LL 'l l re 0 00 = - é <|endoftext|> <|".split(),
    " ",
    "  ",
    "\n",
    "\x85",
]


@settings(max_examples=400, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_token_ids_match_reference_tokenizer(own, library, text):
    assert own(text) == library(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *'\x1c,./"中の。'])).map("".join),
        max_size=3,
    )
)
def test_chunked_encoding_preserves_token_ids(stepwise, library, texts):
    assert stepwise.encode(texts).to_pylist() == list(map(library, texts))


def test_long_text_encoding_has_bounded_peak_memory(vocabulary):
    encoder = bpe.Encoder(vocabulary, stretch=2**14)
    text = generate_prose(2000) * 150
    tracemalloc.start()
    encoder.encode([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(text)


def test_pretokenization_matches_reference_across_unicode_blocks(own, library):
    code_points = [
        *range(0, 0xD800, 3),
        *range(0xE000, 0x40000, 17),
        0x558,
        0xA7CE,
        0x11DE0,
    ]
    text = "".join(
        f"a{chr(code_point)}'s1{chr(code_point)}  " for code_point in code_points
    )
    assert own(text) == library(text)


@settings(max_examples=300, deadline=None)
@given(st.randoms(), st.text("ab", max_size=40))
def test_backtracking_matches_naive_bpe_for_random_merges(rng, text):
    tokens, merges = [b"a", b"b"], []
    for _ in range(12):
        left = rng.randrange(len(tokens))
        right = rng.randrange(len(tokens))
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    expected_ids = ["ab".index(letter) for letter in text]
    for left, right, merged_id in merges:
        while (left, right) in (pairs := list(pairwise(expected_ids))):
            position = pairs.index((left, right))
            expected_ids[position : position + 2] = [merged_id]
    encoded = bpe.Encoder(bpe.Vocabulary(tokens, merges, {})).encode([text])
    assert encoded.to_pylist() == [expected_ids]


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "0"])
def test_long_pretoken_encodes_in_linear_time(own, library, unit):
    start_time = process_time()
    token_ids = own(unit * 50_001)
    assert process_time() - start_time < 10
    assert token_ids == library(unit * 50_001)


def test_round_trip_preserves_edge_case_long_and_duplicate_texts(
    spark, vocabulary, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(100_000),
        "same <|endoftext|>",
        "same <|endoftext|>",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids", "n_tokens", "decoded"
    ).coalesce(1)
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [row.token_ids for row in rows] == [library(text or "") for text in texts]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(
        row.n_tokens == len(row.token_ids) and row.row == "clash" for row in rows
    )
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_decode_handles_nulls_unknown_ids_and_partial_characters(
    spark, vocabulary, library
):
    (letter_id,), partial_char_id = library("a"), library("🙂")[0]
    rows = [
        (None,),
        ([],),
        ([letter_id, None, -1, 10**6, letter_id],),
        ([partial_char_id],),
    ]
    decoded_df = bpe.decode(
        create_dataframe(spark, rows, "token_ids array<int>").coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "aa", "�"]


def test_rejects_unsupported_tokenizer(folder, tmp_path):
    config = json.loads((folder / bpe.DEFAULT_FILE).read_bytes()) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(tmp_path / "other.json")
