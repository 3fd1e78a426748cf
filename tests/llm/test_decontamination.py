"""Decontamination tests using synthetic benchmark items injected into synthetic documents."""

from collections import Counter
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caremart.llm.bm25 import K1, B, Bm25Index
from caremart.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from caremart.operators.frames import create_dataframe
from tests.compare import rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_prose(30, "question")
ANSWER = generate_prose(12, "answer")


def reference_bm25_scores(entries, query):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    idf = {
        term: log(1 + (len(entries) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        length_norm = K1 * (1 - B + B * len(entry) / avg_length)
        weights = {
            term: idf[term] * tf / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in query) / sum(weights.values())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 12), min_size=1, max_size=9), min_size=1, max_size=50
    ),
    st.lists(st.sets(st.integers(0, 15)), max_size=4),
    st.sampled_from([0.0517, 0.3119, 0.7013, 1.0]),
    st.integers(1, 6),
)
def test_block_max_wand_matches_exhaustive_scoring(
    entries, queries, threshold, block_size
):
    def flatten(term_lists):
        list_ids = np.repeat(
            np.arange(len(term_lists)), [len(term_list) for term_list in term_lists]
        ).astype(int)
        return (
            np.array(
                [term for term_list in term_lists for term in term_list], np.uint64
            ),
            list_ids,
        )

    index = Bm25Index(*flatten(entries), block_size)
    terms, query_ids = flatten([*queries, []])
    positions, term_ids = index.known(terms)
    assert list(index.search_all(query_ids[positions], term_ids, threshold)) == [
        (query_id, entry_id, pytest.approx(score))
        for query_id, query in enumerate(queries)
        for entry_id, score in enumerate(reference_bm25_scores(entries, query))
        if score >= threshold - 1e-9
    ]


@pytest.fixture
def items(spark):
    other_items = [
        (n, generate_prose(25, n), generate_prose(3, -n)) for n in range(10, 40)
    ]
    edge_cases = [
        (2, generate_prose(500, "long"), None),
        (3, "Is it so?", "Yes"),
        (4, None, None),
        (None, None, generate_prose(7, 5)),
    ]
    return create_dataframe(
        spark,
        [(1, QUESTION, ANSWER), (1, QUESTION, ANSWER), *other_items, *edge_cases],
        BENCHMARK_SCHEMA,
    )


def embed_in_prose(text, at=100):
    return f"{generate_prose(at, 'before')} {text} {generate_prose(70, 'after')}"


@pytest.mark.parametrize(
    "options",
    [{}, {"index_bytes": 4000}, {"rules": LeakRules(term_words=2)}],
    ids=["plain", "several indexes", "pairs"],
)
def test_detects_injected_items_without_false_positives(spark, items, options):
    words = f"{QUESTION} {ANSWER}".split()
    cases = {
        embed_in_prose(" ".join(words), offset): [1] for offset in range(0, 140, 9)
    } | {
        embed_in_prose("!\n".join(words).upper().replace("É", "E")): [1],
        embed_in_prose(
            " ".join("changed" if n % 7 == 3 else word for n, word in enumerate(words))
        ): [1],
        embed_in_prose(" ".join(words[5:18])): [1],
        embed_in_prose(ANSWER): [1],
        embed_in_prose(generate_prose(500, "long")): [2],
        embed_in_prose(
            f"{generate_prose(25, 11)} {generate_prose(7, 5)} {QUESTION}", at=90_000
        ): [None, 1, 11],
        embed_in_prose(" ".join(words[:8])): [],
        embed_in_prose(" ".join(sorted(words))): [],
        embed_in_prose("Is it so? Yes"): [],
        generate_prose(5000, "clean"): [],
    }
    leaks_df = find_leaks(documents(spark, cases).coalesce(2), items, **options)
    assert dict(rows_of(leaks_df.select("doc_id", "leaks.item_id"))) == dict(
        enumerate(cases.values())
    )


def test_scores_are_independent_of_index_sharding(spark, no_broadcast):
    questions = [
        f"{generate_prose(12, n % 3)} {generate_prose(14 + 4 * (n % 7), f'own {n}')}"
        for n in range(24)
    ]
    items = create_dataframe(
        spark, [(n, text, ANSWER) for n, text in enumerate(questions)], BENCHMARK_SCHEMA
    )
    texts = [
        *(embed_in_prose(text[: len(text) * 3 // 4]) for text in questions),
        generate_prose(50, "clean"),
        None,
    ]
    docs = documents(spark, texts * 2).coalesce(2)
    unsharded_scores, sharded_scores = (
        dict(
            rows_of(
                find_leaks(docs, items, index_bytes=size).select(
                    "doc_id", "leaks.score"
                )
            )
        )
        for size in (2**22, 4000)
    )
    assert unsharded_scores == sharded_scores and len(sharded_scores) == 52
    assert all(0 < max(sharded_scores[doc_id]) < 1 for doc_id in range(24))


def test_leak_reports_question_overlap_answer_overlap_and_span(spark, items):
    texts = [
        f"🙂 é {QUESTION} {ANSWER}",
        embed_in_prose(QUESTION),
        embed_in_prose(generate_prose(500, "long")),
    ]
    full_leak, question_leak, long_leak = (
        row.leaks[0] for row in find_leaks(documents(spark, texts), items).collect()
    )
    assert (full_leak.score, full_leak.question_overlap, full_leak.answer_overlap) == (
        1,
        1,
        1,
    )
    assert texts[0][full_leak.start : full_leak.end] == f"{QUESTION} {ANSWER}".rstrip(
        "."
    )
    assert (question_leak.question_overlap, question_leak.answer_overlap) == (1, 0)
    assert (long_leak.question_overlap, long_leak.answer_overlap) == (1, None)


def test_preserves_columns_for_edge_case_and_duplicate_rows(spark, items):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, QUESTION]), "leaks"
    )
    clean_df = drop_contaminated(docs.union(docs).coalesce(2), items)
    assert clean_df.columns == docs.columns
    assert Counter(rows_of(clean_df)) == Counter(rows_of(docs)[:-1] * 2)


def test_handles_empty_corpus_or_benchmark(spark, items):
    assert find_leaks(documents(spark, []), items).isEmpty()
    assert find_leaks(documents(spark, [QUESTION]), items.limit(0)).first().leaks == []


def test_splits_last_of_multiple_sentences_into_answer(spark):
    texts = ["One. Two? Three.", "Only one. ", "Ask\nTell", None]
    split_df = split_questions_and_answers(
        create_dataframe(spark, enumerate(texts), "item_id long, text string")
    )
    assert rows_of(split_df.drop("item_id")) == [
        ("One. Two? ", "Three."),
        ("Only one. ", ""),
        ("Ask\n", "Tell"),
        ("", ""),
    ]
