"""Tests for quality filtering. Low-quality texts are built by corrupting synthetic prose."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from caremart.llm.quality import jensen_shannon_distance, evaluate_quality
from caremart.operators.frames import create_dataframe
from tests.compare import sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"


def create_docs_with_lang(spark, texts, lang="xx"):
    return create_dataframe(
        spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)], SCHEMA
    )


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_counts_match_reference_on_random_and_edge_case_rows(spark, no_broadcast):
    rng = Random(0)
    parts = ["a ", "b ", "a ", "b\n", "\n", "#| ", "\r\n", "É🙂\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_prose(60_000) * 2,
        generate_prose(6) + " x" * 14,
    ]
    rows = [
        (doc_id, text, rng.choice(["xx", "yy", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[-1], (999, generate_prose(30), "rare")]
    quality_df = evaluate_quality(
        with_conflicting_columns(
            create_dataframe(spark, rows, SCHEMA), "words", "kept", "language"
        )
    )
    results = sorted_rows(quality_df)
    assert [row[:7] for row in results] == [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text, _ in rows
    ]
    assert not any(failed and kept for *_, failed, kept, _, _, _ in results)
    assert results[-1][7:] == (True, None, None, None)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx((0, 1, 0.557923), abs=1e-6)


def test_rejects_low_quality_text_and_keeps_prose_of_varying_length(spark):
    clean_texts = [generate_prose(20 + 3 * n, n) for n in range(150)]
    words = generate_prose(400, "junk").split()
    rejection_cases = {
        "!! ".join(words).upper(): "characters",
        "### ".join(words): "characters",
        " ".join(str(n**3) for n in range(200)): "characters",
        " ".join(word for word in words if len(word) > 4): "words",
        generate_prose(10) * 9: "repetitive",
        generate_prose(19): "too_short",
    }
    reasons = sorted_rows(
        evaluate_quality(
            create_docs_with_lang(spark, [*clean_texts, *rejection_cases])
        ).select("doc_id", "reason")
    )
    assert [reason for _, reason in reasons] == [None] * len(clean_texts) + list(
        rejection_cases.values()
    )


def test_trusted_baseline_rejects_entirely_low_quality_corpus(spark):
    clean_texts = [generate_prose(200, n) for n in range(15)]
    uppercase_df = create_docs_with_lang(spark, [text.upper() for text in clean_texts])
    assert (
        evaluate_quality(
            uppercase_df, trusted=create_docs_with_lang(spark, clean_texts)
        )
        .filter("kept")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_docs_with_lang(spark, [])).isEmpty()
