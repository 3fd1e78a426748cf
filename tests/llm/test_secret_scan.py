"""Tests for secret scanning. All keys and passwords are fake, and most are randomly generated."""

import re
import string
from collections import Counter
from math import log2
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caremart.llm.secret_scan import (
    AllowList,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.compare import rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

FAKE_SECRET = "q7Zp0Xv3LmN8aRt5Yc2WbK9sDf4GhJ6u"


def find_secret_spans(spark, texts, **options):
    results = (
        find_secrets(documents(spark, texts), **options).select("secrets").collect()
    )
    return [list(map(tuple, row.secrets)) for row in results]


def known_shapes(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(2))
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abcdefg", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_brute_force(text, window):
    window_counts = (
        Counter(text[n : n + window]).values() for n in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * log2(n / window) for n in counts) for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_pattern_findings_match_reference_regexes(spark):
    parts = [
        "Token",
        "toKen",
        "API_KEY",
        "apikey",
        "passwd",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é🙂",
    ]
    parts += ["AKIA", "QRST5678", "abc123", "0f" * 8, "1234567", "secret=", FAKE_SECRET]
    rng = Random(1)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(600)]
    actual = [
        [span for span in spans if "entropy" not in span[0]]
        for spans in find_secret_spans(spark, texts)
    ]
    assert actual == list(map(known_shapes, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
    ids=["base64", "base32", "hex"],
)
def test_detects_full_span_of_random_keys_without_keyword(spark, alphabet):
    rng = Random(2)
    texts = [f"é use {''.join(rng.choices(alphabet, k=40))} here" for _ in range(300)]
    detected = [
        [span[1:] for span in spans] == [(6, 46)]
        for spans in find_secret_spans(spark, texts)
    ]
    assert sum(detected) >= 0.97 * len(texts)


def test_detects_key_embedded_in_low_entropy_string(spark):
    (((_, start, end),),) = find_secret_spans(
        spark, ["x0" * 100 + FAKE_SECRET + "x0" * 100]
    )
    assert 176 < start <= 200 and 232 <= end < 256


def test_allow_list_suppresses_entropy_findings_but_not_pattern_findings(spark):
    benign_texts = [
        generate_prose(2000),
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS MAXIMUM_QUEUED_JOBS_PER_WORKER",
        "3f2b8c1e-9d47-4a60-b5e3-7c81f0a92d64 src/main/java/org/quickbox/v2/Widget",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFTSKAPITAENSWITWE",
        f"data:image/png;base64,{FAKE_SECRET} sha384-{FAKE_SECRET} {string.ascii_letters}{string.digits}",
    ]
    assert find_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)
    allow_list = AllowList(values=frozenset([FAKE_SECRET]))
    assert find_secret_spans(
        spark, [FAKE_SECRET, f"token={FAKE_SECRET}"], allowed=allow_list
    ) == [[], [("assign", 6, 38)]]


def test_redaction_handles_edge_cases_and_preserves_columns(spark):
    long_text = generate_prose(150_000)
    secret_text = f"ñ api_key = \"{'9f' * 20}\" and {FAKE_SECRET}."
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, secret_text, secret_text, f"{long_text} {FAKE_SECRET}"],
        ),
        "secrets",
        "redacted",
    )
    redacted_df = redact_secrets(docs_df)
    redacted_text = 'ñ api_key = "[SECRET]" and [SECRET].'
    assert [row.text for row in redacted_df.collect()] == [
        *EDGE_CASE_TEXTS,
        redacted_text,
        redacted_text,
        f"{long_text} [SECRET]",
    ]
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df.drop("text")) == rows_of(docs_df.drop("text"))
    assert find_secrets(docs_df).first().secrets == []
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_whole_matches_include_keyword_but_redact_only_value(spark):
    text = "🙂 PassWord': 'AKIAQRST5678QRST' token=short"
    prefix = generate_prose(150_000) + " "
    docs_df = documents(spark, [text, None, prefix + text, text])
    results = find_secrets(docs_df, whole_matches=True).collect()
    spans = [("assign", 2, 30), ("access", 14, 30)]
    shifted_spans = [
        (kind, start + len(prefix), end + len(prefix)) for kind, start, end in spans
    ]
    assert [list(map(tuple, row.secrets)) for row in results] == [
        spans,
        [],
        shifted_spans,
        spans,
    ]
    assert results[0].redacted == "🙂 PassWord': '[SECRET]' token=short"
