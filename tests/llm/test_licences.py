"""Tests for licence detection. All files are synthetic."""

from collections import Counter
from math import hypot, log
from random import Random

import pytest

from caremart.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from caremart.llm.licences import UNRECOGNISED, scan_licences
from caremart.operators.frames import create_dataframe
from tests.compare import rows_of, sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

SCHEMA = "doc_id long, path string, text string"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def scan(spark, files, **options):
    files_df = create_dataframe(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)], SCHEMA
    )
    return scan_licences(
        with_conflicting_columns(files_df, "licence", "directory", "own"), **options
    )


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    rng = Random(0)
    words = "use copy sell share keep warranty notice source binary patent".split()
    templates = [(f"L{n}", " ".join(rng.choices(words[:8], k=9))) for n in range(6)]
    texts = [" ".join(rng.choices(words, k=14)) for _ in range(25)]
    doc_freqs = Counter(word for _, text in templates for word in set(text.split()))

    def compute_tfidf(text):
        counts = Counter(text.split())
        idf = {word: 1 + log(7 / (1 + count)) for word, count in doc_freqs.items()}
        weights = [
            (1 + log(counts[word])) * idf.get(word, 1) if counts[word] else 0
            for word in words
        ]
        return [weight / hypot(*weights) for weight in weights]

    def find_best_match(text):
        return max(
            (
                sum(
                    a * b for a, b in zip(compute_tfidf(text), compute_tfidf(template))
                ),
                name,
            )
            for name, template in templates
        )

    result_df = scan(
        spark,
        [(f"{n}/LICENSE", text) for n, text in enumerate(texts)],
        templates=templates,
        min_cosine=0,
    )
    assert [(cosine, name) for _, _, name, cosine, *_ in sorted_rows(result_df)] == [
        (pytest.approx(cosine, abs=1e-6), name)
        for cosine, name in map(find_best_match, texts)
    ]


def test_detects_headers_at_any_position_and_ignores_incidental_mentions(spark):
    def build_source_file(text):
        lines = f"Copyright 2031 Ada Quill\n{text}".split("\n")
        return "".join(f"# {line}\n" for line in lines) + "\nx = 1"

    cases = {
        build_source_file(text): licence for licence, text in LONGEST_TEMPLATES.items()
    } | {
        f"{generate_prose(100_000)}\nReleased under the MIT Licence.\n{generate_prose(50)}": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "This work is licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "(c) Ada Quill. All rights reserved.": ALL_RIGHTS_RESERVED,
        f"All rights reserved.\n\n{LONGEST_TEMPLATES['BSD-3-Clause']}": "BSD-3-Clause",
        "She lost her driving licence under the bed.": None,
        "The pub is licensed.": None,
    }
    results = sorted_rows(
        scan(spark, [(f"{n}.py", text) for n, text in enumerate(cases)])
    )
    assert [row[2] for row in results] == list(cases.values())


def test_files_inherit_from_the_nearest_licence_file(spark, no_broadcast):
    files = [
        ("LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "licence_file", "LICENSE"),
        ("a.py", "", "MIT", "inherited", "LICENSE"),
        ("libs/deep/er/b.py", None, "MIT", "inherited", "LICENSE"),
        (
            "lib/COPYING.txt",
            LONGEST_TEMPLATES["GPL-3.0"],
            "GPL-3.0",
            "licence_file",
            "lib/COPYING.txt",
        ),
        ("/lib//./x/license.py", "x", "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("lib/d.py", LONGEST_TEMPLATES["ISC"], "ISC", "header", "lib/d.py"),
        (
            "lib/own/Licence.md",
            "Ask us first.",
            UNRECOGNISED,
            "licence_file",
            "lib/own/Licence.md",
        ),
        ("lib/own/e.py", "x", UNRECOGNISED, "inherited", "lib/own/Licence.md"),
        (
            "two/LICENSE-MIT",
            LONGEST_TEMPLATES["MIT"],
            "MIT",
            "licence_file",
            "two/LICENSE-MIT",
        ),
        (
            "two/LICENSE-ISC",
            LONGEST_TEMPLATES["ISC"],
            "ISC",
            "licence_file",
            "two/LICENSE-ISC",
        ),
        ("two/f.py", "x", "ISC", "inherited", "two/LICENSE-ISC"),
        (None, "x", None, None, None),
        (None, LONGEST_TEMPLATES["MIT"], "MIT", "header", None),
    ]
    results = sorted_rows(
        scan(spark, [file[:2] for file in files]).drop("path", "cosine")
    )
    assert [row[1:] for row in results] == [file[2:] for file in files]


def test_preserves_edge_case_and_duplicate_rows(spark):
    rows = [(None, None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "a", LONGEST_TEMPLATES["MIT"])
    ] * 3
    result_df = scan_licences(create_dataframe(spark, rows, SCHEMA)).select(
        "licence", "cosine"
    )
    assert Counter(rows_of(result_df)) == {
        (None, None): len(EDGE_CASE_TEXTS),
        ("MIT", 1.0): 3,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []).isEmpty()
