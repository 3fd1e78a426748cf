"""Synthetic texts and DataFrame helpers for the corpus tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caremart.operators.frames import create_dataframe

_SYLLABLES = "ka lo mi ren sol tu bar vé ño qui ex dra pol un zi gor".split()
_STOP_WORDS = "the of and to in is it as".split()

# Null, empty and blank texts, plus unusual whitespace, casing, combining marks and scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "a\x1cb\x85c\xa0d e f\x00g",
    "İstanbul ǅ ß É é K",
    "🙂 𠮷田 中文字符 한글 �",
]


def generate_prose(n_words: int, seed: object = 0) -> str:
    """Generate deterministic prose from synthetic words and English stop words."""
    rng = Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=3)) + "." * (rng.random() < 0.1)

    return " ".join(generate_word() for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return create_docs_with_ids(spark, enumerate(texts))


def create_docs_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names and operators' internal names to test for collisions."""
    internal_names = (
        "row",
        "document",
        "found",
        "count",
        "shard",
        "file",
        "content",
        "odd.name",
    )
    return df.withColumns({name: lit("clash") for name in (*names, *internal_names)})
