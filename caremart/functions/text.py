"""Helpers for cleaning and comparing free text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_like,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_LAST_DECOMPOSABLE = 0x2FA1D

# Hangul syllables decompose algorithmically into leading, vowel and optional trailing jamo.
_HANGUL_SYLLABLES = "[가-힣]"
_LEADS, _VOWELS, _TAILS = (
    "".join(map(chr, range(start, start + count)))
    for start, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27))
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Build `translate` arguments for characters whose NFD form has a single base character."""
    base_by_char = {}
    for char in filter(
        unicodedata.decomposition, map(chr, range(_LAST_DECOMPOSABLE + 1))
    ):
        parts = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def fold(text: Column | str) -> Column:
    """Lowercase and remove accents, so that 'Muñoz' and 'MUNOZ' compare equal.

    Unlike a collation, this returns a plain string that can be displayed, hashed and compared
    by edit distance. ASCII text skips the per-character lookup.
    """
    lowered = lower(text)
    unaccented = regexp_replace(
        translate(lowered, *_build_base_letter_mapping()), r"\p{M}+", ""
    )
    decomposed = array_join(transform(split(unaccented, ""), _decompose_hangul), "")
    return (
        when(length(text) == octet_length(text), lowered)
        .when(regexp_like(text, lit(_HANGUL_SYLLABLES)), decomposed)
        .otherwise(unaccented)
    )


def _decompose_hangul(char: Column) -> Column:
    syllable_index = F.ascii(char) - ord("가")
    jamo_positions = (
        (_LEADS, syllable_index / 588 + 1),
        (_VOWELS, syllable_index % 588 / 28 + 1),
        (_TAILS, (syllable_index + 27) % 28 + 1),
    )
    jamo = (
        substr(lit(chars), pos.cast("int"), lit(1)) for chars, pos in jamo_positions
    )
    return when(char.rlike(_HANGUL_SYLLABLES), concat(*jamo)).otherwise(char)


def fold_text_sql(column: str) -> str:
    """Return the Spark SQL equivalent of `fold`, for use in catalog view definitions."""
    accented, bases = _build_base_letter_mapping()
    unaccented = rf"regexp_replace(translate(lower({column}), '{accented}', '{bases}'), r'\p{{M}}+', '')"
    syllable_index = "(ascii(c) - ascii('가'))"
    jamo = f"""substr('{_LEADS}', int({syllable_index} / 588) + 1, 1)
        || substr('{_VOWELS}', int({syllable_index} % 588 / 28) + 1, 1)
        || substr('{_TAILS}', ({syllable_index} + 27) % 28 + 1, 1)"""
    decomposed = f"if(c RLIKE '{_HANGUL_SYLLABLES}', {jamo}, c)"
    return f"array_join(transform(split({unaccented}, ''), c -> {decomposed}), '')"


def normalize(text: Column | str) -> Column:
    """Normalize free text for grouping: strip whitespace, lowercase and remove accents."""
    return fold(strip(text))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space; return null if either is null."""
    return concat(first_name, lit(" "), last_name)
