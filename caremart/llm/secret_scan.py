"""Detect secrets using known credential patterns and sliding-window entropy."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from caremart.llm.batches import as_utf8, with_computed_columns


class SecretSpan(NamedTuple):
    """The location of a detected secret, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex for a known secret format. Capture group 1 is the secret value."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A character set used to encode keys, with its window size and entropy threshold."""

    kind: str
    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)

# Largest character set first. At least 99% of random windows in each set meet its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 3.85),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.5),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
)


@dataclass(frozen=True)
class AllowList:
    """Known false positives: strings that may have high entropy but are not secrets.

    `values` are compared exactly, `patterns` must match the entire candidate, and `prefixes`
    must match the text immediately before the candidate.
    """

    values: frozenset[str] = frozenset()
    patterns: tuple[str, ...] = (
        # UUIDs, including at the end of a path.
        r"(?:.*[/_-])?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}/?",
        # Words, numbers, identifiers and paths.
        r"(?>(?:(?>[A-Z]?[a-z]{2,}(?:[0-9]+(?=[A-Z]))?|[A-Z]{2,}(?![a-z]))*+[0-9]*+|[^\W_]{1,4})"
        r"(?:[/_+-]|\Z))+",
        # Subresource Integrity hashes.
        r"sha(?:1|256|384|512)-.*",
        # Placeholders and sequential characters.
        r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
    )
    prefixes: tuple[str, ...] = (
        r";base64,",
        r"(?i:commit|checksum|digest|etag|md5|sha-?(?:1|256|512))\W{1,4}",
        r"ssh-(?:rsa|ed25519) ",
    )

    def allows(self, candidate: re.Match) -> bool:
        preceding_text = candidate.string[
            max(0, candidate.start() - 40) : candidate.start()
        ]
        return (
            candidate[0] in self.values
            or any(re.fullmatch(pattern, candidate[0]) for pattern in self.patterns)
            or any(
                re.search(rf"(?:{prefix})\Z", preceding_text)
                for prefix in self.prefixes
            )
        )


def find_secrets(
    docs: DataFrame,
    allowed: AllowList = AllowList(),
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES,
    mask: str = "[SECRET]",
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, the spans (kind, start, end) found in `text`, and the `redacted` text.

    Matches of known secret patterns are always reported. In addition, each long run of key
    characters that is not allowlisted is scanned for high-entropy windows in each of `classes`.
    These are reported unless earlier findings fully cover them. Spans are code point offsets
    with an exclusive end, sorted by start and then by the declaration order of their kinds.
    `redacted` replaces each group of overlapping or adjacent spans with `mask`, and is null if
    no secrets are found. With `whole_matches`, an assignment's span starts at its keyword, but
    only the value is masked.

    Each row is scanned in full and independently, so duplicate rows get identical results. Null
    and empty texts have no spans. Other columns pass through; existing columns with the same
    name as an output column are overwritten.
    """
    charset_pattern = "|".join(f"[{char_class.characters}]" for char_class in classes)
    candidate_pattern = (
        f"(?:{charset_pattern}){{{min(char_class.window for char_class in classes)},}}"
    )
    patterns = [*(rule.pattern for rule in SECRET_PATTERNS), candidate_pattern]

    def scan_text(
        text: str, has_match: np.ndarray
    ) -> tuple[list[SecretSpan], str | None]:
        rule_hits = [
            hit
            for rule, matched in zip(SECRET_PATTERNS, has_match)
            if matched
            for hit in _find_pattern_matches(text, rule)
        ]
        spans = [SecretSpan(kind, *match.span(1)) for kind, match in rule_hits]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for match in re.finditer(candidate_pattern, text) if has_match[-1] else ():
            for span in (
                ()
                if allowed.allows(match)
                else _find_high_entropy_spans(match, classes)
            ):
                if 0 in covered[span.start : span.end]:
                    covered[span.start : span.end] = b"\1" * (span.end - span.start)
                    spans.append(span)
        redacted = _mask_spans(text, _sort_by_start(spans), mask) if spans else None
        if whole_matches:
            spans[: len(rule_hits)] = [
                SecretSpan(kind, *match.span()) for kind, match in rule_hits
            ]
        return _sort_by_start(spans), redacted

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        # Prefilter with Arrow's regex engine, which rejects non-matches much faster than Python's.
        has_match = np.column_stack(
            [pc.match_substring_regex(texts, pattern) for pattern in patterns]
        )
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(has_match.any(axis=1)):
            text = texts[row].as_py().decode(errors="replace")
            secrets[row], redacted[row] = scan_text(text, has_match[row])
        return {"secrets": secrets, "redacted": redacted}

    schema = (
        "secrets array<struct<kind: string, start: long, end: long>>, redacted string"
    )
    return with_computed_columns(docs, as_utf8(), scan_batch, schema)


def redact_secrets(docs: DataFrame, allowed: AllowList = AllowList()) -> DataFrame:
    """Mask every detected secret in `text`, preserving all rows and columns."""
    scanned_df = find_secrets(docs.select(struct("*").alias("row"), "text"), allowed)
    redacted_row = col("row").withField("text", coalesce("redacted", "text"))
    return scanned_df.select(redacted_row.alias("row")).select("row.*")


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, left to right, in bits per character.

    Entropy is log2(n) - sum(c * log2(c)) / n for character counts c, so each step updates only
    two terms.
    """
    terms = [0.0, *(count * log2(count) for count in range(1, window + 1))]
    counts, total = dict.fromkeys(text, 0), 0.0
    for position, incoming in enumerate(text):
        if position >= window:
            count = counts[outgoing := text[position - window]]
            counts[outgoing], total = count - 1, total + terms[count - 1] - terms[count]
        count = counts[incoming]
        counts[incoming], total = count + 1, total + terms[count + 1] - terms[count]
        if position >= window - 1:
            yield (terms[window] - total) / window


def _sort_by_start(spans: list[SecretSpan]) -> list[SecretSpan]:
    return sorted(spans, key=lambda span: span.start)


def _find_pattern_matches(
    text: str, rule: SecretPattern
) -> Iterator[tuple[str, re.Match]]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match[1]) >= rule.min_length:
            yield rule.kind, match


def _find_high_entropy_spans(
    candidate: re.Match, classes: Iterable[CharacterClass]
) -> Iterator[SecretSpan]:
    """Yield the merged spans covered by high-entropy windows.

    Spans absorb any remainder shorter than a window, so neither end of a key is left unmasked.
    """
    for kind, characters, window, min_bits in classes:
        run_pattern = re.compile(f"[{characters}]{{{window},}}")
        for run in run_pattern.finditer(candidate.string, *candidate.span()):
            intervals = []
            for start, entropy in enumerate(
                window_entropies(run[0], window), run.start()
            ):
                if (
                    entropy >= min_bits
                    and intervals
                    and start < intervals[-1][1] + window
                ):
                    intervals[-1][1] = start + window
                elif entropy >= min_bits:
                    intervals.append([start, start + window])
            for start, end in intervals:
                start = run.start() if start - run.start() < window else start
                yield SecretSpan(
                    kind, start, run.end() if run.end() - end < window else end
                )


def _mask_spans(text: str, spans: list[SecretSpan], mask: str) -> str:
    unmasked_parts = [text[: spans[0].start]]
    position = spans[0].end
    for _, start, end in spans:
        if start > position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])
