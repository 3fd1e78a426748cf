"""Vectorized word tokenization and n-gram hashing, using NumPy arrays of offsets and hashes."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# Unicode blocks for kana and CJK ideographs, which are written without spaces between words.
_CJK_RANGE = (0x3040, 0x9FFF)

# Sentinels returned by `fold_character` for word separators and ignored characters.
GAP, IGNORED = 0, 1


def fold_character(character: str) -> int:
    """Return the lowercase, unaccented code point of a letter or digit, else `GAP` or `IGNORED`."""
    if character.isalnum():
        base, *rest = unicodedata.normalize("NFKD", character.lower())
        return ord(base if all(map(unicodedata.combining, rest)) else character)
    return IGNORED if unicodedata.category(character) in ("Mn", "Mc", "Cf") else GAP


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit can affect every output bit."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` word hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - width + 1)
    rolling_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= np.uint64(_HASH_BASE)
        rolling_hashes += hashes[offset : offset + num_windows]
    return mix64(rolling_hashes)


def valid_window_mask(text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows of `width` words that lie within a single text."""
    end_text_indices = text_indices[width - 1 :]
    return text_indices[: len(end_text_indices)] == end_text_indices


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size `length` marking positions covered by `width` windows at `starts`."""
    start_counts = np.bincount(starts.clip(0, length), minlength=length + 1)
    end_counts = np.bincount((starts + width).clip(0, length), minlength=length + 1)
    return np.cumsum(start_counts - end_counts)[:length] > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def group_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of equal values in a sorted array."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


class Characters:
    """The concatenated code points of a batch of texts, with `separator` after each text."""

    def __init__(self, texts: Sequence[str], separator: str = "\n"):
        joined = separator.join([*texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        self.bounds = np.cumsum([0, *(len(text) + len(separator) for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.codes))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup_table[self._present] = [func(chr(code)) for code in self._present]
        return lookup_table.take(self.codes)


class Words:
    """The alphanumeric tokens of a batch of texts, ignoring case and accents.

    `hashes`, `owners` (text indices), `starts` and `ends` (character offsets) have one entry
    per word. Text i contains the words from `bounds[i]` up to `bounds[i + 1]`. Each kana
    character or CJK ideograph is a separate word.
    """

    def __init__(
        self, characters: Characters, fold: Callable[[str], int] = fold_character
    ):
        codes = characters.mapped(fold, np.uint32)
        ignored_indices = np.flatnonzero(codes == IGNORED)
        codes = np.delete(codes, ignored_indices)
        in_word = codes != GAP
        is_joinable = in_word & ((codes < _CJK_RANGE[0]) | (codes > _CJK_RANGE[1]))
        continues_word = np.concatenate(
            ([False], is_joinable[1:] & is_joinable[:-1], [False])
        )
        self._first = np.flatnonzero(in_word & ~continues_word[: len(in_word)])
        self._end = np.flatnonzero(in_word & ~continues_word[1 : len(in_word) + 1]) + 1

        # A substring's polynomial hash is a difference of prefix sums, rescaled by base^-start.
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(codes)) * codes, out=self._sums[1:])
        self._scales = _powers(_HASH_BASE_INVERSE, len(codes))[self._first]

        deletion_offsets = ignored_indices - np.arange(len(ignored_indices))
        self.starts = self._first + np.searchsorted(
            deletion_offsets, self._first, "right"
        )
        self.ends = self._end + np.searchsorted(deletion_offsets, self._end, "right")
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.owners = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        self.hashes = self._hashes_up_to(self._end)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` characters of longer words; others keep their hash."""
        ends = np.minimum(self._end, self._first + prefix_length)
        return self._hashes_up_to(ends) + (ends < self._end)

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[self._first]) * self._scales)


def _powers(base: int, count: int) -> np.ndarray:
    """Compute base^0 to base^(count - 1) modulo 2^64 as the outer product of two power tables."""

    def build_power_table(factor: int, size: int) -> np.ndarray:
        return np.power(np.uint64(factor), np.arange(size, dtype=np.uint64))

    block_powers = build_power_table(pow(base, 1024, 2**64), count // 1024 + 1)
    return np.outer(block_powers, build_power_table(base, 1024)).ravel()[:count]
