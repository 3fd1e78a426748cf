r"""Byte-level pre-tokenizer that splits text into pre-tokens, which BPE merges never cross.

Splits a batch of texts at exactly the same boundaries as this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex

from caremart.llm.words import Characters

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and digits added after Unicode 16, which `tokenizers` does not classify as such.
NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

_NEWER_CHARACTER_RANGES = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), NEWER_CHARACTERS
)

# The matching group gives the character class: letter, digit, whitespace or other (no group).
_CLASSES = regex.compile(rf"[{_NEWER_CHARACTER_RANGES}]|(\p{{L}})|(\p{{N}})|(\s)|")
_WHITESPACE_CLASS = 3

# Guaranteed pre-token boundaries: before whitespace, or between a letter or digit and punctuation.
_SAFE_BOUNDARY = regex.compile(r'\S(?=\s)|[A-Za-z0-9一-鿿ぁ-ゖ](?=[,.;:+/<"、。，])')


def split_segments(text: str, min_length: int) -> Iterator[str]:
    """Split text at the first safe pre-token boundary after every `min_length` characters."""
    start = 0
    while start + min_length < len(text) and (
        match := _SAFE_BOUNDARY.search(text, start + min_length)
    ):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def pretokenize(
    texts: Sequence[str], whole: Sequence[bool]
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pre-tokens of all texts and the index of each text's first pre-token.

    Texts flagged in `whole` are not split.
    """
    characters = Characters(texts, separator="")
    codes = characters.codes
    bounds = characters.bounds
    classes = characters.mapped(
        lambda char: _CLASSES.match(char).lastindex or 0, np.uint8
    )
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[bounds] = True

    # Start a pre-token at each class change, but keep one leading space attached to its word.
    is_whitespace = classes == _WHITESPACE_CLASS
    is_start = is_boundary.copy()
    before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        before_word & (codes[:-1] == ord(" "))
    )
    is_start[:-2] |= before_word

    apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for text_index in np.flatnonzero(whole):
        is_start[bounds[text_index] + 1 : bounds[text_index + 1]] = False

    data = "".join(texts).encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    start_indices = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(byte_offsets[start_indices]), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(start_indices) - 1, buffers
    )
    return pretokens, start_indices.searchsorted(bounds)
