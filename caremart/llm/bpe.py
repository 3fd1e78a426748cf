"""Byte-level BPE by backtracking over longest matches, instead of replaying the merges.

A sequence of tokens is what the merges would produce exactly if each two neighbours are
compatible: merging their bytes alone gives those two tokens back. So the encoder takes the
longest token at each position that is compatible with the one before, and steps back where
none is (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import json
import os
import re
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from caremart.llm.batches import decode_strings, as_utf8, with_computed_columns
from caremart.llm.pieces import pretokenize, split_segments
from caremart.llm.words import group_starts

DEFAULT_FILE = "byte_bpe_50k.json"

# A task remembers this many encoded pieces, none longer than given, and as many token pairs.
MEMO_ENTRIES, MEMO_KEY_LENGTH = 500_000, 64

# About this many characters are encoded at a time, however long a text is.
SEGMENT_CHARACTERS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, the merges (left, right, result) by rank, and added tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Read a byte-level BPE file of the `tokenizers` library, by default from TOKENIZER_DIR.

        Only the submitting machine needs the file. Truncation and padding are not applied;
        any other setting that would change the ids is refused.
        """
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _require_plain_byte_level(spec)
        ids = spec["model"]["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}

        # The file spells printable bytes as themselves, and the others as U+0100 and up.
        hidden = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        spelling = dict(enumerate(hidden, 0x100))
        tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, number in (ids | added).items():
            plain = token in added
            tokens[number] = (
                token.encode() if plain else token.translate(spelling).encode("latin-1")
            )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], added)


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    stripping = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), splitter.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or any(map(model.get, options))
        or any(
            token.get(option) for token in spec["added_tokens"] for option in stripping
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class _BoundedCache(dict):
    """A table that fills itself on demand and starts afresh when it is full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MEMO_KEY_LENGTH:
            self[key] = value
        return value


class OffsetTable:
    """Entries of different sizes, stored one after another."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self._values = values
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes

    def gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of some entries in a row, and where each entry's values begin and end."""
        sizes = self._sizes.take(entries)
        places = np.concatenate(([0], np.cumsum(sizes)))
        shifts = np.repeat(self._starts.take(entries) - places[:-1], sizes)
        return self._values.take(shifts + np.arange(places[-1])), places


class Encoder:
    """Turns texts into token ids."""

    def __init__(self, vocabulary: Vocabulary, stretch: int = SEGMENT_CHARACTERS):
        tokens, self._stretch = vocabulary.tokens, stretch
        self._lengths = [len(token) for token in tokens]
        self._pair_ranks: dict[tuple[int, int], int] = {}
        # The rank of the merge that makes each token, and its halves. Single bytes come first.
        self._origins = {
            n: (-1, n, n) for n, token in enumerate(tokens) if len(token) == 1
        }
        for rank, (left, right, result) in enumerate(vocabulary.merges):
            reachable = left in self._origins and right in self._origins
            if reachable and self._stay_apart((left, right)):
                self._origins[result] = (rank, left, right)
                self._pair_ranks[left, right] = rank

        # For each state of the automaton the longest token on the way to it, and for each token
        # the next shorter one.
        spelled = {tokens[token].decode("latin-1"): token for token in self._origins}
        self._automaton = ahocorasick.Automaton()
        self._longest = {"": None}
        for spelling, token in spelled.items():
            self._automaton.add_word(spelling, token)
            for prefix in accumulate(spelling):
                if prefix not in self._longest:
                    self._longest[prefix] = spelled.get(
                        prefix, self._longest[prefix[:-1]]
                    )
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest[spelling[:-1]] for spelling, token in spelled.items()
        }
        self._reach = max(self._lengths)

        self._compatible = _BoundedCache(self._stay_apart)
        self._encoded = _BoundedCache(self._encode_piece)
        self._added = {text.encode(): token for text, token in vocabulary.added.items()}
        longest_first = map(re.escape, sorted(vocabulary.added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [list(self._parts(text)) for text in texts]
        parts = [part for each in split for part in each]
        steps = group_starts(
            np.cumsum([len(part) for part, _ in parts]) // self._stretch
        )
        ids, counts = [np.empty(0, "<i4")], [[0]]
        for start, end in pairwise([*steps, len(parts)]):
            encoded, bounds = self._encode_parts(*zip(*parts[start:end]))
            ids.append(encoded)
            counts.append(np.diff(bounds))
        places = np.concatenate(counts).cumsum()[np.cumsum([0, *map(len, split)])]
        return pa.ListArray.from_arrays(places, np.concatenate(ids))

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """A text in parts that no token crosses, each with whether it is an added token."""
        for place, part in enumerate(self._around_added.split(text)):
            if place % 2:
                yield part, True
            else:
                yield from (
                    (stretch, False) for stretch in split_segments(part, self._stretch)
                )

    def _encode_parts(
        self, parts: Sequence[str], added: Sequence[bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and where each part's begin. Equal pieces are encoded once."""
        pieces, first_pieces = pretokenize(parts, whole=added)
        pieces = pieces.dictionary_encode()
        packed = list(
            map(
                self._encoded.__getitem__,
                pieces.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        table = OffsetTable(np.frombuffer(b"".join(packed), "<i4"), sizes)
        ids, places = table.gather(pieces.indices.to_numpy())
        return ids, places[first_pieces]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether no merge across the border of two tokens comes before those that make them.

        Undoing their merges, latest first, shows every two tokens that ever meet at the border.
        Among merges of equal rank the leftmost goes first.
        """
        left, right = pair
        never = deadline = len(self._lengths) ** 2
        while self._pair_ranks.get((left, right), never) >= deadline:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, deadline = left_inner, left_rank
            elif right_rank >= 0:
                right, deadline = right_inner, right_rank + 1
            else:
                return True
        return False

    def _encode_piece(self, piece: bytes) -> bytes:
        """A prefix has just one compatible encoding, so no match is tried twice: linear time."""
        if piece in self._added:
            return pack("<I", self._added[piece])
        data = piece.decode("latin-1")
        tokens = []
        position = 0
        lengths = self._lengths
        compatible = self._compatible
        walk = self._automaton.longest_prefix
        while ahead := data[position : position + self._reach]:
            token = self._longest[ahead[: walk(ahead)]]
            while tokens and not compatible[tokens[-1], token]:
                while (token := self._shorter[token]) is None:
                    token = tokens.pop()
                    position -= lengths[token]
            tokens.append(token)
            position += lengths[token]
        return pack(f"<{len(tokens)}I", *tokens)


class Codec:
    """Encodes and decodes batches. Its tables are built on first use, and so inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._vocabulary)

    @cached_property
    def _spellings(self) -> OffsetTable:
        """The bytes of every token, and last an empty entry for unknown ids."""
        tokens = [*self._vocabulary.tokens, b""]
        sizes = np.array([len(token) for token in tokens])
        return OffsetTable(np.frombuffer(b"".join(tokens), np.uint8), sizes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(decode_strings(texts))

    def decode(self, ids: pa.ListArray) -> list[str]:
        unknown = len(self._vocabulary.tokens)
        tokens = np.minimum(ids.flatten().to_numpy().view(np.uint32), unknown)
        data, places = self._spellings.gather(tokens)
        rows = ids.offsets.to_numpy()
        texts = np.split(data, places[rows[1:] - rows[0]])[:-1]
        return [text.tobytes().decode(errors="replace") for text in texts]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the `token_ids` of the whole `text`, and their number as `n_tokens`.

    No special token is added, but one that is spelled out in a text gets its id. Null and empty
    texts have no tokens, and repeated rows get equal ones. Other columns pass through; those
    named like a result are replaced.
    """
    codec = Codec(vocabulary)

    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}

    return with_computed_columns(
        docs, as_utf8(), measure, "token_ids array<int>, n_tokens long"
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the text that `token_ids` spell as `decoded`, replacing a column of that name.

    A null list spells the empty text, null and unknown ids are skipped, and bytes that are
    not UTF-8 become U+FFFD.
    """
    codec = Codec(vocabulary)
    ids = coalesce(array_compact("token_ids"), array()).cast("array<int>")
    return with_computed_columns(
        rows, ids, lambda ids: {"decoded": codec.decode(ids)}, "decoded string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`encode` and `decode` in one pass: adds `packed_ids` and the text `decoded` from them.

    The ids are little-endian unsigned 32-bit integers, as training shards store them.
    """
    codec = Codec(vocabulary)

    def measure(texts: pa.Array) -> dict[str, list]:
        ids = codec.encode(texts)
        packed = [
            row.astype("<u4").tobytes() for row in ids.to_numpy(zero_copy_only=False)
        ]
        return {"packed_ids": packed, "decoded": codec.decode(ids)}

    return with_computed_columns(
        docs, as_utf8(), measure, "packed_ids binary, decoded string"
    )
