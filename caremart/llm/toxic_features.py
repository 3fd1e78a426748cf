"""Dense features for toxicity classification, computed from the text alone."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from caremart.llm.words import Characters, Words, coverage_mask, fold_character

# Common abusive words and second-person pronouns in English, Spanish, French and German.
WORD_LISTS = {
    "insult": """
        idiot idiots idiotic moron morons stupid dumb loser losers fool imbecile cretin jerk creep
        freak clown pathetic worthless useless disgusting ugly scum scumbag trash garbage filth
        idiota imbécil estúpido estúpida tonto tonta inútil basura escoria asqueroso payaso
        idiote imbécile stupide abruti débile ordure minable dégoûtant bouffon
        dumm dummkopf trottel vollidiot versager abschaum widerlich blöd""",
    "profanity": """
        fuck fucking fucker shit bullshit crap damn bitch bastard asshole dickhead prick cunt whore
        mierda joder puta cabrón gilipollas pendejo merde putain connard connasse salope enculé
        scheiße scheisse arschloch wichser schlampe hurensohn""",
    "threat": """
        kill murder strangle stab shoot punch hurt destroy matar mataré muérete tuer crève
        töten umbringen verrecke""",
    "second_person": """
        you your yours yourself yourselves u ur tú usted ustedes vosotros eres toi vous votre
        du dich dir dein deine euch""",
}

# Digits and symbols substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A learned term is either a whole word or a prefix with one of these lengths.
STEM_LENGTHS = range(3, 9)

# An abusive word counts as targeted if a second-person word is within this many words of it.
PROXIMITY_WINDOW = 4

FEATURES = (
    *(
        "abusive_words",
        "abusive_density",
        "strongest_term",
        "term_evidence",
        "learned_density",
    ),
    *(f"{name}_density" for name in WORD_LISTS),
    *(
        "aimed_words",
        "aimed_share",
        "capital_share",
        "exclamation_rate",
        "punctuation_rate",
    ),
    *(
        "look_alike_rate",
        "masked_rate",
        "stretched_rate",
        "spelled_out_rate",
        "log_words",
    ),
)

_OTHER, _PUNCTUATION, _EXCLAMATION, _MASK, _LOOK_ALIKE, _LOWER, _UPPER = range(7)


def tokenize_words(characters: Characters) -> Words:
    """Tokenize words and normalize leetspeak. Accents are preserved: "año" is not "ano"."""

    def normalize_character(character: str) -> int:
        letter = (
            LEETSPEAK_MAP.get(character)
            or unicodedata.normalize("NFKC", character).lower()[0]
        )
        return ord(letter) if letter.isalnum() else fold_character(character)

    return Words(characters, normalize_character)


def compute_term_hashes(words: Words) -> np.ndarray:
    """Return each word's term hashes: one row for whole words, then one per stem length."""
    return np.array([words.hashes, *map(words.stems, STEM_LENGTHS)])


@dataclass(frozen=True)
class Lexicon:
    """A lookup table from term hashes, sorted ascending, to positive values."""

    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: dict[int, float]) -> "Lexicon":
        terms = sorted(entries)
        return cls(
            np.array(terms, np.uint64),
            np.array([entries[term] for term in terms], float),
        )

    @classmethod
    def of_word_lists(cls) -> "Lexicon":
        """Build a lexicon that maps each word in `WORD_LISTS` to its list's 1-based index."""
        words = tokenize_words(Characters(list(WORD_LISTS.values())))
        return cls.of(dict(zip(words.hashes.tolist(), words.owners + 1)))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's value, or 0 if it is not in the lexicon.

        A prefilter on the high bits rejects most hashes before the binary search.
        """
        prefix_filter = np.zeros(2**18, bool)
        prefix_filter[self.terms >> 46] = True
        candidates = np.flatnonzero(prefix_filter.take((hashes >> 46).view(np.int64)))
        term_indices = np.searchsorted(self.terms, hashes[candidates]).clip(
            max=len(self.terms) - 1
        )
        values = np.zeros(len(hashes))
        values[candidates] = self.values[term_indices] * (
            self.terms[term_indices] == hashes[candidates]
        )
        return values


def features(
    texts: list[str], static_lexicon: Lexicon, learned_lexicon: Lexicon
) -> np.ndarray:
    """Compute one row of `FEATURES` per text. An empty text produces all zeros."""
    characters = Characters(texts)
    words = tokenize_words(characters)
    char_types = characters.mapped(_classify_character, np.uint8)
    n_words = np.diff(words.bounds)
    n_chars = np.diff(characters.bounds)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(words.bounds))

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(characters.bounds))

    list_masks = dict(
        zip(
            WORD_LISTS,
            static_lexicon.look_up(words.hashes) == np.c_[1 : len(WORD_LISTS) + 1],
        )
    )
    weights = np.max(
        [learned_lexicon.look_up(terms) for terms in compute_term_hashes(words)], axis=0
    )
    hits = np.flatnonzero(weights)
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, words.owners[hits], weights[hits])
    is_abusive = (
        list_masks["insult"]
        | list_masks["profanity"]
        | list_masks["threat"]
        | (weights > 0)
    )

    # Pad the positions between texts so that proximity windows never cross a text boundary.
    positions = np.arange(len(is_abusive)) + PROXIMITY_WINDOW * words.owners
    is_near_pronoun = coverage_mask(
        positions[list_masks["second_person"]] - PROXIMITY_WINDOW,
        2 * PROXIMITY_WINDOW + 1,
        positions.max(initial=0) + 1,
    )
    n_abusive = count_words(is_abusive)
    n_targeted = count_words(is_abusive & is_near_pronoun[positions])

    is_letter = char_types >= _LOWER
    codes = characters.codes
    n_letters = n_chars - count_chars(~is_letter)
    is_leetspeak = is_letter[:-2] & (char_types[1:-1] == _LOOK_ALIKE) & is_letter[2:]
    is_elongated = (
        is_letter[2:] & (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])
    )
    is_single_char = words.ends - words.starts == 1
    is_spelled_out = (
        is_single_char[2:]
        & is_single_char[1:-1]
        & is_single_char[:-2]
        & (words.owners[2:] == words.owners[:-2])
    )
    per_word = 1 / np.maximum(n_words, 1)
    columns = {
        "abusive_words": n_abusive,
        "abusive_density": n_abusive * per_word,
        "strongest_term": max_weights,
        "term_evidence": np.bincount(words.owners[hits], weights[hits], len(texts)),
        "learned_density": count_words(weights > 0) * per_word,
        **{
            f"{name}_density": count_words(mask) * per_word
            for name, mask in list_masks.items()
        },
        "aimed_words": n_targeted,
        "aimed_share": n_targeted / np.maximum(n_abusive, 1),
        "capital_share": count_chars(char_types == _UPPER) / np.maximum(n_letters, 1),
        "exclamation_rate": count_chars(char_types == _EXCLAMATION) / n_chars,
        "punctuation_rate": count_chars(char_types == _PUNCTUATION) / n_chars,
        "look_alike_rate": count_chars(is_leetspeak) * per_word,
        "masked_rate": count_chars(is_letter[:-1] & (char_types[1:] == _MASK))
        * per_word,
        "stretched_rate": count_chars(is_elongated) * per_word,
        "spelled_out_rate": count_words(is_spelled_out) * per_word,
        "log_words": np.log1p(n_words),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character in LEETSPEAK_MAP:
        return _LOOK_ALIKE
    if character in "!?¡¿":
        return _EXCLAMATION
    if character in "*#%":
        return _MASK
    return _OTHER if character.isspace() or character.isdigit() else _PUNCTUATION
