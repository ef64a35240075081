"""Normalize obfuscated words such as `1d10t`, `stuuupid` and `l o s e r`.

Obfuscation is modeled as a noisy channel that replaces letters with look-alikes, repeats them and
inserts separators. Each potentially obfuscated word is expanded into a lattice of candidate
spellings, and Viterbi decoding picks the most likely under a character trigram model of the corpus.
The unchanged word is always a candidate, so `2024` and `coffee` are preserved.
"""

import math
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from cupel.llm.memo import MEMO_BLOCK_BYTES, ColumnMemoizer
from cupel.llm.tasks import annotate, count_values, broadcast_value
from cupel.llm.texts import NON_WHITESPACE_BYTE_CLASS, Texts, byte_class

# The letters that a digit or symbol can stand for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"
MASK, MASKED_LETTERS = "*", "aeiou"

# Channel costs, in nats, for each way of decoding a character.
SUBSTITUTION_COST = 2.0
SYMBOL_WITHIN_WORD_COST = 5.0
SEPARATOR_COST = 1.5
DOUBLING_COST = 6.0
EXTRA_REPEAT_COST = 0.2

# The model uses 128 character classes: a word boundary, a to z, and other letters hashed into
# the remaining classes. This keeps the table size fixed regardless of corpus size.
NUM_CHAR_CLASSES = 128
BOUNDARY_CLASS = 0

# Non-ASCII code point ranges that contain punctuation, symbols and emoji rather than letters.
_NON_LETTER_RANGES = ((0x80, 0xBF), (0x2000, 0x303F), (0x1F000, 0x10FFFF))

_SYMBOLS = re.escape("".join(LEET_SUBSTITUTIONS))
_OBFUSCATION_PATTERN = re.compile(
    rf"[{_SYMBOLS}]|([^\W\d])\1|\w[{re.escape(SEPARATORS)}]\w"
)
_LETTER_PATTERN = re.compile(r"[^\W\d_]")
_TRAILING_PUNCTUATION = byte_class(b".,!?;:")
_UTF8_START_BYTE_CLASS = byte_class(range(0x80, 0xC0), inverted=True)


def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(0x110000)
    classes = np.where(
        code_points < 0x80, BOUNDARY_CLASS, 27 + code_points % (NUM_CHAR_CLASSES - 27)
    ).astype(np.uint8)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    for first, last in _NON_LETTER_RANGES:
        classes[first : last + 1] = BOUNDARY_CLASS
    return classes


_CHAR_CLASS_TABLE = _build_char_class_table()
_CHAR_CLASS_BYTES = _CHAR_CLASS_TABLE.tobytes()


class Deobfuscator:
    """Noisy-channel decoder backed by a character trigram model built from `counts`."""

    def __init__(self, trigrams: np.ndarray, counts: np.ndarray):
        self._table = trigrams, counts

    def restore(self, column: pa.Array) -> Texts:
        """Lowercase the texts and decode each potentially obfuscated word."""
        texts = Texts.of(pc.utf8_lower(column))
        chunk_bounds = np.union1d(_find_chunk_starts(texts), texts.bounds)
        restored = Texts.of(self._memo(texts.between(chunk_bounds)))
        return Texts(
            restored.raw, restored.bounds[np.searchsorted(chunk_bounds, texts.bounds)]
        )

    def decode(self, word: str) -> str:
        """Viterbi-decode the word's lattice, using the last two character classes as the state."""
        trigram_costs = self._costs
        # Maps each state to its cumulative cost and decoded characters (a reversed linked list).
        paths: dict[int, tuple[float, tuple | None]] = {BOUNDARY_CLASS: (0.0, None)}
        for candidates in [*build_lattice(word), [(" ", 0.0)]]:
            next_paths = {}
            for character, channel_cost in candidates:
                char_class = _CHAR_CLASS_BYTES[ord(character)] if character else None
                for state, (cost, path) in paths.items():
                    cost += channel_cost
                    if character:
                        trigram = state * NUM_CHAR_CLASSES + char_class
                        cost += trigram_costs[trigram]
                        state = char_class and trigram % NUM_CHAR_CLASSES**2
                        path = (character, path)
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, path
            paths = next_paths
        characters, (_, path) = [], paths[BOUNDARY_CLASS][1]
        while path:
            character, path = path
            characters.append(character)
        return "".join(reversed(characters))

    def cost(self, text: str) -> float:
        """Return the negative log probability of the text's words under the character model."""
        total, state = 0.0, BOUNDARY_CLASS
        for char_class in (
            *(_CHAR_CLASS_BYTES[ord(character)] for character in text),
            BOUNDARY_CLASS,
        ):
            total += self._costs[state * NUM_CHAR_CLASSES + char_class]
            state = (
                char_class
                and (state * NUM_CHAR_CLASSES + char_class) % NUM_CHAR_CLASSES**2
            )
        return total

    @cached_property
    def _costs(self) -> memoryview:
        """Negative log probability of each trigram's last class, with Witten-Bell interpolation."""
        counts = np.zeros((NUM_CHAR_CLASSES,) * 3, np.float32)
        counts.put(*self._table)
        probabilities = np.float32(1 / NUM_CHAR_CLASSES)
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            num_continuations = np.maximum(
                (ngram_counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
            )
            total = ngram_counts.sum(axis=-1, keepdims=True) + num_continuations
            probabilities = (ngram_counts + num_continuations * probabilities) / total
        probabilities[BOUNDARY_CLASS, BOUNDARY_CLASS, BOUNDARY_CLASS] = 1
        return memoryview(-np.log(np.maximum(probabilities.ravel(), math.exp(-30))))

    @cached_property
    def _memo(self) -> ColumnMemoizer:
        def deobfuscate_chunk(chunk):
            if not (
                _OBFUSCATION_PATTERN.search(chunk) and _LETTER_PATTERN.search(chunk)
            ):
                return chunk
            word = chunk.rstrip()
            return self.decode(word) + chunk[len(word) :]

        return ColumnMemoizer(
            lambda chunks: pa.array(map(deobfuscate_chunk, chunks), pa.large_string())
        )


def fit(docs: DataFrame) -> Deobfuscator:
    """Fit a deobfuscator on within-word character trigram counts from each row's full `text`."""

    def extract_trigrams(column):
        text = Texts.of(pc.utf8_lower(column), b"  ", b" ").raw.decode()
        classes = _CHAR_CLASS_TABLE.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ).astype(np.int32)
        first = classes[:-2]
        second = classes[1:-1]
        third = classes[2:]
        trigram_ids = (
            first * (second != BOUNDARY_CLASS) * NUM_CHAR_CLASSES + second
        ) * NUM_CHAR_CLASSES + third
        yield 0, trigram_ids[trigram_ids > 0].astype(np.int64)

    trigram_counts = count_values(
        docs.select(make_valid_utf8("text")), extract_trigrams
    ).toArrow()
    return Deobfuscator(
        trigram_counts["value"].to_numpy(), trigram_counts["count"].to_numpy()
    )


def with_deobfuscated_text(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a `restored` column with the lowercased, deobfuscated text (empty for null text)."""
    deobfuscator_bc = broadcast_value(docs, deobfuscator)

    def deobfuscate_block(column):
        texts = deobfuscator_bc.value.restore(column)
        return [texts.between(texts.bounds)]

    return annotate(
        docs,
        [make_valid_utf8("text")],
        deobfuscate_block,
        "restored string",
        MEMO_BLOCK_BYTES,
    )


def build_lattice(word: str) -> list[list[tuple[str, float]]]:
    """Return (replacement, cost) candidates per character. An empty replacement is a deletion."""
    last_pos = len(word.rstrip(".,!?;:")) - 1
    lattice = []
    for pos, character in enumerate(word):
        candidates = [(character, 0.0)]
        if character in LEET_SUBSTITUTIONS and pos <= last_pos:
            candidates = [(character, SYMBOL_WITHIN_WORD_COST)]
            candidates += [
                (letter, SUBSTITUTION_COST) for letter in LEET_SUBSTITUTIONS[character]
            ]
        elif character in SEPARATORS and 0 < pos < last_pos:
            if character not in (word[pos - 1], word[pos + 1]):
                candidates.append(("", SEPARATOR_COST))
                if character == MASK:
                    candidates += [
                        (letter, SUBSTITUTION_COST) for letter in MASKED_LETTERS
                    ]
        may_repeat = character.isalpha() or character in LEET_SUBSTITUTIONS
        if may_repeat and 0 < pos <= last_pos and character == word[pos - 1]:
            is_tripled = character * 3 in word[max(pos - 2, 0) : pos + 2]
            candidates.append(("", EXTRA_REPEAT_COST if is_tripled else DOUBLING_COST))
        lattice.append(candidates)
    return lattice


def _find_chunk_starts(texts: Texts) -> np.ndarray:
    """Return word start offsets, merging runs of three or more single-character words."""
    words = texts.runs(texts.matches(NON_WHITESPACE_BYTE_CLASS))
    ends = words.ends - (
        (words.ends - words.starts > 1)
        & texts.matches(_TRAILING_PUNCTUATION)[words.ends - 1]
    )
    is_char_start = np.append(texts.matches(_UTF8_START_BYTE_CLASS), [True] * 3)
    is_single_char = ends - words.starts <= 4
    for offset in range(1, 4):
        is_single_char &= (words.starts + offset >= ends) | ~is_char_start[
            words.starts + offset
        ]
    joins_prev = np.zeros(len(is_single_char) + 2, bool)
    joins_prev[2:-1] = (
        is_single_char[:-1] & is_single_char[1:] & (words.starts[1:] == ends[:-1] + 1)
    )
    joins_prev[1 + words.bounds] = False
    return words.starts[~(joins_prev[1:-1] & (joins_prev[:-2] | joins_prev[2:]))]
