"""Hashes of word shingles, computed for many texts at once.

Words are runs of letters, marks and digits, in lower case. In scripts written without spaces each
character is a word of its own, and so is every non-ASCII symbol. A word's hash is a polynomial in its bytes, taken from running sums over the whole array of
texts, so no Python code runs per word.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
IN_WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: Scripts written without spaces between words: first and last character of their blocks.
UNSPACED = [
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x19DF),  # Tai Le, New Tai Lue
    (0x1A20, 0x1AAF),  # Tai Tham
    (0x1B00, 0x1B7F),  # Balinese
    (0x2E80, 0x312F),  # Han radicals, kana, Bopomofo
    (0x31A0, 0x9FFF),  # more Bopomofo and kana, Han
    (0xA000, 0xA4CF),  # Yi
    (0xA980, 0xA9FF),  # Javanese, Myanmar
    (0xAA60, 0xAADF),  # Myanmar, Tai Viet
    (0xF900, 0xFAFF),  # Han
    (0xFF66, 0xFF9F),  # half-width kana
    (0x1AFF0, 0x1B16F),  # kana
    (0x20000, 0x3FFFF),  # Han
]
BETWEEN, INSIDE, ALONE = 0, 1, 2


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point whether it stands between words, inside one, or is one alone."""
    groups = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000))
    group = np.frombuffer(groups.encode(), np.uint8)
    kinds = np.full(len(group), INSIDE, np.uint8)
    kinds[group == ord("S")] = ALONE
    for first, last in UNSPACED:
        kinds[first : last + 1] = ALONE
    kinds[(group == ord("P")) | (group == ord("Z"))] = BETWEEN
    kinds[0x80:0xA0] = BETWEEN  # control characters, a line end among them
    kinds[0x200B] = BETWEEN  # the space without width
    return kinds


def word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 text belong to words, and which of them continue the word of the byte before."""
    word = IN_WORD[data]
    parted = np.zeros(len(data) + 1, bool)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        code = data[lead].astype(np.int32)
        size = 2 + (code >= 0xE0) + (code >= 0xF0)
        code &= 0x7F >> size
        for k in range(1, 4):
            longer = size > k
            code[longer] = code[longer] << 6 | data[lead[longer] + k] & 0x3F
        kind = character_kinds()[code]
        for k in range(4):
            longer = size > k
            word[lead[longer] + k] = kind[longer] != BETWEEN
        alone = kind == ALONE
        parted[lead[alone]] = parted[(lead + size)[alone]] = True
    return word, word[1:] & word[:-1] & ~parted[1:-1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns arrays of texts into shingle hashes; keeps tables of powers between calls."""

    def __init__(self, width: int = 5):
        self.width = width
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.ones(n, np.uint64)
            steps[1:] = BASE
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = INVERSE
            self.inverses = np.multiply.accumulate(steps)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The text number and hash of every shingle, in text order.

        A text with fewer words than the width has one shingle, one without words has none.
        """
        texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        n = int(offsets[-1] - offsets[0])
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        begins = offsets[:-1] - offsets[0]
        self._grow(n)
        word, joined = word_bytes(data)
        cuts = begins[(begins > 0) & (begins < n)]
        joined[cuts - 1] = False
        first = word.copy()
        first[1:] &= ~joined
        last = word
        last[:-1] &= ~joined
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.cumsum(BYTE_VALUES[data] * self.powers[:n])
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        words = mixed((total[ends] - before) * self.inverses[starts])
        text_of = np.searchsorted(begins, starts, "right") - 1
        counts = np.bincount(text_of, minlength=len(texts))
        place = np.arange(len(words)) - (np.cumsum(counts) - counts)[text_of]
        left = counts[text_of] - place
        head = np.flatnonzero((left >= self.width) | (place == 0))
        out = np.zeros(len(head), np.uint64)
        padded = np.concatenate([words, np.zeros(self.width, np.uint64)])
        for k in range(self.width):
            out = out * BASE + np.where(left[head] > k, padded[head + k], np.uint64(0))
        return text_of[head], mixed(out)


def counted(text_of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs in order, and how often each occurs."""
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    at = np.flatnonzero(new)
    return text_of[at], hashes[at], np.diff(np.append(at, len(hashes)))


def weighted(text_of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs in order, and their weights: 1, and more by the logarithm of how often they occur."""
    text_of, hashes, counts = counted(text_of, hashes)
    return text_of, hashes, 1 + np.log(counts)


def jaccard(shingler: Shingler, left: pa.Array, right: pa.Array) -> np.ndarray:
    """The common share of the weighted shingles of each pair of texts; 0 where neither has any.

    It sums the smaller weight of every shingle and divides by the sum of the larger ones.
    """
    sides = [weighted(*shingler.hashes(side)) for side in (left, right)]
    text_of, hashes, weights = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((hashes, text_of))
    text_of, hashes, weights = text_of[order], hashes[order], weights[order]
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1]))
    both = np.bincount(text_of[same], np.minimum(weights[same], weights[same + 1]), len(left))
    return both / np.maximum(np.bincount(text_of, weights, len(left)) - both, 1)
