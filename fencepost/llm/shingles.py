"""Word shingles as 63-bit hashes, computed over whole texts with NumPy."""

from __future__ import annotations

import numpy as np

SIZE = 5
#: Texts are hashed in pieces of about so many bytes, which bounds the tables of powers.
PIECE = 1 << 20

_random = np.random.default_rng(20240101)
_BYTE_CODES = _random.integers(1, 2**64, 256, np.uint64)
_PLACE_CODES = _random.integers(0, 2**63, SIZE, np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT_CODES = _random.integers(1, 2**64, SIZE, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 14), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, A-Z as a-z.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the text, so no word is cut out.
    """
    found = []
    at = 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):  # end a piece between words
            blanks = np.flatnonzero(_BLANK[np.frombuffer(text, np.uint8, offset=end)])
            end = end + int(blanks[0]) if len(blanks) else len(text)
        codes = np.frombuffer(text[at:end].translate(_LOWER), np.uint8)
        edges = np.flatnonzero(np.diff(~_BLANK[codes], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[codes] * powers(_BASE, len(codes)), out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted distinct hashes of the 5-word shingles of ``text`` (UTF-8).

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    count = len(words)
    if count == 0:
        return np.zeros(0, np.int64)
    width = min(count, SIZE)
    runs = np.full(count - width + 1, _SHORT_CODES[width - 1], np.uint64)
    for place in range(width):
        runs += words[place:count - width + 1 + place] * _PLACE_CODES[place]
    return np.unique((mixed(runs) >> np.uint64(1)).view(np.int64))
