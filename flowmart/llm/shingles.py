"""Sets of hashed word shingles, computed with numpy from the bytes of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
PIECE = 1 << 20
_BREAK = re.compile(rb"[\t-\r ]")
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones end up far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
_PLACE = mix(np.arange(1001, 1001 + 64, dtype=np.uint64)) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, count: int) -> np.ndarray:
    if len(_powers[name]) < count:
        steps = np.full(2 * count, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:count]


def _pieces(raw: bytes) -> Iterator[bytes]:
    """``raw`` in pieces of about :data:`PIECE` bytes that start and end with white space, as ``raw`` does."""
    at = 0
    while len(raw) - at > PIECE and (cut := _BREAK.search(raw, at + PIECE)):
        yield raw[at : cut.end()]
        at = cut.start()
    yield raw[at:]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased; words are runs without ASCII white space.

    A word's hash is its polynomial in powers of one odd number, read off
    running sums over the text. Long texts are hashed piece by piece, which
    bounds the memory held.
    """
    found = [_hashes(np.frombuffer(piece, np.uint8)) for piece in _pieces(f" {text} ".encode("utf-8", "replace"))]
    return found[0] if len(found) == 1 else np.concatenate(found)


def _hashes(raw: np.ndarray) -> np.ndarray:
    raw = _LOWER[raw]
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum(_BYTE[raw] * _power("up", _STEP, len(raw)))
    down = _power("down", pow(_STEP, -1, _MASK + 1), len(raw))
    return mix((sums[ends - 1] - sums[starts - 1]) * down[starts])


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs += hashes[k : k + len(runs)] * _PLACE[k]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id that equal sets share; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = np.array([np.add.reduce(mix(shingles)), np.bitwise_xor.reduce(shingles)], np.uint64)
    return int(mix(total * _PLACE[:2]).sum().astype(np.uint64).view(np.int64)) or 1
