"""Vectorised word hashing shared by the text operators.

Texts are hashed in slices of a few hundred thousand characters, so a task's memory follows the slice
(or the single longest text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

SLICE_CHARS = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_CAPITALS = bytes(range(0x41, 0x5B))
#: Byte tables: white space to blanks; the same with ASCII capitals folded; all but letters and digits to blanks.
_EXACT = bytes.maketrans(_SPACES, b" " * len(_SPACES))
_FOLDED = _EXACT.translate(bytes.maketrans(_CAPITALS, _CAPITALS.lower()))
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 0x20 for b in _FOLDED)
TABLES = {"exact": _EXACT, "folded": _FOLDED, "letters": _LETTERS}
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG = 64


class Words(NamedTuple):
    """The words of several texts in order.

    hashes: one 64-bit hash a word. first: the place of each text's first word, and the
    end. start, length: the word's bytes in data."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray
    data: bytes

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h *= _MIX
    h ^= h >> np.uint64(29)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` characters each; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: Sequence[str | None], kind: str = "exact") -> Words:
    """Hash every word of ``texts``; a null text has none.

    ``exact``: runs without ASCII white space, as they are. ``folded``: the same, equal
    whatever the case of ASCII letters. ``letters``: lower-case runs of letters and digits."""
    if kind == "letters":
        texts = [t if t is None or t.isascii() else t.lower() for t in texts]
    parts = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts])
    source = b"\n".join(parts) + b"\n"
    data = source.translate(TABLES[kind]) + bytes(8)
    word = np.frombuffer(data, dtype=np.uint8)[:len(source)] != 0x20
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    if len(word) and word[0]:
        edges = np.concatenate([[0], edges])
    start, stop = edges[::2], edges[1::2]
    first = np.concatenate([[0], np.searchsorted(start, ends)]).astype(np.int64)
    length = stop - start
    eight = np.ndarray((len(source),), dtype="<u8", buffer=data, strides=(1,))
    h = mix((eight[start] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _STEP)
    for at in range(8, _LONG, 8):
        more = np.flatnonzero(length > at)
        if not len(more):
            break
        h[more] = mix(h[more] * _STEP + (eight[start[more] + at] & _FIRST_BYTES[np.minimum(length[more] - at, 8)]))
    for i in np.flatnonzero(length > _LONG):
        h[i] = int.from_bytes(blake2b(data[start[i]:stop[i]], digest_size=8).digest(), "little")
    return Words(h, first, start, length, source)


def windows(hashes: np.ndarray, width: int, salt: int = 1) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words, at the place of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    block, size, power = mix(hashes + np.uint64(salt)), 1, np.array([(salt * 0x2545F4914F6CDD1D | 1) % 2**64], np.uint64)
    out, done, left = None, 0, width
    while left:
        if left & 1:
            piece = block[done:done + n]
            out = piece.copy() if out is None else out * power + piece
            done += size
        left >>= 1
        if left:
            block = block[:-size] * power + block[size:]
            power, size = power * power, size * 2
    return mix(out)


def inside(first: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which window places lie within one text."""
    n = max(0, total - width + 1)
    ok = np.ones(n, dtype=bool)
    for shift in range(1, width):
        edge = first[1:-1] - shift
        ok[edge[(edge >= 0) & (edge < n)]] = False
    return ok


def sequence_hashes(w: Words, salt: int = 1) -> np.ndarray:
    """One 64-bit hash of each text's whole word sequence; 0 for a text without words."""
    out = np.zeros(len(w.first) - 1, np.uint64)
    count = np.diff(w.first)
    if len(w.hashes):
        place = np.arange(len(w.hashes)) - np.repeat(w.first[:-1], count)
        powers = np.multiply.accumulate(np.full(int(count.max()), _STEP))
        some = np.flatnonzero(count)
        out[some] = mix(np.add.reduceat(mix(w.hashes + np.uint64(salt)) * powers[place], w.first[some]) + count[some].astype(np.uint64))
    return out


def shingles(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed runs of ``width`` words of each text, and the place of each text's first.

    A text with fewer words has one run of all its words; one without words has none."""
    at = np.flatnonzero(inside(w.first, width, len(w.hashes)))
    values, own = windows(w.hashes, width)[at], np.searchsorted(w.first, at, side="right") - 1
    count = np.diff(w.first)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        values, own = np.concatenate([values, sequence_hashes(w)[short]]), np.concatenate([own, short])
        order = np.argsort(own, kind="stable")
        values, own = values[order], own[order]
    return values, np.searchsorted(own, np.arange(len(count) + 1))
