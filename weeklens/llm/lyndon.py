"""Maximal repetitions of a sequence by way of its Lyndon words.

The longest Lyndon word that starts at a place is a byproduct of the first phase of
suffix sorting by grouping: suffixes that begin with the same such word end up in one
group. Every repetition holds a Lyndon word as long as its period, under the order of the
letters or under the reverse one, so extending these words to both sides finds them all.
"""

from __future__ import annotations

import numpy as np


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Groups of suffixes are taken from the highest to the lowest, starting with one group
    for each letter. The members of a group hand their word to the nearest suffix before
    them that is still waiting. Such suffixes move above the rest of their own group, those
    that got the word more often higher up. Where the next waiting suffix starts, the
    Lyndon word ends."""
    n = len(letters)
    values = sorted(set(letters))
    number = {v: g for g, v in enumerate(values)}
    group = [number[v] for v in letters]
    members: list[list[int]] = [[] for _ in values]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(values) - 1)), [*range(1, len(values)), -1]
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    length = [0] * n
    g = len(values) - 1
    while g >= 0:
        handed: dict[int, int] = {}
        for i in members[g]:
            if group[i] != g:
                continue
            left, right = before[i], after[i]
            length[i] = right - i
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                handed[left] = handed.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in handed.items():
            moved.setdefault((-times, group[i]), []).append(i)
        for key in sorted(moved) if len(moved) > 1 else moved:
            old, new = key[1], len(members)
            top = above[old]
            members.append(moved[key])
            below.append(old)
            above.append(top)
            above[old] = new
            if top >= 0:
                below[top] = new
            for i in moved[key]:
                group[i] = new
        g = below[g]
    return length


class CommonStretches:
    """How far a sequence agrees with itself from two places on, to the right or to the left.

    Stretches of 1, 2, 4, ... letters are numbered so that equal ones share a number; longer
    ones are compared piece by piece, from the longest down."""

    def __init__(self, letters: np.ndarray) -> None:
        _, first = np.unique(letters, return_inverse=True)
        self.names = [first.astype(np.int64)]
        width = 1
        while len(self.names[-1]) > width:
            last = self.names[-1]
            kinds, name = np.unique(last[:-width] * (last.max() + 1) + last[width:], return_inverse=True)
            if len(kinds) == len(name):
                break  # no longer stretch occurs twice
            self.names.append(name.astype(np.int64))
            width *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common stretch from ``a`` and from ``b`` > a on."""
        return self._walk(a, b, 1)

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common stretch that ends before ``a`` and before ``b`` > a."""
        return self._walk(a, b, -1)

    def _walk(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            name, width = self.names[k], 1 << k
            while True:
                x, y = (a + done, b + done) if way > 0 else (a - done - width, b - done - width)
                fits = (x >= 0) & (y < len(name))
                fits[fits] = name[x[fits]] == name[y[fits]]
                if not fits.any():
                    break
                done[fits] += width
                if k < len(self.names) - 1:
                    break  # twice this width would have fitted above
        return done


def repetitions(parts: list[np.ndarray], times: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(part, start, length, period) of all maximal repetitions in each of ``parts``, in order.

    A repetition has its smallest period at least ``times`` (2 or more) times and ``least``
    letters or more, and its neighbours would break the period."""
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    sizes = np.array([len(p) for p in parts])
    _, letters = np.unique(np.concatenate(parts), return_inverse=True)
    starts = np.cumsum(sizes + 1) - sizes - 1
    line = np.full(int(sizes.sum()) + len(parts), -1, np.int64)
    line[np.arange(len(letters)) + np.repeat(np.arange(len(parts)), sizes)] = letters
    gaps = np.flatnonzero(line < 0)
    line[gaps] = letters.max() + 1 + np.arange(len(gaps))  # every gap is a letter of its own
    places, rising, falling = [], [], []
    for start, own in zip(starts, np.split(letters, np.cumsum(sizes)[:-1]), strict=True):
        places.append(np.arange(start, start + len(own)))
        rising.append(np.array(lyndon_lengths(own.tolist()), np.int64))
        falling.append(np.array(lyndon_lengths((-own).tolist()), np.int64))
    at, period, other = np.concatenate(places), np.concatenate(rising), np.concatenate(falling)
    new = other != period
    at, period = np.concatenate([at, at[new]]), np.concatenate([period, other[new]])
    common = CommonStretches(line)
    end = at + period + common.ahead(at, at + period)
    start = at - common.behind(at, at + period)
    long = end - start >= np.maximum(times * period, least)
    start, period, end = np.unique(np.stack([start[long], period[long], end[long]]), axis=1)
    part = np.searchsorted(starts, start, side="right") - 1
    return part, start - starts[part], end - start, period
