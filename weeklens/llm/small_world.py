"""Hierarchical navigable small-world graphs of unit vectors, built and searched in batches.

Every layer holds the first vectors of the one below, a sixteenth of it, so a search
starts among few vectors and descends. All vectors of a batch move one step at a time.
"""

from __future__ import annotations

import io

import numpy as np

DEGREE = 12
_SHRINK = 16
_BATCH = 4096
_ROWS = 1024
_STEPS = 6


def _best(ids: np.ndarray, near: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    if ids.shape[1] > n:
        pick = np.argpartition(-near, n - 1, axis=1)[:, :n]
        ids, near = np.take_along_axis(ids, pick, 1), np.take_along_axis(near, pick, 1)
    return ids, near


class SmallWorld:
    """``vectors``: float32 unit vectors in random order; ``layers``: for each layer, top
    first, the neighbours of each of its vectors (-1: none)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 16) -> SmallWorld:
        sizes = [len(vectors)]
        while sizes[-1] > _ROWS:
            sizes.append(sizes[-1] // _SHRINK)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph._add_layer(size, beam)
        return graph

    def _add_layer(self, size: int, beam: int) -> None:
        links = np.full((size, 2 * DEGREE), -1, np.int32)
        self.layers.append(links)
        done = 0
        while done < size:
            stop = min(size, done + (min(_BATCH, max(done // 4, _ROWS)) if done else max(_ROWS, size // _SHRINK)))
            fresh = self.vectors[done:stop]
            found = []
            for at in range(0, len(fresh), _ROWS):
                q = fresh[at:at + _ROWS]
                near = q @ fresh.T
                near[np.arange(len(q)), at + np.arange(len(q))] = -2
                ids, near = _best(np.broadcast_to(np.arange(done, stop), near.shape), near, DEGREE)
                if done:
                    old, old_near = self.search(q, beam)
                    ids, near = np.concatenate([ids, old], 1), np.concatenate([near, old_near], 1)
                found.append(self._spread(done + at + np.arange(len(q)), ids, near, DEGREE))
            chosen = np.concatenate(found)
            links[done:stop, :DEGREE] = chosen
            self._link_back(links, np.arange(done, stop), chosen)
            done = stop

    def _spread(self, own: np.ndarray, ids: np.ndarray, near: np.ndarray, n: int) -> np.ndarray:
        """Up to ``n`` neighbours of each vector that lie in different directions: one closer
        to a chosen neighbour than to the vector itself comes after all others."""
        order = np.argsort(-near, axis=1)[:, :3 * DEGREE]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        usable = (near > -1.5) & (ids >= 0) & (ids != own[:, None])
        v = self.vectors[ids]
        between = v @ v.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            kept[:, k] = usable[:, k] & ~(kept[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
        rank = np.argsort(np.where(kept, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :n]
        out = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, n - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else np.zeros(0, int)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        few = place < 2 * DEGREE
        nodes = target[first]
        row = np.searchsorted(nodes, target[few])
        for at in range(0, len(nodes), _ROWS):
            some, here = nodes[at:at + _ROWS], (row >= at) & (row < at + _ROWS)
            extra = np.full((len(some), 2 * DEGREE), -1, np.int64)
            extra[row[here] - at, place[few][here]] = source[few][here]
            extra[(extra[:, :, None] == links[some][:, None, :]).any(axis=2)] = -1
            both = np.concatenate([links[some], extra], 1)
            near_both = np.where(both >= 0, (self.vectors[both] @ self.vectors[some][:, :, None])[:, :, 0], -2)
            links[some] = self._spread(some, both, near_both, 2 * DEGREE)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, cosines) of about the ``beam`` nearest vectors to each query, unordered; -1: none."""
        top = len(self.layers[0])
        near = queries @ self.vectors[:top].T
        ids, near = _best(np.broadcast_to(np.arange(top), near.shape), near, min(beam, top))
        for k, links in enumerate(self.layers[1:], 1):
            ids, near = self._walk(queries, links, ids, near, beam if k == len(self.layers) - 1 else min(beam, DEGREE))
        return ids, near

    def _walk(self, queries: np.ndarray, links: np.ndarray, ids: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the best vectors found so far until none of the ``beam`` best is left to follow."""
        ids, near = _best(ids, near, beam)
        pad = ((0, 0), (0, beam - ids.shape[1]))
        ids, near = np.pad(ids, pad, constant_values=-1).astype(np.int64), np.pad(near, pad, constant_values=-2)
        waiting = ids >= 0
        active = np.arange(len(queries))
        while len(active):
            a_ids, a_near, a_wait = ids[active], near[active], waiting[active]
            pick = np.argpartition(-np.where(a_wait, a_near, -3), _STEPS - 1, axis=1)[:, :_STEPS]
            follow = np.where(np.take_along_axis(a_wait, pick, 1), np.take_along_axis(a_ids, pick, 1), -1)
            np.put_along_axis(a_wait, pick, False, 1)
            more = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(active), -1)
            more.sort(axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            row, col = np.nonzero(more >= 0)
            cosine = np.einsum("nd,nd->n", self.vectors[more[row, col]], queries[active[row]])
            better = cosine > a_near.min(axis=1)[row]
            row, col, cosine = row[better], col[better], cosine[better]
            fresh = ~(a_ids[row] == more[row, col][:, None]).any(axis=1)
            row, col, cosine = row[fresh], col[fresh], cosine[fresh]
            found = np.full(more.shape, -2, near.dtype)
            found[row, col] = cosine
            all_near = np.concatenate([a_near, found], 1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = a_near = np.take_along_axis(all_near, best, 1)
            ids[active] = np.where(a_near > -1.5, np.take_along_axis(np.concatenate([a_ids, more], 1), best, 1), -1)
            open_ = np.concatenate([a_wait, found > -1.5], 1)
            waiting[active] = a_wait = np.take_along_axis(open_, best, 1)
            active = active[a_wait.any(axis=1)]
        return ids, near

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, self.vectors, *self.layers)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        with np.load(io.BytesIO(data)) as parts:
            vectors, *layers = (parts[name] for name in parts.files)
        return cls(vectors, layers)
