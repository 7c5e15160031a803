"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Each level is a graph of near neighbours over a fraction of the vectors of the
level below. A search walks greedily through the sparse upper levels and then
keeps a beam of the best candidates on the lowest one. All queries of a batch
advance together, so the work is done in array operations.
"""

from __future__ import annotations

import numpy as np

#: Neighbours per vector, one level's size relative to the next, and the beam
#: that new vectors are inserted with.
NEIGHBOURS = 16
SHRINK = 16
INSERT_BEAM = 32
_FIRST = 512
_BATCH = 1024


class GraphIndex:
    """Search for the most similar (by dot product) of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(self.vectors)
        order = np.random.default_rng(seed).permutation(n)
        sizes = [n]
        while sizes[-1] > _FIRST:
            sizes.append(max(_FIRST, sizes[-1] // SHRINK))
        #: From the sparsest level to the one with every vector: its members
        #: in order of insertion, and each vector's neighbours (-1: none).
        self.levels: list[np.ndarray] = []
        for size in reversed(sizes):
            self.levels.append(self._build(order[:size]))

    def _build(self, members: np.ndarray) -> np.ndarray:
        links = np.full((len(self.vectors), 2 * NEIGHBOURS), -1, np.int32)
        first = members[:_FIRST]
        near = self.vectors[first] @ self.vectors[first].T
        np.fill_diagonal(near, -2)
        k = min(NEIGHBOURS, len(first) - 1)
        if k > 0:
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            self._connect(links, np.repeat(first, k), first[best].ravel())
        at = len(first)
        self.levels.append(links)
        while at < len(members):
            new = members[at : at + min(_BATCH, at)]
            at += len(new)
            found, _ = self.search(self.vectors[new], INSERT_BEAM, members[0])
            # New vectors of one batch do not find each other by searching.
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -2)
            k = min(NEIGHBOURS // 2, len(new) - 1)
            own = new[np.argpartition(-among, k - 1, axis=1)[:, :k]] if k > 0 else new[:, None][:, :0]
            ends = np.concatenate([found[:, :NEIGHBOURS], own], axis=1)
            starts = np.repeat(new, ends.shape[1])
            self._connect(links, starts[ends.ravel() >= 0], ends.ravel()[ends.ravel() >= 0])
        return self.levels.pop()

    def _connect(self, links: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Link both ways. A vector with too many neighbours keeps the nearest
        half and, for the long way round, a spread of the others."""
        a, b = np.concatenate([a, b]).astype(np.int64), np.concatenate([b, a]).astype(np.int64)
        touched = np.unique(a)
        old = links[touched]
        at, slot = np.nonzero(old >= 0)
        a, b = np.concatenate([a, touched[at]]), np.concatenate([b, old[at, slot]])
        pair = np.unique(a * len(links) + b)
        a, b = pair // len(links), pair % len(links)
        near = np.einsum("ij,ij->i", self.vectors[a], self.vectors[b])
        order = np.lexsort((-near, a))
        a, b = a[order], b[order]
        start = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
        number = np.diff(np.append(start, len(a)))
        rank, width = np.arange(len(a)) - np.repeat(start, number), links.shape[1]
        half = width // 2
        spare = np.repeat(np.maximum(number - half, 1), number)
        # Beyond the nearest half, ranks are thinned out evenly.
        slot = np.where(rank < half, rank, half + (rank - half) * half // np.maximum(spare, half))
        taken = slot < width
        links[touched] = -1
        links[a[taken][::-1], slot[taken][::-1]] = b[taken][::-1]

    def search(self, queries: np.ndarray, beam: int, start: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best found for each query, best first, and their dot
        products; -1 and -2 fill up where there are fewer."""
        entry = np.full((len(queries), 1), self._top if start is None else start, np.int64)
        for level, links in enumerate(self.levels):
            wide = beam if level == len(self.levels) - 1 else 4
            entry, score = self._walk(links, queries, entry[:, :4], wide)
        return entry, score

    @property
    def _top(self) -> int:
        return int(np.flatnonzero(self.levels[0][:, 0] >= 0)[0]) if (self.levels[0] >= 0).any() else 0

    def _walk(self, links, queries, entry, beam) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        ids[:, : entry.shape[1]] = entry[:, :beam]
        score = np.full((n, beam), -2, np.float32)
        known = ids >= 0
        at = np.nonzero(known)[0]
        score[known] = np.einsum("ij,ij->i", self.vectors[ids[known]], queries[at])
        done = ~known
        seen = np.zeros((n, len(links)), bool)
        seen[at, ids[known]] = True
        live = np.arange(n)
        while len(live):
            # Every query looks at the neighbours of its best few open ones.
            open_score = np.where(done[live], -3, score[live])
            step = min(4, beam)
            best = np.argpartition(-open_score, step - 1, axis=1)[:, :step]
            usable = np.take_along_axis(open_score, best, 1) > -2.5
            live, best, usable = live[usable.any(1)], best[usable.any(1)], usable[usable.any(1)]
            if not len(live):
                break
            done[live[:, None], best] = True
            around = links[ids[live[:, None], best]]
            around[~usable] = -1
            row, flat = np.nonzero(around.reshape(len(live), -1) >= 0)
            ends = around.reshape(len(live), -1)[row, flat].astype(np.int64)
            query = live[row]
            fresh = ~seen[query, ends]
            pair = np.unique(query[fresh] * len(links) + ends[fresh])
            query, ends = pair // len(links), pair % len(links)
            seen[query, ends] = True
            near = np.einsum("ij,ij->i", self.vectors[ends], queries[query])
            better = near > score[query].min(axis=1)
            query, ends, near = query[better], ends[better], near[better]
            if not len(query):
                continue
            changed, number = np.unique(query, return_counts=True)
            place = np.arange(len(query)) - np.repeat(np.cumsum(number) - number, number)
            more = int(number.max())
            new_ids = np.full((len(changed), more), -1, np.int64)
            new_score = np.full((len(changed), more), -2, np.float32)
            row = np.repeat(np.arange(len(changed)), number)
            new_ids[row, place], new_score[row, place] = ends, near
            all_score = np.concatenate([score[changed], new_score], axis=1)
            keep = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            take = lambda old, new: np.take_along_axis(np.concatenate([old, new], axis=1), keep, 1)
            ids[changed] = take(ids[changed], new_ids)
            done[changed] = take(done[changed], new_ids < 0)
            score[changed] = np.take_along_axis(all_score, keep, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)
