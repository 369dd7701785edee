"""A search graph over the vectors of one shard, with pruned, diverse edges.

Distances are negative inner products for searches. Between stored vectors they
are Euclidean, after one more coordinate has given all of them the same norm:
then the nearest vector to a query is the one with the largest inner product.
All steps run on blocks of points at once.
"""

from __future__ import annotations

import numpy as np

INSERTED_TOGETHER = 512
EXPANDED_TOGETHER = 4


class GraphIndex:
    """Vectors (rows) and up to ``degree`` neighbours of each; -1 fills unused places."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray):
        self.vectors, self.neighbours = vectors, neighbours

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 32, width: int = 64, slack: float = 1.2) -> GraphIndex:
        """Insert the vectors block by block.

        A greedy search from the entry points proposes neighbours for each new
        vector. Of these, pruning keeps the nearest, drops those that are
        ``slack`` times nearer to it than to the new vector, and goes on.
        """
        norms = np.einsum("ij,ij->i", vectors, vectors)
        level = np.append(vectors, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))[:, None], axis=1).astype(np.float32)
        index = cls(level, np.full((len(level), degree), -1, dtype=np.int32))
        at = 0
        while at < len(level):
            new = np.arange(at, min(len(level), at + min(INSERTED_TOGETHER, max(at, 128))))
            if at == 0:
                pool = np.broadcast_to(new, (len(new), len(new)))
            else:
                pool, _ = index._beam(level[new], width, at, euclidean=True)
            index.neighbours[new] = index._pruned(new, pool, slack)
            index._link_back(new, slack)
            at = int(new[-1]) + 1
        index.vectors = vectors
        return index

    def _pruned(self, points: np.ndarray, pool: np.ndarray, slack: float) -> np.ndarray:
        """Up to ``degree`` diverse neighbours of each point out of its row of ``pool``."""
        degree, rows = self.neighbours.shape[1], np.arange(len(points))
        found = np.full((len(points), degree), -1, dtype=np.int32)
        members = self.vectors[pool]
        near = members @ members.transpose(0, 2, 1)
        squares = np.einsum("bnn->bn", near)
        own = self.vectors[points]
        away = squares + (own * own).sum(axis=1)[:, None] - 2 * (members @ own[:, :, None])[:, :, 0]
        away[(pool < 0) | (pool == points[:, None])] = np.inf
        spare = away.copy()
        for k in range(degree):
            best = away.argmin(axis=1)
            live = np.isfinite(away[rows, best])
            if not live.any():
                break
            found[live, k] = pool[rows, best][live]
            apart = squares + squares[rows, best][:, None] - 2 * near[rows, best]
            away[slack**2 * apart <= away] = np.inf
            away[rows, best] = np.inf
            spare[rows[live], best[live]] = np.inf
        # places that diverse neighbours leave free go to the nearest of the others
        used = (found >= 0).sum(axis=1)
        order = np.argsort(spare, axis=1)[:, :degree]
        rest = np.where(np.isfinite(np.take_along_axis(spare, order, axis=1)), np.take_along_axis(pool, order, axis=1), -1)
        for k in range(int(used.min(initial=degree)), degree):
            free = (k >= used) & (k - used < rest.shape[1])
            found[free, k] = rest[free, (k - used)[free]]
        return found

    def _link_back(self, new: np.ndarray, slack: float) -> None:
        """Make the new points neighbours of their neighbours, pruning where that makes too many."""
        degree = self.neighbours.shape[1]
        source, target = np.repeat(new, degree), self.neighbours[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        points, begins, counts = np.unique(target, return_index=True, return_counts=True)
        for i in range(0, len(points), INSERTED_TOGETHER):
            own, first, n = (x[i : i + INSERTED_TOGETHER] for x in (points, begins, counts))
            wide = np.full((len(own), int(n.max(initial=0))), -1, dtype=np.int32)
            place = np.arange(wide.shape[1])[None, :] < n[:, None]
            wide[place] = source[int(first[0]) : int(first[0]) + int(n.sum())]
            pool = np.concatenate([self.neighbours[own], wide], axis=1)
            room = (pool >= 0).sum(axis=1) <= degree
            packed = np.take_along_axis(pool, np.argsort(pool < 0, axis=1, kind="stable"), axis=1)
            self.neighbours[own[room]] = packed[room, :degree]
            if not room.all():
                self.neighbours[own[~room]] = self._pruned(own[~room], pool[~room], slack)

    def _beam(self, queries: np.ndarray, width: int, n: int, euclidean: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` of the first ``n`` points that a greedy search meets, with their distances."""
        rows = np.arange(len(queries))[:, None]

        def distance(ids: np.ndarray) -> np.ndarray:
            near = (self.vectors[ids] @ queries[:, :, None])[:, :, 0]
            return squares[ids] - 2 * near if euclidean else -near

        squares = np.einsum("ij,ij->i", self.vectors[:n], self.vectors[:n]) if euclidean else None
        entries = np.unique(np.linspace(0, n - 1, min(n, width)).astype(np.int64))
        ids = np.full((len(queries), width), -1, dtype=np.int64)
        far, done = np.full(ids.shape, np.inf, dtype=np.float32), np.zeros(ids.shape, dtype=bool)
        ids[:, : len(entries)] = entries
        far[:, : len(entries)] = distance(ids[:, : len(entries)])
        met = np.zeros((len(queries), n + 1), dtype=bool)  # the last column stands for no neighbour
        met[:, entries] = met[:, n] = True
        while True:
            waiting = np.where(done, np.inf, far)
            some = min(EXPANDED_TOGETHER, width)
            chosen = np.argpartition(waiting, some - 1, axis=1)[:, :some]
            live = np.isfinite(waiting[rows, chosen])
            if not live.any():
                return ids, far
            done[rows, chosen] = True
            step = np.where(live[:, :, None], self.neighbours[ids[rows, chosen]], -1).reshape(len(queries), -1)
            step = np.where(step < 0, n, step)
            step.sort(axis=1)
            fresh = ~met[rows, step]
            fresh[:, 1:] &= step[:, 1:] != step[:, :-1]
            met[rows, step] = True
            reach = np.where(fresh, distance(np.where(fresh, step, 0)), np.inf)
            ids, far = np.concatenate([ids, step], axis=1), np.concatenate([far, reach], axis=1)
            done = np.concatenate([done, ~fresh], axis=1)
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            ids, far, done = ids[rows, best], far[rows, best], done[rows, best]

    def search(self, queries: np.ndarray, count: int, width: int = 96) -> list[np.ndarray]:
        """About the ``count`` vectors with the largest inner product with each query, in any order."""
        found, width = [], max(width, count)
        for i in range(0, len(queries), INSERTED_TOGETHER):
            ids, far = self._beam(queries[i : i + INSERTED_TOGETHER], width, len(self.vectors))
            order = np.argsort(far, axis=1)[:, :count]
            rows = np.arange(len(ids))[:, None]
            found += [x[np.isfinite(d)] for x, d in zip(ids[rows, order], far[rows, order], strict=True)]
        return found
