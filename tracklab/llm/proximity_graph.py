"""A directed graph over vectors whose greedy walks lead to near neighbours.

Vectors join in batches: a greedy search from the entry proposes neighbours, and
pruning keeps an edge only if no kept neighbour is much nearer to its end than
the vector itself.  So edges stay few and point in different directions.  All
steps work on many vectors at once.
"""

import numpy as np

EDGES = 24
BEAM = 64
SEARCH_BEAM = 160
RELAX = 1.2
BATCH = 512
AT_ONCE = 4


class ProximityGraph:
    """Finds vectors with large inner products; holds float32 rows of one length."""

    def __init__(self, vectors: np.ndarray, edges: int = EDGES, beam: int = BEAM, seed: int = 0):
        norms = np.einsum("nd,nd->n", vectors, vectors)
        # One more coordinate gives all vectors one length, so that the nearest has the largest product.
        extra = np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))
        self.vectors = np.column_stack([vectors, extra]).astype(np.float32)
        self.edges, self.lengths = edges, np.einsum("nd,nd->n", self.vectors, self.vectors)
        n = len(vectors)
        self.links = np.full((n, edges), -1, np.int32)
        order = np.random.default_rng(seed).permutation(n)
        self.entry = order[:1] if n else order
        done = 1
        while done < n:
            batch = order[done:done + min(BATCH, max(1, done))]
            near, far = self._search(self.vectors[batch], beam)
            self.links[batch] = self._prune(batch, near, far)
            self._link_back(batch)
            done += len(batch)

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The rows found for each query, best first, -1 where there are fewer than k."""
        if not len(self.vectors):
            return np.full((len(queries), k), -1)
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        return self._search(queries, max(SEARCH_BEAM, 4 * k))[0][:, :k]

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        found = self.vectors[rows]
        apart = np.einsum("bd,bd->b", queries, queries)[:, None] - 2 * np.einsum("bd,bcd->bc", queries, found, optimize=True)
        apart += self.lengths[rows]
        return np.where(rows < 0, np.inf, apart)

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beams of rows and their distances, nearest first."""
        b = len(queries)
        rows = np.full((b, beam), -1, np.int64)
        rows[:, 0] = self.entry[0]
        far = np.full((b, beam), np.inf, np.float32)
        far[:, :1] = self._distances(queries, rows[:, :1])
        seen = rows < 0
        going = np.arange(b)
        while len(going):
            r, f, s = rows[going], far[going], seen[going]
            pick = np.argsort(s, axis=1, kind="stable")[:, :AT_ONCE]
            open_ = ~np.take_along_axis(s, pick, 1)
            np.put_along_axis(s, pick, True, 1)
            heads = np.where(open_, np.take_along_axis(r, pick, 1), -1)
            new = np.where(heads[:, :, None] < 0, -1, self.links[heads]).reshape(len(going), -1).astype(np.int64)
            r = np.concatenate([r, new], 1)
            f = np.concatenate([f, self._distances(queries[going], new)], 1)
            s = np.concatenate([s, new < 0], 1)
            # Bring equal rows together, those already seen first, and drop the others.
            order = np.argsort(r * 2 + ~s, axis=1)
            r, f, s = (np.take_along_axis(x, order, 1) for x in (r, f, s))
            again = np.zeros_like(s)
            again[:, 1:] = r[:, 1:] == r[:, :-1]
            f[again] = np.inf
            best = np.argpartition(f, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(f, best, 1), axis=1, kind="stable"), 1)
            r, f, s = (np.take_along_axis(x, best, 1) for x in (r, f, s))
            none = np.isinf(f)
            r[none], s[none] = -1, True
            rows[going], far[going], seen[going] = r, f, s
            going = going[~s.all(1)]
        return rows, far

    def _prune(self, owners: np.ndarray, rows: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Up to `edges` of the candidate rows for each owner: nearest first, in different directions."""
        out = np.full((len(owners), self.edges), -1, np.int32)
        far = np.where((rows < 0) | (rows == owners[:, None]), np.inf, far)
        found, lengths = self.vectors[rows], self.lengths[rows]
        each = np.arange(len(owners))
        for i in range(self.edges):
            best = far.argmin(1)
            alive = np.isfinite(far[each, best])
            if not alive.any():
                break
            chosen = rows[each, best]
            out[alive, i] = chosen[alive]
            apart = lengths + lengths[each, best][:, None] - 2 * np.einsum("bd,bcd->bc", found[each, best], found, optimize=True)
            far[(RELAX ** 2 * apart <= far) | (rows == chosen[:, None])] = np.inf
        return out

    def _link_back(self, batch: np.ndarray) -> None:
        """Offer each new vector to the neighbours it chose, and prune those that have too many."""
        to, by = self.links[batch].ravel(), np.repeat(batch, self.edges)
        to, by = to[to >= 0], by[to >= 0]
        order = np.argsort(to, kind="stable")
        to, by = to[order], by[order]
        targets, first = np.unique(to, return_index=True)
        nth = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
        offers = np.full((len(targets), min(int(nth.max(initial=0)) + 1, 2 * self.edges)), -1, np.int64)
        fits = nth < offers.shape[1]
        offers[np.searchsorted(targets, to[fits]), nth[fits]] = by[fits]
        for i in range(0, len(targets), BATCH):
            at = targets[i:i + BATCH]
            rows = np.concatenate([self.links[at].astype(np.int64), offers[i:i + BATCH]], 1)
            self.links[at] = self._prune(at, rows, self._distances(self.vectors[at], rows))
