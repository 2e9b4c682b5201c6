"""Dynamic time warping on batches of series, vectorised with NumPy.

The recurrence, 1-based: ``D(0,0) = 0``, the rest of row and column 0 is
infinite, and ``D(i,j) = (a_i - b_j)^2 + min(D(i-1,j-1), D(i-1,j), D(i,j-1))``;
the distance is ``sqrt(D(n,m))``.

Cells on one anti-diagonal ``d = i + j`` depend only on the two previous
diagonals, so each diagonal is computed for a whole batch of pairs in one
NumPy step. Diagonals are stored indexed by ``i``, and ``b`` is read
reversed. Pairs lie along the last axis, so every step works on one
contiguous block of memory:

* ``D(i-1, j-1)`` is entry ``i-1`` of diagonal ``d-2``;
* ``D(i-1, j)`` and ``D(i, j-1)`` are entries ``i-1`` and ``i`` of diagonal ``d-1``.

Distances keep only two diagonals per pair; warping paths also keep which
neighbour each cell came from, in two bytes a cell. These functions run
inside Spark tasks (``mapInPandas``); batches are cut so that the arrays of
one batch fit a core's cache, whatever the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Float64 cells held at once by one batch of distances (8 bytes each).
CELL_BUDGET = 120_000

# Cells whose origin is held at once by one batch of warping paths (2 bytes each).
PATH_BUDGET = 4_000_000

# Pairs are batched with others whose first series differs in length by less than this.
LENGTH_STEP = 8


def pad(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Series of different lengths as the columns of a zero-padded matrix, and their lengths."""
    lengths = np.array([len(s) for s in series], dtype=np.int64)
    rows = np.zeros((len(series), max(int(lengths.max(initial=1)), 1)))
    if len(series):
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.concatenate(series)
    return np.ascontiguousarray(rows.T), lengths


def _chunks(
    la: np.ndarray, lb: np.ndarray, cells: Callable[[np.ndarray, np.ndarray], np.ndarray], budget: int
) -> Iterator[np.ndarray]:
    """Index groups of pairs of similar lengths, each within the cell budget."""
    order = np.lexsort((lb, la // LENGTH_STEP))
    start = 0
    while start < len(order):
        first = order[start]
        ahead = order[start : start + 1 + int(budget // cells(la[first] // LENGTH_STEP * LENGTH_STEP, lb[first] // 2))]
        longest = cells(np.maximum.accumulate(la[ahead]), np.maximum.accumulate(lb[ahead]))
        fits = max(1, int(np.searchsorted(longest * np.arange(1, len(ahead) + 1), budget, side="right")))
        yield ahead[:fits]
        start += fits


def _bounds(d: int, n: int, m: int, widest: int | None) -> tuple[int, int]:
    lo, hi = max(1, d - m), min(n, d - 1)
    if widest is not None:
        lo, hi = max(lo, (d - widest + 1) // 2), min(hi, (d + widest) // 2)
    return lo, hi


def _end_costs(a, b, la, lb, window=None, origins=None):
    """``D(n, m)`` of each pair, a column of ``a`` and one of ``b``.

    With ``origins``, two boolean arrays indexed by diagonal, ``i`` and pair,
    each cell's cheapest neighbour is noted there: the first array is true for
    ``(i-1, j)`` before ``(i-1, j-1)``, the second for ``(i, j-1)`` before both.
    """
    n, pairs = a.shape
    m = b.shape[0]
    b_rev = np.ascontiguousarray(b[::-1])
    out = np.full(pairs, np.inf)
    diag2, diag1, cur = (np.full((n + 1, pairs), np.inf) for _ in range(3))
    diag2[0] = 0.0
    best = np.empty((n, pairs))
    ends = la + lb
    finished = np.bincount(ends, minlength=n + m + 1) > 0
    widest = None if window is None else int(window.max())
    for d in range(2, n + m + 1):
        lo, hi = _bounds(d, n, m, widest)
        # Later diagonals read one entry beyond each end of this one.
        cur[lo - 1] = np.inf
        cur[min(hi + 1, n)] = np.inf
        if lo <= hi:
            val, low = cur[lo : hi + 1], best[: hi - lo + 1]
            before, above, left = diag2[lo - 1 : hi], diag1[lo - 1 : hi], diag1[lo : hi + 1]
            np.subtract(a[lo - 1 : hi], b_rev[m - d + lo : m - d + hi + 1], out=val)
            np.multiply(val, val, out=val)
            np.minimum(before, above, out=low)
            if origins is not None:
                np.less(above, before, out=origins[0][d, lo : hi + 1])
                np.less(left, low, out=origins[1][d, lo : hi + 1])
            np.minimum(low, left, out=low)
            np.add(val, low, out=val)
            if window is not None:
                offset = np.abs(2 * np.arange(lo, hi + 1) - d)
                val[offset[:, None] > window] = np.inf
        if finished[d]:
            done = np.flatnonzero(ends == d)
            out[done] = cur[la[done], done]
        diag2, diag1, cur = diag1, cur, diag2
    return out


def pair_distances(
    a_list: Sequence[np.ndarray],
    b_list: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    band: int | None = None,
    budget: int = CELL_BUDGET,
) -> np.ndarray:
    """``D(n,m)`` for each pair ``(a_list[left[k]], b_list[right[k]])``.

    With ``band``, a cell is allowed only if ``|i - j| <= band + |n - m|``.
    """
    a_all, a_len = pad(a_list)
    b_all, b_len = (a_all, a_len) if b_list is a_list else pad(b_list)
    la, lb = a_len[left], b_len[right]
    out = np.empty(len(left))
    for idx in _chunks(la, lb, lambda n, m: 5 * (n + 1) + 2 * m, budget):
        a = a_all[: la[idx].max()].take(left[idx], axis=1)
        b = b_all[: lb[idx].max()].take(right[idx], axis=1)
        window = None if band is None else band + np.abs(la[idx] - lb[idx])
        out[idx] = _end_costs(a, b, la[idx], lb[idx], window)
    return out


def pairs_within(series: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Positions of the pairs whose squared distance may be at most ``limit``, by lower bounds of it.

    A path pairs both first values and both last ones, and every value with
    some value of the other series, so it costs at least what the first and
    last values differ by, and what a series exceeds the other's range by.
    """
    values, lengths = pad(series)
    inside = np.arange(len(values))[:, None] < lengths
    low = np.where(inside, values, np.inf).min(axis=0)
    top = np.where(inside, values, -np.inf).max(axis=0)
    ends = np.where(lengths > 1, values[lengths - 1, np.arange(len(series))], 0.0)
    # Bounds and distances round differently; the last bits must not drop a pair.
    limit = limit * (1 + 1e-9)

    def gap(of: np.ndarray) -> np.ndarray:
        return np.square(of[left] - of[right])

    both_long = (lengths[left] > 1) & (lengths[right] > 1)
    first_last = gap(values[0]) + np.where(both_long, gap(ends), 0.0)
    kept = np.flatnonzero((gap(top) <= limit) & (gap(low) <= limit) & (first_last <= limit))
    for of, other in ((left, right), (right, left)):
        fits = []
        for start in range(0, len(kept), 1 + CELL_BUDGET // len(values)):
            some = kept[start : start + 1 + CELL_BUDGET // len(values)]
            v, q = values.take(of[some], axis=1), other[some]
            outside = np.where(inside.take(of[some], axis=1), v - np.clip(v, low[q], top[q]), 0.0)
            fits.append(some[np.square(outside).sum(axis=0) <= limit[some]])
        kept = np.concatenate(fits) if fits else kept
    return kept


def squared_distances(
    a_list: Sequence[np.ndarray],
    b_list: Sequence[np.ndarray],
    band: int | None = None,
    budget: int = CELL_BUDGET,
) -> np.ndarray:
    """``D(n,m)`` for each pair ``(a_list[k], b_list[k])``."""
    every = np.arange(len(a_list))
    return pair_distances(a_list, b_list, every, every, band, budget)


def distances_to_centres(
    series: Sequence[np.ndarray],
    centres: Sequence[np.ndarray],
    band: int | None = None,
    budget: int = CELL_BUDGET,
) -> np.ndarray:
    """DTW distances, shape (len(series), len(centres))."""
    centre, member = np.divmod(np.arange(len(centres) * len(series)), max(len(series), 1))
    sq = pair_distances(centres, series, centre, member, band, budget)
    return np.sqrt(sq.reshape(len(centres), len(series)).T)


def alignment_sums(
    centre: np.ndarray, members: Sequence[np.ndarray], budget: int = PATH_BUDGET
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Member values summed per centre position along each optimal warping path, some members at a time.

    For the centre ``a`` of length n and a member ``b`` of length m the path
    runs from (n, m) back to (1, 1); at equal costs it prefers (i-1, j-1),
    then (i-1, j), then (i, j-1). Yields the sums and counts of the ``b_j``
    paired with each ``a_i``, one row per member, and each ``D(n, m)``.
    """
    b_all, lengths = pad(members)
    n = len(centre)
    for idx in _chunks(np.full(len(members), n), lengths, lambda n, m: (n + 1) * (n + m + 1), budget):
        lb = lengths[idx]
        m, pairs = int(lb.max()), len(idx)
        b = b_all[:m].take(idx, axis=1)
        a = np.repeat(np.asarray(centre, dtype=np.float64)[:, None], pairs, axis=1)
        origins = np.zeros((2, n + m + 1, n + 1, pairs), dtype=bool)
        sq = _end_costs(a, b, np.full(pairs, n), lb, None, origins)
        from_above, from_left = origins.reshape(2, -1)
        sums, counts = np.zeros(pairs * n), np.zeros(pairs * n, dtype=np.int64)
        values = b.ravel()
        r, i, j = np.arange(pairs), np.full(pairs, n), lb.copy()
        while len(r):
            at = r * n + i - 1
            sums[at] += values[(j - 1) * pairs + r]
            counts[at] += 1
            going = np.flatnonzero((i > 1) | (j > 1))
            if len(going) < len(r):
                r, i, j = r[going], i[going], j[going]
            cell = ((i + j) * (n + 1) + i) * pairs + r
            left = from_left[cell]
            above = from_above[cell] & ~left
            i = i - ~left
            j = j - ~above
        yield sums.reshape(pairs, n), counts.reshape(pairs, n), sq
