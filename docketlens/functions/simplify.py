"""Douglas-Peucker ring simplification (Douglas and Peucker, 1973) with a
validity check, vectorized with numpy. Used inside pandas operators."""

from __future__ import annotations

import numpy as np


def _segment_distances(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    if length2 == 0.0:
        return np.hypot(px - ax, py - ay)
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / length2, 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def douglas_peucker(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Indices kept: both ends, plus recursively the farthest inner point of
    each run while it lies farther than ``tolerance`` (ties: lowest index)."""
    n = len(x)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        d = _segment_distances(x[i + 1:j], y[i + 1:j], x[i], y[i], x[j], y[j])
        k = int(np.argmax(d))
        if d[k] > tolerance:
            k += i + 1
            keep[k] = True
            stack.append((i, k))
            stack.append((k, j))
    return np.flatnonzero(keep)


def _orient(ax, ay, bx, by, cx, cy):
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return np.sign(v)


def _on_segment(ax, ay, bx, by, cx, cy):
    return ((np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx))
            & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by)))


def ring_self_intersects(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two non-adjacent edges of a closed ring touch or cross."""
    m = len(x) - 1
    if m < 4:
        return False
    ax, ay, bx, by = x[:-1], y[:-1], x[1:], y[1:]
    rows = max(1, 2_000_000 // m)
    for start in range(0, m - 2, rows):
        # Each edge of this chunk with all later ones but its neighbour.
        first = np.arange(start, min(start + rows, m - 2))
        later = m - 2 - first
        a = np.repeat(first, later)
        b = np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later) + a + 2
        apart = (a != 0) | (b != m - 1)
        a, b = a[apart], b[apart]
        o1 = _orient(ax[a], ay[a], bx[a], by[a], ax[b], ay[b])
        o2 = _orient(ax[a], ay[a], bx[a], by[a], bx[b], by[b])
        o3 = _orient(ax[b], ay[b], bx[b], by[b], ax[a], ay[a])
        o4 = _orient(ax[b], ay[b], bx[b], by[b], bx[a], by[a])
        proper = (o1 * o2 < 0) & (o3 * o4 < 0)
        touch = (((o1 == 0) & _on_segment(ax[a], ay[a], bx[a], by[a], ax[b], ay[b]))
                 | ((o2 == 0) & _on_segment(ax[a], ay[a], bx[a], by[a], bx[b], by[b]))
                 | ((o3 == 0) & _on_segment(ax[b], ay[b], bx[b], by[b], ax[a], ay[a]))
                 | ((o4 == 0) & _on_segment(ax[b], ay[b], bx[b], by[b], bx[a], by[a])))
        if bool(np.any(proper | touch)):
            return True
    return False


def simplify_ring(xs, ys, tolerance: float):
    """Simplified ring, or the original when the result would be invalid
    (fewer than four points, or crossing itself)."""
    x = np.asarray(xs, dtype="float64")
    y = np.asarray(ys, dtype="float64")
    if len(x) < 4:
        return x, y
    kept = douglas_peucker(x, y, tolerance)
    sx, sy = x[kept], y[kept]
    if len(sx) < 4 or ring_self_intersects(sx, sy):
        return x, y
    return sx, sy
