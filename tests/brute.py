"""Brute-force planar helpers the tests check the Spark jobs against."""

import numpy as np


def _segments(parts):
    segs = []
    for part in parts:
        pts = [(p["x"], p["y"]) for p in part]
        if len(pts) == 1:
            pts = pts * 2
        segs += [pts[i] + pts[i + 1] for i in range(len(pts) - 1)]
    return np.array(segs, dtype=float)


def _point_seg(px, py, s):
    ax, ay, bx, by = s[:, 0], s[:, 1], s[:, 2], s[:, 3]
    ex, ey = bx - ax, by - ay
    l2 = ex * ex + ey * ey
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(l2 > 0, ((px - ax) * ex + (py - ay) * ey) / l2, 0.0)
    t = np.clip(t, 0, 1)
    return np.hypot(px - (ax + t * ex), py - (ay + t * ey))


def _seg_dist(a, b):
    """Distance matrix between segment sets a (n x 4) and b (m x 4)."""
    d = np.full((len(a), len(b)), np.inf)
    for i, (x1, y1, x2, y2) in enumerate(a):
        cand = np.minimum(_point_seg(x1, y1, b), _point_seg(x2, y2, b))
        for j in range(2):
            px, py = b[:, 2 * j], b[:, 2 * j + 1]
            ex, ey = x2 - x1, y2 - y1
            l2 = ex * ex + ey * ey
            t = np.clip(((px - x1) * ex + (py - y1) * ey) / l2, 0, 1) if l2 > 0 else np.zeros_like(px)
            cand = np.minimum(cand, np.hypot(px - (x1 + t * ex), py - (y1 + t * ey)))
        o1 = (x2 - x1) * (b[:, 1] - y1) - (y2 - y1) * (b[:, 0] - x1)
        o2 = (x2 - x1) * (b[:, 3] - y1) - (y2 - y1) * (b[:, 2] - x1)
        o3 = (b[:, 2] - b[:, 0]) * (y1 - b[:, 1]) - (b[:, 3] - b[:, 1]) * (x1 - b[:, 0])
        o4 = (b[:, 2] - b[:, 0]) * (y2 - b[:, 1]) - (b[:, 3] - b[:, 1]) * (x2 - b[:, 0])
        cand[(o1 * o2 < 0) & (o3 * o4 < 0)] = 0.0
        d[i] = cand
    return d
