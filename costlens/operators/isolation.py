"""A one-feature isolation forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008) in NumPy.

This module depends on NumPy, pandas and the standard library only: it is
shipped to executors by value with each job, so Python workers need no
installed copy of this package.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd

FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_CONTAMINATION = 0.1
FOREST_SEED = 42


def _path_norm(n: int) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (np.log(n - 1.0) + np.euler_gamma) - 2.0 * (n - 1.0) / n


def _tree_depths(values: np.ndarray, sample: np.ndarray, rng: np.random.Generator, limit: int) -> np.ndarray:
    """Path length of every value in one random isolation tree grown on ``sample``.

    With one feature, a node holds a contiguous range of the sorted sample and
    a leaf covers an interval of the value line, so the tree is grown over
    index ranges and every value finds its leaf with one ``searchsorted``.
    """
    pts = np.sort(sample)
    uppers: list[float] = []
    depths: list[float] = []
    # Frames: (first index, end index, depth, upper bound of the node's interval).
    # The right child is pushed first, so leaves come out left to right.
    stack = [(0, len(pts), 0, np.inf)]
    while stack:
        lo, hi, depth, upper = stack.pop()
        size = hi - lo
        if depth >= limit or size <= 1 or pts[lo] == pts[hi - 1]:
            uppers.append(upper)
            depths.append(depth + _path_norm(size))
            continue
        split = rng.uniform(pts[lo], pts[hi - 1])
        cut = bisect.bisect_left(pts, split, lo, hi)
        stack.append((cut, hi, depth + 1, upper))
        stack.append((lo, cut, depth + 1, split))
    leaf = np.searchsorted(np.asarray(uppers), values, side="right")
    return np.asarray(depths)[np.minimum(leaf, len(depths) - 1)]


def isolation_scores(values: np.ndarray, trees: int = FOREST_TREES, sample_size: int = FOREST_SAMPLE,
                     seed: int = FOREST_SEED) -> np.ndarray:
    """Anomaly scores in (0, 1] of a one-feature isolation forest (Liu, Ting and Zhou, 2008)."""
    n = len(values)
    if n == 0:
        return np.zeros(0)
    rng = np.random.default_rng(seed)
    psi = min(sample_size, n)
    limit = int(np.ceil(np.log2(max(psi, 2))))
    total = np.zeros(n)
    for _ in range(trees):
        sample = values[rng.choice(n, size=psi, replace=False)]
        total += _tree_depths(values, sample, rng, limit)
    mean_depth = total / trees
    norm = _path_norm(psi)
    return np.power(2.0, -mean_depth / norm) if norm > 0 else np.full(n, 0.5)


def flag_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Months of one monthly series whose score is above the series' 90th percentile.

    Input columns: any key columns, then ``month_end`` and ``cost``; the
    flagged rows keep every input column and gain ``anomaly_score``.
    """
    pdf = pdf.sort_values("month_end")
    values = pdf["cost"].astype("float64").to_numpy()
    if len(values) < 3 or np.all(values == values[0]):
        return pdf.iloc[0:0].assign(anomaly_score=pd.Series(dtype="float64"))
    scores = isolation_scores(values)
    cut = np.percentile(scores, 100.0 * (1.0 - FOREST_CONTAMINATION))
    keep = scores > cut
    out = pdf.loc[keep].copy()
    out["cost"] = values[keep]
    out["anomaly_score"] = scores[keep]
    return out
