"""NumPy kernels that run inside Spark tasks (mapInPandas / applyInPandas).

Spark partitions and shuffles the work; these functions only process one
Arrow batch or one bounded group at a time.  The module is pickled by value,
so executors do not need the package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pairwise_moments(batches, columns, centers):
    """Partial sums for pairwise-complete covariance of ``columns``, one row per task.

    For every ordered pair (a, b) over rows where both are present: count,
    sum of a, sum of a^2 and sum of a*b, on values shifted by ``centers`` so
    the sums stay well conditioned.  Yields one row holding the flattened
    k x k matrices.
    """
    k = len(columns)
    n = np.zeros((k, k))
    s = np.zeros((k, k))
    ss = np.zeros((k, k))
    sab = np.zeros((k, k))
    c = np.asarray(centers, dtype="float64")
    for pdf in batches:
        x = pdf[list(columns)].to_numpy(dtype="float64", na_value=np.nan) - c
        m = (~np.isnan(x)).astype("float64")
        x0 = np.where(m > 0, x, 0.0)
        n += m.T @ m
        s += x0.T @ m
        ss += (x0 * x0).T @ m
        sab += x0.T @ x0
    yield pd.DataFrame({"n": [n.ravel()], "s": [s.ravel()], "ss": [ss.ravel()], "sab": [sab.ravel()]})


EULER_GAMMA = 0.5772156649015329


def average_path(k):
    """Expected path length of an unsuccessful search in a binary tree of k points, c(k)."""
    k = np.asarray(k, dtype="float64")
    out = np.zeros_like(k)
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    out[k == 2] = 1.0
    return out


def grow_isolation_tree(pdf, feature_cols, seed, max_depth):
    """Grow one isolation tree on the (bounded) sample of one tree id.

    Nodes are stored in arrays: split feature (-1 for a leaf), threshold,
    left and right child and the number of sample rows that reached the node.
    A node splits on a random feature that is not constant there, at a
    uniform threshold between its minimum and maximum.
    """
    tree_id = int(pdf["tree_id"].iloc[0])
    rng = np.random.default_rng([seed, tree_id])
    x = pdf[list(feature_cols)].to_numpy(dtype="float64")
    feat, thr, left, right, size = [], [], [], [], []

    def new_node():
        for arr, v in ((feat, -1), (thr, 0.0), (left, -1), (right, -1), (size, 0)):
            arr.append(v)
        return len(feat) - 1

    root = new_node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size[node] = len(idx)
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        if go_left.all() or (~go_left).all():
            continue
        feat[node], thr[node] = f, t
        ln, rn = new_node(), new_node()
        left[node], right[node] = ln, rn
        stack.append((ln, idx[go_left], depth + 1))
        stack.append((rn, idx[~go_left], depth + 1))
    return pd.DataFrame({"tree_id": [tree_id], "feature": [feat], "threshold": [thr], "left": [left],
                         "right": [right], "size": [size]})


def walkable_tree(tree):
    """A tree's node arrays, made so that a fixed number of steps takes every row to its leaf.

    Returns the split feature, threshold and both children (side by side) per
    node, the path length that a row ending there has, and the number of steps.
    A leaf leads back to itself.
    """
    feat, thr, left, right, size = (np.asarray(a) for a in tree)
    leaf = feat < 0
    own = np.arange(len(feat))
    kids = np.column_stack([np.where(leaf, own, left), np.where(leaf, own, right)])
    depth, level, steps = np.zeros(len(feat)), np.array([0]), 0
    while len(level := level[~leaf[level]]):
        steps += 1
        level = kids[level].ravel()
        depth[level] = steps
    return np.where(leaf, 0, feat), np.where(leaf, np.inf, thr), kids.ravel(), depth + average_path(size), steps


def forest_path_lengths(x, trees):
    """Mean path length over all ``trees`` (see ``walkable_tree``) for each row of the finite values ``x``."""
    values, rows = x.ravel(), np.arange(len(x)) * x.shape[1]
    total = np.zeros(len(x))
    for feat, thr, kids, length, steps in trees:
        node = np.zeros(len(x), dtype="int64")
        for _ in range(steps):
            right = values.take(rows + feat.take(node)) >= thr.take(node)
            node = kids.take(2 * node + right)
        total += length.take(node)
    return total / len(trees)


def score_isolation_forest(batches, feature_cols, ranges, forest, sample_size, offset, key_cols):
    """Scale, zero-fill and score each Arrow batch; yields keys plus ``score_samples``.

    ``score_samples`` is ``-2^(-mean path / c(sample_size))``: lower is more
    anomalous.  ``offset`` shifts it to the raw decision score when given.
    """
    trees = [walkable_tree(t) for t in forest]
    lo = np.array([r[0] if r[0] is not None else 0.0 for r in ranges], dtype="float64")
    span = np.array([(r[1] - r[0]) if r[0] is not None and r[1] != r[0] else 1.0 for r in ranges], dtype="float64")
    norm = average_path(np.array([sample_size]))[0]
    for pdf in batches:
        raw = pdf[list(feature_cols)].to_numpy(dtype="float64", na_value=np.nan)
        x = (raw - lo) / span
        x[~np.isfinite(x)] = 0.0
        # Few enough rows at a time that their values stay in the processor's cache.
        h = np.concatenate([forest_path_lengths(x[i:i + 4096], trees) for i in range(0, len(x), 4096)]
                           or [np.zeros(0)])
        s = -np.power(2.0, -h / norm) if norm > 0 else np.full(len(x), -1.0)
        out = pdf[list(key_cols)].copy()
        out["score_samples"] = s
        out["anomaly_score_raw"] = s - offset if offset is not None else s
        yield out


def window_summary(windows, n_features):
    """Per window (L x k values, oldest first): last values, means and least-squares slopes per feature.

    ``windows`` is a sequence of L-long sequences of k-long sequences; returns
    an (n, 3k) float array in the order last, mean, slope.
    """
    if len(windows) == 0:
        return np.zeros((0, 3 * n_features))
    w = np.asarray([np.asarray([np.asarray(r, dtype="float64") for r in win]) for win in windows], dtype="float64")
    length = w.shape[1]
    pos = np.arange(length, dtype="float64") - (length - 1) / 2.0
    denom = float((pos * pos).sum()) or 1.0
    last = w[:, -1, :]
    mean = w.mean(axis=1)
    slope = np.einsum("l,nlk->nk", pos, w) / denom
    return np.concatenate([last, mean, slope], axis=1)


def random_fourier(x, weights, phases):
    """sqrt(2/D) * cos(x W + b): random features whose inner product approximates an RBF kernel."""
    d = weights.shape[1]
    return np.sqrt(2.0 / d) * np.cos(x @ weights + phases)


def rows_series(matrix):
    """A pandas Series holding one array per row of ``matrix`` (for array-valued pandas UDFs)."""
    return pd.Series(list(np.asarray(matrix, dtype="float64")))


def fourier_batch(x, weights, phases):
    """Random Fourier features of a Series of equal-length arrays."""
    mat = np.stack(x.to_numpy()).astype("float64") if len(x) else np.zeros((0, weights.shape[0]))
    return rows_series(random_fourier(mat, weights, phases))


def insensitive_sums(batches, weights, phases, coef, epsilon, floor=0.01):
    """Per task: the normal equations of a quadratic bound on the epsilon-insensitive loss at ``coef``.

    Each side of the loss is a hinge max(0, v), which (v + |v0|)^2 / (4 |v0|)
    bounds from above and touches at v0, the current value.
    """
    total = np.zeros((len(coef), len(coef) + 1))
    for pdf in batches:
        x = np.stack(pdf["x"].to_numpy()).astype("float64") if len(pdf) else np.zeros((0, weights.shape[0]))
        z = np.column_stack([random_fourier(x, weights, phases), np.ones(len(x))])
        y = pdf["label"].to_numpy(dtype="float64")
        error = y - z @ coef
        above, below = np.maximum(np.abs(error - epsilon), floor), np.maximum(np.abs(error + epsilon), floor)
        wa, wb = 0.25 / above, 0.25 / below
        pull = wa * (y - epsilon + above) + wb * (y + epsilon - below)
        total += z.T @ np.column_stack([z * (wa + wb)[:, None], pull])
    yield pd.DataFrame({"i": np.arange(len(coef)), "sums": list(total)})


def one_class_scores(batches, feature_cols, ranges, weights, phases, w, key_cols):
    """Keys plus ``w . z(x)`` for the random Fourier features z of the scaled, zero-filled readings."""
    lo = np.array([r[0] if r[0] is not None else 0.0 for r in ranges], dtype="float64")
    span = np.array([(r[1] - r[0]) if r[0] is not None and r[1] != r[0] else 1.0 for r in ranges], dtype="float64")
    for pdf in batches:
        x = (pdf[list(feature_cols)].to_numpy(dtype="float64", na_value=np.nan) - lo) / span
        x[~np.isfinite(x)] = 0.0
        z = random_fourier(x, weights, phases)
        out = pdf[list(key_cols)].copy()
        out["score"] = z @ w
        yield out


def one_class_partial(batches, feature_cols, ranges, weights, phases, w, rho):
    """Per task: count and sum of z(x) over readings with w . z(x) < rho (the margin violators), and of all."""
    lo = np.array([r[0] if r[0] is not None else 0.0 for r in ranges], dtype="float64")
    span = np.array([(r[1] - r[0]) if r[0] is not None and r[1] != r[0] else 1.0 for r in ranges], dtype="float64")
    d = weights.shape[1]
    viol = np.zeros(d)
    total = np.zeros(d)
    nv = 0
    n = 0
    for pdf in batches:
        x = (pdf[list(feature_cols)].to_numpy(dtype="float64", na_value=np.nan) - lo) / span
        x[~np.isfinite(x)] = 0.0
        z = random_fourier(x, weights, phases)
        total += z.sum(axis=0)
        n += len(z)
        if w is not None:
            m = (z @ w) < rho
            viol += z[m].sum(axis=0)
            nv += int(m.sum())
    yield pd.DataFrame({"n": [n], "nv": [nv], "total": [total], "viol": [viol]})
