"""Small in-task learners for many independent groups (one model per ticker).

A grouped map hands each group's rows to one task as a pandas frame; these
helpers fit and score one group there.  Groups are bounded (one row per
trading day of a ticker), so a group always fits in a task, and the work is
spread over all tasks by the group key.
"""

from __future__ import annotations

import numpy as np


def _split_points(x: np.ndarray, max_bins: int) -> np.ndarray:
    values = np.unique(x)
    if len(values) <= 1:
        return np.empty(0)
    if len(values) - 1 <= max_bins - 1:
        return (values[:-1] + values[1:]) / 2.0
    qs = np.quantile(x, np.arange(1, max_bins) / max_bins, method="lower")
    return np.unique(qs)


def _gini(counts: np.ndarray) -> np.ndarray:
    total = counts.sum(axis=-1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        p = np.where(total > 0, counts / np.maximum(total, 1), 0.0)
    return 1.0 - (p * p).sum(axis=-1)


def fit_tree(X: np.ndarray, y: np.ndarray, n_classes: int, max_depth: int = 5, max_bins: int = 32,
             min_instances: int = 1) -> dict:
    """Binary-split decision tree with Gini impurity on quantile split candidates.

    A node splits on the candidate with the greatest impurity decrease when
    that decrease is positive, both children have ``min_instances`` rows and
    the depth limit allows it; leaves keep their class counts.
    """
    splits = [_split_points(X[:, j], max_bins) for j in range(X.shape[1])]

    def build(idx: np.ndarray, depth: int) -> dict:
        counts = np.bincount(y[idx], minlength=n_classes).astype(float)
        node = {"counts": counts}
        n = len(idx)
        if depth >= max_depth or n < 2 * min_instances or counts.max() == n:
            return node
        parent = _gini(counts)
        best = (0.0, None, None)
        onehot = np.eye(n_classes)[y[idx]]
        for j, th in enumerate(splits):
            if len(th) == 0:
                continue
            left = X[idx, j][:, None] <= th[None, :]
            lc = left.T.astype(float) @ onehot
            rc = counts[None, :] - lc
            nl, nr = lc.sum(axis=1), rc.sum(axis=1)
            ok = (nl >= min_instances) & (nr >= min_instances)
            gain = parent - (nl / n) * _gini(lc) - (nr / n) * _gini(rc)
            gain = np.where(ok, gain, -np.inf)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-12:
                best = (float(gain[k]), j, float(th[k]))
        if best[1] is None:
            return node
        j, t = best[1], best[2]
        mask = X[idx, j] <= t
        node.update(feature=j, threshold=t, left=build(idx[mask], depth + 1), right=build(idx[~mask], depth + 1))
        return node

    return build(np.arange(len(y)), 0)


def tree_proba(tree: dict, X: np.ndarray) -> np.ndarray:
    """Class shares of the leaf that each row falls into; whole sets of rows walk down the tree together."""
    out = np.empty((len(X), len(tree["counts"])))
    waiting = [(tree, np.arange(len(X)))]
    while waiting:
        node, rows = waiting.pop()
        if "feature" in node:
            left = X[rows, node["feature"]] <= node["threshold"]
            waiting += [(node["left"], rows[left]), (node["right"], rows[~left])]
        else:
            out[rows] = node["counts"] / max(node["counts"].sum(), 1.0)
    return out


def fit_logistic(X: np.ndarray, y: np.ndarray, reg: float = 0.001, max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Binomial logistic regression with intercept, standardized features and an L2 penalty.

    Minimizes the mean log-loss plus ``reg/2 * |w|^2`` over coefficients of
    the standardized features (the intercept is not penalized) with Newton
    steps, at most ``max_iter`` of them.
    """
    mu = X.mean(axis=0)
    sd = X.std(axis=0, ddof=1) if len(X) > 1 else np.ones(X.shape[1])
    scale = np.where(sd > 0, sd, 1.0)
    Z = np.where(sd > 0, (X - mu) / scale, 0.0)
    A = np.hstack([np.ones((len(Z), 1)), Z])
    w = np.zeros(A.shape[1])
    pen = np.full(A.shape[1], reg)
    pen[0] = 0.0
    n = len(y)
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-np.clip(A @ w, -500, 500)))
        grad = A.T @ (p - y) / n + pen * w
        hess = (A.T * (p * (1 - p))) @ A / n + np.diag(pen) + 1e-12 * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < tol:
            break
    return {"w": w, "mu": mu, "scale": scale, "used": sd > 0}


def logistic_proba(model: dict, X: np.ndarray) -> np.ndarray:
    Z = np.where(model["used"], (X - model["mu"]) / model["scale"], 0.0)
    z = model["w"][0] + Z @ model["w"][1:]
    p1 = 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
    return np.column_stack([1.0 - p1, p1])
