"""Deployed classifiers turned into Spark column expressions.

A model table is small and fixed (three classes, a few dozen support
vectors). It is collected once per job, after a size check, and compiled
into literal arithmetic, so scoring runs as generated JVM code with no join
and no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.sizing import collect_bounded

Features = Callable[[int], Column]


@dataclass(frozen=True)
class LinearModel:
    """One-vs-rest linear classifier: the class maximising ``w . x + b`` wins."""

    class_ids: tuple[int, ...]
    class_names: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.weights[0])

    @staticmethod
    def from_table(model: DataFrame) -> "LinearModel":
        rows = sorted(collect_bounded(model, "linear model"), key=lambda r: r["class_id"])
        if not rows:
            raise ValueError("the linear model table is empty")
        widths = {len(r["weights"]) for r in rows}
        if len(widths) != 1:
            raise ValueError(f"model classes have weights of different widths {sorted(widths)}")
        return LinearModel(
            tuple(int(r["class_id"]) for r in rows),
            tuple(r["class_name"] for r in rows),
            tuple(tuple(float(w) for w in r["weights"]) for r in rows),
            tuple(float(r["intercept"]) for r in rows),
        )

    def scores(self, x: Features) -> list[Column]:
        out = []
        for w, b in zip(self.weights, self.intercepts):
            s = F.lit(b)
            for d, wd in enumerate(w):
                s = s + F.lit(wd) * x(d)
            out.append(s)
        return out


@dataclass(frozen=True)
class KernelSVM:
    """One-vs-one RBF SVM: each class pair votes by the sign of its decision value."""

    class_ids: tuple[int, ...]
    class_names: tuple[str, ...]
    pairs: tuple[tuple[int, int, float, float], ...]
    supports: dict

    @property
    def width(self) -> int:
        for svs in self.supports.values():
            if svs:
                return len(svs[0][0])
        return 0

    @staticmethod
    def from_tables(linear: DataFrame, support: DataFrame, pairs: DataFrame) -> "KernelSVM":
        classes = sorted(collect_bounded(linear.select("class_id", "class_name"), "class table"), key=lambda r: r[0])
        pair_rows = collect_bounded(pairs.dropDuplicates(["class_a", "class_b"]), "svm pairs")
        sv_rows = collect_bounded(support.dropDuplicates(["sv_id"]), "svm support vectors")
        ids = {int(r[0]) for r in classes}
        kept = []
        for r in sorted(pair_rows, key=lambda r: (r["class_a"], r["class_b"])):
            if r["kernel"] != "rbf":
                raise ValueError(f"unsupported kernel {r['kernel']!r}")
            if r["class_a"] not in ids or r["class_b"] not in ids:
                raise ValueError(f"pair ({r['class_a']}, {r['class_b']}) names an unknown class")
            kept.append((int(r["class_a"]), int(r["class_b"]), float(r["intercept"]), float(r["gamma"])))
        supports: dict = {(a, b): [] for a, b, _, _ in kept}
        for r in sorted(sv_rows, key=lambda r: r["sv_id"]):
            key = (int(r["class_a"]), int(r["class_b"]))
            if key in supports:
                supports[key].append((tuple(float(v) for v in r["features"]), float(r["coef"])))
        return KernelSVM(
            tuple(int(r[0]) for r in classes),
            tuple(r[1] for r in classes),
            tuple(kept),
            supports,
        )

    def votes(self, x: Features) -> list[Column]:
        votes = [F.lit(0) for _ in self.class_ids]
        index = {c: k for k, c in enumerate(self.class_ids)}
        for a, b, intercept, gamma in self.pairs:
            f = F.lit(intercept)
            for features, coef in self.supports[(a, b)]:
                sq = F.lit(0.0)
                for d, s in enumerate(features):
                    diff = x(d) - F.lit(s)
                    sq = sq + diff * diff
                f = f + F.lit(coef) * F.exp(F.lit(-gamma) * sq)
            win_a = (f > 0).cast("int")
            votes[index[a]] = votes[index[a]] + win_a
            votes[index[b]] = votes[index[b]] + (F.lit(1) - win_a)
        return votes


# Largest matrix of vectors by support vectors that a task holds at once.
CELLS = 2_000_000


def _decisions(x: np.ndarray, intercept: float, gamma: float, sv_x: np.ndarray, coef: np.ndarray) -> np.ndarray:
    """Decision value of one class pair for each row of ``x``.

    Differences are squared feature by feature, as ``KernelSVM.votes`` does:
    the expanded square would turn very large features into NaN.
    """
    squares = np.zeros((len(x), len(sv_x)))
    with np.errstate(over="ignore"):
        for feature in range(x.shape[1]):
            squares += (x[:, feature, None] - sv_x[None, :, feature]) ** 2
    return intercept + np.exp(-gamma * squares) @ coef


def kernel_vector_winners(model: KernelSVM):
    """Pandas UDF: for an ``ARRAY<ARRAY<DOUBLE>>`` column, the 0-based winning class of each vector.

    Used for nested request vectors, where a column expression would run
    inside ``transform`` (outside generated code) once per support vector.
    Here each Arrow batch is stacked into one matrix and the pairwise
    decisions of all its vectors are computed with NumPy at once. Votes and
    ties follow ``KernelSVM.votes``: a pair's first class wins when its
    decision value is positive, and equal votes go to the earlier class.
    """
    index = {c: k for k, c in enumerate(model.class_ids)}
    terms = []
    for a, b, intercept, gamma in model.pairs:
        svs = model.supports[(a, b)]
        sv_x = np.array([f for f, _ in svs], dtype=np.float64).reshape(-1, model.width)
        coef = np.array([c for _, c in svs], dtype=np.float64)
        terms.append((index[a], index[b], intercept, gamma, sv_x, coef))
    n_classes = len(model.class_ids)

    @F.pandas_udf("array<int>")
    def winners(vectors: pd.Series) -> pd.Series:
        lengths = np.array([0 if v is None else len(v) for v in vectors])
        out = [None] * len(vectors)
        if lengths.sum() == 0:
            return pd.Series([None if v is None else [] for v in vectors])
        x = np.array([list(row) for v in vectors if v is not None for row in v], dtype=np.float64)
        votes = np.zeros((len(x), n_classes), dtype=np.int64)
        for ia, ib, intercept, gamma, sv_x, coef in terms:
            f = np.concatenate([_decisions(part, intercept, gamma, sv_x, coef) for part in np.array_split(x, len(x) * len(sv_x) // CELLS + 1)])
            votes[:, ia] += f > 0
            votes[:, ib] += f <= 0
        best = np.argmax(votes, axis=1).astype(np.int32)
        start = 0
        for i, v in enumerate(vectors):
            if v is None:
                continue
            out[i] = best[start : start + len(v)].tolist()
            start += len(v)
        return pd.Series(out)

    return winners


def first_max_index(arr: Column) -> Column:
    """0-based position of the first largest value of an array; earlier positions win ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def pick(items: tuple, index: Column) -> Column:
    """``items[index]`` for a literal tuple and a 0-based index column."""
    return F.element_at(F.array(*[F.lit(v) for v in items]), index + 1)


def column_features(cols: list[str]) -> Features:
    return lambda d: F.col(cols[d])


def array_features(v: Column) -> Features:
    return lambda d: F.get(v, d)
