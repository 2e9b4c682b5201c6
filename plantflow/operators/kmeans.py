"""k-means of daily energy curves under dynamic time warping.

MLlib's ``KMeans`` supports only Euclidean and cosine distances, so the fit
is written here on DataFrames:

* seeding is k-means++ with a partition-independent draw: each series gets
  a uniform number from ``xxhash64(seed, round, id)``, the first centre is
  the smallest draw, and each next one minimises ``-ln(u) / d^2`` over
  series at distance ``d > 0`` (an exponential race, so a series wins with
  probability proportional to ``d^2``);
* each round is one Spark job: tasks assign their series to the nearest
  centre and align them to it, one aggregate merges the barycentre sums,
  and only the k centres come back to the driver;
* the series table is hash-partitioned over the cluster's cores and
  checkpointed to the shared checkpoint folder once, so rounds spread their
  DTW work over every task and reread the series instead of recomputing
  gold, and a lost executor costs only a re-read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.exact_sums import ExactSums, total_of
from plantflow.functions.sizing import collect_bounded
from plantflow.operators import dtw
from plantflow.operators.series import spread_for_dtw
from plantflow.sources.tables import shared_root


class TooFewSeriesError(ValueError):
    """Fewer pairwise distinct series than clusters."""


def _uniform(seed: int, round_no: int, id_col: str):
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(int(round_no)), F.col(id_col))
    scale = float(1 << 53)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(scale)


def seed_centres(
    series: DataFrame, k: int = 3, seed: int = 0, id_col: str = "plant_id", spread: bool = True
) -> list[tuple]:
    """k-means++ seeds: ``[(id, values), ...]`` in choice order.

    Raises TooFewSeriesError if fewer than ``k`` series lie at non-zero DTW
    distance from each other.
    """
    base = series.select(id_col, "values")
    first = base.withColumn("_u", _uniform(seed, 0, id_col)).orderBy("_u", id_col).limit(1).collect()
    if not first:
        raise TooFewSeriesError(f"k-means needs {k} series; there are none")
    chosen = [(first[0][0], np.asarray(first[0][1], dtype=np.float64))]
    for round_no in range(1, k):
        dist = dtw.dtw_to_centres(base, [c[1] for c in chosen], None, id_col, spread)
        d2 = F.pow(F.array_min("distances"), 2)
        pick = (
            dist.where(d2 > 0)
            .select(id_col, (-F.log(_uniform(seed, round_no, id_col)) / d2).alias("_key"))
            .orderBy("_key", id_col)
            .limit(1)
            .collect()
        )
        if not pick:
            raise TooFewSeriesError(
                f"k-means needs {k} series at non-zero DTW distance from each other; found {len(chosen)}"
            )
        values = base.where(F.col(id_col) == F.lit(pick[0][0])).select("values").first()[0]
        chosen.append((pick[0][0], np.asarray(values, dtype=np.float64)))
    return chosen


@dataclass
class DTWKMeansModel:
    """Fitted centres, in label order, and the fit's history."""

    centres: list[np.ndarray]
    id_col: str = "plant_id"
    n_iter: int = 0
    objective: float = float("nan")
    history: list[float] = field(default_factory=list)
    _fit_order: list[np.ndarray] = field(default_factory=list)
    _relabel: list[int] = field(default_factory=list)

    def transform(self, series: DataFrame) -> DataFrame:
        """``(id, label, distance, centre)`` for each series."""
        cents = self._fit_order or self.centres
        relabel = self._relabel or list(range(len(cents)))
        raw = dtw.assign_to_centres(series, cents, self.id_col)
        mapping = F.array(*[F.lit(int(x)) for x in relabel])
        centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in self.centres])
        label = F.element_at(mapping, F.col("label") + 1)
        return raw.select(
            self.id_col,
            label.alias("label"),
            "distance",
            F.element_at(centre_arr, label + 1).alias("centre"),
        )


@dataclass
class DTWKMeans:
    """k-means under DTW with barycentre updates.

    Rounds stop when the mean squared distance moves by less than ``tol``
    or after ``max_iter`` rounds; then every series is assigned once more.
    Labels are renumbered so that a cluster whose least id is smaller gets
    the smaller label.
    """

    k: int = 3
    max_iter: int = 50
    tol: float = 1e-6
    seed: int = 0
    id_col: str = "plant_id"

    def fit(self, series: DataFrame, initial_centres: list | None = None) -> DTWKMeansModel:
        spark = series.sparkSession
        shared_root(spark)
        data = spread_for_dtw(series.select(self.id_col, "values"), self.id_col).checkpoint()
        if initial_centres is None:
            centres = [c[1] for c in seed_centres(data, self.k, self.seed, self.id_col, spread=False)]
        else:
            centres = [np.asarray(c, dtype=np.float64) for c in initial_centres]
        history: list[float] = []
        n_iter = 0
        for _ in range(self.max_iter):
            merged = dtw.alignment_totals(data, {0: centres}, self.id_col, spread=False)
            centres, msd, _ = dtw.collect_update(merged, centres)
            n_iter += 1
            history.append(msd)
            if len(history) > 1 and abs(history[-2] - history[-1]) < self.tol:
                break
        return _finish(data, centres, n_iter, history, self.id_col)


def _cluster_stats(assigned: DataFrame, id_col: str) -> DataFrame:
    """``(label, _least, _sq, _n)``: least id, summed squared distance and size of each cluster."""

    def run(batches):
        stats: dict = {}
        for pdf in batches:
            for label, part in pdf.groupby("label"):
                least, squares, n = stats.get(label, (part[id_col].iloc[0], ExactSums(1), 0))
                squares.add_rows(part[["distance"]].to_numpy() ** 2)
                stats[label] = (min(least, part[id_col].min()), squares, n + len(part))
        for label, (least, squares, n) in stats.items():
            parts = squares.columns()[0]
            yield pd.DataFrame({"label": [label], "_least": [least], "_parts": [parts], "_n": [n]})

    id_type = assigned.schema[id_col].dataType.simpleString()
    partial = assigned.mapInPandas(run, f"label INT, _least {id_type}, _parts ARRAY<DOUBLE>, _n BIGINT")
    merged = partial.groupBy("label").agg(
        F.min("_least").alias("_least"), F.collect_list("_parts").alias("_parts"), F.sum("_n").alias("_n")
    )
    return merged.select("label", "_least", total_of("_parts").alias("_sq"), "_n")


def _finish(data: DataFrame, centres: list, n_iter: int, history: list[float], id_col: str) -> DTWKMeansModel:
    """Assign every series once more to the final centres and number clusters by their least id."""
    final = dtw.assign_to_centres(data, centres, id_col, spread=False)
    stats = _cluster_stats(final, id_col).collect()
    least = {r["label"]: r["_least"] for r in stats}
    filled = sorted(least, key=lambda lab: least[lab])
    order = filled + [lab for lab in range(len(centres)) if lab not in least]
    relabel = [0] * len(centres)
    for new, old in enumerate(order):
        relabel[old] = new
    total_n = sum(r["_n"] for r in stats)
    objective = math.fsum(r["_sq"] for r in stats) / total_n if total_n else float("nan")
    return DTWKMeansModel(
        centres=[centres[old] for old in order],
        id_col=id_col,
        n_iter=n_iter,
        objective=objective,
        history=history,
        _fit_order=centres,
        _relabel=relabel,
    )


def fit_many(
    series: DataFrame,
    ks: list[int],
    seed: int = 0,
    max_iter: int = 50,
    tol: float = 1e-6,
    id_col: str = "plant_id",
) -> dict[int, DTWKMeansModel]:
    """``DTWKMeans(k=k, seed=seed).fit(series)`` for every ``k`` in ``ks``, in shared rounds.

    k-means++ seeds for ``k`` are the first ``k`` seeds for the largest
    ``k`` (each pick depends only on the picks before it), so one seeding
    serves all models. Each round is one Spark job that aligns every series
    to the centres of every model still moving; each model stops by its
    own rule, and its result equals a separate fit.
    """
    shared_root(series.sparkSession)
    data = spread_for_dtw(series.select(id_col, "values"), id_col).checkpoint()
    seeds = [c[1] for c in seed_centres(data, max(ks), seed, id_col, spread=False)]
    centres = {k: seeds[:k] for k in ks}
    history: dict[int, list[float]] = {k: [] for k in ks}
    active = list(ks)
    for _ in range(max_iter):
        if not active:
            break
        merged = dtw.alignment_totals(data, {k: centres[k] for k in active}, id_col, spread=False)
        limit = sum(k * (max(len(c) for c in centres[k]) + 1) for k in active)
        rows = collect_bounded(merged, "merged alignment", limit)
        for k in list(active):
            centres[k], msd, _ = dtw.update_from_rows([r for r in rows if r["model"] == k], centres[k])
            history[k].append(msd)
            if len(history[k]) > 1 and abs(history[k][-2] - history[k][-1]) < tol:
                active.remove(k)
    return {k: _finish(data, centres[k], len(history[k]), history[k], id_col) for k in ks}


def label_stability(labels: DataFrame, k: int, id_col: str = "plant_id") -> DataFrame:
    """Which series changed cluster between two fits, and the share that did.

    ``labels`` holds ``old_label`` and ``new_label`` (0 to ``k - 1``) of each
    series. Cluster numbers mean nothing across fits, so new clusters are
    first renamed, one to one, such that as many series as possible keep
    theirs; of equally good matchings the first in order is taken.
    """
    pairs = labels.groupBy("old_label", "new_label").count().collect()
    together = {(r["old_label"], r["new_label"]): r["count"] for r in pairs}

    def kept(names: tuple[int, ...]) -> int:
        return sum(together.get((old, new), 0) for new, old in enumerate(names))

    best = max(permutations(range(k)), key=kept)
    total = sum(together.values())
    renamed = F.element_at(F.array(*[F.lit(old) for old in best]), F.col("new_label") + 1)
    return labels.select(
        id_col,
        "old_label",
        renamed.alias("new_label"),
        (renamed != F.col("old_label")).alias("changed"),
        F.lit((total - kept(best)) / total if total else 0.0).alias("share_changed"),
    )


def cluster_gold(gold: DataFrame, model: DTWKMeansModel, series: DataFrame) -> DataFrame:
    """Gold rows with their plant's cluster label; plants without a series get a null label."""
    labels = model.transform(series).select("plant_id", "label")
    return gold.join(labels, "plant_id", "left").select(
        "plant_id", "country", "date", "average_irradiation", "energy_produced", "label"
    )
