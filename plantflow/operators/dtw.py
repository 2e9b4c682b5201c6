"""DTW distances, nearest-centre assignment and barycentre updates on Spark.

Series live in a DataFrame ``(id, values ARRAY<DOUBLE>)``. Centres are a
handful of short arrays (k of them, each as long as one series), so they
travel to the tasks inside the ``mapInPandas`` closure, like the centres of
MLlib's k-means; there is no join. Each task computes the DTW recurrence
for its batch of series with the NumPy kernels of
``plantflow.functions.dtw_kernels`` and sums the aligned values of its
members, so the only shuffle moves one row per task and centre position.

Those sums are exact (``plantflow.functions.exact_sums``), so the new centres
do not depend on how rows are partitioned or ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.exact_sums import ExactSums, total_of
from plantflow.functions.shipping import ship_package
from plantflow.functions.sizing import collect_bounded
from plantflow.operators.series import spread_for_dtw


def _id_type(series: DataFrame, id_col: str) -> str:
    return series.schema[id_col].dataType.simpleString()


def _as_arrays(centres: Sequence) -> list[np.ndarray]:
    out = [np.asarray(c, dtype=np.float64) for c in centres]
    if not out:
        raise ValueError("at least one centre is needed")
    if any(len(c) == 0 for c in out):
        raise ValueError("a centre must hold at least one value")
    return out


def reference_series(series: DataFrame, k: int = 3, id_col: str = "plant_id") -> list[tuple]:
    """The ``(id, values)`` of the ``k`` smallest ids that have a series."""
    rows = series.select(id_col, "values").orderBy(id_col).limit(k).collect()
    return [(r[0], np.asarray(r[1], dtype=np.float64)) for r in rows]


def dtw_to_centres(
    series: DataFrame,
    centres: Sequence,
    band: int | None = None,
    id_col: str = "plant_id",
    spread: bool = True,
) -> DataFrame:
    """``(id, distances)``: the DTW distance of each series to each centre, in centre order.

    With ``spread``, series are first hash-partitioned over the cluster's
    cores (``spread_for_dtw``); callers whose series are already spread and
    checkpointed pass ``False``.
    """
    ship_package(series.sparkSession)
    cents = _as_arrays(centres)
    if spread:
        series = spread_for_dtw(series.select(id_col, "values"), id_col)

    def run(batches):
        import pandas as pd

        from plantflow.functions.dtw_kernels import distances_to_centres

        for pdf in batches:
            if len(pdf) == 0:
                continue
            vals = [np.asarray(v, dtype=np.float64) for v in pdf["values"]]
            dist = distances_to_centres(vals, cents, band)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "distances": list(dist)})

    schema = f"{id_col} {_id_type(series, id_col)}, distances ARRAY<DOUBLE>"
    return series.select(id_col, "values").mapInPandas(run, schema)


def dtw_distances(
    series: DataFrame,
    references: Sequence[tuple],
    band: int | None = None,
    id_col: str = "plant_id",
    ref_col: str = "ref_plant_id",
) -> DataFrame:
    """One row per series and reference: ``(id, ref_id, distance)``.

    ``references`` are ``(ref_id, values)`` pairs; with ``band`` the warping
    path keeps within ``band + |n - m|`` of the diagonal.
    """
    ids = [r[0] for r in references]
    dist = dtw_to_centres(series, [r[1] for r in references], band, id_col)
    ref_ids = F.array(*[F.lit(i).cast(_id_type(series, id_col)) for i in ids])
    return dist.select(id_col, F.posexplode("distances").alias("_pos", "distance")).select(
        id_col,
        F.element_at(ref_ids, F.col("_pos") + 1).alias(ref_col),
        "distance",
    )


def assign_to_centres(
    series: DataFrame, centres: Sequence, id_col: str = "plant_id", spread: bool = True
) -> DataFrame:
    """``(id, label, distance)``: nearest centre by DTW, equal distances to the smaller label."""
    dist = dtw_to_centres(series, centres, None, id_col, spread)
    d = F.col("distances")
    return dist.select(
        id_col,
        (F.array_position(d, F.array_min(d)) - 1).cast("int").alias("label"),
        F.array_min(d).alias("distance"),
    )


def _summed_alignment(members: DataFrame, align: Callable, keys_ddl: str) -> DataFrame:
    """``(keys, pos, total, n)``: aligned member values summed per key and centre position.

    ``align`` takes a batch and yields ``(key tuple, sums, counts, squared
    distances)`` for some members of one key at a time, a row per member.
    ``pos = -1`` carries the squared distances and the number of members.
    """
    keys = [column.split()[0] for column in keys_ddl.split(", ")]

    def run(batches):
        import pandas as pd

        merged: dict = {}
        for pdf in batches:
            for key, sums, counts, sq in align(pdf):
                if key not in merged:
                    width = sums.shape[1] + 1
                    merged[key] = (ExactSums(width), np.zeros(width, dtype=np.int64))
                merged[key][0].add_rows(np.column_stack([sq, sums]))
                merged[key][1][:] += np.append(len(sq), counts.sum(axis=0))
        for key, (totals, n) in merged.items():
            columns = dict(zip(keys, key))
            yield pd.DataFrame({**columns, "pos": np.arange(-1, len(n) - 1), "parts": totals.columns(), "n": n})

    partial = members.mapInPandas(run, f"{keys_ddl}, pos INT, parts ARRAY<DOUBLE>, n BIGINT")
    return partial.groupBy(*keys, "pos").agg(F.collect_list("parts").alias("parts"), F.sum("n").alias("n")).select(
        *keys, "pos", total_of("parts").alias("total"), "n"
    )


def alignment_totals(
    series: DataFrame, centre_sets: dict[int, Sequence], id_col: str = "plant_id", spread: bool = True
) -> DataFrame:
    """``(model, label, pos, total, n)``: each model's members aligned to their nearest centre and summed.

    ``centre_sets`` maps a model number to its centres. Each task reads its
    series once and aligns them to every model, so fitting several k-means
    models together costs one Spark job per round, not one per model. ``total``
    and ``n`` sum and count the member values that the optimal warping paths
    pair with a centre position; ``pos = -1`` carries the squared distances,
    from which the clustering objective follows.
    """
    ship_package(series.sparkSession)
    sets = {int(m): _as_arrays(c) for m, c in centre_sets.items()}
    if spread:
        series = spread_for_dtw(series.select(id_col, "values"), id_col)

    def align(pdf):
        from plantflow.functions.dtw_kernels import alignment_sums, distances_to_centres

        vals = [np.asarray(v, dtype=np.float64) for v in pdf["values"]]
        for m, cents in sets.items():
            label = np.argmin(distances_to_centres(vals, cents), axis=1)
            for c in np.unique(label):
                for aligned in alignment_sums(cents[c], [vals[i] for i in np.flatnonzero(label == c)]):
                    yield (m, int(c)), *aligned

    return _summed_alignment(series.select("values"), align, "model INT, label INT")


def barycentre_step(series: DataFrame, centres: Sequence, id_col: str = "plant_id") -> DataFrame:
    """One barycentre update: ``(label, pos, value)`` for every centre position.

    Members are the series nearest to each centre; a centre with no member
    keeps its values.
    """
    new, _, _ = collect_update(alignment_totals(series, {0: centres}, id_col), centres)
    return series.sparkSession.createDataFrame(
        [(label, pos, float(v)) for label, centre in enumerate(new) for pos, v in enumerate(centre)],
        "label INT, pos INT, value DOUBLE",
    )


def collect_update(merged: DataFrame, centres: Sequence) -> tuple[list[np.ndarray], float, np.ndarray]:
    """New centres, mean squared distance and member counts from a merged alignment.

    The merged table has at most ``k * (longest centre + 1)`` rows.
    """
    cents = _as_arrays(centres)
    limit = len(cents) * (max(len(c) for c in cents) + 1)
    return update_from_rows(collect_bounded(merged, "merged alignment", limit), cents)


def update_from_rows(rows: list, centres: Sequence) -> tuple[list[np.ndarray], float, np.ndarray]:
    """``collect_update`` on merged-alignment rows already on the driver."""
    cents = _as_arrays(centres)
    k = len(cents)
    new = [c.copy() for c in cents]
    members = np.zeros(k, dtype=np.int64)
    total_sq = 0.0
    for r in rows:
        if r["pos"] < 0:
            total_sq += r["total"]
            members[r["label"]] = r["n"]
        else:
            new[r["label"]][r["pos"]] = r["total"] / r["n"]
    n = int(members.sum())
    msd = total_sq / n if n else float("nan")
    return new, msd, members


def _group_alignment(members: DataFrame, centres: dict, group_col: str) -> DataFrame:
    """``(group, pos, total, n)``: each group's members aligned to its centre and summed."""
    ship_package(members.sparkSession)
    cents = {g: np.asarray(c, dtype=np.float64) for g, c in centres.items()}
    group_type = members.schema[group_col].dataType.simpleString()

    def align(pdf):
        from plantflow.functions.dtw_kernels import alignment_sums

        for g, part in pdf.groupby(group_col):
            for aligned in alignment_sums(cents[g], [np.asarray(v, dtype=np.float64) for v in part["values"]]):
                yield (g,), *aligned

    return _summed_alignment(members.select(group_col, "values"), align, f"{group_col} {group_type}")


def group_barycentres(
    members: DataFrame,
    initial: dict,
    group_col: str,
    max_steps: int = 10,
    rel_tol: float = 1e-6,
) -> dict:
    """Refine one centre per group by barycentre steps over all of the group's members.

    ``initial`` maps each group to its starting centre. Each step aligns every
    member to its group's centre and averages the aligned values (one Spark
    job; only the centres reach the driver). A group stops when its inertia
    (mean squared DTW distance to the centre) falls by less than ``rel_tol``
    of its previous value, or after ``max_steps`` steps. Returns
    ``{group: (centre, inertia)}`` for the final centres.
    """
    centres = {g: np.asarray(c, dtype=np.float64) for g, c in initial.items()}
    previous: dict = {}
    final: dict = {}
    for step in range(max_steps + 1):
        active = [g for g in centres if g not in final]
        if not active:
            break
        part = members.where(F.col(group_col).isin(active))
        merged = _group_alignment(part, {g: centres[g] for g in active}, group_col)
        limit = len(active) * (max(len(centres[g]) for g in active) + 1)
        rows = collect_bounded(merged, "group barycentres", limit)
        proposal = {g: centres[g].copy() for g in active}
        inertia = {}
        for r in rows:
            g = r[group_col]
            if r["pos"] < 0:
                inertia[g] = r["total"] / r["n"]
            else:
                proposal[g][r["pos"]] = r["total"] / r["n"]
        for g in active:
            cur = inertia.get(g, 0.0)
            if step > 0 and (previous[g] - cur < rel_tol * previous[g] or step == max_steps):
                final[g] = (centres[g], cur)
                continue
            previous[g] = cur
            centres[g] = proposal[g]
    return final
