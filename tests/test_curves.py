"""Daily series, DTW distances, barycentre steps and DTW k-means."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantflow.operators import dtw, kmeans, series
from plantflow.plans import curve_jobs
from plantflow.plans.rollup_jobs import gold_table

SERIES_DDL = "plant_id BIGINT, values ARRAY<DOUBLE>"


def brute_dtw(a, b):
    """Squared DTW by enumerating every warping path."""
    n, m = len(a), len(b)
    best = np.inf

    def walk(i, j, acc):
        nonlocal best
        acc += (a[i] - b[j]) ** 2
        if acc >= best:
            return
        if i == n - 1 and j == m - 1:
            best = acc
            return
        if i + 1 < n and j + 1 < m:
            walk(i + 1, j + 1, acc)
        if i + 1 < n:
            walk(i + 1, j, acc)
        if j + 1 < m:
            walk(i, j + 1, acc)

    walk(0, 0, 0.0)
    return best


def make_series(spark, rows):
    return spark.createDataFrame([(k, [float(x) for x in v]) for k, v in rows], SERIES_DDL)


def test_documented_distances(spark):
    s = make_series(spark, [(1, [1, 2, 2, 3]), (2, [2, 3, 4]), (3, [3, 4]), (4, [0, 1, 0, 0])])
    refs = [(10, np.array([1.0, 2, 3])), (11, np.array([0.0])), (12, np.array([0.0, 0, 1, 0]))]
    got = {(r.plant_id, r.ref_plant_id): r.distance for r in dtw.dtw_distances(s, refs).collect()}
    assert got[(1, 10)] == 0.0
    assert got[(2, 10)] == pytest.approx(2**0.5)
    assert got[(3, 11)] == pytest.approx(5.0)
    assert got[(4, 12)] == 0.0


def test_distances_match_brute_force_and_are_symmetric(spark):
    rng = np.random.default_rng(7)
    rows = [(k, rng.integers(0, 9, size=rng.integers(1, 7)).tolist()) for k in range(12)]
    s = make_series(spark, rows)
    refs = [(k, np.array(v, dtype=float)) for k, v in rows[:3]]
    got = {(r.plant_id, r.ref_plant_id): r.distance for r in dtw.dtw_distances(s, refs).collect()}
    for (pid, v), (rid, ref) in itertools.product(rows, refs):
        assert got[(pid, rid)] == pytest.approx(brute_dtw(np.array(v, float), ref) ** 0.5)
    for a, b in itertools.combinations(range(3), 2):
        assert got[(a, b)] == got[(b, a)]


def test_banded_distance_bounds(spark, sf001):
    plain = {(r.plant_id, r.ref_plant_id): r.distance for r in curve_jobs.dtw_distances_job(spark, sf001).collect()}
    banded = {(r.plant_id, r.ref_plant_id): r.distance for r in curve_jobs.banded_dtw_distances_job(spark, sf001).collect()}
    assert plain.keys() == banded.keys()
    for k, d in plain.items():
        assert np.isfinite(banded[k]) and banded[k] >= d - 1e-9 * max(1.0, d)


def test_barycentre_example(spark):
    s = make_series(spark, [(1, [1, 2, 2, 3]), (2, [2, 3, 4])])
    rows = dtw.barycentre_step(s, [[1.0, 2.0, 3.0], [100.0]]).collect()
    got = {(r.label, r.pos): r.value for r in rows}
    assert got[(0, 0)] == pytest.approx(1.5)
    assert got[(0, 1)] == pytest.approx(2.0)
    assert got[(0, 2)] == pytest.approx(10 / 3)
    assert got[(1, 0)] == 100.0


FIXTURE = [
    (1, [0, 0, 9, 0, 0]),
    (2, [0, 9, 0, 0]),
    (3, [5, 5, 5, 5, 5]),
    (4, [7, 7, 7, 7, 7]),
    (5, [20, 22, 24, 26, 28]),
    (6, [20, 20, 22, 24, 26, 28]),
]


def test_kmeans_fixture_from_given_centres(spark):
    s = make_series(spark, FIXTURE)
    start = [FIXTURE[0][1], FIXTURE[2][1], FIXTURE[4][1]]
    model = kmeans.DTWKMeans(k=3).fit(s, initial_centres=start)
    labels = {r.plant_id: r.label for r in model.transform(s).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 2, 6: 2}
    assert [list(c) for c in model.centres] == [[0, 0, 9, 0, 0], [6, 6, 6, 6, 6], [20, 22, 24, 26, 28]]
    assert model.objective == pytest.approx(10 / 6)


def test_kmeans_laws_and_order_independence(spark, sf001):
    s = series.plant_daily_series(gold_table(spark, sf001))
    first = {r.plant_id: r for r in kmeans.DTWKMeans(k=3, seed=3).fit(s).transform(s).collect()}
    shuffled = s.repartition(5, F.rand(11)).orderBy(F.rand(5))
    second = {r.plant_id: r.label for r in kmeans.DTWKMeans(k=3, seed=3).fit(shuffled).transform(shuffled).collect()}
    assert {k: r.label for k, r in first.items()} == second
    centres = {r.label: np.array(r.centre) for r in first.values()}
    lengths = {len(r.centre) for r in first.values()}
    values = {r.plant_id: np.array(v) for r_ in [s.collect()] for r in r_ for v in [r["values"]]}
    series_lengths = {len(v) for v in values.values()}
    assert lengths <= series_lengths
    least = {}
    for pid, r in first.items():
        least[r.label] = min(least.get(r.label, pid), pid)
        own = r.distance
        for c in centres.values():
            assert brute_free_distance(values[pid], c) >= own - 1e-6 * max(1.0, own)
    assert sorted(least, key=least.get) == sorted(least)


def brute_free_distance(a, b):
    from plantflow.functions.dtw_kernels import distances_to_centres

    return float(distances_to_centres([a], [b])[0, 0])


def test_seeds_are_distinct_and_reproducible(spark, sf001):
    s = series.plant_daily_series(gold_table(spark, sf001))
    a = kmeans.seed_centres(s, 3, seed=5)
    b = kmeans.seed_centres(s.repartition(3).orderBy(F.rand(1)), 3, seed=5)
    assert [x[0] for x in a] == [x[0] for x in b]
    assert len({x[0] for x in a}) == 3
    for (_, u), (_, v) in itertools.combinations(a, 2):
        assert brute_free_distance(u, v) > 0


def test_too_few_distinct_series_fails_clearly(spark):
    s = make_series(spark, [(1, [1, 2, 3]), (2, [1, 2, 2, 3]), (3, [5])])
    with pytest.raises(kmeans.TooFewSeriesError):
        kmeans.seed_centres(s, 3, seed=0)


def test_series_order_ties_and_odd_rows(spark):
    utc = dt.timezone.utc
    # Gold rows made up for the test: equal dates, nulls and non-finite energies.
    gold = spark.createDataFrame(
        [
            ("FR", dt.datetime(2024, 1, 2, tzinfo=utc), 4.0, 1, 3.0),
            ("FR", dt.datetime(2024, 1, 1, tzinfo=utc), 4.0, 1, 9.0),
            ("fr", dt.datetime(2024, 1, 1, tzinfo=utc), 4.0, 1, 2.0),
            ("FR", None, 4.0, 1, 5.0),
            ("FR", dt.datetime(2024, 1, 3, tzinfo=utc), 4.0, 1, float("nan")),
            ("DE", dt.datetime(2024, 1, 1, tzinfo=utc), 1.0, 2, None),
            ("IT", dt.datetime(2024, 1, 5, tzinfo=utc), 1.0, 3, 7.0),
        ],
        "country STRING, date TIMESTAMP, average_irradiation DOUBLE, plant_id BIGINT, energy_produced DOUBLE",
    )
    got = {r.plant_id: list(r["values"]) for r in series.plant_daily_series(gold).collect()}
    assert got == {1: [2.0, 9.0, 3.0], 3: [7.0]}


def test_cluster_plants_keeps_every_gold_row(spark, odd_dir):
    gold = gold_table(spark, odd_dir)
    pred = curve_jobs.cluster_plants_job(spark, odd_dir)
    assert pred.count() == gold.count()
    assert pred.columns[0] == "plant_id"
    per_plant = pred.groupBy("plant_id").agg(F.countDistinct("label").alias("n")).where("n > 1").count()
    assert per_plant == 0
    with_series = series.plant_daily_series(gold).select("plant_id")
    unlabelled = pred.where("label IS NULL").select("plant_id").distinct().join(with_series, "plant_id")
    assert unlabelled.count() == 0


def _all_series(spark, folder):
    return {r.plant_id: np.array(r["values"]) for r in curve_jobs.daily_series(spark, folder).collect()}


def test_shared_round_fits_equal_separate_fits(spark, sf0001):
    s = curve_jobs.daily_series(spark, sf0001).checkpoint()
    many = kmeans.fit_many(s, [2, 3, 4], seed=0)
    for k in (2, 3, 4):
        alone = kmeans.DTWKMeans(k=k, seed=0).fit(s)
        assert many[k].n_iter == alone.n_iter
        assert many[k].objective == alone.objective
        assert all(np.array_equal(a, b) for a, b in zip(many[k].centres, alone.centres))


def test_exact_sums_do_not_depend_on_order_or_split():
    from fractions import Fraction

    from plantflow.functions.exact_sums import ExactSums, rounded_total

    rng = np.random.default_rng(4)
    values = rng.normal(size=(400, 3)) * 10.0 ** rng.integers(-20, 31, size=(400, 3))
    expected = [float(sum(Fraction(v) for v in column)) for column in values.T]
    for order in (np.arange(400), rng.permutation(400)):
        tasks = [ExactSums(3) for _ in range(3)]
        for k, row in enumerate(order):
            tasks[k % 3].add(values[row])
        parts = zip(*(t.columns() for t in tasks))
        assert [rounded_total(np.concatenate(p)) for p in parts] == expected


def test_curve_jobs_work_on_stored_series(spark, sf0001):
    for job in (curve_jobs.dtw_distances_job, curve_jobs.assign_to_reference_curves_job, curve_jobs.dtw_kmeans_job):
        files = job(spark, sf0001).inputFiles()
        assert files and not any("plant_production" in f for f in files)


def test_renumbered_clusters_are_stable(spark):
    moved = [(k, k % 3, (k + 1) % 3) for k in range(9)] + [(9, 0, 0)]
    labels = spark.createDataFrame(moved, "plant_id BIGINT, old_label INT, new_label INT")
    got = {r.plant_id: r for r in kmeans.label_stability(labels, 3).collect()}
    assert [k for k, r in got.items() if r.changed] == [9]
    assert all(r.new_label == r.old_label for k, r in got.items() if k < 9)
    assert {r.share_changed for r in got.values()} == {0.1}


def test_cluster_label_stability_covers_plants_of_both_runs(spark, sf0001):
    got = curve_jobs.cluster_label_stability_job(spark, sf0001).collect()
    assert got and len({r.plant_id for r in got}) == len(got)
    assert got[0].share_changed == pytest.approx(sum(r.changed for r in got) / len(got))


def test_slice_statistics_and_assignment_values(spark, odd_dir):
    from plantflow.functions.dtw_kernels import distances_to_centres

    values = _all_series(spark, odd_dir)
    for r in curve_jobs.series_statistics_job(spark, odd_dir).collect():
        v = values[r.plant_id]
        assert (r.n_values, r.min_energy, r.max_energy) == (len(v), v.min(), v.max())
        assert r.mean_energy == pytest.approx(v.mean())
    references = [values[k] for k in sorted(values)[:3]]
    assigned = curve_jobs.assign_to_reference_curves_job(spark, odd_dir).collect()
    assert len(assigned) == len(values)
    for r in assigned:
        distances = distances_to_centres([values[r.plant_id]], references)[0]
        assert r.label == int(np.argmin(distances)) and r.distance == pytest.approx(distances.min())
    gold = [r for r in gold_table(spark, odd_dir).collect() if r.plant_id == curve_jobs.BUSIEST_PLANT]
    gold.sort(key=lambda r: [(v is None, 0 if v is None else v) for v in (r.date, r.energy_produced, r.country, r.average_irradiation)])
    found = sorted(curve_jobs.plant_slice_job(spark, odd_dir).collect(), key=lambda r: r.pos)
    assert [r.pos for r in found] == list(range(len(gold)))
    assert [(r.date, r.country) for r in found] == [(r.date, r.country) for r in gold]


def test_lower_bounds_keep_every_pair_within_its_limit():
    from plantflow.functions import dtw_kernels

    rng = np.random.default_rng(8)
    curves = [np.round(rng.lognormal(2, 1) * rng.random(rng.integers(1, 12)), 1) for _ in range(60)]
    left, right = np.triu_indices(60, k=1)
    sq = dtw_kernels.pair_distances(curves, curves, left, right)
    assert np.array_equal(dtw_kernels.pairs_within(curves, left, right, sq), np.arange(len(sq)))
    assert len(dtw_kernels.pairs_within(curves, left, right, np.full(len(sq), np.median(sq)))) < 0.75 * len(sq)


def test_nearest_search_computes_few_of_the_pairs():
    from plantflow.functions import dtw_kernels

    rng = np.random.default_rng(9)
    curves = [rng.lognormal(3, 2) * (1 + rng.random(30)) for _ in range(200)]
    left, right = np.triu_indices(200, k=1)
    sq = dtw_kernels.pair_distances(curves, curves, left, right)
    nearest = np.full(200, np.inf)
    np.minimum.at(nearest, left, sq)
    np.minimum.at(nearest, right, sq)
    kept = dtw_kernels.pairs_within(curves, left, right, np.maximum(nearest[left], nearest[right]))
    assert len(kept) < 0.2 * len(sq)
    assert set(np.flatnonzero((sq == nearest[left]) | (sq == nearest[right]))) <= set(kept)


def test_batches_of_pairs_stay_within_the_cell_budget():
    from plantflow.functions import dtw_kernels

    lengths = np.random.default_rng(2).integers(1, 92, size=(2, 50_000))
    cells = lambda n, m: 5 * (n + 1) + 2 * m
    chunks = list(dtw_kernels._chunks(*lengths, cells, dtw_kernels.CELL_BUDGET))
    assert sorted(np.concatenate(chunks)) == list(range(50_000))
    assert all(len(c) * cells(lengths[0][c].max(), lengths[1][c].max()) <= dtw_kernels.CELL_BUDGET for c in chunks)
