"""Request scoring and sample classification, against a plain-Python reference."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from plantflow.functions.models import KernelSVM, LinearModel, array_features, first_max_index, kernel_vector_winners
from plantflow.operators import scoring
from plantflow.plans import scoring_jobs
from plantflow.sources import schemas
from tests.compare import assert_same_rows


def _reject(token):
    raise ValueError(token)


def reference_vectors(body, width):
    """Vectors of a valid body, or None: the strict rule written with Python's json module."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data_to_predict"), list):
        return None
    vectors = doc["data_to_predict"]
    for v in vectors:
        if not isinstance(v, list) or len(v) != width:
            return None
        for x in v:
            if type(x) not in (int, float) or not math.isfinite(x):
                return None
    return [[float(x) for x in v] for v in vectors]


def linear_class(model: LinearModel, x):
    scores = []
    for w, b in zip(model.weights, model.intercepts):
        s = b
        for wd, xd in zip(w, x):
            s = s + wd * xd
        scores.append(s)
    best = scores.index(max(scores))
    return model.class_ids[best], model.class_names[best], scores[best]


def kernel_class(model: KernelSVM, x):
    votes = {c: 0 for c in model.class_ids}
    margin = math.inf
    for a, b, intercept, gamma in model.pairs:
        f = intercept
        for s, coef in model.supports[(a, b)]:
            f += coef * math.exp(-gamma * sum((xi - si) ** 2 for xi, si in zip(x, s)))
        margin = min(margin, abs(f))
        votes[a if f > 0 else b] += 1
    best = max(model.class_ids, key=lambda c: (votes[c], -c))
    return best, votes[best], margin


def check_responses(got_rows, requests, model, classify):
    assert len(got_rows) == len(requests)
    by_id = {}
    for r in got_rows:
        by_id.setdefault(r.request_id, []).append(r)
    for rid, body in requests:
        got = by_id[rid][0]
        vectors = reference_vectors(body, 4)
        answer = json.loads(got.body)
        if vectors is None:
            assert got.statusCode == 400 and "error" in answer, (body, got)
            continue
        assert got.statusCode == 200, (body, got)
        preds = answer["predictions"]
        assert [p["input_data"] for p in preds] == vectors
        for p, v in zip(preds, vectors):
            cls, name, *_ = classify(model, v)
            assert (p["class_predicted"], p["label_predicted"]) == (cls, name)


def test_score_requests_against_reference(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        model = scoring_jobs.linear_model(spark, folder)
        got = scoring_jobs.score_requests_job(spark, folder).collect()
        reqs = [(r.request_id, r.body) for r in spark.read.parquet(f"{folder}/scoring_requests.parquet").collect()]
        check_responses(got, reqs, model, linear_class)


def test_score_requests_rbf_against_reference(spark, sf001):
    model = scoring_jobs.kernel_model(spark, sf001)

    def classify(m, v):
        best, _, _ = kernel_class(m, v)
        return best, m.class_names[m.class_ids.index(best)]

    got = scoring_jobs.score_requests_rbf_job(spark, sf001).collect()
    reqs = [(r.request_id, r.body) for r in spark.read.parquet(f"{sf001}/scoring_requests.parquet").collect()]
    check_responses(got, reqs, model, classify)


# Request bodies made up for the test, one per kind of malformed input.
EDGE_BODIES = [
    '{"data_to_predict":[[5.2,4.1,1.5,0.1],[5,2,1,1]]}',
    '{"data_to_predict":[]}',
    '{"message":"x"}',
    "{bad",
    None,
    "",
    '{"data_to_predict":[5.2,4.1,1.5,0.1]}',
    '{"data_to_predict":[[1,2,3,4],["a",2,3,4]]}',
    '{"data_to_predict":[[[1,2,3,4]]]}',
    '{"data_to_predict":[[1,null,3,4]]}',
    '{"data_to_predict":[[NaN,2,3,4]]}',
    "{'data_to_predict':[[1,2,3,4]]}",
    '﻿{"data_to_predict":[[1,2,3,4]]}',
    '{"data_to_predict":[[1,2,3,4]]} trailing',
    '{"data_to_predict":[[1,2,3,4]]}{}',
    '{"data_to_predict":[[1,2,3,4]]} }',
    '{"data_to_predict":[[1,2,3,4]]},{"a":1}',
    '{"data_to_predict":[[1,2,3,4]]},"c":{}',
    '[{"data_to_predict":[[1,2,3,4]]}]',
    '{"data_to_predict":[[1,"2",3,4]]}',
    '{"data_to_predict":[[1e999,2,3,4]]}',
    '{"data_to_predict":null}',
    '  {"data_to_predict":[[1,2,3,4]]}\n',
    '{"data_to_predict":[[1,2,3]]}',
    '{"data_to_predict":[[1,2,3,4,5]]}',
    '{"data_to_predict":[[true,2,3,4]]}',
    '{"data_to_predict":[[5.100e+00,2,3,4]], "client": "x"}',
    '{\n  "data_to_predict": [\n    [6.0, 2.9, 4.5, 1.5]\n  ]\n}',
    "eyJkYXRhX3RvX3ByZWRpY3QiOiBbXX0=",
    '{"data_to_predict":[[1,2,3,4],null]}',
]


def test_edge_bodies(spark):
    model = LinearModel(
        (0, 1, 2),
        ("setosa", "versicolor", "virginica"),
        ((0.0, 0.0, -1.0, 0.0), (0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0)),
        (2.5, 0.0, -1.75),
    )
    reqs = [(f"r{k}", b) for k, b in enumerate(EDGE_BODIES)]
    df = spark.createDataFrame(reqs, "request_id STRING, body STRING")
    got = scoring.score_requests(df, model).collect()
    check_responses(got, reqs, model, linear_class)


def test_documented_examples(spark):
    model = LinearModel(
        (0, 1, 2),
        ("setosa", "versicolor", "virginica"),
        ((0.0, 0.0, -1.0, 0.0), (0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0)),
        (2.5, 0.0, -1.75),
    )
    body = '{"data_to_predict": [[5.2,4.1,1.5,0.1],[5.8,2.7,5.1,1.9],[6.0,2.9,4.5,1.5],[5.0,3.0,2.5,1.0]]}'
    df = spark.createDataFrame([("a", body)], "request_id STRING, body STRING")
    row = scoring.score_requests(df, model).first()
    preds = json.loads(row.body)["predictions"]
    assert [(p["class_predicted"], p["label_predicted"]) for p in preds] == [
        (0, "setosa"),
        (2, "virginica"),
        (1, "versicolor"),
        (0, "setosa"),
    ]


def test_request_reports_against_reference(spark, odd_dir):
    reqs = spark.read.parquet(f"{odd_dir}/scoring_requests.parquet").collect()
    parsed = {r.request_id: reference_vectors(r.body, 4) for r in reqs}
    rows = scoring_jobs.parse_request_bodies_job(spark, odd_dir).collect()
    assert len(rows) == len(reqs)
    for r in rows:
        vecs = parsed[r.request_id]
        assert r.valid == (vecs is not None)
        assert r.n_vectors == (len(vecs) if vecs is not None else None)
    flat = scoring_jobs.request_vectors_job(spark, odd_dir).collect()
    expected = sum(len(parsed[r.request_id] or []) for r in reqs)
    assert len(flat) == expected
    report = scoring_jobs.request_status_report_job(spark, odd_dir).collect()
    assert sum(r.n_requests for r in report) == len(reqs)
    assert sum(r.n_vectors for r in report) == expected
    assert sum(r.n_rejected for r in report) == sum(1 for r in reqs if parsed[r.request_id] is None)
    usage = scoring_jobs.client_usage_job(spark, odd_dir).collect()
    assert sum(r.n_requests for r in usage) == len(reqs)
    counts = scoring_jobs.predicted_class_counts_job(spark, odd_dir).collect()
    assert sum(r.n_vectors for r in counts) == expected


def test_classify_samples_matches_sql(spark, sf001, odd_dir, duck):
    for folder in (sf001, odd_dir):
        assert_same_rows(scoring_jobs.classify_samples_job(spark, folder), duck, folder, scoring.CLASSIFY_SAMPLES_SQL)
        assert_same_rows(
            scoring_jobs.evaluate_species_model_job(spark, folder), duck, folder, scoring.EVALUATE_SPECIES_MODEL_SQL
        )
        assert_same_rows(
            scoring_jobs.species_feature_summary_job(spark, folder), duck, folder, scoring.SPECIES_FEATURE_SUMMARY_SQL
        )


def test_classify_samples_rbf_against_reference(spark, odd_dir):
    model = scoring_jobs.kernel_model(spark, odd_dir)
    samples = {
        r.sample_id: [r[c] for c in schemas.FEATURE_COLUMNS]
        for r in scoring.complete_samples(spark.read.parquet(f"{odd_dir}/flower_samples.parquet")).collect()
    }
    got = scoring_jobs.classify_samples_rbf_job(spark, odd_dir).collect()
    assert {r.sample_id for r in got} == set(samples)
    for r in got:
        best, votes, margin = kernel_class(model, samples[r.sample_id])
        if margin > 1e-9:
            assert (r.class_id, r.votes) == (best, votes)
    agreement = scoring_jobs.model_agreement_job(spark, odd_dir).collect()
    assert sum(r.n for r in agreement) == len(got)


@pytest.mark.parametrize("bad", ["weights", "intercept"])
def test_model_table_requires_columns(spark, scratch_dir, bad):
    from plantflow.sources import MissingColumnError, read_table

    keep = [c for c in ("class_id", "class_name", "weights", "intercept") if c != bad]
    path = f"{scratch_dir}/model"
    spark.createDataFrame([(0, "setosa", [1.0, 0.0, 0.0, 0.0], 0.0)], schemas.LINEAR_MODEL).select(*keep).write.parquet(
        path
    )
    with pytest.raises(MissingColumnError):
        read_table(spark, path, schemas.LINEAR_MODEL)


def test_kernel_votes_agree_on_very_large_features(spark):
    supports = {(0, 1): [((1.0, 2.0), 0.5), ((3.0, 1.0), -0.7)]}
    model = KernelSVM((0, 1), ("a", "b"), ((0, 1, -0.1, 0.5),), supports)
    table = spark.createDataFrame([([[1e308, 2.0], [1.0, 2.0]],)], "vectors ARRAY<ARRAY<DOUBLE>>")
    nested = table.select(kernel_vector_winners(model)("vectors")).first()[0]
    flat = table.selectExpr("explode(vectors) AS v")
    votes = flat.select(first_max_index(F.array(*model.votes(array_features(F.col("v")))))).collect()
    assert nested == [r[0] for r in votes] == [1, 0]
