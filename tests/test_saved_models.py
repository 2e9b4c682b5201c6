"""Saved model objects that answer envelope files, and models that replace each other in service."""

from __future__ import annotations

import json

import numpy as np
import pytest
from plantflow.operators import custom_models
from plantflow.plans import scoring_jobs
from plantflow.sources.published import publish, version


class Widest:
    """Made-up model: the position of the largest feature."""

    def __init__(self, opened: str):
        self.opened = opened

    def __setstate__(self, state):
        self.__dict__ = state
        with open(self.opened, "a") as log:
            log.write("x")

    def predict(self, x):
        return np.argmax(x, axis=1)


def test_envelope_files_are_answered_by_a_saved_model(spark, scratch_dir):
    """Made-up bodies: vectors, an empty list, base64 text, a short vector, none, and a line that is no envelope."""
    bodies = ['{"data_to_predict": [[1, 5, 2, 3], [0, 0, 0, 9]]}', '{"data_to_predict": []}', "eyJkYXRhIjogW119", '{"data_to_predict": [[1, 2]]}', None]
    lines = [json.dumps({"body": b, "path": "/", "headers": {"a": "b"}, "isBase64Encoded": i == 2, "requestContext": {"requestId": f"r{i}"}}) for i, b in enumerate(bodies)]
    spark.createDataFrame([(line,) for line in [*lines * 200, "{broken"]], "value STRING").coalesce(2).write.text(f"{scratch_dir}/in")
    custom_models.save_model(spark, Widest(f"{scratch_dir}/opened"), f"{scratch_dir}/model")
    with pytest.raises(Exception, match="model"):
        custom_models.save_model(spark, Widest(""), f"{scratch_dir}/model")
    found = scoring_jobs.score_envelope_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/model", f"{scratch_dir}/out", ("a", "b", "c"))
    rows = {r.request_id: r for r in found.distinct().collect()}
    assert found.count() == 1001
    assert [rows[k].statusCode for k in ("r0", "r1", "r2", "r3", "r4", None)] == [200, 200, 400, 400, 400, 400]
    assert [rows[k].classes for k in ("r0", "r1", "r2")] == [[1, 3], [], None]
    assert json.loads(rows["r0"].body)["predictions"][0] == {"input_data": [1.0, 5.0, 2.0, 3.0], "class_predicted": 1, "label_predicted": "b"}
    assert json.loads(rows["r1"].body) == {"predictions": []} and "error" in json.loads(rows["r4"].body)
    assert len(open(f"{scratch_dir}/opened").read()) <= 4  # once a task, not once a request


def test_decision_steps_take_the_first_that_holds():
    model = custom_models.DecisionSteps([(0, 1.0, 5), (1, 1.0, 6)], 7)
    assert model.predict(np.array([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]])).tolist() == [5, 6, 7]
