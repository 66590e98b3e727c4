"""Request validation on payloads made up for the test, and streams that stop and go on."""

import json
from datetime import date
from math import log

import pytest

from riskloom.operators.requests import REQUEST_FIELDS, parse_requests

GOOD = {"AMT_INCOME_TOTAL": 100000, "AMT_CREDIT": "2.5e5", "AMT_ANNUITY": 9000.5, "DAYS_EMPLOYED": -400, "EXT_SOURCE_1": 0.5, "EXT_SOURCE_2": 0.5,
        "EXT_SOURCE_3": 0.5}
TEXT = json.dumps(GOOD)
CASES = [
    (TEXT, []),
    (f"  {TEXT}\n", []),
    (TEXT + " and more", ["not an object"]),
    (TEXT + "]", ["not an object"]),
    (TEXT + ",0] and more", ["not an object"]),
    (TEXT + ',{"end":"0"}] and more', ["not an object"]),
    ("", ["not an object"]),
    (f"{TEXT},{TEXT}", ["not an object"]),
    (TEXT.replace('"', "'"), ["not an object"]),
    (TEXT[:-1], ["not an object"]),
    ("[1]", ["not an object"]),
    (None, ["not an object"]),
    (json.dumps(GOOD | {"EXT_SOURCE_1": "0.5\n"}), ["not a number EXT_SOURCE_1"]),
    (json.dumps(GOOD | {"EXT_SOURCE_1": None, "DAYS_BIRTH": "old"}), ["not a number DAYS_BIRTH", "null EXT_SOURCE_1"]),
    (json.dumps({k.lower(): v for k, v in GOOD.items()}), sorted(f"missing {f}" for f in GOOD)),
]


def test_broken_payloads_are_told_apart(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "request_id long, payload string")
    got = {r["request_id"]: r for r in parse_requests(df).collect()}
    for i, (_, errors) in enumerate(CASES):
        assert (got[i]["errors"], got[i]["valid"]) == (errors, not errors)
    assert [got[0][f] for f in REQUEST_FIELDS] == [100000.0, 250000.0, 9000.5, -400.0, -12000.0, 1.0, 0.5, 0.5, 0.5]


@pytest.fixture(scope="module")
def model(spark):
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression

    from riskloom.operators.features import SERVING_FEATURES
    from riskloom.operators.modeling import assembler

    rows = [(*[float(i + j) for j in range(len(SERVING_FEATURES))], i % 2) for i in range(8)]
    asm = assembler(SERVING_FEATURES)
    fitted = LogisticRegression(labelCol="y").fit(asm.transform(spark.createDataFrame(rows, [*SERVING_FEATURES, "y"])))
    return PipelineModel(stages=[asm, fitted])
