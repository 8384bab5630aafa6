"""Shared fits: right weights, the same ones however rows are spread, and no jobs per model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadflow.operators import models as MD
from roadflow.operators.fitting import fit_models

T0 = dt.datetime(2020, 5, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def examples(spark):
    """Made-up rows of six models, whose classes overlap; one model's rows have more features."""
    rng, rows = np.random.default_rng(4), []
    for model in range(6):
        width = 4 if model == 5 else 3
        true = rng.normal(size=(3, width))
        for _ in range(400):
            x = rng.normal(size=width)
            rows.append((f"{model}", model % 2, x.tolist(), int(np.argmax(true @ x + rng.gumbel(size=3)))))
    return spark.createDataFrame(rows, "name string, part int, features array<double>, label int").repartition(3).checkpoint()


def matrices(fitted):
    return {(r["name"], r["part"]): np.array(r["weights"]) for r in fitted.collect()}


def test_equals_single_fits_wherever_the_rows_are(examples):
    one = matrices(fit_models(examples, ["name", "part"], 3))
    assert len(one) == 6
    for rows in (100, 399):
        spread = matrices(fit_models(examples, ["name", "part"], 3, max_rows=rows))
        assert spread.keys() == one.keys() and all(np.allclose(one[k], spread[k], atol=1e-6) for k in one)
    single = LogisticRegression(family="multinomial", fitIntercept=False, tol=1e-9)
    for name in ("0", "5"):
        rows = examples.where(F.col("name") == name).select(array_to_vector("features").alias("features"), F.col("label").cast("double"))
        want = single.fit(rows).coefficientMatrix.toArray()
        got = one[name, int(name) % 2]
        assert np.allclose(got - got.mean(axis=0), want - want.mean(axis=0), atol=0.01)


def test_jobs_do_not_follow_the_number_of_models(spark, examples):
    def jobs(rows, max_rows):
        group = f"fit-{rows.count()}-{max_rows}"
        spark.sparkContext.setJobGroup(group, "")
        fit_models(rows, ["name"], 3, max_rows=max_rows, max_iter=4).collect()
        found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setJobGroup("", "")
        return found

    few = examples.where("name < '2'").checkpoint()
    many = few.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).withColumn("name", F.concat("name", F.col("copy").cast("string")))
    many = many.checkpoint()
    assert jobs(many, 1000) <= jobs(few, 1000) + 2
    assert jobs(many, 100) <= jobs(few, 100) + 10  # a few jobs vary with the sizes that Spark meets


def test_separable_rare_and_missing_classes(spark):
    rows = [("a", [float(x), 1.0], int(x > 5)) for x in range(12)] + [("b", [60.0, 60.0], 6)]
    fitted = fit_models(spark.createDataFrame(rows, "name string, features array<double>, label int"), ["name"], 7)
    weights = {r["name"]: np.array(r["weights"]) for r in fitted.collect()}
    assert all(np.isfinite(w).all() for w in weights.values())
    assert [int(np.argmax(weights["a"] @ x)) for _, x, _ in rows[:12]] == [y for _, _, y in rows[:12]]
    assert np.argmax(weights["b"] @ [60.0, 60.0]) == 6
    assert fit_models(spark.createDataFrame([], "name string, features array<double>, label int"), ["name"], 7).count() == 0


def test_models_of_other_shapes_are_answered(spark):
    """A model with four lags and two neighbours, beside one with one lag and one neighbour."""
    history = spark.createDataFrame([(m, T0 + dt.timedelta(minutes=t), 10 * t + i, 1) for i, m in enumerate("ab") for t in range(5)],
                                    "monitor_id string, bucket_start timestamp, speed_sum long, vehicle_count long")
    wide = [[0.0] * 8, [1.0] + [0.0] * 7]  # its score is the oldest speed of the first neighbour
    registry = spark.createDataFrame([("x", "px", ["a", "b"], 4, wide), ("y", "py", ["b"], 1, [[0.0], [1.0], [2.0]])],
                                     "target_id string, path string, neighbors array<string>, lags int, weights array<array<double>>")
    asked = spark.createDataFrame([(1, "x", T0 + dt.timedelta(minutes=5)), (2, "y", T0 + dt.timedelta(minutes=5))],
                                  "request_id long, target_id string, bucket_start timestamp")
    got = {r["request_id"]: r for r in MD.forecasts(asked, registry, history).collect()}
    assert got[1]["scores"] == [0.0, 10.0] and got[2]["scores"] == [0.0, 41.0, 82.0]
