"""Training of speed-class models for any number of targets.

Each target gets its own multinomial logistic regression of the speed class (0..6) on its lagged
features, with no intercept and no regularisation. A model is published -- saved under
``<root>/models/<target>_<yyyyMMddHHmmss>`` and appended to the registry -- only when its holdout
accuracy passes the gate; otherwise the previous version stays current.

All targets are fitted, scored and saved in the same few jobs (see ``operators.fitting``). Holdout
accuracy comes from the weight-matrix scorer that answers forecasts, so it can always be recomputed
from the registry's weights.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from roadflow.functions import scoring as SC
from roadflow.functions import speed as S
from roadflow.operators.fitting import fit_models
from roadflow.session import path_exists
from roadflow.sources import sinks

MIN_ACCURACY = 0.0

METRICS_SCHEMA = StructType([
    StructField("target_id", StringType()),
    StructField("version", TimestampType()),
    StructField("n_train", LongType()),
    StructField("n_test", LongType()),
    StructField("accuracy", DoubleType()),
    StructField("published", BooleanType()),
    StructField("note", StringType()),
])

REGISTRY_SCHEMA = StructType([
    StructField("target_id", StringType()),
    StructField("version", TimestampType()),
    StructField("path", StringType()),
    StructField("accuracy", DoubleType()),
    StructField("neighbors", ArrayType(StringType())),
    StructField("lags", IntegerType()),
    StructField("width_seconds", IntegerType()),
    StructField("weights", ArrayType(ArrayType(DoubleType()))),
])


def model_name(target_id: str | Column, version: dt.datetime) -> Column:
    """``<target_id>_<yyyyMMddHHmmss>``."""
    return F.concat(F.col(target_id) if isinstance(target_id, str) else target_id, F.lit(version.strftime("_%Y%m%d%H%M%S")))


def count_correct(test: DataFrame, fitted: DataFrame, key: list[str], *more: Column) -> DataFrame:
    """``key, n_test, correct, status_correct`` of the rows of ``test`` under the weights of their key.

    ``more`` are further aggregates over these rows, whose predicted class is ``_class``.

    ``correct`` counts rows whose predicted class is the label, ``status_correct`` those whose predicted and
    true status agree. Both are null for keys without weights.
    """
    scored = test.join(fitted, key, "left").withColumn("_class", SC.predicted_class(SC.class_scores("weights", "features")))
    return scored.groupBy(*key).agg(
        F.count("*").alias("n_test"), F.sum((F.col("_class") == F.col("label")).cast("long")).alias("correct"),
        F.sum((S.status("_class") == S.status("label")).cast("long")).alias("status_correct"), *more)


def add_versions(rows: DataFrame, path: str) -> None:
    """Append the rows whose target and version are not at ``path`` yet, so that a repeated run adds none."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path).select("target_id", "version")
        rows = rows.join(known, ["target_id", "version"], "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def train_targets(spark: SparkSession, examples: DataFrame, lists: DataFrame, root: str,
                  version: dt.datetime, lags: int, width_seconds: int, split_col: str = "is_train",
                  min_accuracy: float = MIN_ACCURACY, classes: int = S.CLASSES) -> DataFrame:
    """Train, evaluate, gate, save and register one model per target.

    ``examples`` has target_id, bucket_start, features, label and the boolean ``split_col``; it is
    written once under ``root``, and all fits read it from there. ``lists`` maps each target to the
    neighbour list its features were built from. Metrics are appended to ``<root>/metrics`` and
    published models to ``<root>/registry``; the metrics of this run are returned.
    """
    stamp = version.strftime("%Y%m%d%H%M%S")
    staged_path, fitted_path = (os.path.join(root, name, stamp) for name in ("staged_examples", "fitted_models"))
    (examples.select("target_id", "bucket_start", "features", "label", F.col(split_col).alias("is_train"))
     .write.mode("overwrite").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    counts = staged.groupBy("target_id").agg(F.count(F.when(F.col("is_train"), True)).alias("n_train"),
                                             F.count(F.when(~F.col("is_train"), True)).alias("n_test"))
    complete = counts.where("n_train > 0 and n_test > 0").select("target_id")
    train = staged.where("is_train").join(complete, "target_id", "left_semi")
    fit_models(train, ["target_id"], classes).write.mode("overwrite").parquet(fitted_path)
    fitted = spark.read.parquet(fitted_path)
    hits = count_correct(staged.where("not is_train"), fitted, ["target_id"])
    accuracy = F.col("correct") / F.col("n_test")
    note = (F.when(F.col("n_train") == 0, "no_train").when(F.col("n_test") == 0, "no_test")
            .when(F.col("accuracy") > min_accuracy, "ok").otherwise("gate"))
    metrics = (counts.join(hits.select("target_id", accuracy.alias("accuracy")), "target_id", "left")
               .withColumn("note", note)
               .select("target_id", F.lit(version).alias("version"), "n_train", "n_test", "accuracy",
                       (F.col("note") == "ok").alias("published"), "note"))
    add_versions(metrics, os.path.join(root, "metrics"))
    metrics = (spark.read.schema(METRICS_SCHEMA).parquet(os.path.join(root, "metrics"))
               .where(F.col("version") == F.lit(version)))
    publish(metrics.where("published").join(fitted, "target_id").join(lists, "target_id", "left")
            .select("target_id", "version", "accuracy", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"),
                    F.lit(lags).alias("lags"), "weights"), root, version, width_seconds)
    return metrics


def publish(models: DataFrame, root: str, version: dt.datetime, width_seconds: int) -> None:
    """Save models (``target_id, version, accuracy, neighbors, lags, weights``) under ``root`` and register them there."""
    if models.isEmpty():
        return
    named = models.withColumn("name", model_name("target_id", version))
    sinks.save_models(named.select("name", "weights"), os.path.join(root, "models"))
    add_versions(named.withColumn("path", F.concat(F.lit(os.path.join(root, "models", "")), "name"))
                 .withColumn("width_seconds", F.lit(width_seconds)).select(*REGISTRY_SCHEMA.fieldNames()),
                 os.path.join(root, "registry"))
