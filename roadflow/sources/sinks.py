"""Batch sinks: published feed messages, exported training examples and saved models."""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

import pyspark
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

PUBLISHED_SCHEMA = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("value", StringType()),
    StructField("arrival_ts", TimestampType()),
])


def publish_messages(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
                     options: dict | None = None) -> None:
    """Write messages as keyless string records.

    ``fmt="kafka"`` publishes the ``value`` column to the topic named in ``options``
    (``kafka.bootstrap.servers``, ``topic``); any file format writes the records with
    their original partition, offset and time to ``path``.
    """
    if fmt == "kafka":
        messages.select("value").write.format("kafka").options(**(options or {})).save()
        return
    (messages.select("msg_partition", "msg_offset", "value", "arrival_ts")
     .write.mode("overwrite").format(fmt).options(**(options or {})).save(path))


def export_examples(lines: DataFrame, path: str) -> None:
    """Write example lines as text files, one folder per target (``target_id=<id>/``).

    The lines of a target are brought together first, so its folder holds one file, or a few large ones.
    """
    lines.select("target_id", "line").hint("rebalance", F.col("target_id")).write.mode("overwrite").partitionBy("target_id").text(path)


def save_models(models: DataFrame, folder: str) -> None:
    """Save each row's weight matrix as a model of its own at ``<folder>/<name>``.

    ``LogisticRegressionModel.load`` reads them. All are written in two jobs, whatever their number,
    and then moved to their places, which takes no jobs. A model that is already there stays.
    """
    spark = models.sparkSession
    staging = f"{folder}/_new-{uuid.uuid4().hex[:12]}"
    about = {"class": "org.apache.spark.ml.classification.LogisticRegressionModel", "timestamp": 0,
             "sparkVersion": pyspark.__version__, "uid": "LogisticRegression_",
             "paramMap": {"family": "multinomial", "fitIntercept": False},
             "defaultParamMap": {"featuresCol": "features", "labelCol": "label", "predictionCol": "prediction",
                                 "probabilityCol": "probability", "rawPredictionCol": "rawPrediction", "threshold": 0.5}}
    matrix = F.udf(lambda w: DenseMatrix(len(w), len(w[0]), [v for row in w for v in row], True), MatrixUDT())
    zeros = F.udf(lambda w: DenseVector([0.0] * len(w)), VectorUDT())
    (models.select("name", F.size("weights").alias("numClasses"), F.size(F.col("weights")[0]).alias("numFeatures"),
                   zeros("weights").alias("interceptVector"), matrix("weights").alias("coefficientMatrix"),
                   F.lit(True).alias("isMultinomial"))
     .repartition("name").write.partitionBy("name").parquet(f"{staging}/data"))
    (models.select("name", F.lit(json.dumps(about)).alias("value")).repartition("name")
     .write.partitionBy("name").text(f"{staging}/metadata"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for part in ("data", "metadata"):
        for found in files.listStatus(path(f"{staging}/{part}")):
            if found.isDirectory():
                home = f"{folder}/{unquote(found.getPath().getName().removeprefix('name='))}"
                if not files.exists(path(home, part)):
                    files.mkdirs(path(home))
                    files.rename(found.getPath(), path(home, part))
    files.delete(path(staging), True)
