"""Jobs that train many models over the recorded history to judge settings and schedules.

Nothing after the time a model stands for enters its fit. All models of a job are fitted together.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions import speed as S
from roadflow.functions import split as SP
from roadflow.functions import time as T
from roadflow.operators import features as FT
from roadflow.operators import models as MD
from roadflow.operators import training as TR
from roadflow.operators.fitting import fit_models
from roadflow.plans.common import history, materialize, prepare
from roadflow.plans.feature_jobs import TRAIN_AS_OF, training_examples
from roadflow.plans.training_jobs import WIDTH_SECONDS
from roadflow.session import run_folder
from roadflow.sources import tables as TB

LEADS = (1, 5, 10, 15, 30)
HOURS, LAG_CHOICES = (1, 6, 24), (1, 3, 5, 10)


def _earlier_class(rows: DataFrame, examples: DataFrame, minutes: str, name: str) -> DataFrame:
    """``rows`` with the target's speed class so many minutes earlier; a minute without vehicles is a clear road."""
    known = examples.select("target_id", F.col("bucket_start").alias("_at"), F.col("label").alias(name))
    return (rows.withColumn("_at", T.shift_minutes("bucket_start", -F.col(minutes))).join(known, ["target_id", "_at"], "left")
            .withColumn(name, F.coalesce(name, F.lit(S.CLASSES - 1))).drop("_at"))


def hourly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour, retrain each target on the last hour and forecast the next one.

    ``repeat_correct`` is what repeating the class of the minute before would have got right.
    """
    examples = materialize(spark, training_examples(spark, data_dir))
    minute = F.minute("bucket_start")
    train = (examples.where((minute == 0) | (minute >= FT.LAGS))
             .withColumn("as_of", F.date_trunc("hour", T.shift_minutes("bucket_start", 59))))
    test = (_earlier_class(examples.withColumn("_one", F.lit(1)), examples, "_one", "previous")
            .withColumn("as_of", F.date_trunc("hour", T.shift_minutes("bucket_start", -1))))
    key = ["target_id", "as_of"]
    hits = TR.count_correct(test, fit_models(train, key, S.CLASSES), key,
                            F.count_if(F.col("previous") == F.col("label")).alias("repeat_correct"))
    return (hits.join(train.groupBy(*key).agg(F.count("*").alias("n_train")), key, "left")
            .select(*key, F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), "n_test", "correct",
                    (F.col("correct") / F.col("n_test")).alias("accuracy"), "status_correct", "repeat_correct"))


def forecast_lead_times(spark: SparkSession, data_dir: str, leads: tuple[int, ...] = LEADS) -> DataFrame:
    """Train models that forecast up to half an hour ahead, and count how many starting jams they warn of."""
    prepare(spark)
    past, links = history(spark, data_dir), TB.monitor_links(spark, data_dir)
    examples = materialize(spark, FT.labelled_examples(past, links).select("target_id", "bucket_start", "label"))
    seen = FT.unlabelled_features(past, links).select("target_id", F.col("bucket_start").alias("_seen"), "features")
    clear = F.array_repeat(F.lit(S.FILL_SPEED), FT.slot_count())
    rows = (examples.withColumn("lead_minutes", F.explode(F.array(*map(F.lit, leads))))
            .withColumn("_seen", T.shift_minutes("bucket_start", 1 - F.col("lead_minutes")))
            .join(seen, ["target_id", "_seen"], "left").withColumn("features", F.coalesce("features", clear)).drop("_seen"))
    rows = materialize(spark, _earlier_class(rows, examples, "lead_minutes", "before").withColumn("is_train", SP.is_train()))
    key = ["target_id", "lead_minutes"]
    starts = (F.col("label") < S.FREE_FLOW_CLASS) & (F.col("before") >= S.FREE_FLOW_CLASS)
    hits = TR.count_correct(rows.where("not is_train"), fit_models(rows.where("is_train"), key, S.CLASSES), key,
                            F.count_if(starts).alias("jam_starts"),
                            F.sum((starts & (F.col("_class") < S.FREE_FLOW_CLASS)).cast("long")).alias("_warned"),
                            F.count_if(F.col("before") == F.col("label")).alias("repeat_correct"))
    none = F.lit(0).cast("long")
    return (rows.groupBy(*key).agg(F.count_if("is_train").alias("n_train")).join(hits, key, "left")
            .select(*key, "n_train", F.coalesce("n_test", none).alias("n_test"), "correct",
                    (F.col("correct") / F.col("n_test")).alias("accuracy"), F.coalesce("repeat_correct", none).alias("repeat_correct"),
                    F.coalesce("jam_starts", none).alias("jam_starts"),
                    F.when(F.col("correct").isNotNull(), F.col("_warned")).alias("jams_warned")))


def tune_model_settings(spark: SparkSession, data_dir: str, as_of: dt.datetime = TRAIN_AS_OF,
                        hours: tuple[int, ...] = HOURS, lags: tuple[int, ...] = LAG_CHOICES) -> DataFrame:
    """Compare hours of history and past minutes for each target's model, and publish the best pair.

    Every candidate is judged on all minutes after ``as_of``. Ties go to fewer hours, then fewer lags.
    The published models answer the minute after ``as_of``; their forecasts are stored beside them.
    """
    prepare(spark)
    most, links, key = max(lags), TB.monitor_links(spark, data_dir), ["target_id", "hours", "lags"]
    first = as_of - dt.timedelta(minutes=60 * max(hours))
    past = history(spark, data_dir, first - dt.timedelta(minutes=most))
    rows = FT.labelled_examples(past, links, lags=most, start=first).select("target_id", "bucket_start", "features", "label")
    rows = materialize(spark, rows)
    choices = F.inline(F.array(*[F.struct(F.lit(h).alias("hours"), F.lit(n).alias("lags")) for h in hours for n in lags]))
    rows = rows.select("*", choices)
    size = F.col("lags") * FT.NEIGHBORS  # the latest minutes stand last
    rows = rows.withColumn("features", F.slice("features", F.size("features") - size + 1, size))
    begin = T.shift_minutes(F.lit(as_of), F.col("lags") - 60 * F.col("hours"))
    train = rows.where((F.col("bucket_start") >= begin) & (F.col("bucket_start") <= F.lit(as_of)))
    fitted = materialize(spark, fit_models(train, key, S.CLASSES))
    counts = train.groupBy(*key).agg(F.count("*").alias("n_train"))
    hits = TR.count_correct(rows.where(F.col("bucket_start") > F.lit(as_of)), fitted, key).join(counts, key, "left")
    best = Window.partitionBy("target_id").orderBy(F.col("correct").desc_nulls_last(), "hours", "lags")
    result = materialize(spark, hits.select(
        *key, F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), "n_test", "correct",
        (F.col("correct") / F.col("n_test")).alias("accuracy"),
        ((F.row_number().over(best) == 1) & F.col("correct").isNotNull()).alias("chosen")))
    root = run_folder(spark, "tune")
    chosen = (result.where("chosen and accuracy > 0").join(fitted, key).join(FT.ordered_lists(links), "target_id")
              .select("target_id", F.lit(as_of).alias("version"), "accuracy", "neighbors", "lags", "weights"))
    TR.publish(chosen, root, as_of, WIDTH_SECONDS)
    if not chosen.isEmpty():
        registry = spark.read.schema(TR.REGISTRY_SCHEMA).parquet(os.path.join(root, "registry"))
        following = registry.select(F.xxhash64("target_id").alias("request_id"), "target_id",
                                    T.shift_minutes(F.lit(as_of), 1).alias("bucket_start"))
        MD.forecasts(following, registry, past).drop("scores").write.parquet(os.path.join(root, "forecasts"))
    return result
