"""Reproducible train/holdout assignment of examples.

An example goes to training when the first 8 hex digits of
``md5("<seed>|<target_id>|<bucket_start in whole epoch seconds>")``, read as an unsigned
integer, are below ``train_percent`` modulo 100. The flag depends only on the example
itself, never on partitioning, ordering or the other rows, so any engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 11
TRAIN_PERCENT = 60


def is_train(target_id="target_id", bucket_start="bucket_start", seed: int = SEED,
             train_percent: int = TRAIN_PERCENT) -> Column:
    t = F.col(target_id) if isinstance(target_id, str) else target_id
    b = F.col(bucket_start) if isinstance(bucket_start, str) else bucket_start
    digest = F.md5(F.concat(F.lit(f"{seed}|"), t, F.lit("|"), F.unix_seconds(b).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(bucket, F.lit(100)) < train_percent
