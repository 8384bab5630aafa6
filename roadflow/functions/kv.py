"""The older key-value layout of minute buckets.

One write is ``key = yyyyMMdd_<monitor_id>``, ``field = HHmm`` and
``value = <speed_sum>_<vehicle_count>``, all in UTC. These expressions pack buckets into
that layout and check and unpack writes coming back from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions import time as T

BAD_KEY = "bad_key"
BAD_FIELD = "bad_field"
BAD_VALUE = "bad_value"
EMPTY_BUCKET = "empty_bucket"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def storage_key(monitor_id, ts) -> Column:
    """``yyyyMMdd_<monitor_id>`` with the UTC date of ``ts``; the id is kept verbatim."""
    return F.concat(F.date_format(T.utc_date(ts), "yyyyMMdd"), F.lit("_"), _col(monitor_id))


def minute_field(ts) -> Column:
    """``HHmm`` of ``ts`` in UTC, with leading zeros."""
    return F.format_string("%02d%02d", T.utc_hour(ts), T.utc_minute_of_hour(ts))


def pack_value(speed_sum="speed_sum", vehicle_count="vehicle_count") -> Column:
    return F.concat_ws("_", _col(speed_sum).cast("string"), _col(vehicle_count).cast("string"))


def unpack(key="key", field="field", value="value") -> dict[str, Column]:
    """Check one write and decode it.

    Returns ``monitor_id``, ``bucket_start``, ``speed_sum``, ``vehicle_count`` and
    ``reason`` (null when the write is accepted). Text is compared exactly: no trimming.
    """
    k, f, v = _col(key), _col(field), _col(value)
    day_text = F.substring(k, 1, 8)
    day = F.try_to_date(day_text, "yyyyMMdd")
    key_ok = (k.rlike(r"^[0-9]{8}_[\s\S]+\z") & day.isNotNull()
              & (F.date_format(day, "yyyyMMdd") == day_text))
    hh = F.substring(f, 1, 2).try_cast("int")
    mm = F.substring(f, 3, 2).try_cast("int")
    field_ok = f.rlike(r"^[0-9]{4}\z") & (hh <= 23) & (mm <= 59)
    parts_ok = v.rlike(r"^[0-9]+_[0-9]+\z")
    speed_sum = F.when(parts_ok, F.split_part(v, F.lit("_"), F.lit(1)).try_cast("bigint"))
    count = F.when(parts_ok, F.split_part(v, F.lit("_"), F.lit(2)).try_cast("bigint"))
    value_ok = parts_ok & speed_sum.isNotNull() & count.isNotNull()
    reason = (F.when(~key_ok, F.lit(BAD_KEY))
              .when(~field_ok, F.lit(BAD_FIELD))
              .when(~value_ok, F.lit(BAD_VALUE))
              .when(count <= 0, F.lit(EMPTY_BUCKET)))
    return {
        "monitor_id": F.substring(k, 10, 1 << 30),
        "bucket_start": T.day_minute_to_ts(day, hh, mm),
        "speed_sum": speed_sum,
        "vehicle_count": count,
        "reason": reason,
    }
