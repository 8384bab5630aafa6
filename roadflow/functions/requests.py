"""Parsing of requested forecast minutes.

A requested minute is text ``yyyy-MM-dd HH:mm`` (UTC). Surrounding white space is
ignored; anything else (other separators, seconds, one-digit fields, impossible dates
or times) makes the request invalid and parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions import time as T

_EDGE_SPACE = r"^\s+|\s+$"
_MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def parse_minute(text) -> Column:
    """The instant named by ``yyyy-MM-dd HH:mm`` text, or null when the text is invalid."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(t, _EDGE_SPACE, "")
    day_text = F.substring(trimmed, 1, 10)
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    hh = F.substring(trimmed, 12, 2).cast("int")
    mm = F.substring(trimmed, 15, 2).cast("int")
    ok = (trimmed.rlike(_MINUTE_TEXT) & day.isNotNull()
          & (F.date_format(day, "yyyy-MM-dd") == day_text) & (hh <= 23) & (mm <= 59))
    return F.when(ok, T.day_minute_to_ts(day, hh, mm))
