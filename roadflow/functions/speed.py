"""Speed classes and congestion verdicts.

The mean speed of a bucket is its speed sum over its vehicle count. Classes are bands
of 10 km/h capped at the top class, so with the defaults 9.99 is class 0, 10 is class 1
and everything from 60 up is class 6. A class of 3 or more is free-flowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_KMH = 10          # width of one speed class in km/h
CLASSES = 7            # classes 0..6
FREE_FLOW_CLASS = 3    # lowest class that counts as free-flowing
FILL_SPEED = 60.0      # mean speed assumed for a minute without vehicles (a clear road)
FREE_FLOWING = "free_flowing"
CONGESTED = "congested"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_speed(speed_sum="speed_sum", vehicle_count="vehicle_count") -> Column:
    """Mean speed as a double; null when there are no vehicles."""
    return F.try_divide(_col(speed_sum).cast("double"), _col(vehicle_count).cast("double"))


def speed_class(mean, band: int = BAND_KMH, classes: int = CLASSES) -> Column:
    """``min(floor(mean / band), classes - 1)``; null stays null (never the top class)."""
    m = _col(mean)
    return F.when(m.isNotNull(), F.least(F.floor(m / band), F.lit(classes - 1))).cast("int")


def status(cls, threshold: int = FREE_FLOW_CLASS) -> Column:
    """"free_flowing" for classes at or above ``threshold``, "congested" below, null for null."""
    c = _col(cls)
    return F.when(c >= threshold, F.lit(FREE_FLOWING)).when(c < threshold, F.lit(CONGESTED))


def is_congested(cls, threshold: int = FREE_FLOW_CLASS) -> Column:
    return _col(cls) < threshold
