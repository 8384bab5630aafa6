"""Text form of training examples: ``(label,[f1,...,f15])``.

Numbers are written as the shortest decimal that reads back as the same double, always
positional (no exponent) and with ``.0`` on whole numbers, e.g. ``(5.0,[60.0,52.25,0.0])``.
The JVM's double-to-text switches to exponents outside [1e-3, 1e7), so the digits come
from NumPy's shortest round-trip formatter in an Arrow-batched pandas UDF; this only
runs on the export path.

The formatter and the UDF body are built inside functions, so Spark ships them to the
Python workers by value: executors need NumPy and pandas, not this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _make_formatter():
    import numpy as np

    def shortest(x: float) -> str:
        s = np.format_float_positional(float(x), unique=True, trim="-")
        return s if ("." in s or "n" in s) else s + ".0"

    return shortest


shortest_text = _make_formatter()


def _make_line_udf():
    fmt = _make_formatter()

    def lines(label: pd.Series, features: pd.Series) -> pd.Series:
        import math

        import pandas

        out = []
        for lab, feats in zip(label, features):
            if lab is None or feats is None or (isinstance(lab, float) and math.isnan(lab)):
                out.append(None)
                continue
            body = ",".join(fmt(v) for v in feats)
            out.append(f"({fmt(lab)},[{body}])")
        return pandas.Series(out, dtype="object")

    return F.pandas_udf(lines, StringType())


def example_line(label="label", features="features") -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    feats = F.col(features) if isinstance(features, str) else features
    return _make_line_udf()(lab.cast("double"), feats)
