"""Linear speed-class scoring with a model's weight matrix, as column expressions.

A model holds one row of coefficients per class (no intercept). The score of class c is
``z_c = sum_j weights[c][j] * features[j]``; the predicted class is the one with the
largest score, ties going to the smaller class. Everything is a higher-order array
function: scoring runs in the JVM, without Python, for models of any shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_scores(weights, features) -> Column:
    """``array<double>`` of per-class scores."""
    x = _col(features)
    return F.transform(
        _col(weights),
        lambda row: F.aggregate(F.zip_with(row, x, lambda w, f: w * f), F.lit(0.0), lambda acc, p: acc + p),
    )


def predicted_class(scores) -> Column:
    """Index of the largest score; the first (smallest class) wins ties."""
    z = _col(scores)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def class_probabilities(scores) -> Column:
    """Softmax of the scores, shifted by the maximum for numerical stability."""
    z = _col(scores)
    top = F.array_max(z)
    e = F.transform(z, lambda s: F.exp(s - top))
    total = F.aggregate(e, F.lit(0.0), lambda acc, p: acc + p)
    return F.transform(e, lambda p: p / total)
