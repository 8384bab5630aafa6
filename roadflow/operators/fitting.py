"""Fitting many multinomial models in jobs that they share.

Every model is fitted by Newton steps from zero, without intercept or regularisation. What a
step needs of the data is three sums over the model's rows: loss, gradient and curvature.

- Most models have few rows, which fit in one task. Each is fitted there, all in a single job.
- A model of more rows than ``max_rows`` stays spread over the cluster: each task adds up the rows
  it reads, and one small row per task and model is combined into the next step. All such models
  step together, so the number of jobs follows the number of steps, not of models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from roadflow.session import checkpoint_root

MAX_ITER = 100
TOL = 1e-6  # of the loss per row at the start
MAX_ROWS = 20_000
SUMS_KEPT = 256  # models whose sums a task holds before it passes them on
STATE = [StructField(name, ArrayType(DoubleType())) for name in ("weights", "step", "progress")]
SUMS = [StructField(name, ArrayType(DoubleType())) for name in ("loss", "gradient", "curvature")]


def _make_solver():
    """The numeric part, shipped to tasks by value: they need NumPy, not this package."""

    def sums(x, y, weights):
        """Loss, gradient and curvature of rows ``x`` with classes ``y``, flattened over classes and features."""
        classes, width = weights.shape
        rows = np.arange(len(y))
        z = x @ weights.T
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        total = p.sum(axis=1)
        loss = float((np.log(total) - z[rows, y]).sum())
        p /= total[:, None]
        pulled = (p[:, :, None] * x[:, None, :]).reshape(len(y), classes * width)
        curvature = -(pulled.T @ pulled)
        for c in range(classes):
            part = slice(c * width, (c + 1) * width)
            curvature[part, part] += x.T @ (p[:, c:c + 1] * x)
        p[rows, y] -= 1.0
        return loss, (p.T @ x).ravel(), curvature

    def advance(weights, step, known, first, loss, gradient, curvature, tol):
        """What follows from the sums at ``weights + step``: weights, next step and loss.

        A step that raised the loss is retried at a quarter of its length. An empty step ends the fit.
        """
        if not loss <= known:
            step = step / 4
            return weights, (step if np.abs(step).max() > 1e-12 else step * 0), known
        weights = weights + step
        if known - loss <= tol * first:
            return weights, step * 0, loss
        size = curvature.diagonal() * 1e-8 + curvature.diagonal().mean() * 1e-10 + 1e-12
        return weights, -np.linalg.solve(curvature + np.diag(size), gradient), loss

    return sums, advance


def fit_models(examples: DataFrame, key: list[str], classes: int, max_rows: int = MAX_ROWS,
               max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """One weight matrix (``array<array<double>>``, classes by features) for each value of ``key``.

    ``examples`` has the key columns, ``features`` and an integer ``label`` below ``classes``, none
    of them null, and is read more than once: pass rows from storage. Within a key all feature
    lists have one length; keys may differ in it.
    """
    rows = examples.select(*key, "features", "label")
    large = rows.groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > max_rows).select(*key)
    large = _kept(large)
    if large.isEmpty():
        return _fit_in_tasks(rows, key, classes, max_iter, tol)
    return (_fit_in_tasks(rows.join(large, key, "left_anti"), key, classes, max_iter, tol)
            .unionByName(_fit_across_tasks(rows.join(large, key, "left_semi"), key, classes, max_iter, tol)))


def _kept(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _fit_in_tasks(rows: DataFrame, key: list[str], classes: int, max_iter: int, tol: float) -> DataFrame:
    sums, advance = _make_solver()

    def fit(values: tuple, group: pd.DataFrame) -> pd.DataFrame:
        x, y = np.stack(group["features"].to_numpy()), group["label"].to_numpy(np.int64)
        weights = np.zeros(classes * x.shape[1])
        step, loss, first = weights, np.inf, len(y) * np.log(classes)
        for _ in range(max_iter + 1):
            weights, step, loss = advance(weights, step, loss, first, *sums(x, y, (weights + step).reshape(classes, -1)), tol)
            if not step.any():
                break
        return pd.DataFrame([[*values, weights.reshape(classes, -1).tolist()]], columns=[*key, "weights"])

    schema = StructType([rows.schema[c] for c in key] + [StructField("weights", ArrayType(ArrayType(DoubleType())))])
    return rows.groupBy(*key).applyInPandas(fit, schema)


def _fit_across_tasks(rows: DataFrame, key: list[str], classes: int, max_iter: int, tol: float) -> DataFrame:
    sums, advance = _make_solver()
    keys = [rows.schema[c] for c in key]
    width = F.max(F.size("features")) * classes
    # progress holds the last loss (infinite before the first step) and the number of rows
    states = _kept(rows.groupBy(*key).agg(width.alias("_w"), F.count("*").alias("_n"))
                   .select(*key, F.array_repeat(F.lit(0.0), F.col("_w")).alias("weights"),
                           F.array_repeat(F.lit(0.0), F.col("_w")).alias("step"),
                           F.array(F.lit(float("inf")), F.col("_n").cast("double")).alias("progress")))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, list] = {}

        def told() -> pd.DataFrame:
            return pd.DataFrame([[*k, *v[:3], [v[3]], v[4], v[5].ravel()] for k, v in held.items()],
                                columns=[*key, *(f.name for f in STATE + SUMS)])

        for batch in batches:
            for values, group in batch.groupby(key, sort=False):
                state = [np.asarray(group[f.name].iloc[0]) for f in STATE]
                found = sums(np.stack(group["features"].to_numpy()), group["label"].to_numpy(np.int64),
                             (state[0] + state[1]).reshape(classes, -1))
                if values in held:
                    held[values][3:] = [a + b for a, b in zip(held[values][3:], found)]
                else:
                    held[values] = [*state, *found]
            if len(held) >= SUMS_KEPT:
                yield told()
                held.clear()
        if held:
            yield told()

    def move(values: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        weights, step, (known, n) = (np.asarray(parts[f.name].iloc[0]) for f in STATE)
        loss, gradient, curvature = (np.sum(np.stack(parts[f.name].to_numpy()), axis=0) for f in SUMS)
        weights, step, loss = advance(weights, step, known, n * np.log(classes), loss[0], gradient,
                                      curvature.reshape(len(gradient), -1), tol)
        return pd.DataFrame([[*values, weights, step, [loss, n]]], columns=[*key, *(f.name for f in STATE)])

    moving = F.exists("step", lambda s: s != 0) | (F.col("progress")[0] == float("inf"))
    done = []
    for _ in range(max_iter + 1):
        states = _kept(rows.join(states, key).mapInPandas(add_up, StructType(keys + STATE + SUMS))
                       .groupBy(*key).applyInPandas(move, StructType(keys + STATE)))
        done.append(states.where(~moving))
        states = states.where(moving)
        if states.isEmpty():
            break
    done.append(states)
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    features = (F.size("weights") / classes).cast("int")
    matrix = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda c: F.slice("weights", c * features + 1, features))
    return found.select(*key, matrix.alias("weights"))
