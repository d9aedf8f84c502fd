"""Cleaning and scaling of availability series before fitting.

Exact Tukey hinges are read from a histogram of counts: group (key, n),
take a running total per key, and read the value at rank r as the smallest
n whose running total reaches r. The histogram has one row per distinct count
of a key, so it stays small however long the history is and no task ever
sorts raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.regions import support
from fleetcast.session import broadcast_if_small

FENCE_FACTOR = 1.5


def _fences_from_hinges(df: DataFrame) -> DataFrame:
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    return df.withColumns({
        "lower_fence": F.col("lower_hinge") - F.lit(FENCE_FACTOR) * spread,
        "upper_fence": F.col("upper_hinge") + F.lit(FENCE_FACTOR) * spread,
    })


def histogram_fences(histogram: DataFrame, keys: list[str], value: str = "n", count: str = "count") -> DataFrame:
    """Tukey hinges and fences per ``keys`` from a histogram: one row per key and distinct ``value``, seen ``count`` times.

    With d = floor((m + 3) / 2) / 2, the lower hinge is the mean of the
    values at 1-based ranks floor(d) and ceil(d); the upper hinge the mean of
    those at ranks m + 1 - ceil(d) and m + 1 - floor(d).
    """
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = histogram.withColumns({
        "__cum": F.sum(count).over(w_run),
        "__m": F.sum(count).over(Window.partitionBy(*keys)),
    })
    d = F.floor((F.col("__m") + 3) / 2) / 2.0
    ranks = {"__r1": F.floor(d), "__r2": F.ceil(d), "__r3": F.col("__m") + 1 - F.ceil(d), "__r4": F.col("__m") + 1 - F.floor(d)}
    hist = hist.withColumns(ranks)
    at = {r: F.min(F.when(F.col("__cum") >= F.col(r), F.col(value))).alias(r) for r in ranks}
    agg = hist.groupBy(*keys).agg(F.first("__m").alias("m"), *at.values())
    out = agg.select(
        *keys, F.col("m").cast("long").alias("m"),
        ((F.col("__r1") + F.col("__r2")) / 2.0).cast("double").alias("lower_hinge"),
        ((F.col("__r3") + F.col("__r4")) / 2.0).cast("double").alias("upper_hinge"),
    )
    return _fences_from_hinges(out)


def tukey_fences(series: DataFrame, key: str = "tile", value: str = "n") -> DataFrame:
    """Per key: m values, Tukey lower and upper hinges and the 1.5-spread fences."""
    return histogram_fences(series.groupBy(key, value).agg(F.count(F.lit(1)).alias("count")), [key], value)


def approx_tukey_fences(series: DataFrame, key: str = "tile", value: str = "n",
                        relative_error: float = 0.01) -> DataFrame:
    """Per key hinges and fences from a deterministic quantile sketch, for very long histories.

    The lower hinge is the approximate 25th percentile and the upper the 75th:
    at exact rank these hit one of the exact hinge ranks for every m, and the
    sketch keeps the rank error within ``relative_error * m``. Keys with fewer
    than ``1 / relative_error`` values take the exact hinges instead.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    approx = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx(F.col(value).cast("double"), [0.25, 0.75], accuracy).alias("__q"),
    )
    small_keys = approx.where(F.col("m") < F.lit(1.0 / relative_error)).select(key)
    exact = tukey_fences(series.join(small_keys, key, "left_semi"), key, value)
    big = _fences_from_hinges(
        approx.where(F.col("m") >= F.lit(1.0 / relative_error)).select(
            key, F.col("m").cast("long").alias("m"),
            F.get(F.col("__q"), 0).alias("lower_hinge"), F.get(F.col("__q"), 1).alias("upper_hinge")))
    return exact.unionByName(big)


def drop_outliers(series: DataFrame, fences: DataFrame, key: str = "tile", value: str = "n") -> DataFrame:
    """Keep rows whose value lies within their key's fences; a value on a fence stays.

    ``fences`` has one row per key; it is broadcast to the series after a size check.
    """
    f = broadcast_if_small(fences.select(key, "lower_fence", "upper_fence"))
    return (
        series.join(f, key)
        .where((F.col(value) >= F.col("lower_fence")) & (F.col(value) <= F.col("upper_fence")))
        .drop("lower_fence", "upper_fence")
    )


def _scaled(v: str, lo: str, hi: str):
    spread = F.col(hi) - F.col(lo)
    return F.when(spread == 0, F.lit(0.0)).otherwise((F.col(v) - F.col(lo)) / spread)


def minmax_scaled_series(series: DataFrame, key: str = "tile", x: str = "hour_of_day",
                         y: str = "n") -> DataFrame:
    """Scale x and y to [0, 1] within each key; a constant column scales to 0.

    Bounds come from a window over each key's rows (one pass over the
    series; a key's rows are its snapshots, bounded by the history length).
    """
    w = Window.partitionBy(key)
    bounded = series.withColumns({
        "x_min": F.min(x).over(w), "x_max": F.max(x).over(w),
        "y_min": F.min(y).over(w).cast("double"), "y_max": F.max(y).over(w).cast("double"),
    })
    return bounded.select(
        key, "ts", _scaled(x, "x_min", "x_max").alias("x"), _scaled(y, "y_min", "y_max").alias("y"),
        "x_min", "x_max", "y_min", "y_max")


def training_frame(series: DataFrame, key: str = "tile", min_snapshots: int = 1000,
                   fences: str = "exact", relative_error: float = 0.01) -> DataFrame:
    """Gate keys by snapshot count, drop outlier snapshots once, then min-max scale the kept rows.

    Output: key, ts, x, y and the four bounds x_min, x_max, y_min, y_max of
    the kept rows, so that scaled values can be turned back into hours and
    vehicles. The scaling is applied once; a zero spread scales to 0. The gate,
    fences, outlier removal and scaling each read ``series``, so callers pass
    a materialized one (it is bounded by keys x snapshots).
    """
    gate = broadcast_if_small(support(series, key, min_snapshots).where(F.col("passes")).select(key))
    gated = series.join(gate, key, "left_semi")
    f = tukey_fences(gated, key) if fences == "exact" else approx_tukey_fences(gated, key, relative_error=relative_error)
    kept = drop_outliers(gated, f, key)
    return minmax_scaled_series(kept, key)
