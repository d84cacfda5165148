"""Exact order statistics without gathering a column into one task.

`exact_quantiles` finds the values at given ranks by bucket refinement.  Each
pass counts the values of every open range in equal-width buckets (one small
grouped aggregate), keeps the bucket that holds a wanted rank and narrows to
its actual smallest and largest value, until a range is a single value.
Buckets are a monotone function of the value, so equal values share a bucket
and each bucket is a contiguous range.  Doubles need a handful of passes,
whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024


def quantile_positions(n: int, q: float) -> tuple[int, int, float]:
    """Ranks around position 1 + q (n - 1) and the interpolation weight."""
    pos = 1.0 + q * (n - 1)
    lo = int(math.floor(pos))
    hi = int(math.ceil(pos))
    return lo, hi, pos - lo


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                    counts: dict | None = None) -> DataFrame:
    """(group, q, quantile) for each group of `long` and q in `probs`: linear
    interpolation between the order statistics at 1 + q (n - 1).  NULL
    values are ignored; a group without values gets NULL."""
    spark = long.sparkSession
    vals = long.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")) \
        .where(F.col("v").isNotNull())
    if counts is None:
        counts = {r["g"]: r["n"] for r in vals.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    probs = list(probs)
    ranks = sorted({(g, r) for g, n in counts.items() if n > 0 for p in probs
                    for r in quantile_positions(n, p)[:2]})
    found = order_statistics(vals, ranks)
    rows = []
    for g, n in counts.items():
        for p in probs:
            if n == 0:
                rows.append((g, float(p), None))
                continue
            lo, hi, w = quantile_positions(n, p)
            a, b = found[(g, lo)], found[(g, hi)]
            rows.append((g, float(p), a + (b - a) * w))
    gtype = long.schema[group].dataType
    schema = T.StructType([T.StructField(group, gtype), T.StructField("q", T.DoubleType()),
                           T.StructField("quantile", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def order_statistics(vals: DataFrame, ranks: list[tuple]) -> dict:
    """Value at each (group, rank), ranks counted from 1 in ascending order.
    `vals` has columns g and v (double, not NULL)."""
    bounds = {r["g"]: (r["lo"], r["hi"]) for r in
              vals.groupBy("g").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    # Range that holds each target, and its rank among the values of that range.
    state = {t: (*bounds[t[0]], t[1]) for t in ranks}
    schema = T.StructType([T.StructField("g", vals.schema["g"].dataType), T.StructField("i", T.IntegerType()),
                           T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])
    width = F.col("hi") / BUCKETS - F.col("lo") / BUCKETS
    place = F.coalesce(F.try_divide("v", width) - F.try_divide("lo", width), F.lit(0.0))
    # The ends have their own buckets, so every pass narrows a range, infinite ones and NaN included.
    bucket = (F.when(F.col("v") == F.col("lo"), -1).when(F.col("v") == F.col("hi"), BUCKETS)
              .when(F.isnan(place), 0).otherwise(F.least(F.floor(place), F.lit(BUCKETS - 1))).cast("int"))
    while wide := [t for t, (lo, hi, _) in state.items() if lo != hi and not math.isnan(lo)]:
        # Ranges of one group are equal or apart, so a value is counted once at most.
        ranges = {(t[0], state[t][0]): state[t][1] for t in wide}
        number = {key: i for i, key in enumerate(ranges)}
        table = vals.sparkSession.createDataFrame([(g, i, lo, ranges[g, lo]) for (g, lo), i in number.items()], schema)
        found: dict[int, list] = {}
        for r in (vals.join(F.broadcast(table), "g").where("v between lo and hi").groupBy("i", bucket.alias("b"))
                  .agg(F.count("*").alias("n"), F.min("v").alias("first"), F.max("v").alias("last")).collect()):
            found.setdefault(r["i"], []).append((r["b"], r["n"], r["first"], r["last"]))
        for t in wide:
            rank = state[t][2]
            for _, n, first, last in sorted(found[number[t[0], state[t][0]]]):
                if rank <= n:
                    state[t] = (first, last, rank)
                    break
                rank -= n
            else:
                raise ValueError(f"group {t[0]!r} has fewer values than were counted")
    return {t: lo for t, (lo, _, _) in state.items()}
