"""Anchored stable rates and the pricing-rate ladder, shared by the
technical store and the business history.

A series' stable rate over N days is the truncated mean of its valid values
in the calendar window (anchor - N days, anchor], where the anchor is the
series' own last valid day.  The plan is two aggregations with no shuffle of
the facts: a partial/final `max` gives one anchor per series, the anchors
join back (broadcast after a size check), a filter keeps only the last
max(windows) days, and one grouped aggregate computes every window's sum and
count plus the value at the anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.exprs import truncated_mean
from fxledger.functions.joins import broadcast_if_small

DEFAULT_WINDOWS = (30, 60, 90)
# (window days, minimum points) tried in order; the first that holds wins.
DEFAULT_LADDER = ((90, 60), (60, 39), (30, 20))


def minus_days(anchor: Column, days: int) -> Column:
    return anchor - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))


def anchored_window_rates(
    valid: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    scale: int = 6,
    tie_col: str | None = None,
    anchor_name: str = "asof_date",
) -> DataFrame:
    """Per key: anchor, stable_rate_Nd, nb_points_Nd and last_known_rate.

    `valid` holds only rows that count.  `last_known_rate` is the value at the
    anchor; when several rows share it, the largest `tie_col` wins.
    """
    keys = list(keys)
    widest = max(windows)
    anchors = valid.groupBy(*keys).agg(F.max(time_col).alias(anchor_name))
    anchors = broadcast_if_small(anchors)
    t = F.col(time_col)
    anchor = F.col(anchor_name)
    recent = valid.join(anchors, keys, "inner").where(t > minus_days(anchor, widest))
    return window_rates(recent, keys, time_col, value_col, windows=windows, scale=scale, tie_col=tie_col, anchor_name=anchor_name)


def window_rates(
    recent: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    scale: int = 6,
    tie_col: str | None = None,
    anchor_name: str = "asof_date",
) -> DataFrame:
    """The columns of `anchored_window_rates` from rows that carry their key's
    anchor and lie in its widest window."""
    t = F.col(time_col)
    anchor = F.col(anchor_name)
    order = F.struct(t, F.col(tie_col)) if tie_col else t
    aggs = []
    for n in windows:
        in_window = t > minus_days(anchor, n)
        aggs.append(F.sum(F.when(in_window, F.col(value_col))).alias(f"_sum_{n}"))
        aggs.append(F.count(F.when(in_window, F.lit(1))).cast("int").alias(f"nb_points_{n}d"))
    aggs.append(F.max_by(F.col(value_col), order).alias("last_known_rate"))
    out = recent.groupBy(*keys, anchor_name).agg(*aggs)
    rate_cols = [
        truncated_mean(F.col(f"_sum_{n}"), F.col(f"nb_points_{n}d"), scale).alias(f"stable_rate_{n}d")
        for n in windows
    ]
    return out.select(*keys, anchor_name, *rate_cols,
                      *[f"nb_points_{n}d" for n in windows], "last_known_rate")


def pricing_ladder(stable: DataFrame, ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER,
                   fallback_col: str = "last_known_rate") -> DataFrame:
    """Add tariff_rate, tariff_rate_window_days, tariff_rate_source and
    is_tariff_rate_available: the first (window, minimum points) rule whose
    point count reaches its minimum gives its stable rate, else the fallback
    value with window 0; a NULL choice is 'UNAVAILABLE' with window NULL."""
    rate = None
    window = None
    source = None
    for days, min_points in ladder:
        cond = F.col(f"nb_points_{days}d") >= F.lit(min_points)
        if rate is None:
            rate = F.when(cond, F.col(f"stable_rate_{days}d"))
            window = F.when(cond, F.lit(days))
            source = F.when(cond, F.lit(f"STABLE_{days}D"))
        else:
            rate = rate.when(cond, F.col(f"stable_rate_{days}d"))
            window = window.when(cond, F.lit(days))
            source = source.when(cond, F.lit(f"STABLE_{days}D"))
    rate = rate.otherwise(F.col(fallback_col))
    window = window.otherwise(F.lit(0))
    source = source.otherwise(F.lit("LAST_KNOWN"))
    return (stable
            .withColumn("tariff_rate", rate)
            .withColumn("tariff_rate_window_days",
                        F.when(F.col("tariff_rate").isNull(), F.lit(None).cast("int"))
                        .otherwise(window.cast("int")))
            .withColumn("tariff_rate_source",
                        F.when(F.col("tariff_rate").isNull(), F.lit("UNAVAILABLE")).otherwise(source))
            .withColumn("is_tariff_rate_available",
                        F.col("tariff_rate").isNotNull().cast("int")))


def anchored_window_rates_at(
    valid: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    cutoffs: DataFrame,
    *,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    scale: int = 6,
    tie_col: str | None = None,
) -> DataFrame:
    """`anchored_window_rates` as of several dates at once: for each row of
    `cutoffs` (column `cutoff`) only values dated up to the cutoff count.

    Values are first summed per key and day, which leaves at most one row per
    calendar day however many values a key has.  Every day then gets the sums
    of its windows, and stands for the cutoffs from itself to the day before
    the key's next one.  So values are never copied per cutoff."""
    keys = list(keys)
    last = F.max_by(value_col, tie_col) if tie_col else F.max(value_col)
    days = (valid.groupBy(*keys, F.col(time_col).cast("date").alias("asof_date"))
            .agg(F.sum(value_col).alias("_sum"), F.count("*").alias("_n"), last.alias("last_known_rate")))
    total = days.schema["_sum"].dataType
    in_order = Window.partitionBy(*keys).orderBy(F.datediff("asof_date", F.lit("1970-01-01").cast("date")))
    sums = []
    for n in windows:
        window = in_order.rangeBetween(1 - n, 0)
        # Back to the type of a plain sum, which leaves digits for the mean.
        sums += [F.sum("_sum").over(window).cast(total).alias(f"_sum_{n}"), F.sum("_n").over(window).cast("int").alias(f"nb_points_{n}d")]
    days = days.select(*keys, "asof_date", "last_known_rate", *sums, F.lead("asof_date").over(in_order).alias("_next"))
    # One row that holds the distinct dates; there are no more of them than calendar days.
    dates = cutoffs.agg(F.sort_array(F.collect_set(F.col("cutoff").cast("date"))).alias("_cutoffs"))
    mine = F.filter("_cutoffs", lambda d: (d >= F.col("asof_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return days.crossJoin(F.broadcast(dates)).withColumn("cutoff", F.explode(mine)).select(
        *keys, "cutoff", "asof_date",
        *[truncated_mean(F.col(f"_sum_{n}"), F.col(f"nb_points_{n}d"), scale).alias(f"stable_rate_{n}d") for n in windows],
        *[f"nb_points_{n}d" for n in windows], "last_known_rate")
