"""Outlier and jump scores of daily rates.

Each stored value is compared with the series' previous value (a jump) and
with the mean and standard deviation of the series' values in the preceding
calendar days (an outlier).  Windows run per (series, year), so a long or hot
series is spread over many tasks; the previous value across a year boundary
comes from a small per-(series, year) aggregate, and the last days of the
previous year are copied into each year as context rows for the rolling
statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JUMP_THRESHOLD = 0.05
Z_THRESHOLD = 4.0
LOOKBACK_DAYS = 30
MIN_POINTS = 5


def rate_anomalies(observations: DataFrame, jump_threshold: float = JUMP_THRESHOLD,
                   z_threshold: float = Z_THRESHOLD, lookback_days: int = LOOKBACK_DAYS,
                   min_points: int = MIN_POINTS) -> DataFrame:
    """Per stored non-NULL value: previous value, relative change, rolling
    mean, deviation and z-score, and the first anomaly it shows: 'zero',
    'jump' (|change| above `jump_threshold`) or 'outlier' (|z| above
    `z_threshold` with at least `min_points` preceding points)."""
    keys = ["currency", "series_key"]
    valid = observations.where(F.col("obs_value").isNotNull()).select(
        *keys, "time_period", F.col("obs_value").cast("double").alias("v"), "rate_daily_id")
    valid = valid.withColumn("y", F.year("time_period"))
    day = F.datediff("time_period", F.lit("1970-01-01").cast("date"))
    # Previous value before each (series, year): last value of earlier years.
    yearly = valid.groupBy(*keys, "y").agg(
        F.max_by("v", F.struct("time_period", "rate_daily_id")).alias("last_v"))
    carry = Window.partitionBy(*keys).orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    yearly = yearly.select(*keys, "y", F.last("last_v", ignorenulls=True).over(carry).alias("carry_v"))
    own = valid.withColumn("is_context", F.lit(False))
    year_end = F.make_date(F.col("y"), F.lit(12), F.lit(31))
    context = (valid.where(F.col("time_period") > F.date_sub(year_end, lookback_days))
               .withColumn("y", F.col("y") + 1).withColumn("is_context", F.lit(True)))
    rows = own.unionByName(context).withColumn("d", day)
    by_day = Window.partitionBy(*keys, "y").orderBy("time_period", "rate_daily_id")
    trailing = Window.partitionBy(*keys, "y").orderBy("d").rangeBetween(-lookback_days, -1)
    scored = (rows
              .withColumn("prev_in_year", F.lag("v").over(by_day))
              .withColumn("rolling_mean", F.avg("v").over(trailing))
              .withColumn("rolling_sd", F.stddev_samp("v").over(trailing))
              .withColumn("rolling_n", F.count("v").over(trailing))
              .where(~F.col("is_context"))
              .join(yearly, [*keys, "y"], "left"))
    prev = F.coalesce("prev_in_year", "carry_v")
    change = F.when(prev != 0, F.col("v") / prev - 1)
    z = F.when((F.col("rolling_n") >= min_points) & (F.col("rolling_sd") > 0),
               (F.col("v") - F.col("rolling_mean")) / F.col("rolling_sd"))
    out = scored.select(*keys, "time_period", F.col("v").alias("obs_value"), prev.alias("prev_value"),
                        change.alias("pct_change"), "rolling_mean", "rolling_sd",
                        F.col("rolling_n").cast("int").alias("rolling_points"), z.alias("zscore"))
    anomaly = (F.when(F.col("obs_value") == 0, F.lit("zero"))
               .when(F.abs("pct_change") > jump_threshold, F.lit("jump"))
               .when(F.abs("zscore") > z_threshold, F.lit("outlier")))
    return out.withColumn("anomaly", anomaly)
