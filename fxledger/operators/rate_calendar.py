"""A rate for every currency and calendar day in a base currency of choice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.exprs import as_date

# Stored rates are units of a currency per unit of this one.
REFERENCE_CURRENCY = "EUR"


def rate_calendar(observations: DataFrame, base: str, today: dt.date) -> DataFrame:
    """Units of each currency per unit of `base`, for every day up to `today`.

    Only rates above zero count; a day without one takes the last before it,
    however old.  A currency starts on the first day that it and the base have a
    rate, and its rows tell which days the two rates are from.  The reference
    currency is worth 1 on every day from the first stored rate on.  A base
    without rates gives no rows.

    A window holds one row per day of a currency, since repeated days are
    merged first."""
    last = as_date(today)
    known = (observations.where((F.col("obs_value") > 0) & (F.col("currency") != REFERENCE_CURRENCY) & (F.col("time_period") <= last))
             .groupBy("currency", F.col("time_period").alias("rate_date"))
             .agg(F.max_by("obs_value", "rate_daily_id").cast("double").alias("value")))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    filled = (known.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
              .select("currency", F.explode(F.sequence("rate_date", "until")).alias("rate_day"), "rate_date", "value"))
    reference = (known.agg(F.min("rate_date").alias("first"))
                 .select(F.lit(REFERENCE_CURRENCY).alias("currency"), F.explode(F.sequence("first", last)).alias("rate_day"))
                 .select("*", F.col("rate_day").alias("rate_date"), F.lit(1.0).alias("value")))
    values = filled.unionByName(reference)
    # One row per calendar day, so the broadcast stays small whatever the store holds.
    of_base = F.broadcast(values.where(F.col("currency") == base)
                          .select("rate_day", F.col("rate_date").alias("base_rate_date"), F.col("value").alias("base_value")))
    return values.join(of_base, "rate_day").select(
        "currency", "rate_day", (F.col("value") / F.col("base_value")).alias("rate"), "rate_date", "base_rate_date")
