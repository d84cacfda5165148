"""Amounts in foreign currencies converted at the business rate in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rates_in_force(days: DataFrame, history: DataFrame) -> DataFrame:
    """`days` (currency_id, day) with the newest positive rate valid from that day or before.

    Rates and days of a currency are merged in date order and each day takes
    the last rate seen, so a window holds one row per calendar day and no
    range join is needed."""
    starts = F.to_date("valid_from")
    # A rate that starts during a day is in force from the next one.
    from_day = F.when(F.col("valid_from") > starts, F.date_add(starts, 1)).otherwise(starts)
    known = (history.where("rate > 0").groupBy(F.col("currency_id").cast("bigint").alias("currency_id"), from_day.alias("day"))
             .agg(F.max(F.struct("valid_from", "history_id", "rate")).alias("found")))
    merged = (days.select("currency_id", "day").where("currency_id is not null and day is not null").distinct()
              .withColumn("asked", F.lit(True)).join(known, ["currency_id", "day"], "full"))
    seen = Window.partitionBy("currency_id").orderBy("day")
    return (merged.withColumn("found", F.last("found", ignorenulls=True).over(seen)).where("asked")
            .select("currency_id", "day", F.col("found.rate").alias("rate"),
                    F.to_date("found.valid_from").alias("rate_date")))


def convert_totals(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Order totals in the reference currency.

    `orders` has o_orderkey, currency_id, order_day and o_totalprice.  A rate
    is units of the currency per reference unit.  Orders without a currency, a
    day or an earlier rate stay, with NULL instead of a rate and total."""
    rates = rates_in_force(orders.withColumnRenamed("order_day", "day"), history).withColumnRenamed("day", "order_day")
    return (orders.join(rates, ["currency_id", "order_day"], "left")
            .select("o_orderkey", "currency_id", "order_day", "o_totalprice", "rate", "rate_date",
                    (F.col("o_totalprice") / F.col("rate").cast("double")).alias("reference_total")))
