"""Reports over calendar periods: average rates and days without a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.exprs import truncated_mean
from fxledger.operators.rates import active_series

# Reporting frequencies and the calendar period each one sums up.
FREQUENCIES = {"M": "month", "Q": "quarter", "A": "year"}


def period_average_rates(observations: DataFrame) -> DataFrame:
    """Average and closing rate of every series per month, quarter and year.

    Every value counts, zeros included, whatever its status; the mean of the
    daily values is truncated at 6 decimals.  Days are summed up by month
    first, so quarters and years only add a few rows a series."""
    series = ["currency", "series_key"]
    closing = F.max(F.struct("time_period", "rate_daily_id", "obs_value"))
    months = (observations.where("obs_value is not null")
              .groupBy(*series, F.trunc("time_period", "month").alias("month"))
              .agg(F.count("*").alias("n"), F.sum("obs_value").alias("total"), closing.alias("closing")))
    periods = F.array(*[F.struct(F.lit(freq).alias("freq"), F.trunc("month", unit).alias("period_start"))
                        for freq, unit in FREQUENCIES.items()])
    summed = (months.select("*", F.inline(periods)).groupBy(*series, "freq", "period_start")
              .agg(F.sum("n").alias("n_points"), F.sum("total").cast("decimal(28,6)").alias("total"),
                   F.max("closing").alias("closing")))
    return summed.select(*series, "freq", "period_start", "n_points",
                         truncated_mean("total", "n_points", 6).alias("average_rate"),
                         F.col("closing.time_period").alias("end_date"), F.col("closing.obs_value").alias("end_rate"))


def series_gaps(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Runs of market days without a value, per active series.

    A market day is a day on which any series has a value.  Market days are
    numbered once, and a gap is a jump in the numbers of a series' days, so
    missing days are never listed.  The windows hold calendar days, at most
    one row each, whatever the number of observations."""
    days = observations.where("obs_value is not null").select("series_key", "time_period").distinct()
    in_order = Window.orderBy("time_period")
    market = (days.select("time_period").distinct()
              .select("time_period", F.row_number().over(in_order).alias("number"),
                      F.lag("time_period").over(in_order).alias("day_before"),
                      F.lead("time_period").over(in_order).alias("day_after")))
    last = market.agg(F.max(F.struct("number", "time_period")).alias("last"))
    following = F.lead(F.struct("number", "day_before")).over(Window.partitionBy("series_key").orderBy("time_period"))
    # The last value of a series is followed by the end of the market's days.
    end = F.coalesce("following", F.struct((F.col("last.number") + 1).alias("number"),
                                           F.col("last.time_period").alias("day_before")))
    return (days.join(active_series(series).select("series_key").distinct(), "series_key", "left_semi")
            .join(market, "time_period").withColumn("following", following)
            .join(F.broadcast(last))  # one row
            .withColumn("end", end).where("end.number > number + 1")
            .select("series_key", F.col("day_after").alias("gap_start"), F.col("end.day_before").alias("gap_end"),
                    (F.col("end.number") - F.col("number") - 1).cast("int").alias("n_missing_days"),
                    (F.col("end.day_before") == F.col("last.time_period")).alias("is_open")))
