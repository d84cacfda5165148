"""How well the pricing rate and each of its rules foretold the next month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.periods import period_average_rates
from fxledger.operators.windows import DEFAULT_LADDER, DEFAULT_WINDOWS, anchored_window_rates_at, pricing_ladder


def backtest_tariff_rates(observations: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
                          ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Forecast errors of every series and method over all its months.

    A month's forecasts are the stable rates, the last known rate and the rate
    that the ladder picks, all from the days before the month; what came true
    is the month's average rate.  An error is forecast / actual - 1.  Months
    without an average above zero or without an earlier value are left out.
    Of rows that repeat a day of a series, the one with the highest id counts.
    """
    series = ["currency", "series_key"]
    days = (observations.groupBy(*series, "time_period").agg(F.max(F.struct("rate_daily_id", "obs_value")).alias("row"))
            .select(*series, "time_period", "row.*").where("obs_value is not null"))
    months = (period_average_rates(days).where("freq = 'M' and average_rate > 0")
              .select(*series, F.date_sub("period_start", 1).alias("cutoff"), F.col("average_rate").cast("double").alias("actual")))
    known = pricing_ladder(anchored_window_rates_at(days, series, "time_period", "obs_value", months,
                                                    windows=windows, tie_col="rate_daily_id"), ladder)
    forecasts = {f"STABLE_{n}D": f"stable_rate_{n}d" for n in windows} | {"LAST_KNOWN": "last_known_rate", "LADDER": "tariff_rate"}
    errors = (known.join(months, [*series, "cutoff"])
              .select(*series, "actual", F.inline(F.array(*[
                  F.struct(F.lit(name).alias("method"), F.col(c).cast("double").alias("forecast")) for name, c in forecasts.items()])))
              .withColumn("error", F.col("forecast") / F.col("actual") - 1))
    return errors.groupBy(*series, "method").agg(
        F.count("*").alias("n_months"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("max_abs_error"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
