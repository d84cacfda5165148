"""Business layer: technical rates shaped as currency history rows, and the
last, stable and pricing rates read back from that history.

Business validity is stricter than technical validity: a history rate counts
only when it is greater than zero, and only active non-reference currencies
('O' and 'N' exactly) are in scope.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import (DEFAULT_START, as_date, day_interval_end,
                                      in_business_scope, reciprocal)
from fxledger.operators.windows import (DEFAULT_LADDER, DEFAULT_WINDOWS,
                                        anchored_window_rates, anchored_window_rates_at,
                                        pricing_ladder)

RATE_TYPE = "decimal(18,12)"


def prepare_rates(observations: DataFrame, currencies: DataFrame,
                  from_date: dt.date | None = None, to_date: dt.date | None = None,
                  user: str = "etl") -> DataFrame:
    """Non-NULL observations in [from_date, to_date] (NULL = unbounded) as
    history rows of every currency whose trimmed symbol matches; active state
    is not checked.  A rate or inverse that needs more than six integer
    digits fails the query."""
    obs = observations.where(F.col("obs_value").isNotNull())
    if from_date is not None:
        obs = obs.where(F.col("time_period") >= as_date(from_date))
    if to_date is not None:
        obs = obs.where(F.col("time_period") <= as_date(to_date))
    obs = obs.select(F.rtrim("currency").alias("source_currency"),
                     F.col("time_period").alias("source_time_period"), "obs_value")
    dim = currencies.select("currency_id", F.rtrim("symbol").alias("source_currency"))
    joined = obs.join(dim, "source_currency", "inner")
    valid_from = F.col("source_time_period").cast("timestamp_ntz")
    return joined.select(
        F.col("currency_id").cast("bigint").alias("currency_id"),
        valid_from.alias("valid_from"),
        day_interval_end(valid_from).alias("valid_to"),
        F.col("obs_value").cast(RATE_TYPE).alias("rate"),
        reciprocal(F.col("obs_value"), 6, 12, on_overflow="fail").alias("inverse_rate"),
        F.lit(user).alias("modified_by"),
        "source_currency",
        "source_time_period",
    )


def currency_scope(currencies: DataFrame) -> DataFrame:
    """(currency_id, symbol) of active non-reference currencies."""
    return currencies.where(in_business_scope()).select("currency_id", "symbol")


def _valid_history(history: DataFrame, currencies: DataFrame) -> DataFrame:
    """History rows with a positive rate of in-scope currencies."""
    valid = history.where(F.col("rate").isNotNull() & (F.col("rate") > 0)).select(
        "history_id", "currency_id", "valid_from", "rate")
    return valid.join(currency_scope(currencies), "currency_id", "inner")


def currency_last_rate(history: DataFrame, currencies: DataFrame) -> DataFrame:
    """Latest positive rate per in-scope currency; the highest history id
    breaks ties on a date.  Currencies without one are left out."""
    last = (_valid_history(history, currencies)
            .groupBy("currency_id", "symbol")
            .agg(F.max(F.struct("valid_from", "history_id", "rate")).alias("m")))
    return last.select(
        F.col("currency_id").cast("bigint").alias("currency_id"), "symbol",
        F.col("m.valid_from").alias("last_rate_date"),
        F.col("m.rate").alias("last_rate_value"),
        F.col("m.history_id").alias("history_id"))


def currency_stable_rates(history: DataFrame, currencies: DataFrame,
                          windows: Sequence[int] = DEFAULT_WINDOWS,
                          with_last_known: bool = False) -> DataFrame:
    """Stable business rates anchored at each in-scope currency's last
    positive rate; means truncated at 12 decimals."""
    out = anchored_window_rates(_valid_history(history, currencies), ["currency_id", "symbol"],
                                "valid_from", "rate", windows=windows, scale=12,
                                tie_col="history_id")
    out = out.withColumn("currency_id", F.col("currency_id").cast("bigint"))
    return out if with_last_known else out.drop("last_known_rate")


def currency_tariff_rates(history: DataFrame, currencies: DataFrame,
                          windows: Sequence[int] = DEFAULT_WINDOWS,
                          ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Business pricing rate per currency by the same ladder as the
    technical one."""
    stable = currency_stable_rates(history, currencies, windows, with_last_known=True)
    return pricing_ladder(stable, ladder).select(
        "currency_id", "symbol", "asof_date", "tariff_rate", "tariff_rate_window_days",
        "tariff_rate_source", "is_tariff_rate_available", "last_known_rate",
        *[f"nb_points_{n}d" for n in windows])


def currency_tariff_rates_at(history: DataFrame, currencies: DataFrame, cutoffs: DataFrame,
                             windows: Sequence[int] = DEFAULT_WINDOWS,
                             ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Business pricing rate per currency as of each date of `cutoffs` (column
    `cutoff`), from the history rows that start on it or before.  Currencies
    without such a row are left out."""
    stable = anchored_window_rates_at(_valid_history(history, currencies), ["currency_id"], "valid_from", "rate", cutoffs,
                                      windows=windows, scale=12, tie_col="history_id")
    return pricing_ladder(stable, ladder).select("currency_id", "cutoff", "asof_date", "tariff_rate",
                                                 "tariff_rate_window_days", "tariff_rate_source")


def sync_start_date(history: DataFrame, currencies: DataFrame,
                    default: dt.date = DEFAULT_START) -> DataFrame:
    """One row: the earliest of the currencies' last positive rate dates,
    or `default` when there is none."""
    last = currency_last_rate(history, currencies)
    return last.agg(F.coalesce(F.min(F.col("last_rate_date")).cast("date"),
                               as_date(default)).alias("start_date"))
