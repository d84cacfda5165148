"""Technical layer: tracked series, stored observations and the rates derived
from them.

"Valid" has three meanings that are kept apart on purpose: a confirmed rate
(last_rate, last_rate_date) needs status 'A' and a value; a stable rate
counts every non-NULL value, zeros and other statuses included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import DEFAULT_START, as_date, differs
from fxledger.operators.windows import (DEFAULT_LADDER, DEFAULT_WINDOWS, anchored_window_rates,
                                        anchored_window_rates_at, pricing_ladder)

SERIES_KEY_PREFIX = "EXR."
KEY_DIMENSIONS = ("freq", "currency", "currency_denom", "exr_type", "exr_suffix")
# Default catalogue pattern: every daily series against the euro.
DEFAULT_SERIES_PATTERN = "D..EUR.SP00.A"


def confirmed(obs: DataFrame | None = None) -> Column:
    """Status exactly 'A' and a value."""
    return (F.col("obs_status") == F.lit("A")) & F.col("obs_value").isNotNull()


def active_series(series: DataFrame) -> DataFrame:
    """(series_key, currency) of the active tracked series."""
    return series.where(F.col("is_active")).select("series_key", "currency")


def select_period(observations: DataFrame, start: str | None = None, end: str | None = None,
                  today: dt.date | None = None) -> DataFrame:
    """Observations in the load period, both bounds inclusive.  A NULL or
    blank start means the default first day; a blank end means today."""
    start_d = _bound(start, DEFAULT_START)
    end_d = _bound(end, today)
    end_c = as_date(end_d) if end_d is not None else F.current_date()
    return observations.where(F.col("time_period").between(as_date(start_d), end_c))


def _bound(text: str | None, default):
    if text is None or not str(text).strip():
        return default
    return dt.date.fromisoformat(str(text).strip())


def key_matches(key: Column, pattern: str, prefix: str = SERIES_KEY_PREFIX) -> Column:
    """Dotted key pattern over the five key dimensions: an empty segment is
    a wildcard, '+' separates alternatives, matching is exact."""
    segments = pattern.split(".")
    body = F.when(key.startswith(prefix), F.substring(key, F.lit(len(prefix) + 1), F.length(key))).otherwise(key)
    parts = F.split(body, r"\.", -1)
    cond = F.size(parts) == F.lit(len(segments))
    for i, seg in enumerate(segments):
        if seg == "":
            continue
        cond = cond & F.get(parts, i).isin(*seg.split("+"))
    return F.coalesce(cond, F.lit(False))


def select_series(observations: DataFrame, pattern: str = DEFAULT_SERIES_PATTERN,
                  detail: str = "full") -> DataFrame:
    """Observations whose series key matches `pattern`.

    detail='full' keeps matching rows; 'keys' gives one row per distinct
    matching key with its currency segment; 'meta' gives the distinct
    series metadata without observation values.
    """
    key = F.col("series_key")
    matched = observations.where(key_matches(key, pattern))
    if detail == "keys":
        body = F.when(key.startswith(SERIES_KEY_PREFIX),
                      F.substring(key, F.lit(len(SERIES_KEY_PREFIX) + 1), F.length(key))).otherwise(key)
        return (matched.select("series_key").distinct()
                .select("series_key", F.get(F.split(body, r"\.", -1), 1).alias("currency")))
    if detail == "meta":
        drop = {"rate_daily_id", "time_period", "obs_value", "obs_status", "obs_conf",
                "obs_pre_break", "obs_com"}
        return matched.select(*[c for c in matched.columns if c not in drop]).distinct()
    return matched


def series_summary(series: DataFrame, observations: DataFrame,
                   today: dt.date | None = None) -> DataFrame:
    """Data summary of every configured series, joined on series_key.

    Rows of any value count; a series without rows has a NULL count."""
    stats = observations.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("daily_row_count"),
        F.min("time_period").alias("start_time_period"),
        F.max("time_period").alias("last_time_period"),
    )
    today_c = as_date(today) if today is not None else F.current_date()
    has = F.col("daily_row_count").isNotNull()
    return (series.join(stats, "series_key", "left")
            .select(
                "rate_series_id", "series_key", "currency", "is_active", "daily_row_count",
                "start_time_period", "last_time_period",
                has.cast("int").alias("has_daily_data"),
                (F.col("is_active") & ~has).cast("int").alias("is_active_but_missing_daily"),
                F.datediff(today_c, F.col("last_time_period")).alias("days_since_last_rate"),
            ))


def last_rate(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Last confirmed rate of each active series; NULLs when it has none."""
    last = (observations.where(confirmed())
            .groupBy("series_key")
            .agg(F.max("time_period").alias("last_rate_date"),
                 F.max_by("obs_value", F.struct("time_period", "rate_daily_id")).alias("last_rate_value")))
    return (active_series(series).join(last, "series_key", "left")
            .select("currency", "series_key", "last_rate_date", "last_rate_value"))


def last_rate_date(observations: DataFrame, series_key: str | None = None) -> DataFrame:
    """Latest confirmed date per stored series (NULL if none); one key only
    when `series_key` is given."""
    obs = observations if series_key is None else observations.where(F.col("series_key") == series_key)
    return obs.groupBy("series_key").agg(
        F.max(F.when(confirmed(), F.col("time_period"))).alias("last_rate_date"))


def stable_rates(observations: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
                 with_last_known: bool = False) -> DataFrame:
    """Stable rates per (currency, series_key) anchored at its last non-NULL
    day, active or not; means truncated at 6 decimals."""
    valid = observations.where(F.col("obs_value").isNotNull()).select(
        "currency", "series_key", "time_period", "obs_value", "rate_daily_id")
    out = anchored_window_rates(valid, ["currency", "series_key"], "time_period", "obs_value",
                                windows=windows, scale=6, tie_col="rate_daily_id")
    return out if with_last_known else out.drop("last_known_rate")


def tariff_rates(observations: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
                 ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Pricing rate per series: the first stable window with enough points,
    else the value at the anchor."""
    stable = stable_rates(observations, windows, with_last_known=True)
    priced = pricing_ladder(stable, ladder)
    return priced.select(
        "currency", "series_key", "asof_date", "tariff_rate", "tariff_rate_window_days",
        "tariff_rate_source", "is_tariff_rate_available", "last_known_rate",
        *[f"stable_rate_{n}d" for n in windows], *[f"nb_points_{n}d" for n in windows])


def tariff_snapshot(tariffs: DataFrame, asof_date: dt.date | None = None) -> DataFrame:
    """Available tariffs labelled with a snapshot date.  The date is only a
    label: it does not filter the observations behind the tariffs."""
    label = as_date(asof_date) if asof_date is not None else F.current_date()
    return (tariffs.where(F.col("is_tariff_rate_available") == 1)
            .select("currency", "series_key", label.alias("asof_date"), "tariff_rate",
                    "tariff_rate_window_days"))


def tariff_snapshot_due(snapshots: DataFrame, today: dt.date | None = None) -> DataFrame:
    """One row, is_due = 1 when no snapshot exists at all, or when today is a
    month-end without one.  A missed month-end is not caught up."""
    today_c = as_date(today) if today is not None else F.current_date()
    agg = snapshots.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("asof_date") == today_c).alias("n_today"))
    is_month_end = F.last_day(today_c) == today_c
    due = (F.col("n") == 0) | (is_month_end & (F.col("n_today") == 0))
    return agg.select(due.cast("int").alias("is_due"))


def series_health(series: DataFrame, observations: DataFrame,
                  today: dt.date | None = None) -> DataFrame:
    """One line per configured series: summary, last confirmed rate and
    pricing rate, ordered by currency."""
    summary = series_summary(series, observations, today)
    last = last_rate(series, observations).select("series_key", "currency", "last_rate_date",
                                                  "last_rate_value")
    tariffs = tariff_rates(observations).select("currency", "series_key", "tariff_rate",
                                                "tariff_rate_source")
    return (summary.join(last, ["series_key", "currency"], "left")
            .join(tariffs, ["currency", "series_key"], "left")
            .select("rate_series_id", "currency", "series_key", "is_active", "daily_row_count",
                    "last_time_period", "is_active_but_missing_daily", "days_since_last_rate",
                    "last_rate_date", "last_rate_value", "tariff_rate", "tariff_rate_source")
            .orderBy("currency", "rate_series_id"))


def missed_month_ends(snapshots: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Month-ends from the month of the earliest snapshot to the month
    before today that have no snapshot row (column `cutoff`)."""
    today_c = as_date(today) if today is not None else F.current_date()
    # A first snapshot in the current month has no earlier month-end to miss.
    first = (snapshots.agg(F.min("asof_date").alias("first"))
             .where(F.trunc("first", "month") < F.trunc(today_c, "month")))
    months = first.select(F.explode(F.sequence(
        F.trunc("first", "month"), F.add_months(F.trunc(today_c, "month"), -1),
        F.expr("INTERVAL 1 MONTH"))).alias("m")).where(F.col("m").isNotNull())
    ends = months.select(F.last_day("m").alias("cutoff")).where(F.col("cutoff") < F.trunc(today_c, "month"))
    saved = snapshots.select(F.col("asof_date").alias("cutoff")).distinct()
    return ends.join(saved, "cutoff", "left_anti")


def tariff_rates_at(observations: DataFrame, cutoffs: DataFrame,
                    windows: Sequence[int] = DEFAULT_WINDOWS,
                    ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Available tariffs of every series as of each date of `cutoffs` (column
    `cutoff`), from the observations dated up to it."""
    valid = observations.where(F.col("obs_value").isNotNull()).select(
        "currency", "series_key", "time_period", "obs_value", "rate_daily_id")
    stable = anchored_window_rates_at(valid, ["currency", "series_key"], "time_period", "obs_value",
                                      cutoffs, windows=windows, scale=6, tie_col="rate_daily_id")
    return (pricing_ladder(stable, ladder).where(F.col("is_tariff_rate_available") == 1)
            .select(F.col("cutoff").alias("asof_date"), "currency", "series_key", "tariff_rate", "tariff_rate_window_days"))


def backfill_tariff_snapshots(observations: DataFrame, snapshots: DataFrame,
                              today: dt.date | None = None,
                              windows: Sequence[int] = DEFAULT_WINDOWS,
                              ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Tariff snapshots of missed month-ends recomputed as a true replay:
    for each month-end M only observations dated up to M count."""
    return tariff_rates_at(observations, missed_month_ends(snapshots, today), windows, ladder)


def audit_tariff_snapshots(observations: DataFrame, snapshots: DataFrame,
                           windows: Sequence[int] = DEFAULT_WINDOWS,
                           ladder: Sequence[tuple[int, int]] = DEFAULT_LADDER) -> DataFrame:
    """Saved snapshot rows beside the tariffs recomputed as of their date.

    status tells a recomputed rate that was never saved (MISSING_IN_TARGET), a
    saved one that the store no longer gives (EXTRA_IN_TARGET), a difference in
    rate or window (VALUE_MISMATCH), or OK.  Nothing is tolerated, and NULL
    against a value is a difference."""
    key = ["asof_date", "currency", "series_key"]
    saved = snapshots.select(*key, F.col("tariff_rate").alias("saved_rate"),
                             F.col("tariff_rate_window_days").alias("saved_window_days"), F.lit(True).alias("_saved"))
    computed = tariff_rates_at(observations, snapshots.select(F.col("asof_date").alias("cutoff")), windows, ladder).select(
        *key, F.col("tariff_rate").alias("computed_rate"), F.col("tariff_rate_window_days").alias("computed_window_days"),
        F.lit(True).alias("_computed"))
    status = (F.when(F.col("_saved").isNull(), "MISSING_IN_TARGET").when(F.col("_computed").isNull(), "EXTRA_IN_TARGET")
              .when(differs("saved_rate", "computed_rate") | differs("saved_window_days", "computed_window_days"), "VALUE_MISMATCH")
              .otherwise("OK"))
    return saved.join(computed, key, "full").select(
        *key, status.alias("status"), "saved_rate", "computed_rate",
        (F.col("saved_rate") - F.col("computed_rate")).cast("decimal(18,6)").alias("rate_difference"),
        "saved_window_days", "computed_window_days")
