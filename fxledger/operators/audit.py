"""Reconciliation of the technical store with the business history, and the
reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import as_date, differs, in_business_scope
from fxledger.functions.tasks import count_rows, deal_rows
from fxledger.operators.business import currency_last_rate, currency_tariff_rates
from fxledger.operators.rates import last_rate, tariff_rates

OK = "OK"
MISSING = "MISSING_IN_TARGET"
EXTRA = "EXTRA_IN_TARGET"
MISMATCH = "VALUE_MISMATCH"


def audit_history(observations: DataFrame, history: DataFrame, currencies: DataFrame,
                  from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Label each currency-day MISSING_IN_TARGET, EXTRA_IN_TARGET,
    VALUE_MISMATCH or OK, tested in that order, with no tolerance.

    The source is limited to active non-reference currencies; the target is
    not, so an inactive currency's history in range stays EXTRA_IN_TARGET.
    A matched target with a NULL rate is OK: '<>' against NULL is unknown.
    The target range is [from_date, to_date + 1 day).
    """
    scope = (currencies.where(in_business_scope())
             .select(F.rtrim("symbol").alias("currency")).distinct())
    source = (observations
              .where(F.col("obs_value").isNotNull()
                     & F.col("time_period").between(as_date(from_date), as_date(to_date)))
              .select(F.rtrim("currency").alias("currency"),
                      F.col("time_period").cast("timestamp_ntz").alias("rate_date"),
                      F.col("obs_value").alias("source_value")))
    lo = as_date(from_date).cast("timestamp_ntz")
    hi = F.date_add(as_date(to_date), 1).cast("timestamp_ntz")
    target = (history.where((F.col("valid_from") >= lo) & (F.col("valid_from") < hi))
              .select("currency_id", F.col("valid_from").alias("rate_date"),
                      F.col("rate").alias("target_value"),
                      F.col("history_id").alias("target_id")))
    # Rates compress well, so both sides are dealt by rows, not by bytes.
    key, total = ["currency", "rate_date"], count_rows(source, target)
    source = source.join(scope, "currency", "left_semi")
    target = (target.join(currencies.select("currency_id", F.rtrim("symbol").alias("currency")),
                          "currency_id", "inner")
              .drop("currency_id"))
    # Marked after the shuffle: two bare shuffles would be replaced by ones of Spark's default number of tasks.
    joined = (deal_rows(source, total, *key).withColumn("_s", F.lit(True))
              .join(deal_rows(target, total, *key).withColumn("_t", F.lit(True)), key, "full_outer"))
    status = (F.when(F.col("_t").isNull(), F.lit(MISSING))
              .when(F.col("_s").isNull(), F.lit(EXTRA))
              .when(F.col("target_value") != F.col("source_value"), F.lit(MISMATCH))
              .otherwise(F.lit(OK)))
    return joined.select(status.alias("status"), "currency", "rate_date", "source_value",
                         "target_value", F.col("target_id").cast("bigint").alias("target_id"))


def anomalies(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("status") != F.lit(OK))


def audit_anomaly_count(audit: DataFrame, *by: Column) -> DataFrame:
    """The number of audit rows that are not OK: one row, or one per value of `by`."""
    return audit.groupBy(*by).agg(F.count_if(F.col("status") != F.lit(OK)).cast("bigint").alias("anomaly_count"))


def audit_anomaly_summary(audit: DataFrame) -> DataFrame:
    """Count, first and last date per (status, currency) of anomalies, by
    count descending, then currency, then status."""
    return (anomalies(audit).groupBy("status", "currency")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.min("rate_date").alias("first_date"),
                 F.max("rate_date").alias("last_date"))
            .orderBy(F.col("anomaly_count").desc(), "currency", "status"))


def recent_anomalies(audit: DataFrame, n: int = 50) -> DataFrame:
    """The n newest anomalies: rate_date descending, then currency, status
    and target_id (NULLs first)."""
    return (anomalies(audit)
            .orderBy(F.col("rate_date").desc(), F.col("currency").asc(), F.col("status").asc(),
                     F.col("target_id").asc_nulls_first())
            .limit(n))


def compare_layers(series: DataFrame, observations: DataFrame, history: DataFrame,
                   currencies: DataFrame) -> DataFrame:
    """Last and tariff rates of both layers side by side per currency code,
    with flags where they differ (as numbers, NULL-safely)."""
    tech_last = last_rate(series, observations).select(
        "currency", "series_key", F.col("last_rate_date").alias("tech_last_rate_date"),
        F.col("last_rate_value").alias("tech_last_rate"))
    tech_tariff = tariff_rates(observations).select(
        "currency", "series_key", F.col("tariff_rate").alias("tech_tariff_rate"))
    tech = tech_last.join(tech_tariff, ["currency", "series_key"], "full_outer").drop("series_key")
    biz_last = currency_last_rate(history, currencies).select(
        "currency_id", F.rtrim("symbol").alias("currency"),
        F.col("last_rate_date").alias("biz_last_rate_date"),
        F.col("last_rate_value").alias("biz_last_rate"))
    biz_tariff = currency_tariff_rates(history, currencies).select(
        "currency_id", F.rtrim("symbol").alias("currency"),
        F.col("tariff_rate").alias("biz_tariff_rate"))
    biz = biz_last.join(biz_tariff, ["currency_id", "currency"], "full_outer").drop("currency_id")
    both = tech.join(biz, "currency", "full_outer")
    return both.select(
        "currency", "tech_last_rate_date", "tech_last_rate", "biz_last_rate_date",
        "biz_last_rate", "tech_tariff_rate", "biz_tariff_rate",
        differs("tech_last_rate", "biz_last_rate").alias("last_rate_differs"),
        differs("tech_tariff_rate", "biz_tariff_rate").alias("tariff_differs"))


def quality_report(series: DataFrame, observations: DataFrame, history: DataFrame, currencies: DataFrame,
                   today: dt.date, lookback_years: int = 5, n_recent: int = 50) -> dict[str, DataFrame]:
    """Post-load runbook: series health, layer comparison, and an audit of
    the last `lookback_years` years with its anomaly count, summary and the
    newest anomalies.  The audit is checkpointed once and read by all three
    audit sections.  Anomalies are a warning, not a failure."""
    from fxledger.operators.rates import series_health
    start = dt.date(today.year - lookback_years, today.month, min(today.day, 28)) \
        if (today.month, today.day) == (2, 29) else dt.date(today.year - lookback_years, today.month, today.day)
    checked = audit_history(observations, history, currencies, start, today).checkpoint(eager=True)
    return {
        "series_health": series_health(series, observations, today),
        "layer_comparison": compare_layers(series, observations, history, currencies),
        "anomaly_count": audit_anomaly_count(checked),
        "anomaly_summary": audit_anomaly_summary(checked),
        "recent_anomalies": recent_anomalies(checked, n_recent),
    }


def report_lines(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections of a report as (section, line) rows, each line the JSON
    text of one row of its section, for printing or storing together."""
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("line"))
        out = part if out is None else out.unionByName(part)
    return out
