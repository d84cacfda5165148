"""Read-only runs of each operator over one folder of stored tables.

Each function takes (spark, folder), reads the tables it needs from the
folder and returns the operator's DataFrame.  The desk's standard run
parameters are the module constants below: the business date the stored
tables are cut at, the evening run time and the batch user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import (anomalies, audit, backtest, business, changes, checks, file_changes, file_columns, periods,
                                profiling, rate_calendar, rates)
from fxledger.plans import jobs, onboarding
from fxledger.sources import landed as landing
from fxledger.sources import reference
from fxledger.sources.tables import Tables

# Business date of the stored tables, and the evening run on it.
BUSINESS_DATE = dt.date(2026, 12, 31)
RUN_TIME = dt.datetime(2026, 12, 31, 18, 0, 0)
RUN_USER = "etl"
# Audit range of the post-load checks: five years back to the business date.
AUDIT_FROM = dt.date(2021, 12, 31)
AUDIT_TO = BUSINESS_DATE
RECENT_ANOMALIES = 50
# Base currency of the published rate calendar.
CALENDAR_BASE = "DQL"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Technical layer -----------------------------------------------------------

def active_series(spark: SparkSession, folder: str) -> DataFrame:
    return rates.active_series(_t(spark, folder).rate_series)


def select_period(spark: SparkSession, folder: str) -> DataFrame:
    obs = _t(spark, folder).daily_rates
    return rates.select_period(obs, "", "", BUSINESS_DATE).select(
        "rate_daily_id", "currency", "time_period", "series_key", "obs_value", "obs_status")


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    return rates.select_series(_t(spark, folder).daily_rates, rates.DEFAULT_SERIES_PATTERN, "keys")


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rates.series_summary(t.rate_series, t.daily_rates, BUSINESS_DATE)


def last_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rates.last_rate(t.rate_series, t.daily_rates)


def last_rate_date(spark: SparkSession, folder: str) -> DataFrame:
    return rates.last_rate_date(_t(spark, folder).daily_rates)


def stable_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates.stable_rates(_t(spark, folder).daily_rates)


def tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates.tariff_rates(_t(spark, folder).daily_rates)


def tariff_snapshot_preview(spark: SparkSession, folder: str) -> DataFrame:
    return rates.tariff_snapshot(rates.tariff_rates(_t(spark, folder).daily_rates), BUSINESS_DATE)


def tariff_snapshot_due(spark: SparkSession, folder: str) -> DataFrame:
    return rates.tariff_snapshot_due(_t(spark, folder).tariff_monthly, BUSINESS_DATE)


def series_health(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rates.series_health(t.rate_series, t.daily_rates, BUSINESS_DATE)


def audit_tariff_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rates.audit_tariff_snapshots(t.daily_rates, t.tariff_monthly)


def period_average_rates(spark: SparkSession, folder: str) -> DataFrame:
    return periods.period_average_rates(_t(spark, folder).daily_rates)


def find_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return periods.series_gaps(t.rate_series, t.daily_rates)


def backtest_tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.backtest_tariff_rates(_t(spark, folder).daily_rates)


def publish_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.STORE], "calendar")
    return jobs.publish_calendar(store, CALENDAR_BASE, BUSINESS_DATE, "calendar")


# Business layer ------------------------------------------------------------

def prepare_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return business.prepare_rates(t.daily_rates, t.currency_master, None, None, RUN_USER)


def currency_last_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return business.currency_last_rate(t.currency_history, t.currency_master)


def currency_stable_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return business.currency_stable_rates(t.currency_history, t.currency_master)


def currency_tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return business.currency_tariff_rates(t.currency_history, t.currency_master)


def sync_start_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return business.sync_start_date(t.currency_history, t.currency_master)


# Reconciliation ------------------------------------------------------------

def _audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.audit_history(t.daily_rates, t.currency_history, t.currency_master,
                               AUDIT_FROM, AUDIT_TO)


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(spark, folder)


def audit_anomaly_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_anomaly_count(_audit(spark, folder))


def audit_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_anomaly_summary(_audit(spark, folder))


def recent_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audit.recent_anomalies(_audit(spark, folder), RECENT_ANOMALIES)


def compare_layers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.compare_layers(t.rate_series, t.daily_rates, t.currency_history, t.currency_master)


# Landing -------------------------------------------------------------------

def parse_landed_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return landing.parse_landed_observations(t.obs_landed, t.rate_series, keep_feed_columns=False)


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [], "validate")
    return jobs.validate_files(store, t.obs_landed, t.obs_files, t.rate_series, "validate")


def read_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [], "raw-files")
    return jobs.read_raw_files(store, _t(spark, folder).raw_files, "raw-files")


def latest_landed_values(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return landing.latest_landed_values(t.obs_landed, t.obs_files, t.rate_series)


def series_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return landing.revision_history(t.obs_landed, t.obs_files, t.rate_series)


def landed_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return file_changes.landed_file_changes(t.obs_files, t.obs_landed)


# Constraint checks ---------------------------------------------------------

def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_unique_keys(t.obs_landed, t.daily_rates, t.currency_history)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_foreign_keys(t.daily_rates, t.tariff_monthly, t.rate_series, t.catalog_lines)


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_row_rules(t.catalog_lines, t.obs_landed)


def check_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_text_widths(t.obs_landed, t.catalog_lines)


def check_inverse_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_inverse_rates(t.currency_history, t.currency_master)


def load_checked_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [], "checked-load")
    return jobs.load_checked_store(store, t.catalog_lines, t.rate_series, t.daily_rates, t.tariff_monthly, "checked-load")


# Profiling -----------------------------------------------------------------

LANDED_ORDER = ["file_id", "line_no"]


def infer_landed_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.infer_types(_t(spark, folder).obs_landed)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_t(spark, folder).obs_landed)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_t(spark, folder).obs_landed, approx=True)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rows(_t(spark, folder).obs_landed)


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_stats(_t(spark, folder).daily_rates,
                                   ["rate_daily_id", "obs_value", "decimals", "unit_mult"])


def datetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.datetime_stats(_t(spark, folder).currency_history,
                                    ["valid_from", "valid_to", "created_at", "updated_at"])


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_summary(_t(spark, folder).currency_history,
                                     ["history_id", "currency_id", "rate", "inverse_rate"])


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_summary(_t(spark, folder).currency_history,
                                     ["history_id", "currency_id", "rate", "inverse_rate"], approx=True)


def auto_parse_datetime(spark: SparkSession, folder: str) -> DataFrame:
    parsed = profiling.auto_parse_datetime(_t(spark, folder).obs_landed, LANDED_ORDER)
    return parsed.select("file_id", "line_no", "TIME_PERIOD", "TIME_FORMAT")


def profile_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.profile_files(jobs.open_store(spark, folder, [], "profile"), t.obs_files, t.obs_landed, "profile")


def preview_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return file_columns.preview_files(_t(spark, folder).obs_landed)


def profile_file_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return file_columns.profile_columns(t.obs_files, t.obs_landed)


def rate_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.rate_anomalies(_t(spark, folder).daily_rates)


# Table changes and jobs ------------------------------------------------------
#
# Jobs that publish tables write to a new store under the session's shared
# checkpoint folder, starting from the folder's tables, and return the
# table as read back from the store.

MASTER_COLUMNS = ["currency_id", "symbol", "spot_rate", "tariff_rate", "inverse_rate", "modified_by",
                  "updated_at"]
STORE_COLUMNS = ["currency", "time_period", "series_key", "obs_value", "obs_status"]
HISTORY_COLUMNS = ["currency_id", "valid_from", "valid_to", "rate", "inverse_rate", "modified_by", "updated_at"]
REPLAY_FIRST_DAY = dt.date(2026, 12, 1)


def seed_tracked_series(spark: SparkSession, folder: str) -> DataFrame:
    return changes.seed_tracked_series(_t(spark, folder).rate_series, RUN_TIME, RUN_USER)


def seed_currency_master(spark: SparkSession, folder: str) -> DataFrame:
    return changes.seed_currency_master(_t(spark, folder).currency_master).select(
        "symbol", "spot_rate", "tariff_rate", "inverse_rate", "is_active", "is_reference")


def load_currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [], "codes")
    report = jobs.IngestReport()
    docs = _t(spark, folder).codelist_docs
    if jobs._is_empty(store, jobs.CODES):
        store.overwrite(jobs.CODES, reference.load_currency_codes(docs), run_id="codes", step="load")
    return store.read(jobs.CODES)


def load_series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [jobs.SERIES], "catalog")
    jobs.load_reference_lists(store, t.catalog_lines, t.codelist_docs, RUN_TIME, RUN_USER, "catalog",
                              jobs.IngestReport())
    return reference.load_series_catalog(t.catalog_lines).accepted


def save_tariff_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SNAPSHOTS], "snapshot")
    jobs.save_snapshot(store, BUSINESS_DATE, run_id="snapshot")
    return store.read(jobs.SNAPSHOTS)


def monthly_tariff_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SNAPSHOTS], "monthly")
    jobs.monthly_snapshot(store, BUSINESS_DATE)
    return store.read(jobs.SNAPSHOTS)


def backfill_tariff_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SNAPSHOTS], "backfill")
    return jobs.backfill_snapshots(store, BUSINESS_DATE)


def merge_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY], "merge")
    return jobs.merge_history(store, None, None, RUN_TIME, RUN_USER, run_id="merge")


def refresh_currency_master(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.CURRENCIES, jobs.HISTORY], "refresh")
    jobs.refresh_master(store, RUN_TIME, RUN_USER, "refresh")
    return store.read(jobs.CURRENCIES).select(*MASTER_COLUMNS)


def repair_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY], "repair")
    jobs.merge_history(store, None, None, RUN_TIME, RUN_USER, run_id="repair")
    obs = store.read(jobs.STORE)
    first = obs.agg(F.min("time_period").alias("d")).first()["d"]
    a = audit.audit_history(obs, store.read(jobs.HISTORY), store.read(jobs.CURRENCIES), first, BUSINESS_DATE)
    return a.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def _sync_store(spark: SparkSession, folder: str, name: str):
    return jobs.open_store(spark, folder, [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY], name)


def sync_currency_master(spark: SparkSession, folder: str) -> DataFrame:
    store = _sync_store(spark, folder, "sync")
    jobs.sync_currencies(store, BUSINESS_DATE, RUN_TIME, RUN_USER)
    return store.read(jobs.CURRENCIES).select(*MASTER_COLUMNS)


def resume_currency_sync(spark: SparkSession, folder: str) -> DataFrame:
    store = _sync_store(spark, folder, "resume-sync")
    try:
        jobs.sync_currencies(store, BUSINESS_DATE, RUN_TIME, RUN_USER, stop_after="merge")
    except jobs.StopRequested:
        pass
    jobs.sync_currencies(store, BUSINESS_DATE, RUN_TIME, RUN_USER)
    return store.read(jobs.CURRENCIES).select(*MASTER_COLUMNS)


def replay_currency_sync(spark: SparkSession, folder: str) -> DataFrame:
    store = _sync_store(spark, folder, "replay")
    jobs.replay_sync(store, REPLAY_FIRST_DAY, BUSINESS_DATE, RUN_USER)
    return store.read(jobs.CURRENCIES).select(*MASTER_COLUMNS)


def _ingest(spark: SparkSession, folder: str, name: str, stop_after: str | None) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SERIES, jobs.SNAPSHOTS], name)
    args = (store, t.obs_landed, t.obs_files, t.catalog_lines, t.codelist_docs, BUSINESS_DATE, RUN_TIME, RUN_USER)
    if stop_after:
        try:
            jobs.ingest_daily(*args, stop_after=stop_after)
        except jobs.StopRequested:
            pass
    jobs.ingest_daily(*args)
    return store.read(jobs.STORE).select(*STORE_COLUMNS)


def nightly_rate_run(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SERIES, jobs.SNAPSHOTS, jobs.CURRENCIES, jobs.HISTORY], "night")
    jobs.nightly_run(store, t.raw_files, t.obs_landed, t.obs_files, t.catalog_lines, t.codelist_docs, BUSINESS_DATE, RUN_TIME, RUN_USER)
    return store.read(jobs.HISTORY).select(*HISTORY_COLUMNS)


def onboard_currencies(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SERIES, jobs.CURRENCIES, jobs.HISTORY], "onboard")
    return onboarding.onboard_currencies(store, t.catalog_lines, t.obs_landed, t.obs_files, RUN_TIME, RUN_USER, "onboard")


def ingest_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "ingest", None)


def resume_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "resume-ingest", "replace")


def replace_series_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [jobs.STORE], "replace")
    jobs.reload_series(store, t.obs_landed, t.obs_files, t.rate_series, None, "replace")
    return store.read(jobs.STORE).select(*STORE_COLUMNS)


def upsert_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = jobs.open_store(spark, folder, [jobs.STORE, jobs.SERIES], "upsert")
    merged = jobs.upsert_store(store, t.obs_landed, t.obs_files, "upsert")
    return merged.select(*STORE_COLUMNS, "merge_action")


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    latest = landing.latest_landed_values(t.obs_landed, t.obs_files, t.rate_series)
    active = rates.active_series(t.rate_series).select("series_key")
    return changes.revisions(t.daily_rates, latest.join(active, "series_key", "left_semi"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    sections = audit.quality_report(t.rate_series, t.daily_rates, t.currency_history, t.currency_master,
                                    BUSINESS_DATE, lookback_years=5, n_recent=RECENT_ANOMALIES)
    return audit.report_lines(sections)
