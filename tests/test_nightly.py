"""The nightly run from downloaded files to the business history."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from fxledger.plans import jobs, runs
from fxledger.sources.tables import Tables
from tests.compare import diff

TABLES = [jobs.STORE, jobs.SERIES, jobs.SNAPSHOTS, jobs.CURRENCIES, jobs.HISTORY]


def downloads(t):
    """Without the last day's files, the newest download of one series is sound and that of another is rejected."""
    return t.raw_files.where("landed_at < '2026-12-31'")


def night(store, t, stop_after=None):
    return jobs.nightly_run(store, downloads(t), t.obs_landed, t.obs_files, t.catalog_lines, t.codelist_docs, runs.BUSINESS_DATE,
                            runs.RUN_TIME, runs.RUN_USER, stop_after=stop_after)


def test_stopped_nights_end_like_an_uninterrupted_one(spark, sf0001):
    t = Tables(spark, sf0001)
    once = jobs.open_store(spark, sf0001, TABLES, "t-night")
    report = night(once, t)
    results = {name: list(map(tuple, once.read(name).collect())) for name in (jobs.HISTORY, jobs.CURRENCIES, jobs.SNAPSHOTS)}
    stored = list(map(tuple, once.read(jobs.STORE).select(*runs.STORE_COLUMNS).collect()))

    # Each series holds the lines of its newest file, or its old rows when that file fails.
    newest = {}
    for r in [*t.obs_files.select("requested_key", "landed_at", "file_id").collect(), *downloads(t).select("requested_key", "landed_at", "file_id").collect()]:
        newest[r[0]] = max(newest.get(r[0], r[1:]), r[1:])
    bodies = {r["file_id"]: r["body"] for r in downloads(t).collect()}
    failed = {key: file_id for key, file_id, _ in report.ingest.failed_series}
    assert {newest[k][1] for k in report.ingest.replaced_series} & set(bodies)
    assert set(failed.values()) & {r["file_id"] for r in once.read(jobs.REJECTED_FILES).collect()}
    old = t.daily_rates.groupBy("series_key").count().collect()
    for key in failed:
        assert sum(r[2] == key for r in stored) == sum(r["count"] for r in old if r["series_key"] == key)
    for key in report.ingest.replaced_series:
        if newest[key][1] in bodies:
            lines = list(csv.DictReader(io.StringIO(bodies[newest[key][1]].removeprefix("﻿"), newline="")))
            assert sorted((r["CURRENCY"].strip(), r["TIME_PERIOD"]) for r in lines) == sorted((r[0], r[1].isoformat()) for r in stored if r[2] == key)

    # The history holds every rate of the store that the audit looks at.
    assert report.sync.second_audit_anomalies == 0 or not report.sync.refreshed

    stopped = jobs.open_store(spark, sf0001, TABLES, "t-night-stopped")
    for step in ("read", "replace", "ingest", "merge"):
        with pytest.raises(jobs.StopRequested):
            night(stopped, t, step)
    night(stopped, t)
    for name, want in results.items():
        assert not diff(map(tuple, stopped.read(name).collect()), want)
    assert not diff(map(tuple, stopped.read(jobs.STORE).select(*runs.STORE_COLUMNS).collect()), stored)
    assert stopped.read(jobs.STORE).groupBy("rate_daily_id").count().where(F.col("count") > 1).isEmpty()
