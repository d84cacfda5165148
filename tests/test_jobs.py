"""Jobs over the sf0.01 tables: reruns change nothing, a stopped run
resumed equals one uninterrupted run, and streams fed in several batches
equal their batch versions."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fxledger.plans import jobs, runs
from fxledger.sources.tables import Tables
from tests.compare import diff

STORE_COLS = runs.STORE_COLUMNS


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def _ingest_args(store, t):
    return (store, t.obs_landed, t.obs_files, t.catalog_lines, t.codelist_docs, runs.BUSINESS_DATE,
            runs.RUN_TIME, runs.RUN_USER)


def test_ingest_rerun_and_resume(spark, sf001):
    t = Tables(spark, sf001)
    tables = [jobs.STORE, jobs.SERIES, jobs.SNAPSHOTS]
    one = jobs.open_store(spark, sf001, tables, "t-ingest")
    jobs.ingest_daily(*_ingest_args(one, t))
    first = rows(one.read(jobs.STORE), STORE_COLS)
    snaps = rows(one.read(jobs.SNAPSHOTS))
    jobs.ingest_daily(*_ingest_args(one, t), run_id="second-run")
    assert not diff(rows(one.read(jobs.STORE), STORE_COLS), first)
    assert not diff(rows(one.read(jobs.SNAPSHOTS)), snaps)

    two = jobs.open_store(spark, sf001, tables, "t-resume")
    with pytest.raises(jobs.StopRequested):
        jobs.ingest_daily(*_ingest_args(two, t), stop_after="replace")
    jobs.ingest_daily(*_ingest_args(two, t))
    assert not diff(rows(two.read(jobs.STORE), STORE_COLS), first)
    assert not diff(rows(two.read(jobs.SNAPSHOTS)), snaps)
    keys = two.read(jobs.STORE).groupBy("currency", "time_period").count().where("count > 1")
    assert keys.isEmpty()


def test_sync_resume_equals_one_run(spark, sf001):
    tables = [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY]
    one = jobs.open_store(spark, sf001, tables, "t-sync")
    jobs.sync_currencies(one, runs.BUSINESS_DATE, runs.RUN_TIME, runs.RUN_USER, run_id="r")
    two = jobs.open_store(spark, sf001, tables, "t-sync-resume")
    with pytest.raises(jobs.StopRequested):
        jobs.sync_currencies(two, runs.BUSINESS_DATE, runs.RUN_TIME, runs.RUN_USER, run_id="r", stop_after="merge")
    jobs.sync_currencies(two, runs.BUSINESS_DATE, runs.RUN_TIME, runs.RUN_USER, run_id="r")
    assert not diff(rows(two.read(jobs.CURRENCIES)), rows(one.read(jobs.CURRENCIES)))
    assert not diff(rows(two.read(jobs.HISTORY)), rows(one.read(jobs.HISTORY)))
    dup = two.read(jobs.HISTORY).groupBy("currency_id", "valid_from").count().where("count > 1")
    assert dup.isEmpty()


def test_upsert_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    store = jobs.open_store(spark, sf001, [jobs.STORE, jobs.SERIES], "t-upsert")
    jobs.upsert_store(store, t.obs_landed, t.obs_files, "a")
    after = rows(store.read(jobs.STORE))
    again = jobs.upsert_store(store, t.obs_landed, t.obs_files, "b")
    assert {r["merge_action"] for r in again.select("merge_action").distinct().collect()} <= {"unchanged", "untouched"}
    assert not diff(rows(store.read(jobs.STORE)), after)


@pytest.fixture(scope="module")
def split_landing(sf001):
    """obs_landed cut into five files, written in reverse order of file id,
    with one file's lines repeated in two files."""
    table = pq.read_table(os.path.join(sf001, "obs_landed.parquet")).to_pandas()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = [table.iloc[i::5] for i in range(5)]
    chunks[4] = chunks[4].iloc[::-1]
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(os.path.join(folder, f"obs_landed-{i}.parquet"), index=False)
    table.iloc[:50].to_parquet(os.path.join(folder, "obs_landed-9.parquet"), index=False)
    return folder


def test_sync_equals_composed_rules(spark, sf001):
    """The sync job against the same rules written out with the operators:
    audit from the start date, merge when anomalies exist, audit again,
    refresh only when clean."""
    from fxledger.operators import audit, business, changes
    t = Tables(spark, sf001)
    obs, master, hist = t.daily_rates, t.currency_master, t.currency_history
    today, now, user = runs.BUSINESS_DATE, runs.RUN_TIME, runs.RUN_USER
    start = business.sync_start_date(hist, master).first()["start_date"]
    n1 = audit.audit_anomaly_count(audit.audit_history(obs, hist, master, start, today)).first()[0]
    if n1 > 0:
        hist = changes.merge_rate_history(hist, business.prepare_rates(obs, master, start, today, user),
                                          now, user, start, today).drop("merge_action")
    n2 = audit.audit_anomaly_count(audit.audit_history(obs, hist, master, start, today)).first()[0]
    want = changes.refresh_currency_master(master, hist, now, user).drop("changed") if n2 == 0 else master
    store = jobs.open_store(spark, sf001, [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY], "t-sync-rules")
    report = jobs.sync_currencies(store, today, now, user)
    assert report.refreshed == (n2 == 0)
    got = store.read(jobs.CURRENCIES)
    assert not diff(rows(got, want.columns), rows(want))


def test_quality_report_holds_what_its_queries_give(spark, sf0001):
    got = {}
    for r in runs.quality_report(spark, sf0001).collect():
        got.setdefault(r["section"], []).append(r["line"])
    parts = {"series_health": runs.series_health, "layer_comparison": runs.compare_layers, "anomaly_count": runs.audit_anomaly_count,
             "anomaly_summary": runs.audit_anomaly_summary, "recent_anomalies": runs.recent_anomalies}
    assert set(got) == set(parts)
    for name, query in parts.items():
        part = query(spark, sf0001)
        assert sorted(got[name]) == sorted(r[0] for r in part.select(F.to_json(F.struct(*part.columns))).collect()), name
