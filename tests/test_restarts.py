"""Stopped and repeated table changes, and rules at their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxledger.functions.ids import assign_ids
from fxledger.operators import changes, rates
from fxledger.plans import jobs, runs
from fxledger.plans.store import TableStore, new_store_root
from fxledger.sources.tables import Tables


def part():
    return F.col("k").cast("string")


def test_step_stopped_before_its_mark_is_repeated(spark, monkeypatch):
    store = TableStore(spark, new_store_root(spark, "t-stop"))
    store.overwrite("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), part)
    new = spark.createDataFrame([(2, "c")], "k int, v string")
    with monkeypatch.context() as m:
        m.setattr(TableStore, "_mark", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.overwrite_parts("t", new, part, run_id="r", step="s")
    restarted = TableStore(spark, store.root)
    assert not restarted.done("t", "r", "s")
    restarted.overwrite_parts("t", new, part, run_id="r", step="s")
    assert TableStore(spark, store.root).done("t", "r", "s")
    assert sorted(map(tuple, restarted.read("t").collect())) == [(1, "a"), (2, "c")]


def test_only_changed_partitions_of_a_source_are_written(spark, tmp_path):
    source = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "x"), (3, "c")], "k int, v string").coalesce(1).write.parquet(source)
    store = TableStore(spark, new_store_root(spark, "t-source"), {"t": (source, part)})
    assert store.read("t").count() == 4
    rows = store.read("t").where("k = 2 and v = 'b'").unionByName(spark.createDataFrame([(4, "d")], "k int, v string"))
    store.overwrite_parts("t", rows, part, ["3"])
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "b"), (4, "d")]
    assert {r[0] for r in spark.read.parquet(f"{store.root}/t").select("_part").distinct().collect()} == {"-", "2", "3", "4"}
    # A change may read the partitions that it replaces.
    store.overwrite_parts("t", store.read("t").where("k < 3").withColumn("v", F.upper("v")), part)
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "A"), (2, "B"), (4, "d")]
    store.overwrite("t", store.read("t").where("k = 1"), part)
    assert list(map(tuple, store.read("t").collect())) == [(1, "A")]
    assert spark.read.parquet(source).count() == 4


def test_empty_table(spark):
    store = TableStore(spark, new_store_root(spark, "t-empty"))
    assert not store.exists("t")
    store.overwrite("t", spark.createDataFrame([], "k int, v string"), part)
    assert store.exists("t") and store.read("t").columns == ["k", "v"] and store.read("t").isEmpty()


def test_second_ingest_of_a_day_loads_newer_files(spark, sf0001):
    t = Tables(spark, sf0001)
    tables = [jobs.STORE, jobs.SERIES, jobs.SNAPSHOTS]

    def ingest(store, files):
        return set(jobs.ingest_daily(store, t.obs_landed, files, t.catalog_lines, t.codelist_docs, runs.BUSINESS_DATE,
                                     runs.RUN_TIME, runs.RUN_USER).replaced_series)

    def stored(store, keys):
        rows = store.read(jobs.STORE).where(F.col("series_key").isin(*keys)).select(*runs.STORE_COLUMNS)
        return sorted(map(tuple, rows.collect()), key=str)

    middle = t.obs_files.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    twice = jobs.open_store(spark, sf0001, tables, "t-twice")
    ingest(twice, t.obs_files.where(F.col("landed_at") <= F.lit(middle)))
    once = jobs.open_store(spark, sf0001, tables, "t-once")
    keys = ingest(once, t.obs_files)
    early = stored(twice, keys)
    # Series whose newest file is faulty keep what they had, so only replaced ones must agree.
    assert ingest(twice, t.obs_files) == keys
    assert stored(twice, keys) == stored(once, keys) != early


def test_no_snapshot_is_missed_in_the_first_month(spark):
    snapshots = spark.createDataFrame([(dt.date(2026, 3, 10),)], "asof_date date")
    assert rates.missed_month_ends(snapshots, dt.date(2026, 3, 20)).count() == 0
    assert [r[0] for r in rates.missed_month_ends(snapshots, dt.date(2026, 4, 1)).collect()] == [dt.date(2026, 3, 31)]


def test_a_line_break_is_no_part_of_a_code_or_number(spark):
    from fxledger.functions import exprs
    rows = spark.createDataFrame([("USD",), ("USD\n",)], "c string")
    assert [r[0] for r in rows.select(exprs.is_currency_code("c")).collect()] == [True, False]


def test_ids_are_consecutive_over_ranges(spark):
    assert assign_ids(spark.range(0), "n", 5, ["id"]).count() == 0
    rows = spark.range(100).select((F.col("id") % 7).alias("b"), "id")
    found = assign_ids(rows, "n", 5, ["b", "id"]).orderBy("b", "id").collect()
    assert [r["n"] for r in found] == list(range(5, 105))


def test_line_landed_twice_is_inserted_once(spark, sf0001):
    store = Tables(spark, sf0001).daily_rates.limit(3)
    columns = [f.name for f in store.schema if f.name not in ("rate_daily_id",)]
    line = store.limit(1).select(*columns).withColumn("currency", F.lit("ZZZ")).withColumns(
        {"file_id": F.lit(1).cast("long"), "line_no": F.lit(2)})
    source = line.select("currency", "time_period", "series_key", "obs_value", "obs_status", "file_id", "line_no")
    merged = changes.upsert_observations(store, source, feed=line.unionByName(line))
    assert merged.where("currency = 'ZZZ'").count() == 1


def test_partitions_have_one_file_each(spark, sf0001):
    rates_table = Tables(spark, sf0001).daily_rates
    store = TableStore(spark, new_store_root(spark, "t-files"))
    store.overwrite("t", rates_table.repartition(16), jobs.store_part)
    stored = store.read("t")
    files = spark.read.parquet(f"{store.root}/t").select("_part", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("_part").distinct().count()
    assert stored.count() == rates_table.count()


def test_snapshot_job_returns_what_it_inserted(spark, sf0001):
    store = jobs.open_store(spark, sf0001, [jobs.STORE, jobs.SNAPSHOTS], "t-monthly")
    assert jobs.monthly_snapshot(store, dt.date(2026, 12, 30)).count() == 0
    inserted = jobs.monthly_snapshot(store, dt.date(2027, 1, 31))
    assert {r["asof_date"] for r in inserted.collect()} == {dt.date(2027, 1, 31)}


def test_sync_of_an_empty_history_resumes_from_its_start_date(spark, sf0001):
    def synced(name, stop):
        store = jobs.open_store(spark, sf0001, [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY], name)
        store.overwrite(jobs.HISTORY, store.read(jobs.HISTORY).limit(0), jobs.history_part)
        args = (store, runs.BUSINESS_DATE, runs.RUN_TIME, runs.RUN_USER, "r")
        if stop:
            with pytest.raises(jobs.StopRequested):
                jobs.sync_currencies(*args, stop_after="merge")
        report = jobs.sync_currencies(*args)
        return report.start_date, report.second_audit_anomalies, report.refreshed, sorted(map(tuple, store.read(jobs.CURRENCIES).collect()))

    assert synced("t-empty-stop", True) == synced("t-empty-once", False)


def test_negative_rates_have_inverses(spark):
    from decimal import Decimal
    from fxledger.operators.checks import expected_inverse
    rows = [("-2", "-0.5"), ("-0.000001", None), ("0.000001", None), ("0", None), (None, None), ("0.0000011", "909090.909090909091")]
    df = spark.createDataFrame(rows, "r string, want string").select(expected_inverse(F.col("r").cast("decimal(18,12)")), F.col("want"))
    assert all(got == (want and Decimal(want)) for got, want in df.collect())


def test_lines_of_unlisted_files_are_the_oldest(spark, sf0001):
    from fxledger.sources import landed
    t = Tables(spark, sf0001)
    newest = landed.latest_landed_values(t.obs_landed, t.obs_files, t.rate_series)
    chosen = newest.groupBy("file_id").count().orderBy(F.desc("count")).first()["file_id"]
    fewer = landed.latest_landed_values(t.obs_landed, t.obs_files.where(F.col("file_id") != chosen), t.rate_series)
    assert fewer.count() == newest.count()
    only = t.obs_landed.where(F.col("file_id") == chosen)
    assert landed.latest_landed_values(only, t.obs_files.limit(0), t.rate_series).count() > 0


def test_replay_looks_at_new_days_only(spark, sf0001, monkeypatch):
    days = [dt.date(2026, 12, d) for d in range(1, 5)]

    def stores(name):
        return jobs.open_store(spark, sf0001, [jobs.STORE, jobs.CURRENCIES, jobs.HISTORY], name)

    def state(store):
        return [sorted(map(tuple, store.read(t).collect()), key=str) for t in (jobs.CURRENCIES, jobs.HISTORY)]

    alone = stores("t-evenings")
    expected = [jobs.sync_currencies(alone, d, dt.datetime.combine(d, dt.time(18)), "etl", f"replay-{d}", obs_cutoff=d) for d in days]
    audited = []
    audit_history = jobs.audit.audit_history
    monkeypatch.setattr(jobs.audit, "audit_history", lambda *a: audited.append(a[3:]) or audit_history(*a))
    replayed = stores("t-replay")
    assert jobs.replay_sync(replayed, days[0], days[-1], "etl") == expected
    assert state(replayed) == state(alone)
    # The first audit, and the one after the first merge, look at all days.
    assert sum(first < last for first, last in audited) <= 2 < len(audited)
