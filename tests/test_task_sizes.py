"""Shuffles and writes whose tasks stay as small on large tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxledger.functions import tasks
from fxledger.functions.exprs import OBS_CSV_COLUMNS
from fxledger.functions.ids import assign_ids
from fxledger.operators import audit, business, changes
from fxledger.operators.checked_load import with_load_rule
from fxledger.plans.store import PART, TableStore, new_store_root
from fxledger.sources import landed as landing


def test_tasks_follow_the_number_of_landed_lines(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 4)
    names = "file_id bigint, line_no int, " + ", ".join(f"{c} string" for c in OBS_CSV_COLUMNS)
    text = {"KEY": "K.AAA", "CURRENCY": "AAA", "OBS_VALUE": "1.5"}
    lines = spark.createDataFrame([(1, n, *[f"2024-01-{n:02}" if c == "TIME_PERIOD" else text.get(c, "") for c in OBS_CSV_COLUMNS])
                                   for n in range(1, 22)], names)
    files = spark.createDataFrame([(1, dt.datetime(2024, 2, 1))], "file_id bigint, landed_at timestamp_ntz")
    series = spark.createDataFrame([("AAA", "K.AAA")], "currency string, series_key string")
    for found in (landing.latest_landed_values(lines, files, series), landing.revision_history(lines, files, series)):
        assert found.rdd.getNumPartitions() == 6
        assert found.count() == 21


def test_landed_lines_are_not_shuffled_to_small_lists(spark):
    names = "file_id bigint, line_no int, " + ", ".join(f"{c} string" for c in OBS_CSV_COLUMNS)
    text = {"KEY": "K.AAA", "CURRENCY": "AAA", "TIME_PERIOD": "2024-01-02", "OBS_VALUE": "1.5"}
    lines = spark.createDataFrame([(1, 2, *[text.get(c, "") for c in OBS_CSV_COLUMNS])], names)
    files = spark.createDataFrame([(1, dt.datetime(2024, 2, 1))], "file_id bigint, landed_at timestamp_ntz")
    series = spark.createDataFrame([("AAA", "K.AAA")], "currency string, series_key string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for lists that Spark takes for large ones
    try:
        for found in (landing.parse_landed_observations(lines, series), landing.latest_landed_values(lines, files, series),
                      landing.revision_history(lines, files, series)):
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert found.count() == 1
        whole = landing.whole_lines(lines.union(lines), lines.selectExpr("file_id", "line_no", "'date' AS error"))
        assert "LeftSemi, BuildRight" in whole._jdf.queryExecution().executedPlan().toString()
        assert [(r["line_no"], r["series_key"], r["error"]) for r in whole.collect()] == [(2, "K.AAA", "date")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tables_are_written_and_numbered_by_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    store = TableStore(spark, new_store_root(spark, "t-bounded"))
    store.overwrite_parts("t", spark.range(100), lambda: F.lit("one"))
    assert len(spark.read.parquet(f"{store.root}/t").where(f"{PART} = 'one'").inputFiles()) > 5
    assert sorted(r[0] for r in store.read("t").collect()) == list(range(100))
    numbered = assign_ids(spark.range(100), "n", 1, ["id"])
    assert numbered.rdd.getNumPartitions() > 5
    assert numbered.where("n = id + 1").count() == 100


def test_loaded_rows_are_checked_by_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    rows = spark.range(60).selectExpr("id AS rate_daily_id", "'AAA' AS currency", "date_add(date'2024-01-01', int(id)) AS time_period",
                                      "'K' AS series_key", "1.5 AS obs_value", "'A' AS obs_status")
    checked = with_load_rule(rows.union(rows.limit(1)), ["currency", "time_period"], rows.select("currency"))
    assert checked.rdd.getNumPartitions() == 7
    assert [(r["rule"], r["count"]) for r in checked.groupBy("rule").count().orderBy("rule").collect()] == [(None, 59), ("key", 2)]


def test_stored_rows_are_matched_by_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    rows = spark.range(60).selectExpr("id AS rate_daily_id", "'AAA' AS currency", "date_add(date'2024-01-01', int(id)) AS time_period",
                                      "'K' AS series_key", "1.5 AS obs_value", "'A' AS obs_status")
    merged = changes.upsert_observations(rows, rows.drop("rate_daily_id"))
    assert "REPARTITION_BY_NUM" in merged._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in merged.groupBy("merge_action").count().collect()] == [("unchanged", 60)]


def test_history_is_merged_and_audited_by_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    rates = spark.range(60).selectExpr("date_add(date'2024-01-01', int(id)) AS time_period", "if(id % 2 = 0, 'AAA', 'BBB') AS currency",
                                       "CAST(2 AS decimal(18,6)) AS obs_value")
    currencies = spark.createDataFrame([(1, "AAA", "O", "N"), (2, "BBB", "O", "N")],
                                       "currency_id bigint, symbol string, is_active string, is_reference string")
    source = business.prepare_rates(rates, currencies)
    history = source.where("valid_from < '2024-01-31'").selectExpr(
        "CAST(datediff(valid_from, '2023-12-31') AS bigint) AS history_id", "currency_id", "valid_from", "valid_to", "rate",
        "inverse_rate", "modified_by", "valid_from AS created_at", "valid_from AS updated_at")
    merged = changes.merge_rate_history(history, source, dt.datetime(2024, 4, 1), "etl")
    audited = audit.audit_history(rates, history, currencies, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    # 90 rows are joined in 9 tasks each time; the 30 new ones are numbered in 3.
    assert merged.rdd.getNumPartitions() == 12
    assert audited.rdd.getNumPartitions() == 9
    assert {r[0]: r[1] for r in merged.groupBy("merge_action").count().collect()} == {"unchanged": 30, "inserted": 30}
    assert {r[0]: r[1] for r in audited.groupBy("status").count().collect()} == {audit.OK: 30, audit.MISSING: 30}


def test_first_version_of_a_whole_table_is_written_as_it_comes(spark):
    store = TableStore(spark, new_store_root(spark, "t-first"))
    store.overwrite("t", spark.range(4).repartition(2))
    assert [r[0] for r in spark.read.parquet(f"{store.root}/t").select(PART).distinct().collect()] == ["all"]
    assert len(spark.read.parquet(f"{store.root}/t").inputFiles()) == 2
    store.overwrite("t", store.read("t").where("id > 1"))
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
