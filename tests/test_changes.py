"""Audit statuses, merges, seeds, snapshots and checks, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxledger.functions.ids import assign_ids
from fxledger.operators import audit, changes, checks
from pyspark.sql import functions as F

D = dt.date
T = dt.datetime
NOW = T(2024, 3, 1, 18, 0)
HIST = ("history_id bigint, currency_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "rate decimal(18,12), inverse_rate decimal(18,12), modified_by string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
MASTER = "currency_id bigint, symbol string, is_active string, is_reference string"
OBS = ("rate_daily_id bigint, currency string, time_period date, series_key string, "
       "obs_value decimal(18,6), obs_status string")


def _end(d):
    return T(d.year, d.month, d.day, 23, 59, 59, 997000)


def test_audit_statuses(spark):
    master = spark.createDataFrame([(1, "AAA", "O", "N"), (2, "OLD", "N", "N")], MASTER)
    obs = spark.createDataFrame([
        (1, "AAA", D(2024, 1, 2), "k", Decimal("1.5"), "A"),   # missing in target
        (2, "AAA", D(2024, 1, 3), "k", Decimal("1.5"), "A"),   # mismatch
        (3, "AAA", D(2024, 1, 4), "k", Decimal("1.5"), "A"),   # NULL target rate: OK
        (4, "AAA", D(2024, 1, 5), "k", Decimal("1.5"), "A"),   # equal: OK
        (5, "OLD", D(2024, 1, 5), "k", Decimal("9"), "A"),     # out of scope source
    ], OBS)
    hist = spark.createDataFrame([
        (10, 1, T(2024, 1, 3), _end(D(2024, 1, 3)), Decimal("1.6"), None, None, None, None),
        (11, 1, T(2024, 1, 4), _end(D(2024, 1, 4)), None, None, None, None, None),
        (12, 1, T(2024, 1, 5), _end(D(2024, 1, 5)), Decimal("1.5"), None, None, None, None),
        (13, 1, T(2024, 1, 6), _end(D(2024, 1, 6)), Decimal("1.5"), None, None, None, None),  # extra
        (14, 2, T(2024, 1, 5), _end(D(2024, 1, 5)), Decimal("9"), None, None, None, None),    # inactive: extra
    ], HIST)
    got = {(r["currency"], r["rate_date"].day): r["status"]
           for r in audit.audit_history(obs, hist, master, D(2024, 1, 1), D(2024, 1, 31)).collect()}
    assert got == {("AAA", 2): "MISSING_IN_TARGET", ("AAA", 3): "VALUE_MISMATCH", ("AAA", 4): "OK",
                   ("AAA", 5): "OK", ("AAA", 6): "EXTRA_IN_TARGET", ("OLD", 5): "EXTRA_IN_TARGET"}


def test_merge_actions_and_rerun(spark):
    hist = spark.createDataFrame([
        (5, 1, T(2024, 1, 2), _end(D(2024, 1, 2)), Decimal("1"), Decimal("1"), "x", T(2024, 1, 3), None),
        (6, 1, T(2024, 1, 3), _end(D(2024, 1, 3)), Decimal("2"), Decimal("0.5"), "x", T(2024, 1, 4), None),
        (7, 1, T(2024, 1, 9), _end(D(2024, 1, 9)), Decimal("3"), None, "x", T(2024, 1, 10), None),
    ], HIST)
    src = spark.createDataFrame([
        (1, T(2024, 1, 2), _end(D(2024, 1, 2)), Decimal("1.5"), Decimal("0.666666666667")),  # changed
        (1, T(2024, 1, 3), _end(D(2024, 1, 3)), Decimal("2"), Decimal("0.5")),               # equal
        (1, T(2024, 1, 1), _end(D(2024, 1, 1)), Decimal("4"), Decimal("0.25")),              # new
        (2, T(2024, 1, 1), _end(D(2024, 1, 1)), Decimal("5"), Decimal("0.2")),               # new
    ], "currency_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, rate decimal(18,12), "
       "inverse_rate decimal(18,12)")
    merged = changes.merge_rate_history(hist, src, NOW, "etl")
    rows = {(r["currency_id"], r["valid_from"].day): r for r in merged.collect()}
    assert rows[(1, 2)]["merge_action"] == "updated" and rows[(1, 2)]["history_id"] == 5
    assert rows[(1, 2)]["created_at"] == T(2024, 1, 3) and rows[(1, 2)]["updated_at"] == NOW
    assert rows[(1, 3)]["merge_action"] == "unchanged" and rows[(1, 3)]["modified_by"] == "x"
    assert rows[(1, 9)]["merge_action"] == "untouched"
    assert (rows[(1, 1)]["history_id"], rows[(2, 1)]["history_id"]) == (8, 9)
    again = changes.merge_rate_history(merged.drop("merge_action"), src, NOW, "etl")
    assert {r["merge_action"] for r in again.collect()} <= {"unchanged", "untouched"}


def test_seed_keeps_existing_rows(spark):
    series = spark.createDataFrame(
        [(4, "GBP", "EXR.D.GBP.EUR.SP00.A", True, T(2020, 1, 1), "me", "mine")],
        "rate_series_id bigint, currency string, series_key string, is_active boolean, "
        "date_create timestamp_ntz, created_by string, comment string")
    out = changes.seed_tracked_series(series, NOW, "etl")
    rows = {r["currency"]: r for r in out.collect()}
    assert rows["GBP"]["is_active"] is True and rows["GBP"]["comment"] == "mine"
    assert {rows["CNY"]["rate_series_id"], rows["USD"]["rate_series_id"]} == {5, 6}
    assert changes.seed_tracked_series(out, NOW, "etl").count() == 3


def test_snapshot_replaces_one_date(spark):
    snaps = spark.createDataFrame([(1, "AAA", D(2024, 5, 31), "k", Decimal("1"), 90),
                                   (2, "AAA", D(2024, 6, 30), "k", Decimal("2"), 90)],
                                  "rate_tariff_monthly_id bigint, currency string, asof_date date, series_key string, "
                                  "tariff_rate decimal(18,6), tariff_rate_window_days int")
    new = spark.createDataFrame([("AAA", "k", Decimal("3"), 30)],
                                "currency string, series_key string, tariff_rate decimal(18,6), "
                                "tariff_rate_window_days int")
    after, inserted = changes.save_tariff_snapshot(snaps, new, D(2024, 6, 30))
    rows = sorted((r["asof_date"], r["rate_tariff_monthly_id"], r["tariff_rate"]) for r in after.collect())
    assert rows == [(D(2024, 5, 31), 1, Decimal("1")), (D(2024, 6, 30), 2, Decimal("3"))]
    assert inserted.count() == 1


def test_inverse_check_flags_last_digit(spark):
    hist = spark.createDataFrame([
        (1, 1, T(2024, 1, 1), _end(D(2024, 1, 1)), Decimal("1.1215"), Decimal("0.891662951404"), None, None, None),
        (2, 1, T(2024, 1, 2), _end(D(2024, 1, 2)), Decimal("1.1215"), Decimal("0.891662951405"), None, None, None),
        (3, 1, T(2024, 1, 3), _end(D(2024, 1, 3)), None, None, None, None, None),
        (4, 1, T(2024, 1, 4), _end(D(2024, 1, 4)), Decimal("0"), Decimal("1"), None, None, None),
    ], HIST)
    master = spark.createDataFrame([(1, Decimal("7.7168"), Decimal("0.141470729706"))],
                                   "currency_id bigint, spot_rate decimal(18,12), inverse_rate decimal(18,12)")
    got = {(r["source_table"], r["row_id"]) for r in checks.check_inverse_rates(hist, master).collect()}
    assert got == {("currency_history", 2), ("currency_history", 4), ("currency_master", 1)}


def test_ids_are_dense_in_order_across_ranges(spark):
    rows = [(c, D(2000 + y, 1, d)) for c in ("B", "A") for y in range(3) for d in (5, 1)]
    df = spark.createDataFrame(rows, "currency string, day date")
    out = assign_ids(df, "id", 100, ["currency", "day"]).collect()
    ordered = sorted(out, key=lambda r: (r["currency"], r["day"]))
    assert [r["id"] for r in ordered] == list(range(100, 100 + len(rows)))


def test_store_append_and_atomic_versions(spark):
    import tempfile
    from fxledger.plans.store import TableStore
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def part():
        return F.col("k")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    store.overwrite("t", df, part, run_id="r", step="one")
    store.append("t", spark.createDataFrame([("a", 3)], "k string, v int"), part, key=["k", "v"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("a", 3), ("b", 2)]
    try:
        store.append("t", spark.createDataFrame([("b", 2)], "k string, v int"), part, key=["k", "v"])
        raise AssertionError("a repeated key must fail")
    except ValueError:
        pass
    assert store.read("t").count() == 3
    assert store.done("t", "r", "one") and not store.done("t", "r", "two")
