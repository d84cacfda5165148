"""Profiles of landed files, running totals and checked loads on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fxledger.operators import rates
from fxledger.operators.checked_load import check_store_load
from fxledger.functions.exprs import CATALOG_CSV_COLUMNS

COLUMNS = ("A", "B", "C")
LINES = "file_id bigint, line_no int, A string, B string, C string"


def test_checked_load_takes_children_with_their_parent(spark):
    def catalog(n, currency, title=""):
        return (n, *[{"KEY": f"EXR.D.{currency}", "CURRENCY": currency, "TITLE": title}.get(c, "") for c in CATALOG_CSV_COLUMNS])

    lines = spark.createDataFrame([catalog(1, "AAA"), catalog(2, "BBB"), catalog(3, "BBB", "another"), catalog(4, "CCC"), catalog(5, "dd")],
                                  "line_id bigint, " + ", ".join(f"{c} string" for c in CATALOG_CSV_COLUMNS))
    series = spark.createDataFrame([(1, "AAA", "k"), (2, "BBB", "k"), (3, "CCC", "k" * 31), (4, "TOOLONG", "k")],
                                   "rate_series_id bigint, currency string, series_key string")
    day = dt.date(2024, 1, 2)
    rates_rows = spark.createDataFrame([(1, "AAA", day, "k"), (2, "BBB", day, "k"), (3, "CCC", day, "k"), (4, "AAA", dt.date(2024, 1, 3), "k"),
                                        (5, "AAA", dt.date(2024, 1, 3), "k")], "rate_daily_id bigint, currency string, time_period date, series_key string")
    snapshots = spark.createDataFrame([(1, "AAA", day, "k"), (2, "CCC", day, "k")],
                                      "rate_tariff_monthly_id bigint, currency string, asof_date date, series_key string")
    load = check_store_load(lines, {"rate_series": series, "daily_rates": rates_rows, "tariff_monthly": snapshots})
    assert sorted(map(tuple, load.rejected.collect())) == [
        ("daily_rates", 2, "BBB", "parent"), ("daily_rates", 3, "CCC", "parent"), ("daily_rates", 4, "AAA", "key"), ("daily_rates", 5, "AAA", "key"),
        ("rate_series", 2, "BBB", "parent"), ("rate_series", 3, "CCC", "width"), ("rate_series", 4, "TOOLONG", "width"),
        ("tariff_monthly", 2, "CCC", "parent")]
    assert [r[0] for r in load.loaded["daily_rates"].collect()] == [1]
    assert load.loaded["daily_rates"].columns == rates_rows.columns
    assert {r["line_id"] for r in load.catalog_rejects.collect()} == {5}


def test_snapshot_audit_tells_every_difference(spark):
    obs = [(i, c, f"k{c}", dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(i), "A") for c in "XYZ" for i in range(40)]
    obs = spark.createDataFrame(obs, "rate_daily_id bigint, currency string, series_key string, time_period date, obs_value decimal(18,6), obs_status string")
    # Before 20 values in 30 days the last one counts; on 31 January the last 30 values have the mean 15.5.
    early, late = dt.date(2024, 1, 10), dt.date(2024, 1, 31)
    saved = [(early, "X", "kX", Decimal(9), 0), (early, "Y", "kY", Decimal(8), 0), (early, "W", "kW", Decimal(1), 0), (early, "Z", "kZ", None, 0),
             (late, "X", "kX", Decimal("15.5"), 30), (late, "Y", "kY", Decimal("15.5"), 60)]
    saved = spark.createDataFrame(saved, "asof_date date, currency string, series_key string, tariff_rate decimal(18,6), tariff_rate_window_days int")
    found = {(r["asof_date"], r["currency"]): r for r in rates.audit_tariff_snapshots(obs, saved).collect()}
    assert {k: r["status"] for k, r in found.items()} == {
        (early, "X"): "OK", (early, "Y"): "VALUE_MISMATCH", (early, "W"): "EXTRA_IN_TARGET", (early, "Z"): "VALUE_MISMATCH",
        (late, "X"): "OK", (late, "Y"): "VALUE_MISMATCH", (late, "Z"): "MISSING_IN_TARGET"}
    assert (found[early, "Y"]["rate_difference"], found[early, "Z"]["rate_difference"]) == (Decimal(-1), None)
