"""Edge cases of the technical and business rate operators, on rows built
here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fxledger.operators import business, rates

D = dt.date
OBS_SCHEMA = ("rate_daily_id bigint, currency string, time_period date, series_key string, "
              "obs_value decimal(18,6), obs_status string")
KEY = "EXR.D.AAA.EUR.SP00.A"


def obs(spark, rows):
    """rows: (day, value, status) of one series."""
    data = [(i + 1, "AAA", d, KEY, None if v is None else Decimal(str(v)), s) for i, (d, v, s) in enumerate(rows)]
    return spark.createDataFrame(data, OBS_SCHEMA)


def test_window_is_open_at_the_far_end(spark):
    df = obs(spark, [(D(2024, 3, 1), 1, "A"), (D(2024, 3, 2), 2, "A"), (D(2024, 3, 31), 3, "A")])
    r = rates.stable_rates(df).first()
    assert r["asof_date"] == D(2024, 3, 31)
    assert r["nb_points_30d"] == 2  # 03-02 and 03-31, not 03-01
    assert r["stable_rate_30d"] == Decimal("2.5")


def test_mean_truncates_toward_zero(spark):
    df = obs(spark, [(D(2024, 1, 1), 1, "A"), (D(2024, 1, 2), 1, "A"), (D(2024, 1, 3), 0, "A")])
    assert rates.stable_rates(df).first()["stable_rate_30d"] == Decimal("0.666666")


def _daily(n, end=D(2024, 6, 30)):
    return [(end - dt.timedelta(days=i), 1 + i / 1000, "A") for i in range(n)]


@pytest.mark.parametrize("rows,source", [
    ([(D(2024, 6, 30) - dt.timedelta(days=i), 1, "A") for i in range(60)], "STABLE_90D"),
    ([(D(2024, 6, 30) - dt.timedelta(days=i), 1, "A") for i in range(59)], "STABLE_60D"),
    ([(D(2024, 6, 30) - dt.timedelta(days=i), 1, "A") for i in range(39)], "STABLE_60D"),
    ([(D(2024, 6, 30) - dt.timedelta(days=i), 1, "A") for i in range(38)], "STABLE_30D"),
    ([(D(2024, 6, 30) - dt.timedelta(days=i), 1, "A") for i in range(20)], "STABLE_30D"),
    ([(D(2024, 6, 30) - dt.timedelta(days=i), 1, "A") for i in range(19)], "LAST_KNOWN"),
])
def test_ladder_thresholds_are_inclusive(spark, rows, source):
    r = rates.tariff_rates(obs(spark, rows)).first()
    assert r["tariff_rate_source"] == source


def test_sparse_points_fall_through_the_ladder(spark):
    # 59 points in 90 days but spread so that fewer than 39 are in 60 days.
    rows = [(D(2024, 6, 30) - dt.timedelta(days=i), 2, "A") for i in range(0, 30)]
    rows += [(D(2024, 6, 30) - dt.timedelta(days=i), 2, "A") for i in range(61, 90)]
    r = rates.tariff_rates(obs(spark, rows)).first()
    assert (r["nb_points_30d"], r["nb_points_60d"], r["nb_points_90d"]) == (30, 30, 59)
    assert r["tariff_rate_source"] == "STABLE_30D" and r["tariff_rate_window_days"] == 30


def test_three_meanings_of_valid(spark):
    df = obs(spark, [(D(2024, 1, 1), 1.1, "A"), (D(2024, 1, 2), 0, "A"), (D(2024, 1, 3), 1.3, "E")])
    series = spark.createDataFrame([(1, "AAA", KEY, True)], "rate_series_id bigint, currency string, "
                                                            "series_key string, is_active boolean")
    last = rates.last_rate(series, df).first()
    assert last["last_rate_date"] == D(2024, 1, 2) and last["last_rate_value"] == 0
    assert rates.stable_rates(df).first()["stable_rate_30d"] == Decimal("0.8")
    master = spark.createDataFrame([(7, "AAA", "O", "N")], "currency_id bigint, symbol string, "
                                                          "is_active string, is_reference string")
    hist = spark.createDataFrame(
        [(i + 1, 7, dt.datetime(2024, 1, i + 1), Decimal(v)) for i, v in enumerate(["1.1", "0", "1.3"])],
        "history_id bigint, currency_id bigint, valid_from timestamp_ntz, rate decimal(18,12)")
    biz = business.currency_stable_rates(hist, master).first()
    assert biz["nb_points_30d"] == 2 and biz["stable_rate_30d"] == Decimal("1.2")


def test_series_without_rows(spark):
    series = spark.createDataFrame([(1, "BBB", "EXR.D.BBB.EUR.SP00.A", True)],
                                   "rate_series_id bigint, currency string, series_key string, is_active boolean")
    df = obs(spark, [(D(2024, 1, 1), None, "A")])
    s = rates.series_summary(series, df, D(2024, 1, 10)).first()
    assert s["daily_row_count"] is None and s["is_active_but_missing_daily"] == 1
    last = rates.last_rate(series, df).first()
    assert last["last_rate_date"] is None and last["last_rate_value"] is None
    assert rates.tariff_rates(df).count() == 0  # only a NULL value: no row


def test_snapshot_gate(spark):
    schema = "rate_tariff_monthly_id bigint, currency string, asof_date date"
    empty = spark.createDataFrame([], schema)
    some = spark.createDataFrame([(1, "AAA", D(2024, 5, 31))], schema)
    with_end = spark.createDataFrame([(1, "AAA", D(2024, 6, 30))], schema)

    def due(df, today):
        return rates.tariff_snapshot_due(df, today).first()["is_due"]
    assert due(empty, D(2024, 6, 14)) == 1
    assert due(some, D(2024, 6, 14)) == 0
    assert due(some, D(2024, 6, 30)) == 1
    assert due(with_end, D(2024, 6, 30)) == 0


def test_select_series_pattern(spark):
    keys = ["EXR.D.USD.EUR.SP00.A", "EXR.D.GBP.EUR.SP00.A", "EXR.M.USD.EUR.SP00.A",
            "EXR.D.USD.EUR.SP00", "EXR.D.CNY.EUR.SP00.A.X"]
    df = spark.createDataFrame([(i, k.split(".")[2], D(2024, 1, 1), k, Decimal(1), "A") for i, k in enumerate(keys)],
                               OBS_SCHEMA)
    got = {r["series_key"] for r in rates.select_series(df, "D.USD+GBP.EUR.SP00.A", "keys").collect()}
    assert got == {"EXR.D.USD.EUR.SP00.A", "EXR.D.GBP.EUR.SP00.A"}
    wild = {r["series_key"] for r in rates.select_series(df, "D..EUR.SP00.A", "keys").collect()}
    assert wild == {"EXR.D.USD.EUR.SP00.A", "EXR.D.GBP.EUR.SP00.A"}


def test_prepare_rates_interval_and_inverse(spark):
    df = spark.createDataFrame([(1, "USD ", D(2024, 2, 28), KEY, Decimal("1.1215"), "A"),
                                (2, "USD", D(2024, 2, 29), KEY, Decimal("0"), "A")], OBS_SCHEMA)
    master = spark.createDataFrame([(3, "USD  ")], "currency_id bigint, symbol string")
    rows = {r["source_time_period"]: r for r in business.prepare_rates(df, master).collect()}
    r = rows[D(2024, 2, 28)]
    assert r["valid_to"] == dt.datetime(2024, 2, 28, 23, 59, 59, 997000)
    assert r["inverse_rate"] == Decimal("0.891662951404")
    assert rows[D(2024, 2, 29)]["inverse_rate"] is None


def test_prepare_rates_fails_on_overflow(spark):
    df = spark.createDataFrame([(1, "USD", D(2024, 2, 28), KEY, Decimal("1000000"), "A")], OBS_SCHEMA)
    master = spark.createDataFrame([(3, "USD")], "currency_id bigint, symbol string")
    with pytest.raises(Exception):
        business.prepare_rates(df, master).collect()


def test_last_business_rate_tie_break(spark):
    master = spark.createDataFrame([(7, "AAA", "O", "N"), (8, "BBB", "o", "N")],
                                   "currency_id bigint, symbol string, is_active string, is_reference string")
    hist = spark.createDataFrame(
        [(10, 7, dt.datetime(2024, 1, 5), Decimal("1.5")), (11, 7, dt.datetime(2024, 1, 5), Decimal("1.7")),
         (12, 8, dt.datetime(2024, 1, 5), Decimal("2"))],
        "history_id bigint, currency_id bigint, valid_from timestamp_ntz, rate decimal(18,12)")
    rows = business.currency_last_rate(hist, master).collect()
    assert [(r["currency_id"], r["history_id"], r["last_rate_value"]) for r in rows] == [(7, 11, Decimal("1.7"))]
    assert business.sync_start_date(hist.limit(0), master).first()["start_date"] == D(1999, 4, 1)
