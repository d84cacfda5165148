"""Rate calendar, file changes, sales reports and the backtest on rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fxledger.functions.exprs import OBS_CSV_COLUMNS
from fxledger.operators.backtest import backtest_tariff_rates
from fxledger.operators.file_changes import landed_file_changes
from fxledger.operators.rate_calendar import rate_calendar
from fxledger.operators.sales import month_end_revaluation, tariff_margins

D = dt.date


def rates(spark, rows):
    return spark.createDataFrame([(i, c, f"K.{c}", d, None if v is None else Decimal(v)) for i, (c, d, v) in enumerate(rows)],
                                 "rate_daily_id long, currency string, series_key string, time_period date, obs_value decimal(18,6)")


def test_calendar_fills_days_and_divides_by_the_base(spark):
    stored = rates(spark, [("AAA", D(2024, 1, 1), 2), ("BBB", D(2024, 1, 2), 4), ("BBB", D(2024, 1, 2), 8), ("BBB", D(2024, 1, 4), 0),
                           ("AAA", D(2024, 1, 4), 1), ("EUR", D(2024, 1, 1), 9), ("AAA", D(2024, 1, 9), 5)])
    got = {(r.currency, r.rate_day.day): (r.rate, r.rate_date.day, r.base_rate_date.day)
           for r in rate_calendar(stored, "BBB", D(2024, 1, 4)).collect()}
    assert got == {("AAA", 2): (.25, 1, 2), ("AAA", 3): (.25, 1, 2), ("AAA", 4): (.125, 4, 2),
                   ("BBB", 2): (1, 2, 2), ("BBB", 3): (1, 2, 2), ("BBB", 4): (1, 2, 2),
                   ("EUR", 2): (.125, 2, 2), ("EUR", 3): (.125, 3, 2), ("EUR", 4): (.125, 4, 2)}
    in_reference = rate_calendar(stored, "EUR", D(2024, 1, 2)).where("currency = 'AAA'").collect()
    assert [r.rate for r in in_reference] == [2, 2]
    assert rate_calendar(stored, "CCC", D(2024, 1, 4)).count() == 0


def test_file_changes(spark):
    def line(file_id, line_no, day, value, status="A"):
        return (file_id, line_no, *[{"TIME_PERIOD": day, "OBS_VALUE": value, "OBS_STATUS": status}.get(c) for c in OBS_CSV_COLUMNS])
    landed = spark.createDataFrame(
        [line(1, 2, "2024-01-01", "1"), line(1, 3, "2024-01-02", "2"), line(1, 4, "2024-01-03", "n/a"), line(1, 5, "2024-01-04", "4"),
         line(1, 5, "2024-01-04", "4"), line(1, 6, "no day", "4"),
         line(2, 2, "2024-01-03", "3"), line(2, 3, "2024-01-05", "5", "E"), line(2, 4, "2024-01-05", "6", "E"),
         line(4, 2, "2024-01-01", "1.0"), line(4, 3, "2024-01-05", "6", "A"), line(9, 2, "2024-01-05", "6")],
        "file_id long, line_no int, " + ", ".join(f"{c} string" for c in OBS_CSV_COLUMNS))
    at = dt.datetime(2024, 1, 5, 16)
    files = spark.createDataFrame(
        [(1, "A", at, None, None), (2, "A", at, D(2024, 1, 2), D(2024, 1, 4)), (3, "A", at + dt.timedelta(days=1), D(2024, 1, 3), None),
         (4, "A", at + dt.timedelta(days=2), D(2024, 1, 5), D(2024, 1, 1)), (5, "B", at, None, None)],
        "file_id long, requested_key string, landed_at timestamp_ntz, period_start date, period_end date")
    got = {r[0]: tuple(r)[2:] for r in landed_file_changes(files, landed).collect()}
    assert got == {1: (4, 0, 0, None, 0, 0), 2: (1, 1, 0, D(2024, 1, 3), 2, 1), 3: (0, 0, 0, None, 3, 2),
                   4: (0, 1, 1, D(2024, 1, 5), 0, 3), 5: (0, 0, 0, None, 0, 0)}


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(
        [(1, 7, dt.datetime(2023, 12, 20), Decimal(2)), (2, 7, dt.datetime(2024, 1, 31), Decimal(4)), (3, 7, dt.datetime(2024, 2, 10), Decimal(5)),
         (4, 8, dt.datetime(2024, 1, 1), Decimal(10))],
        "history_id long, currency_id long, valid_from timestamp_ntz, rate decimal(18,12)")


def test_open_and_paid_orders(spark, history):
    orders = spark.createDataFrame(
        [(7, D(2024, 1, 5), D(2024, 3, 1), 20.0, 10.0), (7, D(2024, 1, 31), D(2024, 2, 29), 40.0, 10.0), (7, D(2024, 1, 6), D(2024, 1, 30), 2.0, 1.0),
         (8, D(2024, 3, 31), None, 10.0, 1.0), (8, D(2024, 1, 1), D(2024, 9, 1), 10.0, None)],
        "currency_id long, order_day date, paid_day date, o_totalprice double, reference_total double")
    got = {(r.month_end, r.currency_id): tuple(r)[2:] for r in month_end_revaluation(orders, history, D(2024, 4, 29)).collect()}
    assert got == {(D(2024, 1, 31), 7): (2, 20, 15, 1, 1, 1), (D(2024, 2, 29), 7): (1, 10, 4, 1, 10, 8),
                   (D(2024, 3, 31), 7): (0, 0, 0, 1, 10, 4), (D(2024, 3, 31), 8): (1, 1, 1, 0, 0, 0)}


def test_margins_use_the_rate_known_at_the_start_of_the_month(spark, history):
    currencies = spark.createDataFrame([(7, "AAA", "O", "N"), (8, "BBB", "O", "N")], "currency_id long, symbol string, is_active string, is_reference string")
    orders = spark.createDataFrame(
        [(7, D(2024, 1, 5), 20.0, 10.0), (7, D(2024, 1, 31), 40.0, 10.0), (7, D(2024, 2, 1), 8.0, 2.0), (8, D(2024, 1, 1), 10.0, 1.0), (8, D(2024, 2, 1), 1.0, None)],
        "currency_id long, order_day date, o_totalprice double, reference_total double")
    got = {(r.currency_id, r.month_start.month): tuple(r)[2:] for r in tariff_margins(orders, history, currencies).collect()}
    assert got == {(7, 1): (2, 0, 30, 20, pytest.approx(2 / 3)), (7, 2): (1, 0, 2, 2, 1), (8, 1): (1, 1, None, None, None)}


def test_backtest_sees_only_earlier_days(spark):
    stored = rates(spark, [("AAA", D(2024, 1, 4), 1), ("AAA", D(2024, 1, 31), 3), ("AAA", D(2024, 2, 5), 4), ("AAA", D(2024, 3, 5), 9), ("AAA", D(2024, 3, 5), 8),
                           ("AAA", D(2024, 4, 5), 0), ("BBB", D(2024, 1, 1), 1)])
    got = {r.method: (r.n_months, r.mean_abs_error, r.max_abs_error) for r in backtest_tariff_rates(stored).collect()}
    # February: 3 or the mean of 1 and 3, against 4.  March: 4, or means of 3 and 4 or of 1, 3 and 4 at 6 decimals, against 8.
    assert got["LAST_KNOWN"] == got["LADDER"] == (2, .375, .5)
    assert got["STABLE_30D"] == (2, pytest.approx((.5 + .5625) / 2), .5625)
    assert got["STABLE_60D"] == (2, pytest.approx((.5 + 1 - 2.666666 / 8) / 2), pytest.approx(1 - 2.666666 / 8))
