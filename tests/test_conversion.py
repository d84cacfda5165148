"""Conversion of order totals on rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxledger.operators.conversion import convert_totals


def test_newest_earlier_rate_counts(spark):
    history = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 1, 2), Decimal(2)), (2, 7, dt.datetime(2024, 1, 2), Decimal(4)),
         (3, 7, dt.datetime(2024, 1, 5), Decimal(0)), (4, 7, dt.datetime(2024, 1, 6, 12), Decimal(5)),
         (5, 8, dt.datetime(2024, 1, 1), None)],
        "history_id long, currency_id long, valid_from timestamp_ntz, rate decimal(18,12)")
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 7, day, 10.0), (2, 7, dt.date(2024, 1, 5), 10.0), (3, 7, dt.date(2024, 1, 6), None),
         (4, 7, dt.date(2024, 1, 7), 10.0), (5, 8, day, 10.0), (6, None, day, 10.0), (7, 7, None, 10.0)],
        "o_orderkey long, currency_id long, order_day date, o_totalprice double")
    got = {r["o_orderkey"]: (r["rate"], r["rate_date"], r["reference_total"])
           for r in convert_totals(orders, history).collect()}
    second, sixth = dt.date(2024, 1, 2), dt.date(2024, 1, 6)
    nothing = (None, None, None)
    assert got == {1: nothing, 2: (Decimal(4), second, 2.5), 3: (Decimal(4), second, None), 4: (Decimal(5), sixth, 2.0),
                   5: nothing, 6: nothing, 7: nothing}
