"""Month-end reports on sales in foreign currencies.

Orders are summed by currency and date before any rate is looked up, so a
rate is found once per day and no order is copied for the months it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import as_date
from fxledger.operators.business import currency_tariff_rates_at
from fxledger.operators.conversion import rates_in_force


def month_end_revaluation(orders: DataFrame, history: DataFrame, last_day: dt.date) -> DataFrame:
    """Open and paid orders of every currency at each month-end up to `last_day`.

    `orders` has currency_id, order_day, paid_day, o_totalprice and
    reference_total; those without a reference total are left out, and a NULL
    paid_day means not paid yet.  An order is open from the month-end on or
    after its day until the month it is paid in, and is valued there at the
    rate in force; the month of its payment has it at the rate of that day."""
    summed = (orders.where("reference_total is not null")
              .groupBy("currency_id", F.last_day("order_day").alias("first_end"), "paid_day")
              .agg(F.count("*").alias("n"), F.sum("o_totalprice").alias("price"), F.sum("reference_total").alias("booked"))
              .checkpoint())
    # The last month that is over by `last_day`.
    final_end = as_date((last_day + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1))
    paid_end = F.last_day("paid_day")
    # The month-end before the payment; without one the last of all.
    last_open = F.least(F.last_day(F.add_months("paid_day", -1)), final_end)
    values = ["currency_id", "n", "price", "booked"]
    still_open = (summed.where(F.col("first_end") <= last_open)
                  .select(*values, F.explode(F.sequence(F.trunc("first_end", "month"), F.trunc(last_open, "month"),
                                                        F.expr("interval 1 month"))).alias("month"))
                  .groupBy("currency_id", F.last_day("month").alias("month_end"))
                  .agg(*[F.sum(c).alias(c) for c in values[1:]])
                  .select(*values, "month_end", F.col("month_end").alias("day"), F.lit(True).alias("is_open")))
    paid = (summed.where(paid_end <= final_end)
            .select(*values, paid_end.alias("month_end"), F.col("paid_day").alias("day"), F.lit(False).alias("is_open")))
    lines = still_open.unionByName(paid)
    valued = lines.join(rates_in_force(lines, history), ["currency_id", "day"], "left").withColumn(
        "value", F.col("price") / F.col("rate").cast("double"))

    def total(column: str, is_open: bool, zero):
        return F.coalesce(F.sum(F.when(F.col("is_open") == is_open, F.col(column))), F.lit(zero))
    return valued.groupBy("month_end", "currency_id").agg(
        total("n", True, 0).alias("n_open"), total("booked", True, 0.0).alias("open_booked_total"),
        total("value", True, 0.0).alias("open_closing_total"), total("n", False, 0).alias("n_paid"),
        total("booked", False, 0.0).alias("paid_booked_total"), total("value", False, 0.0).alias("paid_settled_total"))


def tariff_margins(orders: DataFrame, history: DataFrame, currencies: DataFrame) -> DataFrame:
    """What the orders of a month brought in beside what its pricing rate had planned.

    `orders` has currency_id, order_day, o_totalprice and reference_total;
    those without a reference total are left out.  The planned rate is the
    business pricing rate as known when the month begins.  A currency without
    one then has its orders counted in n_unplanned and no totals."""
    months = (orders.where("reference_total is not null")
              .groupBy("currency_id", F.trunc("order_day", "month").alias("month_start"))
              .agg(F.count("*").alias("n_orders"), F.sum("o_totalprice").alias("price"), F.sum("reference_total").alias("actual"))
              .withColumn("cutoff", F.date_sub("month_start", 1)).checkpoint())
    planned = currency_tariff_rates_at(history, currencies, months).select("currency_id", "cutoff", "tariff_rate")
    known = F.col("tariff_rate").isNotNull()
    return (months.join(planned, ["currency_id", "cutoff"], "left")
            .select("currency_id", "month_start", "n_orders", F.when(known, 0).otherwise(F.col("n_orders")).alias("n_unplanned"),
                    (F.col("price") / F.col("tariff_rate").cast("double")).alias("planned_total"),
                    F.when(known, F.col("actual")).alias("actual_total"))
            .withColumn("realisation", F.when(F.col("planned_total") != 0, F.col("actual_total") / F.col("planned_total"))))
