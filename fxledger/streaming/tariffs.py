"""Streaming stable rates and pricing ladder.

A table keeps, per (currency, series_key), only the valid points inside the
widest window ending at the series' current anchor, so it stays bounded
(about 90 points a series) however long the stream runs.  A new point after
the anchor moves it and drops points that fall out of the window; a late
point counts when it lies inside the window, and is dropped otherwise because
it cannot count for this anchor or any later one.  Each batch prices the
series it touches with the batch operators' own expressions and merges them
into a result table, so nothing but Spark's own expressions runs on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.windows import DEFAULT_WINDOWS, minus_days, pricing_ladder, window_rates
from fxledger.plans.store import TableStore, part_name, whole_table
from fxledger.streaming.landing import merge_batch

RESULT = "tariff_rates"
POINTS = "recent_points"
SERIES = ["currency", "series_key"]
# Partitions that the series share.
SERIES_PARTS = 16


def series_part():
    return F.pmod(F.xxhash64(*SERIES), F.lit(SERIES_PARTS))


def recent_points(points: DataFrame) -> DataFrame:
    """The points inside the widest window of their series, with its anchor."""
    anchor = F.max("time_period").over(Window.partitionBy(*SERIES))
    return (points.select(*SERIES, "time_period", "obs_value", anchor.alias("asof_date"))
            .where(F.col("time_period") > minus_days(F.col("asof_date"), max(DEFAULT_WINDOWS))))


def merge_points(store: TableStore, batch: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Take the batch's points into the table of recent ones; a point replaces
    that of the same day.  A batch that was merged before a restart is left out."""
    step = f"batch-{batch_id}"
    if store.done(POINTS, checkpoint, step):
        return
    day = [*SERIES, "time_period"]
    points = batch.groupBy(*day).agg(F.max("obs_value").alias("obs_value"))
    if store.exists(POINTS):
        old = store.read_parts(POINTS, batch.select(part_name(series_part))).select(*points.columns)
        points = old.join(points, day, "left_anti").unionByName(points)
    store.overwrite_parts(POINTS, recent_points(points), series_part, run_id=checkpoint, step=step)


def price_points(points: DataFrame) -> DataFrame:
    """Pricing rate per series from its recent points."""
    return pricing_ladder(window_rates(points, SERIES, "time_period", "obs_value")).select(
        *SERIES, "asof_date", "tariff_rate", "tariff_rate_window_days", "tariff_rate_source", "is_tariff_rate_available",
        *[f"nb_points_{n}d" for n in DEFAULT_WINDOWS])


def stream_tariffs(store: TableStore, rows: DataFrame, checkpoint: str) -> None:
    """Merge each batch's updated series into table `tariff_rates`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_points(store, batch, checkpoint, batch_id)
        points = (store.read_parts(POINTS, batch.select(part_name(series_part)))
                  .join(batch.select(*SERIES).distinct(), SERIES, "left_semi"))
        merge_batch(store, RESULT, price_points(points), SERIES, whole_table, checkpoint, batch_id)
        batch.unpersist()

    valid = rows.where(F.col("obs_value").isNotNull()).select(*SERIES, "time_period", "obs_value")
    q = (valid.writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
