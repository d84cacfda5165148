"""Dense identity values for new rows without gathering them in one task.

Rows are dealt into sorted ranges, one a partition, and numbered there.  Each
range starts after the rows of the ranges before it, so all that leaves the
executors is one count a range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.tasks import range_rows

# monotonically_increasing_id() holds the partition above this many bits and the row's place in it below them.
PLACE_BITS = 33


def next_id(existing: DataFrame, id_col: str) -> int:
    """One more than the largest id of `existing` (1 when empty)."""
    top = existing.agg(F.max(id_col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def assign_ids(rows: DataFrame, id_col: str, start: int, order_cols: Sequence[str | Column]) -> DataFrame:
    """Add `id_col` numbering `rows` consecutively from `start` in `order_cols`
    order.  Rows equal in all of them are numbered in any order."""
    # Written out first, so that rows are counted and dealt without being made again, and
    # once more in order, so that a row keeps its number when a task is repeated.
    rows = rows.checkpoint()
    placed = (range_rows(rows, rows.count(), *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", PLACE_BITS).cast("int")
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = F.lit(list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start)))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.withColumn(id_col, (before[part] + place).cast("bigint")).drop("_place")
