"""Shuffles into tasks of a bounded number of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def deal_rows(rows: DataFrame, total: int, *by: str | Column) -> DataFrame:
    """`rows` shuffled by the values of `by` into as many tasks as `total` rows need.

    Feed lines compress so well that tasks sized by bytes would hold tens of
    millions of them; by rows, what a task sorts stays the same however
    large the table is."""
    return rows.repartition(task_count(total), *by)


def range_rows(rows: DataFrame, total: int, *by: str | Column) -> DataFrame:
    """`rows` shuffled into as many sorted ranges of `by` as `total` rows need.
    A value with many rows is split where the columns after it differ."""
    return rows.repartitionByRange(task_count(total), *by)


def count_rows(*tables: DataFrame) -> int:
    """Rows that all `tables` hold together, counted in one job."""
    return reduce(DataFrame.union, [t.select(F.lit(1)) for t in tables]).count()


def task_count(total: int) -> int:
    return max(1, -(-total // ROWS_PER_TASK))
