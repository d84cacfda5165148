"""Constraint checks.  Parquet enforces no keys, so each rule of the tables
is a query that returns the rows breaking it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import (CATALOG_WIDTHS, OBS_CSV_COLUMNS, differs,
                                      is_blank, is_currency_code, obs_width, reciprocal)
from fxledger.sources.landed import distinct_lines

CHECK_COLUMNS = ["check_name", "key_value", "n_rows"]


def repeated_keys(df: DataFrame, keys: list[str], check_name: str, key_value: Column) -> DataFrame:
    """One row per key value carried by more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(check_name).alias("check_name"), key_value.alias("key_value"),
                    F.col("n_rows").cast("bigint")))


def check_unique_keys(landed: DataFrame, observations: DataFrame, history: DataFrame) -> DataFrame:
    """Repeated currency-days inside a landed file, and repeated keys of the
    store and of the business history."""
    file_key = repeated_keys(
        distinct_lines(landed).select("file_id", "line_no", "CURRENCY", "TIME_PERIOD"),
        ["file_id", "CURRENCY", "TIME_PERIOD"], "landed_file_key",
        F.concat(F.col("file_id").cast("string"), F.lit("|"), F.col("CURRENCY"), F.lit("|"),
                 F.col("TIME_PERIOD")))
    store_key = repeated_keys(
        observations, ["currency", "time_period"], "daily_rates_key",
        F.concat(F.col("currency"), F.lit("|"), F.date_format("time_period", "yyyy-MM-dd")))
    history_key = repeated_keys(
        history, ["currency_id", "valid_from"], "history_key",
        F.concat(F.col("currency_id").cast("string"), F.lit("|"),
                 F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss")))
    return file_key.unionByName(store_key).unionByName(history_key)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
            check_name: str) -> DataFrame:
    """Distinct child key values with no parent row, with their row count."""
    counts = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(parent_key).alias("_k")).distinct()
    return (counts.join(parents, "_k", "left_anti")
            .select(F.lit(check_name).alias("check_name"), F.col("_k").alias("key_value"),
                    F.col("n_rows").cast("bigint")))


def check_foreign_keys(observations: DataFrame, snapshots: DataFrame, series: DataFrame,
                       catalog_lines: DataFrame) -> DataFrame:
    """Store and snapshot currencies without a tracked series, and tracked
    currencies without a catalogue line; all compared exactly."""
    return (orphans(observations, "currency", series, "currency", "daily_rates_series")
            .unionByName(orphans(snapshots, "currency", series, "currency", "tariff_series"))
            .unionByName(orphans(series, "currency", catalog_lines, "CURRENCY", "series_catalog")))


def _broken_rules(df: DataFrame, table: str, row_ref: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.select(row_ref.alias("row_ref"), F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_ref", "rule"))


def check_row_rules(catalog_lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Required fields and three upper-case letter currency codes, without
    trimming, for catalogue lines and landed lines."""
    cat = _broken_rules(
        catalog_lines, "catalog_lines", F.col("line_id").cast("string"),
        [("required", is_blank("KEY") | is_blank("CURRENCY") | is_blank("TITLE") | is_blank("TITLE_COMPL")),
         ("currency_format", ~is_currency_code("CURRENCY"))])
    obs = _broken_rules(
        landed, "obs_landed",
        F.concat(F.col("file_id").cast("string"), F.lit(":"), F.col("line_no").cast("string")),
        [("required", is_blank("KEY") | is_blank("CURRENCY") | is_blank("TIME_PERIOD")),
         ("currency_format", ~is_currency_code("CURRENCY"))])
    # Copies of a landed line break the same rules, and count once.
    return cat.unionByName(obs.distinct())


def _over_width(df: DataFrame, table: str, row_ref: Column, widths: dict[str, int]) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).cast("int").alias("value_length"),
                 F.lit(w).alias("width"))
        for c, w in widths.items()])
    over = F.filter(cells, lambda s: F.coalesce(s["value_length"] > s["width"], F.lit(False)))
    # A plain condition first: few rows have a long value, and only those need the array.
    long_value = reduce(or_, [F.length(F.col(c)) > w for c, w in widths.items()])
    return (df.where(long_value).select(row_ref.alias("row_ref"), F.explode(over).alias("c"))
            .select(F.lit(table).alias("table_name"), "row_ref", "c.column_name",
                    "c.value_length", "c.width"))


def check_text_widths(landed: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Text values longer than their column width, per row and column."""
    obs_widths = {c: obs_width(c) for c in OBS_CSV_COLUMNS if obs_width(c) is not None}
    obs = _over_width(landed, "obs_landed",
                      F.concat(F.col("file_id").cast("string"), F.lit(":"), F.col("line_no").cast("string")),
                      obs_widths)
    cat = _over_width(catalog_lines, "catalog_lines", F.col("line_id").cast("string"), CATALOG_WIDTHS)
    # Copies of a landed line hold the same long values, and count once.
    return obs.distinct().unionByName(cat)


def expected_inverse(rate: Column) -> Column:
    """1 / rate at 12 decimals, half away from zero; NULL for a NULL rate or
    one from -0.000001 to 0.000001, whose inverse does not fit decimal(18,12)."""
    return reciprocal(rate, 12, 12, on_overflow="null")


def check_inverse_rates(history: DataFrame, currencies: DataFrame) -> DataFrame:
    """Business rows whose stored inverse is not the 12-decimal reciprocal
    of their rate, compared NULL-safely as decimals."""
    hist = history.select(F.lit("currency_history").alias("source_table"),
                          F.col("history_id").cast("bigint").alias("row_id"),
                          F.col("currency_id").cast("bigint").alias("currency_id"),
                          "rate", "inverse_rate")
    master = currencies.select(F.lit("currency_master").alias("source_table"),
                               F.col("currency_id").cast("bigint").alias("row_id"),
                               F.col("currency_id").cast("bigint").alias("currency_id"),
                               F.col("spot_rate").alias("rate"), "inverse_rate")
    rows = hist.unionByName(master).withColumn("expected_inverse", expected_inverse(F.col("rate")))
    return rows.where(differs("inverse_rate", "expected_inverse"))
