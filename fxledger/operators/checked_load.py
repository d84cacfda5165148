"""First load of a rate store with its constraints checked.

Tables load from parents to children: the series catalogue, the tracked series,
then observations and tariff snapshots.  A row that breaks a rule is set aside,
and so are the rows that would hang from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.joins import broadcast_if_small
from fxledger.functions.tasks import deal_rows
from fxledger.sources.reference import load_series_catalog

CURRENCY_WIDTH = 3
SERIES_KEY_WIDTH = 30
# Key columns of each checked table.
KEYS = {"rate_series": ["currency"], "daily_rates": ["currency", "time_period"], "tariff_monthly": ["asof_date", "currency"]}


def with_load_rule(rows: DataFrame, key: list[str], parent: DataFrame) -> DataFrame:
    """`rows` with `rule`, the first constraint that each breaks, or NULL.

    'width': the currency or series key is too long; 'key': another row has the
    same key, whether that one loads or not; 'parent': no row of `parent` has
    the currency.  Text compares exactly.  Whole rows are shuffled once, by their
    key, into tasks of a bounded number of rows."""
    columns, rows = rows.columns, deal_rows(rows, rows.count(), *key)
    repeated = rows.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1").select(*key, F.lit(True).alias("_repeated"))
    parents = broadcast_if_small(parent.select("currency").distinct().withColumn("_known", F.lit(True)))
    rule = (F.when((F.length("currency") > CURRENCY_WIDTH) | (F.length("series_key") > SERIES_KEY_WIDTH), "width")
            .when(F.col("_repeated"), "key").when(F.col("_known").isNull(), "parent"))
    return (rows.join(repeated, key, "left").join(parents, "currency", "left")
            .select(*columns, rule.alias("rule")))


@dataclass
class CheckedLoad:
    """loaded: the rows of each target table by name; rejected: (table_name,
    row_id, currency, rule); catalog_rejects: catalogue lines and their rule."""
    loaded: dict[str, DataFrame]
    rejected: DataFrame
    catalog_rejects: DataFrame


def check_store_load(catalog_lines: DataFrame, tables: dict[str, DataFrame], keep=lambda name, df: df) -> CheckedLoad:
    """Split the rows of a store into those that load and those that don't.

    `tables` holds rate_series, daily_rates and tariff_monthly.  `keep(name, df)`
    may write a checked table and give back what was written, so that children
    are checked against the rows that their parent table really holds."""
    catalog = load_series_catalog(catalog_lines)
    loaded = {"series_catalog": keep("series_catalog", catalog.accepted.where(~F.col("dup_currency")).drop("dup_currency"))}
    parents = {"rate_series": "series_catalog", "daily_rates": "rate_series", "tariff_monthly": "rate_series"}
    rejected = None
    for name, key in KEYS.items():
        rows = tables[name]
        checked = keep(f"checked_{name}", with_load_rule(rows, key, loaded[parents[name]]))
        loaded[name] = keep(name, checked.where("rule is null").drop("rule"))
        bad = checked.where("rule is not null").select(
            F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), "currency", "rule")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    return CheckedLoad(loaded, keep("rejected_rows", rejected), keep("rejected_catalog_lines", catalog.rejected))
