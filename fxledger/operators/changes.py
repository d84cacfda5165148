"""Table changes as pure functions: each takes the current table (and its
inputs) and returns the table afterwards, so a job can validate it before
publishing and a rerun on the result changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import (YES, as_date, as_timestamp_ntz, differs,
                                      in_business_scope, reciprocal)
from fxledger.functions.ids import assign_ids, next_id
from fxledger.functions.joins import broadcast_if_small
from fxledger.functions.tasks import count_rows, deal_rows
from fxledger.operators.business import currency_last_rate, currency_tariff_rates

# Default tracked series: (series_key, currency, is_active).
DEFAULT_SERIES_SEEDS = (
    ("EXR.D.CNY.EUR.SP00.A", "CNY", True),
    ("EXR.D.GBP.EUR.SP00.A", "GBP", False),
    ("EXR.D.USD.EUR.SP00.A", "USD", True),
)
SEED_COMMENT = "Default configuration"
# Default business currencies: (symbol, spot, tariff, inverse, is_reference).
# EUR is the reference currency; all are active.
DEFAULT_CURRENCY_SEEDS = (
    ("EUR", "1", "1", "1", "O"),
    ("USD", "1.1215", "1.1215", "0.885112409276", "N"),
    ("CNY", "7.7168", "1.7168", "0.141470729706", "N"),
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNTOUCHED = "untouched"


def seed_tracked_series(series: DataFrame, now: dt.datetime, user: str,
                        seeds: Sequence[tuple] = DEFAULT_SERIES_SEEDS) -> DataFrame:
    """Insert seeds whose exact (series_key, currency) is absent; existing
    rows keep every value, is_active included."""
    spark = series.sparkSession
    seed_df = spark.createDataFrame(list(seeds), "series_key string, currency string, is_active boolean")
    missing = seed_df.join(series.select("series_key", "currency"), ["series_key", "currency"], "left_anti")
    start = next_id(series, "rate_series_id")
    new = assign_ids(missing, "rate_series_id", start, ["currency", "series_key"])
    new = new.select("rate_series_id", "currency", "series_key", "is_active",
                     as_timestamp_ntz(now).alias("date_create"), F.lit(user).alias("created_by"),
                     F.lit(SEED_COMMENT).alias("comment"))
    return series.select(*new.columns).unionByName(new)


def seed_currency_master(currencies: DataFrame,
                         seeds: Sequence[tuple] = DEFAULT_CURRENCY_SEEDS) -> DataFrame:
    """Insert seed currencies whose symbol is absent (trailing spaces
    ignored), active, with a new id and other columns NULL."""
    spark = currencies.sparkSession
    rate = "decimal(18,12)"
    seed_df = spark.createDataFrame(list(seeds), "symbol string, spot string, tariff string, inverse string, ref string") \
        .select("symbol", F.col("spot").cast(rate).alias("spot_rate"), F.col("tariff").cast(rate).alias("tariff_rate"),
                F.col("inverse").cast(rate).alias("inverse_rate"), F.lit(YES).alias("is_active"),
                F.col("ref").alias("is_reference"))
    present = currencies.select(F.rtrim("symbol").alias("symbol"))
    missing = seed_df.join(present, "symbol", "left_anti")
    new = assign_ids(missing, "currency_id", next_id(currencies, "currency_id"), ["symbol"])
    cols = []
    for f in currencies.schema.fields:
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in new.columns
                    else F.lit(None).cast(f.dataType).alias(f.name))
    return currencies.unionByName(new.select(*cols))


def save_tariff_snapshot(snapshots: DataFrame, snapshot_rows: DataFrame,
                         asof_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Replace the rows of `asof_date` with `snapshot_rows` (currency,
    series_key, tariff_rate, tariff_rate_window_days).  New rows get ids
    above every id of the rows kept.  Returns (table after, inserted rows)."""
    d = as_date(asof_date)
    kept = snapshots.where(~F.col("asof_date").eqNullSafe(d))
    start = next_id(kept, "rate_tariff_monthly_id")
    new = assign_ids(snapshot_rows.select("currency", "series_key", "tariff_rate", "tariff_rate_window_days"),
                     "rate_tariff_monthly_id", start, ["currency", "series_key"])
    new = new.select("rate_tariff_monthly_id", "currency", d.alias("asof_date"), "series_key",
                     F.col("tariff_rate").cast("decimal(18,6)").alias("tariff_rate"),
                     F.col("tariff_rate_window_days").cast("int").alias("tariff_rate_window_days"))
    cols = ["rate_tariff_monthly_id", "currency", "asof_date", "series_key", "tariff_rate",
            "tariff_rate_window_days"]
    return kept.select(*cols).unionByName(new), new


def merge_rate_history(history: DataFrame, source: DataFrame, now: dt.datetime, user: str,
                       from_date: dt.date | None = None, to_date: dt.date | None = None,
                       id_start: int | None = None) -> DataFrame:
    """Upsert prepared rates into the history on (currency_id, valid_from).

    A match whose rate, inverse or valid_to differs NULL-safely takes the
    source values, the user and `now`, keeping history_id and created_at
    ('updated'); an equal match is 'unchanged'; a source row without match
    is 'inserted' with ids consecutive from the largest + 1 in
    (currency_id, valid_from) order; other history rows are 'untouched'.
    With bounds, history rows outside [from_date, to_date + 1 day) cannot
    match and skip the join.  `id_start` is needed when `history` holds only
    the part of the table that the source can touch."""
    cols = ["history_id", "currency_id", "valid_from", "valid_to", "rate", "inverse_rate",
            "modified_by", "created_at", "updated_at"]
    hist = history.select(*cols)
    outside = None
    if from_date is not None or to_date is not None:
        in_range = F.lit(True)
        if from_date is not None:
            in_range = in_range & (F.col("valid_from") >= as_date(from_date).cast("timestamp_ntz"))
        if to_date is not None:
            in_range = in_range & (F.col("valid_from") < F.date_add(as_date(to_date), 1).cast("timestamp_ntz"))
        outside = hist.where(~F.coalesce(in_range, F.lit(False))).withColumn("merge_action", F.lit(UNTOUCHED))
        hist = hist.where(F.coalesce(in_range, F.lit(False)))
    # Rates compress well, so both sides are dealt by rows, not by bytes.
    key, total = ["currency_id", "valid_from"], count_rows(hist, source)
    src = (deal_rows(source.select(*key, "rate", "inverse_rate", "valid_to"), total, *key).groupBy(*key)
           .agg(F.max(F.struct("rate", "inverse_rate", "valid_to")).alias("s"))
           .select(*key, F.col("s.valid_to").alias("s_valid_to"),
                   F.col("s.rate").alias("s_rate"), F.col("s.inverse_rate").alias("s_inverse_rate")))
    j = (deal_rows(hist.withColumn("_h", F.lit(True)), total, *key)
         .join(src.withColumn("_s", F.lit(True)), key, "full_outer"))
    matched = F.col("_h").isNotNull() & F.col("_s").isNotNull()
    change = (differs("rate", "s_rate") | differs("inverse_rate", "s_inverse_rate")
              | differs("valid_to", "s_valid_to"))
    action = (F.when(F.col("_h").isNull(), F.lit(INSERTED))
              .when(F.col("_s").isNull(), F.lit(UNTOUCHED))
              .when(change, F.lit(UPDATED)).otherwise(F.lit(UNCHANGED)))
    j = j.withColumn("merge_action", action)
    now_c = as_timestamp_ntz(now)
    take = F.col("merge_action").isin(UPDATED, INSERTED)
    existing = j.where(F.col("merge_action") != INSERTED).select(
        "history_id", "currency_id", "valid_from",
        F.when(take, F.col("s_valid_to")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(take, F.col("s_rate")).otherwise(F.col("rate")).alias("rate"),
        F.when(take, F.col("s_inverse_rate")).otherwise(F.col("inverse_rate")).alias("inverse_rate"),
        F.when(take, F.lit(user)).otherwise(F.col("modified_by")).alias("modified_by"),
        "created_at",
        F.when(take, now_c).otherwise(F.col("updated_at")).alias("updated_at"),
        "merge_action")
    inserted = j.where(F.col("merge_action") == INSERTED).select(
        "currency_id", "valid_from", F.col("s_valid_to").alias("valid_to"), F.col("s_rate").alias("rate"),
        F.col("s_inverse_rate").alias("inverse_rate"), F.lit(user).alias("modified_by"),
        now_c.alias("created_at"), now_c.alias("updated_at"), "merge_action")
    inserted = assign_ids(inserted, "history_id", id_start or next_id(history, "history_id"),
                          ["currency_id", "valid_from"])
    out = existing.unionByName(inserted.select(*existing.columns))
    if outside is not None:
        out = out.unionByName(outside.select(*existing.columns))
    return out


def refresh_currency_master(currencies: DataFrame, history: DataFrame, now: dt.datetime,
                            user: str) -> DataFrame:
    """Set spot (last positive history rate), tariff (the business pricing
    rate when available and positive, else the new spot) and inverse of
    in-scope currencies; rows whose three values already match keep
    modified_by and updated_at.  Adds `changed`."""
    last = currency_last_rate(history, currencies).select(
        "currency_id", F.col("last_rate_value").alias("_spot"))
    tariff = currency_tariff_rates(history, currencies).select(
        "currency_id", F.when((F.col("is_tariff_rate_available") == 1) & (F.col("tariff_rate") > 0),
                              F.col("tariff_rate")).alias("_tariff"))
    j = currencies.join(last, "currency_id", "left").join(tariff, "currency_id", "left")
    scope = in_business_scope() & F.col("_spot").isNotNull() & (F.col("_spot") > 0)
    new_spot = F.col("_spot").cast("decimal(18,12)")
    new_tariff = F.coalesce(F.col("_tariff"), F.col("_spot")).cast("decimal(18,12)")
    new_inverse = reciprocal(F.col("_spot"), 12, 12, on_overflow="fail")
    j = (j.withColumn("_ns", new_spot).withColumn("_nt", new_tariff).withColumn("_ni", new_inverse))
    changed = scope & (differs("spot_rate", "_ns") | differs("tariff_rate", "_nt") | differs("inverse_rate", "_ni"))
    j = j.withColumn("changed", F.coalesce(changed, F.lit(False)))
    out = []
    for c in currencies.columns:
        if c == "spot_rate":
            out.append(F.when(F.col("changed"), F.col("_ns")).otherwise(F.col(c)).alias(c))
        elif c == "tariff_rate":
            out.append(F.when(F.col("changed"), F.col("_nt")).otherwise(F.col(c)).alias(c))
        elif c == "inverse_rate":
            out.append(F.when(F.col("changed"), F.col("_ni")).otherwise(F.col(c)).alias(c))
        elif c == "modified_by":
            out.append(F.when(F.col("changed"), F.lit(user)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("changed"), as_timestamp_ntz(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, "changed")


def _store_columns(observations: DataFrame) -> list[str]:
    return observations.columns


def _with_new_ids(rows: DataFrame, observations: DataFrame, start: int | None = None) -> DataFrame:
    start = next_id(observations, "rate_daily_id") if start is None else start
    return assign_ids(rows, "rate_daily_id", start, ["currency", "time_period", "series_key"])


def newest_files(files: DataFrame) -> DataFrame:
    """(requested_key, file_id) of each key's newest file: latest
    landed_at, then highest file_id."""
    return (files.groupBy("requested_key")
            .agg(F.max(F.struct("landed_at", "file_id")).alias("m"))
            .select("requested_key", F.col("m.file_id").alias("file_id")))


def replace_series(observations: DataFrame, new_lines: DataFrame, reloaded_keys: DataFrame,
                   id_start: int | None = None) -> DataFrame:
    """Full replace: every stored row of a reloaded series_key goes,
    whatever its date, and the series then holds exactly `new_lines`.
    `new_lines` carries the store's columns except rate_daily_id."""
    cols = _store_columns(observations)
    kept = observations.join(reloaded_keys.select("series_key").distinct(), "series_key", "left_anti")
    fresh = _with_new_ids(new_lines.select(*[c for c in cols if c != "rate_daily_id"]), observations, id_start)
    return kept.select(*cols).unionByName(fresh.select(*cols))


def upsert_observations(observations: DataFrame, source: DataFrame, id_start: int | None = None,
                        feed: DataFrame | None = None) -> DataFrame:
    """Merge newest landed values into the store by (currency, time_period):
    a differing value or status (NULL-safe) updates the row keeping its id
    and other columns; new days are inserted with new ids; nothing is
    deleted.  Adds merge_action.

    `source` holds currency, time_period, series_key, obs_value and
    obs_status, plus any other store columns.  When `feed` is given (the
    typed landed lines with file_id and line_no), inserted rows take their
    other columns from their winning line instead, so the source can stay
    narrow.  New ids start at `id_start` (default: above every id)."""
    cols = _store_columns(observations)
    key = ["currency", "time_period"]
    carried = [c for c in source.columns if c in cols and c not in key and c != "rate_daily_id"]
    link = [c for c in ("file_id", "line_no") if c in source.columns] if feed is not None else []
    src = source.select(*key, *[F.col(c).alias(f"s_{c}") for c in carried], *link)
    # Stored rows are wide and compress well, so both sides are dealt by rows, not by bytes.
    total = observations.count() + source.count()
    j = (deal_rows(observations.withColumn("_h", F.lit(True)), total, *key)
         .join(deal_rows(src.withColumn("_s", F.lit(True)), total, *key), key, "full_outer"))
    change = differs("obs_value", "s_obs_value") | differs("obs_status", "s_obs_status")
    action = (F.when(F.col("_h").isNull(), F.lit(INSERTED))
              .when(F.col("_s").isNull(), F.lit(UNTOUCHED))
              .when(change, F.lit(UPDATED)).otherwise(F.lit(UNCHANGED)))
    j = j.withColumn("merge_action", action)
    upd = F.col("merge_action") == UPDATED
    existing = j.where(F.col("merge_action") != INSERTED).select(*[
        (F.when(upd, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c) if c in ("obs_value", "obs_status")
         else F.col(c)) for c in cols], "merge_action")
    inserted = _with_new_ids(j.where(F.col("merge_action") == INSERTED).select(
        *key, *[F.col(f"s_{c}").alias(c) for c in carried], *link, "merge_action"), observations, id_start)
    if feed is not None:
        # Joined after the ids, whose numbering reads its rows more than once.
        wanted = broadcast_if_small(inserted.select(*link))
        rest = [c for c in cols if c not in inserted.columns]
        lines = feed.select(*link, *rest).join(wanted, link, "left_semi").dropDuplicates(link)
        inserted = inserted.join(lines, link, "left")
    return existing.unionByName(inserted.select(*[
        F.col(c) if c in inserted.columns else F.lit(None).cast(observations.schema[c].dataType).alias(c)
        for c in existing.columns]))


def revisions(observations: DataFrame, source: DataFrame) -> DataFrame:
    """Landed currency-days that differ from the store ('revised') or are
    not stored yet ('new'); equal numbers in other text forms are equal."""
    key = ["currency", "time_period"]
    store = observations.select(*key, F.col("obs_value").alias("store_value"),
                                F.col("obs_status").alias("store_status"), F.lit(True).alias("_h"))
    j = source.select(*key, F.col("obs_value").alias("landed_value"),
                      F.col("obs_status").alias("landed_status"), "file_id").join(store, key, "left")
    change = (F.when(F.col("_h").isNull(), F.lit("new"))
              .when(differs("store_value", "landed_value") | differs("store_status", "landed_status"),
                    F.lit("revised")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", "store_value", "landed_value", "store_status", "landed_status", "file_id"))
