"""Taking up currencies that the catalogue offers and nobody tracks yet."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.exprs import NO, YES, as_timestamp_ntz
from fxledger.functions.ids import assign_ids, next_id
from fxledger.plans import jobs
from fxledger.plans.store import PART, TableStore, part_name
from fxledger.sources import landed as landing
from fxledger.sources import reference

log = logging.getLogger(__name__)

CANDIDATES = "onboarding_candidates"
COMMENT = "Taken up from the catalogue"


def _candidates(catalog_lines: DataFrame, accepted: DataFrame, series: DataFrame) -> DataFrame:
    """One row per currency of the catalogue: tracked, rejected or new, the
    new ones with their series key and title."""
    usable = accepted.where(~F.col("dup_currency")).select("currency", "series_key", "title", F.lit(True).alias("_usable"))
    tracked = series.select("currency", F.lit(True).alias("_tracked")).distinct()
    status = F.when(F.col("_tracked"), "tracked").when(F.col("_usable"), "new").otherwise("rejected")
    return (catalog_lines.select(F.col("CURRENCY").alias("currency")).where("currency is not null").distinct()
            .join(usable, "currency", "left").join(tracked, "currency", "left")
            .select("currency", "series_key", "title", status.alias("status")))


def _add_rows(store: TableStore, table: str, id_column: str, rows: DataFrame, run_id: str) -> None:
    """Append `rows`, numbered by currency, with NULL in the columns they lack."""
    if store.done(table, run_id, "onboard"):
        return
    old = store.read(table)
    new = assign_ids(rows, id_column, next_id(old, id_column), ["_order"]).drop("_order")
    new = new.select(*[F.col(c).cast(old.schema[c].dataType).alias(c) for c in new.columns])
    store.overwrite(table, old.unionByName(new, allowMissingColumns=True), run_id=run_id, step="onboard")


def _load_rates(store: TableStore, landed: DataFrame, chosen: DataFrame, run_id: str) -> None:
    """Replace the stored rows of the chosen files' currencies by their lines,
    those of the newest file for each day."""
    if store.done(jobs.STORE, run_id, "onboard"):
        return
    lines = (landing.typed_lines(landed).join(F.broadcast(chosen), ["file_id", "currency"])
             .withColumn("error", F.lit(None).cast("string")))
    lines = store.keep(landing.pick_newest(lines, with_feed_columns=True).drop("file_id", "line_no"))
    loaded = chosen.select("currency").distinct()
    current = store.read_with_part(jobs.STORE)
    touched = store.keep(current.join(loaded, "currency", "left_semi").select(PART)
                         .union(lines.select(part_name(jobs.store_part))).distinct())
    kept = store.read_parts(jobs.STORE, touched).join(loaded, "currency", "left_anti")
    new = assign_ids(lines, "rate_daily_id", next_id(current, "rate_daily_id"), ["currency", "time_period"])
    store.overwrite_parts(jobs.STORE, kept.unionByName(new.select(*kept.columns)), jobs.store_part, touched,
                          run_id=run_id, step="onboard")


def onboard_currencies(store: TableStore, catalog_lines: DataFrame, landed: DataFrame, files: DataFrame,
                       now: dt.datetime, user: str, run_id: str) -> DataFrame:
    """Register every new currency of the catalogue in both layers, load its
    sound landed files and merge its rates into the business history.

    A currency is new when one accepted catalogue line has it and no tracked
    series does.  Rejected catalogue lines and the lines of failed files are
    stored with the rule they break.  Returns one row per currency of the
    catalogue: status (tracked, rejected, no_file or loaded) and what the store
    and the history hold of it afterwards.  What is new is written down first,
    so a restarted run goes on with the same currencies."""
    load = reference.load_series_catalog(catalog_lines)
    if not store.done(jobs.CATALOG_REJECTS, run_id, "onboard"):
        store.overwrite(jobs.CATALOG_REJECTS, load.rejected, run_id=run_id, step="onboard")
    for row in store.read(jobs.CATALOG_REJECTS).groupBy("rule").count().collect():
        log.warning("%d catalogue lines rejected: %s", row["count"], row["rule"])
    if not store.done(CANDIDATES, run_id, "onboard"):
        store.overwrite(CANDIDATES, _candidates(catalog_lines, load.accepted, store.read(jobs.SERIES)), run_id=run_id, step="onboard")
    candidates = store.read(CANDIDATES)
    new = candidates.where("status = 'new'")

    _add_rows(store, jobs.SERIES, "rate_series_id", new.select(
        F.col("currency").alias("_order"), "currency", "series_key", F.lit(True).alias("is_active"),
        as_timestamp_ntz(now).alias("date_create"), F.lit(user).alias("created_by"), F.lit(COMMENT).alias("comment")), run_id)
    if not store.done(jobs.CURRENCIES, run_id, "onboard"):
        known = store.read(jobs.CURRENCIES).select(F.rtrim("symbol").alias("currency"))
        _add_rows(store, jobs.CURRENCIES, "currency_id", new.join(known, "currency", "left_anti").select(
            F.col("currency").alias("_order"), F.col("currency").alias("symbol"), F.col("title").alias("label"),
            F.lit(YES).alias("is_active"), F.lit(NO).alias("is_reference"), F.lit(user).alias("modified_by"),
            as_timestamp_ntz(now).alias("created_at"), as_timestamp_ntz(now).alias("updated_at")), run_id)

    # Only files of new series are parsed and checked.
    own = store.keep(files.join(new.select(F.col("series_key").alias("requested_key"), "currency"), "requested_key")
                     .select("file_id", "landed_at", "currency"))
    lines = landed.join(own.select("file_id").distinct(), "file_id", "left_semi")
    checks = jobs.validate_files(store, lines, own.select("file_id").distinct(), store.read(jobs.SERIES), run_id)
    for row in checks.where("not is_valid").groupBy("first_error").count().collect():
        log.warning("%d landed files of new series failed rule %s", row["count"], row["first_error"])
    chosen = store.keep(own.join(checks.where("is_valid").select("file_id"), "file_id"))
    _load_rates(store, lines, chosen, run_id)
    loaded = chosen.select("currency").distinct()
    jobs.merge_history(store, None, None, now, user, run_id, only=loaded)

    days = store.read(jobs.STORE).groupBy("currency").agg(
        F.count_distinct("time_period").alias("n_days"), F.min("time_period").alias("first_day"), F.max("time_period").alias("last_day"))
    history = (store.read(jobs.HISTORY).groupBy("currency_id").agg(F.count("*").alias("n"))
               .join(store.read(jobs.CURRENCIES).select("currency_id", F.rtrim("symbol").alias("currency")), "currency_id")
               .groupBy("currency").agg(F.sum("n").alias("n_history_rows")))
    status = F.when(F.col("status") != "new", F.col("status")).when(F.col("_loaded"), "loaded").otherwise("no_file")
    return (candidates.join(loaded.withColumn("_loaded", F.lit(True)), "currency", "left").join(days, "currency", "left")
            .join(history, "currency", "left").fillna(0, ["n_days", "n_history_rows"])
            .select("currency", status.alias("status"), "n_days", "first_day", "last_day", "n_history_rows"))
