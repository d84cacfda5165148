"""Jobs that change tables: the daily technical load, the business sync
and their building steps, each publishing through a `TableStore`.

Every job is restartable: a step whose commit carries the run id is not
repeated, and each table version is published atomically.  Results that a
later step reads are read back from the store, never reused from memory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.exprs import as_date
from fxledger.functions.ids import assign_ids, next_id
from fxledger.operators import audit, business, changes, rates
from fxledger.operators.checked_load import check_store_load
from fxledger.operators.file_columns import preview_files, profile_columns
from fxledger.operators.landing_profile import profile_landed_files
from fxledger.operators.rate_calendar import rate_calendar
from fxledger.plans.store import PART, TableStore, new_store_root, part_name, whole_table
from fxledger.sources import landed as landing
from fxledger.sources import raw_files, reference
from fxledger.sources.tables import table_path

log = logging.getLogger(__name__)

STORE = "daily_rates"
SERIES = "rate_series"
SNAPSHOTS = "tariff_monthly"
CURRENCIES = "currency_master"
HISTORY = "currency_history"
CODES = "currency_codes"
CATALOG = "series_catalog"
CATALOG_REJECTS = "rejected_catalog_lines"
FILE_CHECKS = "landed_file_checks"
QUARANTINE = "quarantined_lines"
RAW_LINES = "raw_file_records"
REJECTED_FILES = "rejected_files"
FILE_COLUMNS = "file_columns"
FILE_PREVIEWS = "file_previews"
CALENDAR = "rate_calendar"
# Shares that the currencies of a year are split into.
CURRENCY_BUCKETS = 4


def _year_part(currency: str, day: str):
    bucket = F.pmod(F.xxhash64(currency), F.lit(CURRENCY_BUCKETS))
    return F.concat_ws("|", F.year(day).cast("string"), bucket.cast("string"))


def store_part():
    """Store partitions: one year of a share of the currencies.  Upserts
    match rows on (currency, day), so a batch names exactly the partitions it
    can touch; a series reload finds its partitions with a pruned scan of
    series_key."""
    return _year_part("currency", "time_period")


def history_part():
    """History partitions: one year of a share of the currencies."""
    return _year_part("currency_id", "valid_from")


def snapshot_part():
    """Snapshot partitions: one snapshot date."""
    return F.date_format("asof_date", "yyyy-MM-dd")


class StopRequested(RuntimeError):
    """Raised after a named step when a run is asked to stop there."""


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise StopRequested(step)


def open_store(spark: SparkSession, folder: str, tables: list[str], name: str) -> TableStore:
    """A new store whose tables start as the folder's tables (by reference)."""
    layout = {STORE: store_part, HISTORY: history_part, SNAPSHOTS: snapshot_part}
    return TableStore(spark, new_store_root(spark, name),
                      {t: (table_path(folder, t), layout.get(t, whole_table)) for t in tables})


def _is_empty(store: TableStore, table: str) -> bool:
    return not store.exists(table) or store.read(table).isEmpty()


# Daily technical load ----------------------------------------------------------

@dataclass
class IngestReport:
    replaced_series: list = field(default_factory=list)
    failed_series: list = field(default_factory=list)
    snapshot_saved: bool = False
    catalog_rejected: int = 0


def load_reference_lists(store: TableStore, catalog_lines: DataFrame, codelist_docs: DataFrame,
                         now: dt.datetime, user: str, run_id: str, report: IngestReport) -> None:
    """Load the code list and the catalogue when their tables are empty, and
    seed tracked series.  A catalogue with rejected lines is not loaded; the
    lines are stored with the rule that each breaks."""
    if _is_empty(store, CODES) and not store.done(CODES, run_id, "load"):
        store.overwrite(CODES, reference.load_currency_codes(codelist_docs), run_id=run_id, step="load")
    if _is_empty(store, CATALOG) and not store.done(CATALOG, run_id, "load"):
        load = reference.load_series_catalog(catalog_lines)
        if load.ok():
            store.overwrite(CATALOG, load.accepted.drop("dup_currency"), run_id=run_id, step="load")
        else:
            store.overwrite(CATALOG_REJECTS, load.rejected, run_id=run_id, step="load")
            report.catalog_rejected = store.read(CATALOG_REJECTS).count()
            log.warning("series catalogue not loaded: %d rejected line rules or repeated currencies",
                        report.catalog_rejected)
    if not store.done(SERIES, run_id, "seed"):
        seeded = changes.seed_tracked_series(store.read(SERIES), now, user)
        store.overwrite(SERIES, seeded, run_id=run_id, step="seed")


def ingest_daily(store: TableStore, landed: DataFrame, files: DataFrame, catalog_lines: DataFrame,
                 codelist_docs: DataFrame, today: dt.date, now: dt.datetime, user: str,
                 run_id: str | None = None, stop_after: str | None = None,
                 rejected: DataFrame | None = None) -> IngestReport:
    """Replace each active tracked series with its newest landed file when
    that file passes validation; keep the old rows otherwise.  Load the
    reference lists when empty, quarantine failed files' lines, and save
    today's tariff snapshot when one is due.  `rejected` names files that fail
    before their lines are looked at (file_id, fault)."""
    run_id = run_id or f"ingest-{today.isoformat()}"
    report = IngestReport()
    load_reference_lists(store, catalog_lines, codelist_docs, now, user, run_id, report)
    _maybe_stop(stop_after, "reference")

    series = store.read(SERIES)
    active = rates.active_series(series).select(F.col("series_key").alias("requested_key")).distinct()
    good, failed, validation = reload_series(store, landed, files, series, active, run_id, trim_currency=True, rejected=rejected)
    report.replaced_series = good
    report.failed_series = failed
    _maybe_stop(stop_after, "replace")

    if not store.done(SNAPSHOTS, run_id, "snapshot"):
        due = rates.tariff_snapshot_due(store.read(SNAPSHOTS), today).first()["is_due"]
        if due == 1:
            save_snapshot(store, today, run_id)
            report.snapshot_saved = True
    else:
        report.snapshot_saved = True
    return report


def profile_files(store: TableStore, files: DataFrame, landed: DataFrame, run_id: str) -> DataFrame:
    """Profile every landed file: store the profile of its columns and the
    preview of its lines, and return one row of sizes and counts per file."""
    parts = {FILE_COLUMNS: lambda: profile_columns(files, landed), FILE_PREVIEWS: lambda: preview_files(landed)}
    for name, rows in parts.items():
        if not store.done(name, run_id, "profile"):
            store.overwrite(name, rows(), run_id=run_id, step="profile")
    return profile_landed_files(files, landed)


def read_raw_files(store: TableStore, raw: DataFrame, run_id: str) -> DataFrame:
    """Store the bodies of downloaded files as files and read their lines.
    Rejected files give no lines; they are stored with their fault."""
    if not store.done(RAW_LINES, run_id, "read"):
        # The folder is this attempt's own, so a stopped one leaves nothing that is read.
        folder = raw_files.store_bodies(raw, new_store_root(store.spark, "raw"))
        store.overwrite(RAW_LINES, raw_files.read_csv_records(store.spark, folder), run_id=run_id, step="read")
    records = store.read(RAW_LINES)
    if not store.done(REJECTED_FILES, run_id, "read"):
        store.overwrite(REJECTED_FILES, raw_files.rejected_files(records, raw), run_id=run_id, step="read")
    for row in store.read(REJECTED_FILES).groupBy("fault").count().collect():
        log.warning("%d downloaded files rejected for their %s", row["count"], row["fault"])
    return raw_files.landed_lines(records)


def load_checked_store(store: TableStore, catalog_lines: DataFrame, series: DataFrame, observations: DataFrame,
                       snapshots: DataFrame, run_id: str) -> DataFrame:
    """First load of a rate store into empty tables.  Writes the catalogue,
    the series, the observations and the snapshots that keep every constraint,
    and the rejected rows, which it returns."""
    def keep(name: str, rows: DataFrame) -> DataFrame:
        if not store.done(name, run_id, "load"):
            store.overwrite(name, rows, run_id=run_id, step="load")
        return store.read(name)

    load = check_store_load(catalog_lines, {SERIES: series, STORE: observations, SNAPSHOTS: snapshots}, keep)
    for row in load.catalog_rejects.groupBy("rule").count().collect():
        log.warning("%d catalogue lines rejected: %s", row["count"], row["rule"])
    return load.rejected


def validate_files(store: TableStore, landed: DataFrame, files: DataFrame, series: DataFrame,
                   run_id: str) -> DataFrame:
    """Check every landed file and store the verdicts, then the lines of
    failed files with the rule each breaks.  Returns the verdicts."""
    if not (store.done(FILE_CHECKS, run_id, "validate") and store.done(QUARANTINE, run_id, "validate")):
        # Lines are parsed and checked once, without the columns that only a few will need.
        lines = store.keep(landing.parse_landed_observations(landed, series, keep_feed_columns=False))
        store.overwrite(FILE_CHECKS, landing.file_verdicts(files, lines), run_id=run_id, step="validate")
        faulty = landing.quarantined_lines(lines, store.read(FILE_CHECKS)).select(*landing.LINE_KEY, "error", "first_error")
        store.overwrite(QUARANTINE, landing.whole_lines(landed, faulty), run_id=run_id, step="validate")
    return store.read(FILE_CHECKS)


def _digest(chosen: list[tuple]) -> str:
    return hashlib.sha256(repr(sorted(chosen)).encode()).hexdigest()[:16]


def reload_series(store: TableStore, landed: DataFrame, files: DataFrame, series: DataFrame,
                  requested: DataFrame | None, run_id: str, trim_currency: bool = False,
                  rejected: DataFrame | None = None):
    """Full replace of each requested series (all when `requested` is None)
    whose newest landed file has no broken rule: its stored rows go,
    whatever their dates, and it then holds exactly that file's lines (none
    for a header-only file).  One atomic commit rewrites only the touched
    series' partitions.  Returns (replaced keys, failed (key, file, rule),
    per-file validation)."""
    newest = changes.newest_files(files).withColumnRenamed("requested_key", "series_key")
    if requested is not None:
        newest = newest.join(requested.withColumnRenamed("requested_key", "series_key"), "series_key", "left_semi")
    newest = store.keep(newest)
    # Only each series' newest file can be loaded, so only its lines are parsed and
    # checked (once); older landings are never read.  There is one such file per series.
    parsed = landing.parse_landed_observations(landed.join(F.broadcast(newest), "file_id", "left_semi"), series).persist()
    validation = store.keep(landing.file_verdicts(newest.select("file_id"), parsed.select("file_id", "line_no", "error")))
    verdicts = newest.join(validation, "file_id")
    if rejected is not None:
        verdicts = (verdicts.join(rejected.select("file_id", "fault"), "file_id", "left")
                    .withColumn("is_valid", F.col("is_valid") & F.col("fault").isNull())
                    .withColumn("first_error", F.coalesce("fault", "first_error")))
    outcome = verdicts.select("series_key", "file_id", "is_valid", "first_error").collect()
    good = [r["series_key"] for r in outcome if r["is_valid"]]
    failed = [(r["series_key"], r["file_id"], r["first_error"]) for r in outcome if not r["is_valid"]]
    for key, fid, err in failed:
        log.warning("series %s keeps its rows: newest file %s fails rule %s", key, fid, err)
    # Steps are named after the files they load, so a later run of the same day that
    # finds newer files loads those, and a restart repeats nothing.
    replace = f"replace-{_digest([(r['series_key'], r['file_id']) for r in outcome if r['is_valid']])}"
    quarantine = f"quarantine-{_digest(failed)}"
    if good and not store.done(STORE, run_id, replace):
        chosen = F.broadcast(verdicts.where("is_valid").select("series_key", "file_id"))
        lines = parsed.join(chosen.select("file_id"), "file_id", "left_semi").drop("file_id", "line_no", "error")
        if trim_currency:
            lines = lines.withColumn("currency", F.rtrim("currency"))
        current = store.read_with_part(STORE)
        touched = store.keep(current.join(chosen.select("series_key"), "series_key", "left_semi").select(PART)
                             .union(lines.select(part_name(store_part))).distinct())
        # The touched partitions afterwards: their rows of other series stay,
        # the reloaded series hold exactly their new lines.
        replaced = changes.replace_series(store.read_parts(STORE, touched), lines, chosen, next_id(current, "rate_daily_id"))
        store.overwrite_parts(STORE, replaced, store_part, touched, run_id=run_id, step=replace)
    if failed and not store.done(QUARANTINE, run_id, quarantine):
        store.overwrite(QUARANTINE, landing.quarantined_lines(parsed, validation), run_id=run_id, step=quarantine)
    parsed.unpersist()
    return good, failed, validation


def save_snapshot(store: TableStore, asof_date: dt.date, run_id: str | None = None) -> DataFrame:
    """Replace the snapshot rows of `asof_date` with today's available
    tariffs (from the whole store); rewrite only that date's partition.
    Returns the inserted rows as stored."""
    tariffs = rates.tariff_snapshot(rates.tariff_rates(store.read(STORE)), asof_date)
    _, inserted = changes.save_tariff_snapshot(store.read(SNAPSHOTS), tariffs, asof_date)
    label = asof_date.isoformat()
    store.overwrite_parts(SNAPSHOTS, inserted, snapshot_part, [label], run_id=run_id, step="snapshot")
    return store.read(SNAPSHOTS).where(F.col("asof_date") == as_date(asof_date))


def monthly_snapshot(store: TableStore, today: dt.date, run_id: str | None = None) -> DataFrame:
    """Save today's snapshot when one is due.  Returns the rows that this
    run inserted: none when no snapshot was due."""
    run_id = run_id or f"snapshot-{today.isoformat()}"
    snapshots = store.read(SNAPSHOTS)
    if store.done(SNAPSHOTS, run_id, "snapshot"):
        return snapshots.where(F.col("asof_date") == as_date(today))
    if rates.tariff_snapshot_due(snapshots, today).first()["is_due"] != 1:
        return snapshots.where(F.lit(False))
    return save_snapshot(store, today, run_id)


def publish_calendar(store: TableStore, base: str, today: dt.date, run_id: str) -> DataFrame:
    """Write the rates of all currencies in `base` for every day up to `today`,
    one partition a year, and return them as stored."""
    if not store.done(CALENDAR, run_id, "publish"):
        store.overwrite(CALENDAR, rate_calendar(store.read(STORE), base, today), lambda: F.year("rate_day"), run_id, "publish")
    return store.read(CALENDAR)


def backfill_snapshots(store: TableStore, today: dt.date, run_id: str | None = None) -> DataFrame:
    """Append replayed snapshots of missed month-ends with new ids."""
    run_id = run_id or f"backfill-{today.isoformat()}"
    snaps = store.read(SNAPSHOTS)
    rows = store.keep(rates.backfill_tariff_snapshots(store.read(STORE), snaps, today))
    if not store.done(SNAPSHOTS, run_id, "backfill"):
        new = assign_ids(rows, "rate_tariff_monthly_id", next_id(snaps, "rate_tariff_monthly_id"),
                         ["asof_date", "currency", "series_key"])
        new = new.select("rate_tariff_monthly_id", "currency", "asof_date", "series_key",
                         "tariff_rate", "tariff_rate_window_days")
        store.overwrite_parts(SNAPSHOTS, new, snapshot_part, run_id=run_id, step="backfill")
    return rows


def upsert_store(store: TableStore, landed: DataFrame, files: DataFrame, run_id: str) -> DataFrame:
    """Merge the newest landed values of active series into the store.  Only
    partitions that a landed value falls in are joined, and only those that
    gain or change rows are rewritten.  Returns the whole store after the
    merge with merge_action."""
    series = store.read(SERIES)
    source = landing.latest_landed_values(landed, files, series)
    active = rates.active_series(series).select("series_key")
    # The newest versions feed both the new-row check and the merge.
    source = source.join(active, "series_key", "left_semi").persist()
    touched = source.select(part_name(store_part)).distinct()
    merged = store.keep(changes.upsert_observations(
        store.read_parts(STORE, touched), source, next_id(store.read(STORE), "rate_daily_id"), landing.typed_lines(landed)))
    if not store.done(STORE, run_id, "upsert"):
        _write_changed(store, STORE, merged, store_part, run_id, "upsert")
    touched = F.broadcast(merged.select(part_name(store_part)).distinct())
    untouched = store.read_with_part(STORE).join(touched, PART, "left_anti").drop(PART)
    source.unpersist()
    return merged.unionByName(untouched.withColumn("merge_action", F.lit(changes.UNTOUCHED)))


def _write_changed(store: TableStore, table: str, merged: DataFrame, part, run_id: str, step: str, note: str | None = None) -> bool:
    """Write the partitions of `merged` in which a row was inserted or updated."""
    rows = merged.withColumn(PART, part_name(part))
    changed = rows.where(F.col("merge_action").isin(changes.INSERTED, changes.UPDATED)).select(PART).distinct()
    if changed.isEmpty():
        return False
    rows = rows.join(F.broadcast(changed), PART, "left_semi").drop(PART, "merge_action")
    store.overwrite_parts(table, rows, part, run_id=run_id, step=step, note=note)
    return True


# Business sync --------------------------------------------------------------

@dataclass
class SyncReport:
    start_date: dt.date | None = None
    merged: bool = False
    first_audit_anomalies: int | None = None
    second_audit_anomalies: int | None = None
    refreshed: bool = False
    refreshed_rows: int = 0
    user: str = ""
    time: dt.datetime | None = None


@dataclass
class SettledDays:
    """Days up to which syncs of one store have merged and audited its history.

    A merge of the same rates changes nothing, and an audit compares each day by
    itself.  So while only these syncs change the history and observations come
    day by day, a later sync has to look at new days only."""
    merged: tuple[dt.date, dt.date] | None = None
    audited: tuple[dt.date, dt.date] | None = None
    # Anomalies by day, for audited days that have any.
    anomalies: dict[dt.date, int] = field(default_factory=dict)

    @staticmethod
    def first_open(settled: tuple[dt.date, dt.date] | None, start: dt.date) -> dt.date:
        """First day from `start` on that is not settled."""
        if settled and settled[0] <= start <= settled[1] + dt.timedelta(days=1):
            return settled[1] + dt.timedelta(days=1)
        return start

    def merge_done(self, start: dt.date, first: dt.date, last: dt.date) -> None:
        """Rates of `first` to `last` were merged, those from `start` on before."""
        self.merged = (start, last)
        if self.audited:
            self.audited = (self.audited[0], first - dt.timedelta(days=1)) if self.audited[0] < first else None

    def audit_done(self, start: dt.date, first: dt.date, last: dt.date, found: dict[dt.date, int]) -> None:
        """Days from `first` to `last` were audited, those from `start` on before."""
        self.anomalies = {d: n for d, n in self.anomalies.items() if start <= d < first} | found
        self.audited = (start, last)


def merge_history(store: TableStore, from_date: dt.date | None, to_date: dt.date | None,
                  now: dt.datetime, user: str, run_id: str, obs_cutoff: dt.date | None = None,
                  note: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """Merge prepared rates into the stored history.  Only partitions that a
    rate falls in are read, and only those with inserted or updated rows are
    rewritten.  `only` names the currencies to merge, all without it.
    Returns the merged history with merge_action."""
    obs = store.read(STORE)
    if only is not None:
        obs = obs.join(only, "currency", "left_semi")
    if obs_cutoff is not None:
        obs = obs.where(F.col("time_period") <= as_date(obs_cutoff))
    source = store.keep(business.prepare_rates(obs, store.read(CURRENCIES), from_date, to_date, user))
    touched = source.select(part_name(history_part)).distinct()
    stored = store.read_parts(HISTORY, touched)
    if from_date is not None and to_date is not None:
        # Touched partitions lie in these years, which files can be searched for.
        stored = stored.where((F.col("valid_from") >= as_date(dt.date(from_date.year, 1, 1)).cast("timestamp_ntz"))
                              & (F.col("valid_from") < F.date_add(as_date(dt.date(to_date.year, 12, 31)), 1).cast("timestamp_ntz")))
    merged = store.keep(changes.merge_rate_history(stored, source, now, user, from_date, to_date,
                                                   next_id(store.read(HISTORY), "history_id")))
    # A merge that changes nothing publishes nothing: running it again after
    # a restart gives the same empty change.
    _write_changed(store, HISTORY, merged, history_part, run_id, "merge", note)
    untouched = store.read_with_part(HISTORY).join(F.broadcast(touched), PART, "left_anti").select(*merged.drop("merge_action").columns)
    return merged.unionByName(untouched.withColumn("merge_action", F.lit(changes.UNTOUCHED)))


def _anomaly_count(store: TableStore, start: dt.date, today: dt.date, obs_cutoff: dt.date | None, settled: SettledDays) -> int:
    """Anomalies from `start` to `today`; only days not audited yet are audited."""
    first = settled.first_open(settled.audited, start)
    obs = store.read(STORE)
    if obs_cutoff is not None:
        obs = obs.where(F.col("time_period") <= as_date(obs_cutoff))
    a = audit.audit_history(obs, store.read(HISTORY), store.read(CURRENCIES), first, today)
    by_day = audit.audit_anomaly_count(a, F.col("rate_date").cast("date").alias("day")).where("anomaly_count > 0")
    settled.audit_done(settled.audited[0] if first > start else start, first, today, dict(map(tuple, by_day.collect())))
    return sum(n for day, n in settled.anomalies.items() if start <= day <= today)


def refresh_master(store: TableStore, now: dt.datetime, user: str, run_id: str, step: str = "refresh") -> SyncReport:
    """Set the master's rates from the history.  The report holds the number
    of changed rows, the user and the time."""
    seen = Observation()
    refreshed = changes.refresh_currency_master(store.read(CURRENCIES), store.read(HISTORY), now, user)
    # Counted while the table is written.
    store.overwrite(CURRENCIES, refreshed.observe(seen, F.count_if("changed").alias("n")).drop("changed"), run_id=run_id, step=step)
    report = SyncReport(refreshed=True, refreshed_rows=seen.get["n"], user=user, time=now)
    log.info("currency master refreshed: %d rows by %s at %s", report.refreshed_rows, user, now)
    return report


def sync_currencies(store: TableStore, today: dt.date, now: dt.datetime, user: str,
                    run_id: str | None = None, stop_after: str | None = None,
                    obs_cutoff: dt.date | None = None, settled: SettledDays | None = None) -> SyncReport:
    """Merge technical rates into the history when it is empty or the
    audit from the sync start date finds anomalies; audit the stored
    history again and refresh the master only if that audit is clean.
    `settled` carries what earlier syncs of the store have settled."""
    run_id = run_id or f"sync-{now.isoformat()}"
    settled = settled or SettledDays()
    report = SyncReport(user=user, time=now)
    history = store.read(HISTORY)
    currencies = store.read(CURRENCIES)
    # A merge moves the start date, so a restarted run takes the one it merged from.
    noted = store.note(HISTORY, run_id, "merge")
    start = (dt.date.fromisoformat(noted) if noted else
             business.sync_start_date(history, currencies).first()["start_date"])
    report.start_date = start
    if not store.done(HISTORY, run_id, "merge"):
        if history.isEmpty():
            merge_history(store, None, None, now, user, run_id, obs_cutoff, note=start and start.isoformat())
            settled.merge_done(dt.date.min, dt.date.min, today)
            report.merged = True
        else:
            report.first_audit_anomalies = _anomaly_count(store, start, today, obs_cutoff, settled)
            log.info("audit before merge: %d anomalies", report.first_audit_anomalies)
            if report.first_audit_anomalies > 0:
                first = settled.first_open(settled.merged, start)
                merge_history(store, first, today, now, user, run_id, obs_cutoff, note=start and start.isoformat())
                settled.merge_done(settled.merged[0] if first > start else start, first, today)
                report.merged = True
    else:
        report.merged = True
    _maybe_stop(stop_after, "merge")
    if report.merged or report.first_audit_anomalies is None:
        report.second_audit_anomalies = _anomaly_count(store, start, today, obs_cutoff, settled)
    else:
        # Nothing was written since the first audit, so it stands.
        report.second_audit_anomalies = report.first_audit_anomalies
    log.info("audit after merge: %d anomalies", report.second_audit_anomalies)
    if report.second_audit_anomalies > 0:
        log.warning("currency master refresh skipped: %d anomalies remain", report.second_audit_anomalies)
        return report
    # A refresh reads only the master and the history, and a second refresh
    # on the same history changes nothing; so when the master's latest
    # version is a refresh against the current history version, it stands.
    refresh_step = f"refresh-h{store.version(HISTORY)}"
    already = store.done(CURRENCIES, run_id, "refresh") or store.last_step(CURRENCIES) == refresh_step
    if not already:
        report.refreshed_rows = refresh_master(store, now, user, run_id, refresh_step).refreshed_rows
    report.refreshed = True
    return report


# Whole night -----------------------------------------------------------------

@dataclass
class NightReport:
    """What both halves of a nightly run did."""
    ingest: IngestReport
    sync: SyncReport


def nightly_run(store: TableStore, raw: DataFrame, landed: DataFrame, files: DataFrame, catalog_lines: DataFrame,
                codelist_docs: DataFrame, today: dt.date, now: dt.datetime, user: str, run_id: str | None = None,
                stop_after: str | None = None) -> NightReport:
    """Read the downloaded files, load them with those landed before into the
    technical store, then bring the business history and master up to date.

    One run id spans all steps, so a run that stopped anywhere, between the
    layers too, goes on from there when it is started again.  A downloaded file
    that is rejected counts as one that fails validation: its series keeps its
    rows."""
    run_id = run_id or f"night-{today.isoformat()}"
    new_lines = read_raw_files(store, raw, run_id)
    _maybe_stop(stop_after, "read")
    manifest = ["file_id", "requested_key", "landed_at"]
    ingest = ingest_daily(store, landed.unionByName(new_lines), files.select(*manifest).unionByName(raw.select(*manifest)),
                          catalog_lines, codelist_docs, today, now, user, run_id, stop_after, store.read(REJECTED_FILES))
    _maybe_stop(stop_after, "ingest")
    sync = sync_currencies(store, today, now, user, run_id, stop_after)
    log.info("night of %s: %d series replaced, %d kept; %s anomalies before the merge and %s after; master %s", today,
             len(ingest.replaced_series), len(ingest.failed_series), sync.first_audit_anomalies, sync.second_audit_anomalies,
             "refreshed" if sync.refreshed else "left as it was")
    return NightReport(ingest, sync)


def replay_sync(store: TableStore, first_day: dt.date, last_day: dt.date, user: str,
                run_hour: int = 18) -> list[SyncReport]:
    """Run the business sync each evening from `first_day` to `last_day`,
    each day seeing only observations dated up to that day; history and
    master carry over from day to day, and so do the days already settled."""
    reports, settled = [], SettledDays()
    d = first_day
    while d <= last_day:
        now = dt.datetime.combine(d, dt.time(run_hour))
        r = sync_currencies(store, d, now, user, run_id=f"replay-{d.isoformat()}", obs_cutoff=d, settled=settled)
        log.info("replay %s: refresh %s", d, "ran" if r.refreshed else "skipped")
        reports.append(r)
        d += dt.timedelta(days=1)
    return reports
