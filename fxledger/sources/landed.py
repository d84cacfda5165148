"""Landed observation lines: typing, feed rules and per-file validation.

Each landed CSV line is one row of text columns named as the CSV header,
plus `file_id` and `line_no`.  The same line can be landed twice (equal
`file_id` and `line_no`); such copies count once.

Feed rules, in the order a line is labelled with the first it breaks:
'width' (a field longer than the layout allows), 'currency' (not a tracked
currency, compared exactly), 'date' (not a real yyyy-MM-dd date), 'number'
(a malformed OBS_VALUE, DECIMALS or UNIT_MULT) and 'duplicate' (the same
(CURRENCY, TIME_PERIOD) on another line of the same file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.exprs import (OBS_CSV_COLUMNS, is_blank, is_feed_decimal,
                                      nullif_empty, obs_width, parse_feed_decimal,
                                      parse_iso_date, parse_smallint_text, store_column_name)
from fxledger.functions.joins import broadcast_if_small
from fxledger.functions.tasks import deal_rows

RULES = ("width", "currency", "date", "number", "duplicate")
LINE_KEY = ["file_id", "line_no"]
# Feed columns typed by their own rule; the others are kept as text.
_TYPED = ("KEY", "CURRENCY", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS")


def _first_copy(landed: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Keep one row per (file_id, line_no); `partition_cols` must include
    both.  A row_number over a window sorts only the key columns, which is
    much cheaper than hashing every text column of the line."""
    w = Window.partitionBy(*partition_cols).orderBy("line_no")
    return landed.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def distinct_lines(landed: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): rows equal in (file_id, line_no) are
    copies of one landed line and count once."""
    return _first_copy(landed, LINE_KEY)


def width_broken(columns=OBS_CSV_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in columns:
        w = obs_width(c)
        if w is not None:
            cond = cond | F.coalesce(F.length(F.col(c)) > F.lit(w), F.lit(False))
    return cond


def number_broken() -> Column:
    def bad_int(c: str) -> Column:
        return ~is_blank(c) & ~F.coalesce(F.col(c).rlike(r"^-?[0-9]+\z"), F.lit(False))
    bad_value = ~is_blank("OBS_VALUE") & ~is_feed_decimal("OBS_VALUE")
    return bad_value | bad_int("DECIMALS") | bad_int("UNIT_MULT")


def with_line_rules(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Add `error`: the first rule each line breaks by itself, NULL when none."""
    # Sent to the lines: matched by a shuffle, whole lines of a currency would meet in one task.
    tracked = broadcast_if_small(series.select(F.col("currency").alias("_tracked")).distinct())
    flagged = lines.join(tracked, lines["CURRENCY"] == tracked["_tracked"], "left")
    rules = [
        ("width", width_broken()),
        ("currency", F.col("_tracked").isNull()),
        ("date", parse_iso_date("TIME_PERIOD").isNull()),
        ("number", number_broken()),
    ]
    error = None
    for name, cond in rules:
        error = F.when(cond, F.lit(name)) if error is None else error.when(cond, F.lit(name))
    return flagged.withColumn("error", error.otherwise(F.lit(None).cast("string"))).drop("_tracked")


def with_duplicate_rule(lines: DataFrame, day: list[str]) -> DataFrame:
    """Set `error` of lines that break no other rule but share the columns
    `day` with another line.  `lines` holds each landed line once."""
    shared = F.count(F.lit(1)).over(Window.partitionBy(*day)) > 1
    return lines.withColumn("error", F.coalesce("error", F.when(shared, F.lit("duplicate"))))


def typed_columns(keep_feed_columns: bool = True) -> list[Column]:
    """Store-typed projection of a landed line."""
    cols = [
        F.col("KEY").alias("series_key"),
        F.col("CURRENCY").alias("currency"),
        parse_iso_date("TIME_PERIOD").alias("time_period"),
        parse_feed_decimal("OBS_VALUE").alias("obs_value"),
        nullif_empty("OBS_STATUS").alias("obs_status"),
    ]
    if keep_feed_columns:
        for c in OBS_CSV_COLUMNS:
            if c in _TYPED:
                continue
            if c in ("DECIMALS", "UNIT_MULT"):
                cols.append(parse_smallint_text(c).alias(store_column_name(c)))
            else:
                cols.append(nullif_empty(c).alias(store_column_name(c)))
    return cols


def parse_landed_observations(landed: DataFrame, series: DataFrame,
                              keep_feed_columns: bool = True) -> DataFrame:
    """One typed row per distinct landed line with its first broken rule.

    Text is kept as landed (no trimming, no case change); a malformed date
    or number becomes NULL and the line carries the rule it breaks.  Lines
    are checked and typed before the shuffle that finds copies and repeated
    days, so it carries no column that the result lacks but a hash of the
    date's text, which spreads lines without a real date."""
    day = ["file_id", "currency", "time_period", "_day"]
    lines = with_line_rules(landed, series).select(
        *LINE_KEY, *typed_columns(keep_feed_columns), F.xxhash64("TIME_PERIOD").alias("_day"), "error")
    return with_duplicate_rule(_first_copy(deal_rows(lines, landed.count(), *day), [*day, "line_no"]), day).drop("_day")


def typed_lines(landed: DataFrame) -> DataFrame:
    """Landed lines with the store's types, unchecked."""
    return landed.select(*LINE_KEY, *typed_columns())


def whole_lines(landed: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted` (file_id, line_no and other columns) with all columns of each
    line, once.  Only lines of the wanted files are shuffled, into tasks of a
    bounded number of lines."""
    files = broadcast_if_small(wanted.select("file_id").distinct())
    typed = typed_lines(landed.join(files, "file_id", "left_semi"))
    return deal_rows(typed, landed.count(), *LINE_KEY).join(wanted, LINE_KEY).dropDuplicates(LINE_KEY)


def validate_landed_files(files: DataFrame, landed: DataFrame, series: DataFrame) -> DataFrame:
    """One row per landed file: line count, bad-line count, the rule of the
    lowest bad line and whether the file may be loaded.  Header-only files
    have no lines and are valid."""
    return file_verdicts(files, parse_landed_observations(landed, series, keep_feed_columns=False))


def file_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-file counts from distinct lines carrying their `error`."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.col("error")).alias("n_bad_lines"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("line_no", "error"))).alias("_first"),
    )
    return (files.select("file_id").join(per_file, "file_id", "left")
            .select("file_id",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_bad_lines", F.lit(0)).cast("bigint").alias("n_bad_lines"),
                    F.col("_first.error").alias("first_error"),
                    (F.coalesce("n_bad_lines", F.lit(0)) == 0).alias("is_valid")))


def quarantined_lines(parsed: DataFrame, validation: DataFrame) -> DataFrame:
    """Lines of files that failed validation, each with its rule (NULL for a
    clean line of a failed file)."""
    failed = validation.where(~F.col("is_valid")).select("file_id", "first_error")
    return parsed.join(failed, "file_id", "inner")


def with_landing_time(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add `landed_at` of each line's file, NULL without a manifest entry.  The
    manifest is sent to the lines, which so stay in the tasks they were dealt to."""
    return lines.join(broadcast_if_small(files.select("file_id", "landed_at")), "file_id", "left")


def loadable_lines(landed: DataFrame, series: DataFrame) -> DataFrame:
    """Typed lines with `error`: the first of the width, currency, date and
    number rules each breaks.  A line that breaks none may feed an upsert,
    even when it repeats a key in its file, so the duplicate rule is not
    computed and copies of a line need no removal: the newest-version pick
    is the same over copies."""
    lines = with_line_rules(landed, series)
    return lines.select(*LINE_KEY, *typed_columns(True), "error")


def latest_landed_values(landed: DataFrame, files: DataFrame, series: DataFrame,
                         with_feed_columns: bool = False) -> DataFrame:
    """Newest landed version of each (currency, time_period) among lines
    that break no per-line rule: the line of the latest-landed file, then
    the highest file_id, then line_no.

    Lines that break a rule are left out before the shuffle.  It spreads the
    others by currency and day, so a hot currency costs no more than others,
    and each task then sorts a bounded number of lines."""
    lines = loadable_lines(landed, series).where("error is null").withColumn("error", F.lit(None).cast("string"))
    if not with_feed_columns:
        lines = lines.select(*LINE_KEY, "series_key", "currency", "time_period", "obs_value", "obs_status", "error")
    lines = deal_rows(lines, landed.count(), "currency", "time_period")
    # Lines of a file without a manifest entry count as the oldest.
    return pick_newest(with_landing_time(lines, files), with_feed_columns)


def revision_history(landed: DataFrame, files: DataFrame, series: DataFrame) -> DataFrame:
    """Every loadable landed version of each (currency, time_period), in
    landing order, beside the version before it.

    Lines of a file without a manifest entry come first.  Rules are checked
    before the shuffle, which then carries only the key, value and status."""
    day = ["currency", "time_period"]
    lines = (loadable_lines(landed, series).where("error is null")
             .select(*LINE_KEY, *day, "obs_value", "obs_status")
             .transform(with_landing_time, files)
             .transform(deal_rows, landed.count(), *day).dropDuplicates([*day, *LINE_KEY]))
    landing_order = Window.partitionBy(*day).orderBy("landed_at", *LINE_KEY)
    versions = (lines.withColumn("version_no", F.row_number().over(landing_order))
                .withColumn("previous_value", F.lag("obs_value").over(landing_order))
                .withColumn("previous_status", F.lag("obs_status").over(landing_order)))
    same = F.col("obs_value").eqNullSafe(F.col("previous_value")) & F.col("obs_status").eqNullSafe(F.col("previous_status"))
    return versions.select(*day, "version_no", *LINE_KEY, "landed_at", "obs_value", "obs_status", "previous_value",
                           "previous_status", ((F.col("version_no") > 1) & ~same).alias("is_revised"))


def pick_newest(stamped: DataFrame, with_feed_columns: bool = False) -> DataFrame:
    """Winner per (currency, time_period) of loadable lines carrying
    `landed_at` and `error`; works on a stream as a stateful aggregate."""
    payload = ["series_key", "obs_value", "obs_status"]
    extra = []
    if with_feed_columns:
        extra = [c for c in stamped.columns if c not in
                 ("currency", "time_period", "landed_at", "file_id", "line_no", "error", *payload)]
    winner = F.struct("landed_at", "file_id", "line_no", *payload, *extra)
    best = (stamped.groupBy("currency", "time_period")
            .agg(F.max(F.when(F.col("error").isNull(), winner)).alias("w"))
            .where(F.col("w").isNotNull()))
    return best.select("currency", "time_period", *[F.col(f"w.{c}").alias(c) for c in payload],
                       F.col("w.file_id").alias("file_id"), F.col("w.line_no").alias("line_no"),
                       *[F.col(f"w.{c}").alias(c) for c in extra])
