"""What each landed file changes against all earlier files of its series.

Days that a file has are compared with the file before it that has them, in a
window per series and day.  Days that it lacks are never listed: every later
file would repeat every earlier day.  They are counted instead, as the earlier
days less those the file has.  To count earlier days within a requested
period, days are summed over nested blocks of 1, 2, 4, ... days; the days
before any date are then a few blocks, one for each binary digit of its number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.exprs import DEFAULT_START, as_date
from fxledger.sources.landed import LINE_KEY, typed_columns

# All dates of four-digit years have numbers below 2 to this power.
DIGITS = 22


def _number(day) -> Column:
    return F.datediff(day, F.lit("0000-01-01").cast("date"))


def _days_before(firsts: DataFrame, asked: DataFrame) -> DataFrame:
    """For each row of `asked` (requested_key, place, file_id, bound, ...) the
    number of `firsts` (requested_key, place, number) with a lower place and a
    number below `bound`, split over several rows with the other columns of `asked`."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(DIGITS))).alias("level")
    block = ["requested_key", "level", "block"]
    # Only left halves are ever looked up.  Most days first come with the same few files, so few rows are left.
    held = (firsts.select("requested_key", "place", "number", levels)
            .withColumn("block", F.expr("shiftright(number, level)")).where("block % 2 = 0")
            .groupBy(*block, "place").agg(F.count("*").alias("n")))
    looked_up = (asked.select("*", levels).withColumn("block", F.expr("shiftright(bound, level)") - 1)
                 .where("block >= 0 and block % 2 = 0"))
    earlier = Window.partitionBy(*block).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    return (held.unionByName(looked_up, allowMissingColumns=True)
            .withColumn("n", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("file_id is not null"))


def landed_file_changes(files: DataFrame, landed: DataFrame, default_start: dt.date = DEFAULT_START) -> DataFrame:
    """New, revised, unchanged and lost days of every file of the manifest.

    Files of a series follow one another by landing time, then id.  A day is
    revised when its value or status differs from the latest earlier file that
    has it.  Days of earlier files that this one lacks are withdrawn when they
    lie in its requested period, which runs from `default_start` to the landing
    day unless the manifest says otherwise, and outside if not.  Lines count
    whatever rule they break, the last one of a day; files without lines stay."""
    place = F.row_number().over(Window.partitionBy("requested_key").orderBy("landed_at", "file_id"))
    listed = files.select(
        "file_id", "requested_key", place.alias("place"), F.coalesce("period_start", as_date(default_start)).alias("first"),
        F.coalesce("period_end", F.to_date("landed_at")).alias("last"))
    versions = (landed.select(*LINE_KEY, *typed_columns(False)).where("time_period is not null")
                .groupBy("file_id", "time_period").agg(F.max_by(F.struct("obs_value", "obs_status"), "line_no").alias("version"))
                .join(listed, "file_id"))
    seen = Window.partitionBy("requested_key", "time_period").orderBy("place")
    before = F.lag("version").over(seen)
    days = versions.select(
        "file_id", "requested_key", "place", "time_period", F.col("time_period").between(F.col("first"), F.col("last")).alias("asked"),
        before.isNull().alias("is_new"), (before.isNotNull() & ~F.col("version").eqNullSafe(before)).alias("is_revised")).checkpoint()
    counts = days.groupBy("file_id").agg(
        F.count_if("is_new").alias("n_new"), F.count_if("is_revised").alias("n_revised"),
        F.count_if(~F.col("is_new") & ~F.col("is_revised")).alias("n_unchanged"),
        F.min(F.when(F.col("is_revised"), F.col("time_period"))).alias("first_revised_day"),
        F.count_if(~F.col("is_new") & F.col("asked")).alias("kept_inside"), F.count_if(~F.col("is_new")).alias("kept"))

    firsts = days.where("is_new").select("requested_key", "place", _number("time_period").alias("number"))
    start, end = F.greatest(_number("first"), F.lit(0)), _number("last") + 1

    def bound(number: Column, inside: int, everywhere: int) -> Column:
        return F.struct(number.alias("bound"), F.lit(inside).alias("inside"), F.lit(everywhere).alias("everywhere"))
    asked = listed.select("file_id", "requested_key", "place", F.inline(F.array(
        bound(start, -1, 0), bound(F.greatest(end, start), 1, 0), bound(F.lit(2 ** DIGITS), 0, 1))))
    earlier = _days_before(firsts, asked).groupBy("file_id").agg(
        F.sum(F.col("n") * F.col("inside")).alias("inside"), F.sum(F.col("n") * F.col("everywhere")).alias("everywhere"))

    numbers = ["n_new", "n_revised", "n_unchanged", "kept_inside", "kept", "inside", "everywhere"]
    return (listed.select("file_id", "requested_key").join(counts, "file_id", "left").join(earlier, "file_id", "left")
            .fillna(0, numbers)
            .select("file_id", "requested_key", "n_new", "n_revised", "n_unchanged", "first_revised_day",
                    (F.col("inside") - F.col("kept_inside")).alias("n_withdrawn"),
                    (F.col("everywhere") - F.col("inside") - F.col("kept") + F.col("kept_inside")).alias("n_outside")))
