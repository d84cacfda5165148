"""Readers of landed files: observation and catalogue CSV files, code-list
XML files and any CSV for profiling.

All files of one kind are read in one scan.  The feed layouts are fixed, so
their text columns are read with an explicit schema and the header is
checked against it; typing and rule checks then reuse the landed-line rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.functions.exprs import CATALOG_CSV_COLUMNS, OBS_CSV_COLUMNS
from fxledger.sources import landed
from fxledger.sources.reference import CURRENCY_CODELIST, load_currency_codes

# Text treated as missing by the CSV profiler, as R's readers do.
PROFILE_NULLS = ("", "NA")


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_feed_csv(spark: SparkSession, paths, columns=OBS_CSV_COLUMNS) -> DataFrame:
    """Lines of feed CSV files (UTF-8, comma, '"' quote, header) as text
    columns named as the header, with `file_name` and `file_id` (a stable
    hash of the file path).  Headers must match the layout; a malformed
    line fails the read.  Empty fields stay empty text."""
    df = (spark.read.schema(_text_schema(columns))
          .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
          .option("quote", '"').option("escape", '"').option("nullValue", None).option("emptyValue", "")
          .csv(paths if isinstance(paths, list) else [paths]))
    path = F.col("_metadata.file_path")
    return df.select(F.xxhash64(path).alias("file_id"), F.col("_metadata.file_name").alias("file_name"), *columns)


def read_observations(spark: SparkSession, paths, series: DataFrame, retain_nulls: bool = True) -> DataFrame:
    """Observation CSV files as store rows.  Every line must pass the feed
    rules (widths, tracked currency, real date, numbers; one line per
    currency-day and file), else the read fails, so a bad file never
    reaches the store.  Empty values are NULL, or 0 and '' with
    `retain_nulls=False`."""
    lines = read_feed_csv(spark, paths).withColumn("line_no", F.lit(None).cast("int"))
    checked = landed.with_duplicate_rule(landed.with_line_rules(lines, series), ["file_id", "CURRENCY", "TIME_PERIOD"])
    bad = checked.where(F.col("error").isNotNull()).select("file_name", "error").limit(1).collect()
    if bad:
        raise ValueError(f"file {bad[0]['file_name']} breaks feed rule '{bad[0]['error']}'")
    out = checked.select("file_name", *landed.typed_columns(True))
    if not retain_nulls:
        out = out.fillna(0).fillna("")
    return out


def read_series_catalog(spark: SparkSession, paths) -> DataFrame:
    """Catalogue CSV files, keeping currency, key and titles as landed."""
    df = read_feed_csv(spark, paths, CATALOG_CSV_COLUMNS)
    return df.select(F.col("CURRENCY").alias("currency"), F.col("KEY").alias("series_key"),
                     F.col("TITLE").alias("title"), F.col("TITLE_COMPL").alias("title_compl"))


def read_currency_codelist(spark: SparkSession, paths, codelist: str = CURRENCY_CODELIST) -> DataFrame:
    """Currency codes from code-list XML files (one document per file)."""
    docs = (spark.read.option("wholetext", True).text(paths)
            .select(F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
                    F.col("value").alias("body")))
    return load_currency_codes(docs, codelist)


def read_csv_inferred(spark: SparkSession, path) -> DataFrame:
    """Any CSV with guessed column types; empty fields and 'NA' are NULL."""
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("nullValue", "NA").csv(path))
    return df.select(*[F.when(F.col(f.name).cast("string") == F.lit(""), None).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
