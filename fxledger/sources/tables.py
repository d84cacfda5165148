"""Stored tables of the pipeline, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Technical layer: landing zone, reference lists and the observation store.
LANDED_LINES = "obs_landed"
LANDED_FILES = "obs_files"
CATALOG_LINES = "catalog_lines"
CODELIST_DOCS = "codelist_docs"
SERIES = "rate_series"
OBSERVATIONS = "daily_rates"
TARIFF_SNAPSHOTS = "tariff_monthly"
# Business layer.
CURRENCIES = "currency_master"
HISTORY = "currency_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of `folder`."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
