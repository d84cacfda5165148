"""Downloaded CSV files: stored as they came and read record by record.

A record may hold line breaks inside quotes, so a file cannot be cut at line
ends; each one is read as a stream by the task that owns it, in a few megabytes
of memory.  Reading takes two passes: the first looks for a fault, and only a
file without one gives rows in the second, so a damaged file is never loaded in
part.  Files are spread over tasks by their size.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.exprs import OBS_CSV_COLUMNS

# Why a file is rejected: it can't be read as text, its first record isn't the
# header, a record has another number of fields, or a quote isn't closed.
FAULTS = ("encoding", "header", "fields", "quote")
RECORDS_AT_ONCE = 4096


def _open(uri: str):
    """(file system, path) of a file named as Spark names it."""
    from pyarrow import fs
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def _write_bodies(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                files, path = _open(f"{folder}/{file_id}.csv")
                files.create_dir(path.rsplit("/", 1)[0], recursive=True)
                # Repeated attempts write the same bytes, and only whole files get their name.
                with files.open_output_stream(f"{path}.part") as out:
                    out.write((body.as_py() or "").encode())
                files.move(f"{path}.part", path)
            yield batch.select(["file_id"])
    return run


def store_bodies(raw: DataFrame, folder: str) -> str:
    """Write the text `body` of every row unchanged to a file named after its
    `file_id`, beside a table of the other columns.  Returns the folder of the
    files, in the full form that every executor resolves alike."""
    spark = raw.sparkSession
    raw.drop("body").write.parquet(f"{folder}/manifest")
    root = spark.read.parquet(f"{folder}/manifest").inputFiles()[0].rsplit("/manifest/", 1)[0]
    raw.select("file_id", "body").mapInArrow(_write_bodies(f"{root}/files"), "file_id bigint").write.format("noop").mode("overwrite").save()
    return f"{root}/files"


def _records(uri: str) -> Iterator[list[str]]:
    files, path = _open(uri)
    csv.field_size_limit(sys.maxsize)
    with files.open_input_stream(path) as source:
        # Line breaks are left to the CSV reader, and a byte order mark is skipped.
        yield from csv.reader(io.TextIOWrapper(source, encoding="utf-8-sig", newline=""), strict=True)


def file_fault(uri: str, columns: Sequence[str]) -> tuple[str | None, int]:
    """The first fault of a file, if any, and the number of the record that has it."""
    number = 0
    try:
        for number, record in enumerate(_records(uri), 1):
            if number == 1 and record != list(columns):
                return "header", number
            if len(record) != len(columns):
                return "fields", number
    except UnicodeDecodeError:
        return "encoding", number + 1
    except csv.Error:
        return ("quote" if number else "header"), number + 1
    return (None, 0) if number else ("header", 1)


def _read_files(columns: Sequence[str]):
    names = ["path", "fault", "line_no", *columns]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.string()] * len(columns)]

    def table(path: str, fault: str | None, numbers: list[int], records: list) -> pa.RecordBatch:
        fields = zip(*records) if records else ([None] * len(numbers) for _ in columns)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
            ([path] * len(numbers), [fault] * len(numbers), numbers, *fields), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            fault, at = file_fault(path, columns)
            if fault:
                yield table(path, fault, [at], [])
                continue
            held, first = [], 2
            for number, record in enumerate(_records(path), 1):
                if number > 1:
                    held.append(record)
                if len(held) == RECORDS_AT_ONCE:
                    yield table(path, None, list(range(first, number + 1)), held)
                    held, first = [], number + 1
            if held:
                yield table(path, None, list(range(first, first + len(held))), held)
    return run


def read_csv_records(spark: SparkSession, folder: str, columns: Sequence[str] = OBS_CSV_COLUMNS) -> DataFrame:
    """Records of all CSV files of a folder, numbered within their file.

    Columns: path, fault, line_no (the header is record 1) and `columns` as
    text.  An accepted file gives one row per record after the header, with
    fault NULL; white space, case and empty text are kept.  A rejected file
    gives one row with its fault and the number of the record that has it.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    text = ", ".join(f"`{c}` string" for c in columns)
    return listed.mapInArrow(_read_files(columns), f"path string, fault string, line_no int, {text}")


def landed_lines(records: DataFrame, columns: Sequence[str] = OBS_CSV_COLUMNS) -> DataFrame:
    """Rows of accepted files that `store_bodies` stored, with their file id."""
    return records.where("fault is null").select(_file_id(), "line_no", *columns)


def rejected_files(records: DataFrame, raw: DataFrame) -> DataFrame:
    """(file_id, fault, line_no) of every rejected file.  Spark lists no empty
    files, so these are taken from the bodies that were stored."""
    empty = raw.where(F.coalesce("body", F.lit("")) == "").select("file_id", F.lit("header").alias("fault"), F.lit(1).alias("line_no"))
    return records.where("fault is not null").select(_file_id(), "fault", "line_no").unionByName(empty)


def _file_id():
    return F.regexp_extract("path", r"(-?[0-9]+)\.csv$", 1).cast("bigint").alias("file_id")
