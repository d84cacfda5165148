"""Stored and re-read CSV files.  All file texts are made up for the test, damaged ones on purpose."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest

from fxledger.plans.store import new_store_root
from fxledger.sources import raw_files
from tests.conftest import data_root

COLUMNS = ("KEY", "DAY", "NOTE")
GOOD = {
    1: ("KEY,DAY,NOTE\r\na,1,x\r\nb,2,\r\n", [["a", "1", "x"], ["b", "2", ""]]),
    2: ("﻿KEY,DAY,NOTE\r\n\"a, b\",\" 1 \",\"say \"\"hi\"\"\"", [["a, b", " 1 ", 'say "hi"']]),
    3: ("\"KEY\",\"DAY\",\"NOTE\"\r\na,\"one\r\ntwo\nthree\",\"\"\r\nb,n/a,é漢\r\n", [["a", "one\r\ntwo\nthree", ""], ["b", "n/a", "é漢"]]),
    4: ("KEY,DAY,NOTE\r\n", []),
    5: ("KEY,DAY,NOTE\r\n" + "a,1,x\r\n" * 9000, [["a", "1", "x"]] * 9000),
}
FAULTY = {
    10: ("key,DAY,NOTE\r\na,1,x\r\n", ("header", 1)),
    11: ("DAY,KEY,NOTE\r\na,1,x\r\n", ("header", 1)),
    12: ("<html>busy</html>", ("header", 1)),
    13: ("", ("header", 1)),
    14: ("KEY,DAY,NOTE\r\na,1,x\r\nb,2\r\n", ("fields", 3)),
    15: ("KEY,DAY,NOTE\r\na,1,x,y\r\n", ("fields", 2)),
    16: ("KEY,DAY,NOTE\r\na,1,\"cut o", ("quote", 2)),
    17: ("KEY,DAY,NOTE\r\na,1,x\r\n\r\nb,2,y\r\n", ("fields", 3)),
}


def test_files_are_kept_and_read(spark):
    rows = [(i, f"{i}", text) for i, (text, _) in (GOOD | FAULTY).items()] + [(18, "none", None)]
    raw = spark.createDataFrame(rows, "file_id bigint, file_name string, body string")
    folder = raw_files.store_bodies(raw, new_store_root(spark, "t-raw"))
    for i, (text, _) in (GOOD | FAULTY).items():
        assert Path(f"{folder.removeprefix('file:')}/{i}.csv").read_bytes() == text.encode()
    records = raw_files.read_csv_records(spark, folder, COLUMNS).cache()
    lines = raw_files.landed_lines(records, COLUMNS).orderBy("file_id", "line_no").collect()
    for i, (_, want) in GOOD.items():
        own = [tuple(r)[1:] for r in lines if r["file_id"] == i]
        assert own == [(n, *record) for n, record in enumerate(want, 2)]
    assert {r["file_id"] for r in lines} == {1, 2, 3, 5}
    rejected = {r["file_id"]: (r["fault"], r["line_no"]) for r in raw_files.rejected_files(records, raw).collect()}
    assert rejected == {i: want for i, (_, want) in FAULTY.items()} | {18: ("header", 1)}


def test_unreadable_text(spark, tmp_path):
    (tmp_path / "7.csv").write_bytes(b"KEY,DAY,NOTE\r\na,1,\xff\xfe\r\n")
    records = raw_files.read_csv_records(spark, str(tmp_path), COLUMNS)
    assert [(r["fault"], r["KEY"]) for r in records.collect()] == [("encoding", None)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_downloaded_files(spark, size):
    from fxledger.functions.exprs import OBS_CSV_COLUMNS
    from fxledger.plans import runs
    folder = f"{data_root()}/{size}"
    want = []
    for r in spark.read.parquet(f"{folder}/raw_files.parquet").collect():
        text = r["body"].removeprefix("﻿")
        try:
            records = list(csv.reader(io.StringIO(text, newline=""), strict=True))
        except csv.Error:
            continue
        if records and records[0] == list(OBS_CSV_COLUMNS) and all(len(x) == 32 for x in records):
            want += [(r["file_id"], n, *x) for n, x in enumerate(records[1:], 2)]
    assert want
    assert sorted(map(tuple, runs.read_landed_csv(spark, folder).collect())) == sorted(want)
