"""Readers of landed files, on small files written by the test (made-up
rates and names)."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from fxledger.functions.exprs import CATALOG_CSV_COLUMNS, OBS_CSV_COLUMNS
from fxledger.sources import files

SERIES = "rate_series_id bigint, currency string, series_key string, is_active boolean"


def _csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(",".join(header) + "\r\n")
        for r in rows:
            f.write(",".join(r) + "\r\n")
    return path


def _obs_row(day, value, key="EXR.D.AAA.EUR.SP00.A"):
    base = {c: "" for c in OBS_CSV_COLUMNS}
    base.update(KEY=key, FREQ="D", CURRENCY="AAA", TIME_PERIOD=day, OBS_VALUE=value, OBS_STATUS="A",
                TITLE='"Made-up rate, daily"')
    return [base[c] for c in OBS_CSV_COLUMNS]


def test_read_observations_types_and_rules(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _csv(folder, "a.csv", OBS_CSV_COLUMNS, [_obs_row("2024-01-02", "1.5"), _obs_row("2024-01-03", "")])
    series = spark.createDataFrame([(1, "AAA", "EXR.D.AAA.EUR.SP00.A", True)], SERIES)
    rows = {r["time_period"].day: r for r in files.read_observations(spark, folder + "/a.csv", series).collect()}
    assert rows[2]["obs_value"] == Decimal("1.5") and rows[3]["obs_value"] is None
    assert rows[2]["title"] == "Made-up rate, daily"
    zero = files.read_observations(spark, folder + "/a.csv", series, retain_nulls=False).collect()
    assert sorted(r["obs_value"] for r in zero) == [Decimal("0"), Decimal("1.5")]
    _csv(folder, "b.csv", OBS_CSV_COLUMNS, [_obs_row("2024-01-02", "\"1,5\"")])
    with pytest.raises(ValueError):
        files.read_observations(spark, folder + "/b.csv", series)


def test_read_catalog_and_codelist(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = {c: "" for c in CATALOG_CSV_COLUMNS}
    row.update(KEY="EXR.D.AAA.EUR.SP00.A", CURRENCY="AAA", TITLE="Made-up", TITLE_COMPL="Made-up per euro")
    _csv(folder, "cat.csv", CATALOG_CSV_COLUMNS, [[row[c] for c in CATALOG_CSV_COLUMNS]])
    cat = files.read_series_catalog(spark, folder + "/cat.csv").collect()
    assert [(r["currency"], r["title"]) for r in cat] == [("AAA", "Made-up")]
    with open(os.path.join(folder, "codes.xml"), "w") as f:
        f.write('<mes:Structure xmlns:mes="urn:m" xmlns:str="urn:s" xmlns:com="urn:c"><mes:Structures>'
                '<str:Codelists><str:Codelist id="CL_CURRENCY"><str:Code id="AAA"><com:Name xml:lang="en">'
                'Made-up unit</com:Name></str:Code></str:Codelist></str:Codelists></mes:Structures></mes:Structure>')
    codes = files.read_currency_codelist(spark, folder + "/codes.xml").collect()
    assert [(r["currency_code"], r["currency_name"]) for r in codes] == [("AAA", "Made-up unit")]
