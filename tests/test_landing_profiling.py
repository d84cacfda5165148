"""Landed-line rules, code-list shredding, profiling and exact quantiles, on
rows built here."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxledger.functions import quantiles
from fxledger.functions.exprs import OBS_CSV_COLUMNS
from fxledger.sources import landed, reference

LANDED_SCHEMA = "file_id bigint, line_no int, " + ", ".join(f"{c} string" for c in OBS_CSV_COLUMNS)
SERIES = "rate_series_id bigint, currency string, series_key string, is_active boolean"


def line(file_id, line_no, **kw):
    base = {c: "" for c in OBS_CSV_COLUMNS}
    base.update(KEY="EXR.D.AAA.EUR.SP00.A", FREQ="D", CURRENCY="AAA", TIME_PERIOD="2024-01-02",
                OBS_VALUE="1.5", OBS_STATUS="A", DECIMALS="4", UNIT_MULT="0")
    base.update(kw)
    return (file_id, line_no, *[base[c] for c in OBS_CSV_COLUMNS])


def test_line_rules_in_order(spark):
    rows = [
        line(1, 2),
        line(1, 3, KEY="EXR.D.AAA.EUR.SP00.AXX", TIME_PERIOD="2024-01-03"),  # width (21 characters)
        line(1, 4, CURRENCY="aaa", TIME_PERIOD="2024-01-05"),     # currency (case matters)
        line(1, 5, TIME_PERIOD="2023-02-30"),                     # date (key unique in file)
        line(1, 6, TIME_PERIOD="2024-01-07", OBS_VALUE="1,5"),    # number
        line(1, 7, TIME_PERIOD="2024-01-08", OBS_VALUE="1.1234567"),  # number: 7 decimals
        line(1, 8, TIME_PERIOD="2024-01-09", OBS_VALUE=""),       # empty value is fine
        line(1, 9, TIME_PERIOD="2024-01-09"),                     # duplicate of line 8's key
        line(1, 9, TIME_PERIOD="2024-01-09"),                     # landed twice: counts once
    ]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    series = spark.createDataFrame([(1, "AAA", "EXR.D.AAA.EUR.SP00.A", True)], SERIES)
    parsed = {r["line_no"]: r for r in landed.parse_landed_observations(df, series).collect()}
    assert len(parsed) == 8
    assert [parsed[i]["error"] for i in range(2, 10)] == [
        None, "width", "currency", "date", "number", "number", "duplicate", "duplicate"]
    assert parsed[2]["obs_value"] == Decimal("1.5") and parsed[8]["obs_value"] is None
    files = spark.createDataFrame([(1,), (2,)], "file_id bigint")
    v = {r["file_id"]: r for r in landed.validate_landed_files(files, df, series).collect()}
    assert (v[1]["n_lines"], v[1]["n_bad_lines"], v[1]["first_error"], v[1]["is_valid"]) == (8, 7, "width", False)
    assert (v[2]["n_lines"], v[2]["is_valid"]) == (0, True)


def test_codelist_first_name_and_prefix_codes(spark):
    # A made-up code list for the test.
    body = ('<?xml version="1.0"?>\r\n<mes:Structure xmlns:mes="urn:m" xmlns:str="urn:s" xmlns:com="urn:c">'
            '<mes:Structures><str:Codelists><str:Codelist id="CL_CURRENCY">'
            '<str:Code id="USD"><com:Name xml:lang="fr">Dollar &amp; co</com:Name>'
            '<com:Name xml:lang="en">US dollar</com:Name></str:Code>'
            '<str:Code id="_T"><com:Name xml:lang="en">All</com:Name></str:Code>'
            '<str:Code id="ABCD"><com:Name xml:lang="en">Long id</com:Name></str:Code>'
            '</str:Codelist><str:Codelist id="CL_OTHER"><str:Code id="DDD"><com:Name>Ignored</com:Name>'
            '</str:Code></str:Codelist></str:Codelists></mes:Structures></mes:Structure>')
    docs = spark.createDataFrame([(1, "a.xml", None, body)], "doc_id bigint, file_name string, "
                                                              "fetched_at timestamp_ntz, body string")
    got = {r["currency_code"]: r["currency_name"] for r in reference.load_currency_codes(docs).collect()}
    assert got == {"USD": "Dollar & co", "ABC": "Long id"}


def test_exact_quantiles_by_refinement(spark, monkeypatch):
    random.seed(7)
    values = [random.choice([1.0, 2.0, 2.0, 3.5]) * random.randint(1, 50) for _ in range(3001)] + [1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    monkeypatch.setattr(quantiles, "BUCKETS", 16)
    out = {r["q"]: r["quantile"] for r in quantiles.exact_quantiles(
        df.select(F.lit("x").alias("variable"), F.col("x").alias("value")), "variable", "value",
        [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    expect = np.quantile(np.array(values), [0.0, 0.25, 0.5, 0.75, 1.0])
    assert [out[q] for q in (0.0, 0.25, 0.5, 0.75, 1.0)] == pytest.approx(list(expect))


def test_exact_quantiles_of_infinite_and_undefined_values(spark):
    values = [float("-inf"), -1e308, 1.0, 2.0, 1e308, float("inf"), float("nan")]
    df = spark.createDataFrame([("x", v) for v in values], "variable string, value double")
    found = quantiles.order_statistics(df.toDF("g", "v"), [("x", rank) for rank in range(1, 8)])
    assert [str(found["x", rank]) for rank in range(1, 8)] == [str(v) for v in values]
