"""Taking up new currencies, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxledger.functions.exprs import CATALOG_CSV_COLUMNS, OBS_CSV_COLUMNS
from fxledger.plans import jobs, onboarding
from fxledger.sources.tables import read_table

D = dt.date
NOW = dt.datetime(2024, 2, 1, 18)


def rows(spark, lead, columns, values):
    return spark.createDataFrame([(*head, *[named.get(c) for c in columns]) for head, named in values],
                                 f"{lead}, " + ", ".join(f"{c} string" for c in columns))


def test_new_currencies_are_registered_loaded_and_merged(spark, sf0001, tmp_path):
    def catalog(line_id, currency, key, title="t"):
        return (line_id,), {"CURRENCY": currency, "KEY": key, "TITLE": title}
    catalogue = rows(spark, "line_id long", CATALOG_CSV_COLUMNS, [
        catalog(1, "OLD", "K.OLD"), catalog(2, "NEW", "K.NEW"), catalog(3, "NEW", "K.NEW"), catalog(4, "BAD", "K.BAD"),
        catalog(5, "TWO", "K.1"), catalog(6, "TWO", "K.2"), catalog(7, "low", "K.low"), catalog(8, None, "K"), catalog(9, "HAS", "K.HAS")])

    def line(file_id, line_no, currency, day, value):
        return (file_id, line_no), {"KEY": f"K.{currency}", "CURRENCY": currency, "TIME_PERIOD": day, "OBS_VALUE": value, "OBS_STATUS": "A"}
    landed = rows(spark, "file_id long, line_no int", OBS_CSV_COLUMNS, [
        line(1, 2, "NEW", "2024-01-01", "1"), line(1, 3, "NEW", "2024-01-02", "2"), line(2, 2, "NEW", "2024-01-02", "4"),
        line(2, 3, "OLD", "2024-01-02", "9"), line(3, 2, "NEW", "2024-01-03", "n/a"), line(4, 2, "BAD", "n/a", "1"),
        line(5, 2, "HAS", "2024-01-05", "5"), line(6, 2, "OLD", "2024-01-05", "5")])
    files = spark.createDataFrame([(i, f"K.{c}", NOW + dt.timedelta(hours=i)) for i, c in enumerate(
        ["NEW", "NEW", "NEW", "BAD", "HAS", "OLD"], 1)], "file_id long, requested_key string, landed_at timestamp_ntz")

    # Start from small tables with the columns of the stored ones.
    def start(name, values):
        schema = read_table(spark, sf0001, name).schema
        table = spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    day = dt.datetime(2024, 1, 1)
    start("rate_series", [{"rate_series_id": 5, "currency": "OLD", "series_key": "K.OLD", "is_active": False}])
    start("currency_master", [{"currency_id": 1, "symbol": "OLD"}, {"currency_id": 2, "symbol": "HAS ", "is_active": "N"}])
    start("daily_rates", [{"rate_daily_id": 1, "currency": "OLD", "series_key": "K.OLD", "time_period": D(2024, 1, 1), "obs_value": Decimal(3)},
                          {"rate_daily_id": 2, "currency": "NEW", "series_key": "K.X", "time_period": D(2020, 1, 1), "obs_value": Decimal(3)}])
    start("currency_history", [{"history_id": 1, "currency_id": 2, "valid_from": day, "valid_to": day, "rate": Decimal(1)}])

    store = jobs.open_store(spark, str(tmp_path), [jobs.STORE, jobs.SERIES, jobs.CURRENCIES, jobs.HISTORY], "onboard")
    for _ in range(2):  # a repeated run changes nothing
        got = {r.currency: tuple(r)[1:] for r in onboarding.onboard_currencies(store, catalogue, landed, files, NOW, "me", "run").collect()}
        assert got == {"OLD": ("tracked", 1, D(2024, 1, 1), D(2024, 1, 1), 0), "NEW": ("loaded", 2, D(2024, 1, 1), D(2024, 1, 2), 2),
                       "BAD": ("no_file", 0, None, None, 0), "TWO": ("rejected", 0, None, None, 0), "low": ("rejected", 0, None, None, 0),
                       "HAS": ("loaded", 1, D(2024, 1, 5), D(2024, 1, 5), 2)}
    series = {r.currency: (r.rate_series_id, r.series_key, r.is_active) for r in store.read(jobs.SERIES).collect()}
    assert series == {"OLD": (5, "K.OLD", False), "BAD": (6, "K.BAD", True), "HAS": (7, "K.HAS", True), "NEW": (8, "K.NEW", True)}
    master = {r.symbol: (r.currency_id, r.is_active) for r in store.read(jobs.CURRENCIES).collect()}
    assert master == {"OLD": (1, None), "HAS ": (2, "N"), "BAD": (3, "O"), "NEW": (4, "O")}
    stored = {(r.currency, r.time_period.day): r.obs_value for r in store.read(jobs.STORE).where("currency = 'NEW'").collect()}
    assert stored == {("NEW", 1): 1, ("NEW", 2): 4}
    assert {r.file_id for r in store.read(jobs.QUARANTINE).collect()} == {3, 4}
    assert {r.line_id for r in store.read(jobs.CATALOG_REJECTS).collect()} == {7, 8}
