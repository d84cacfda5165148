"""Rate anomaly scores against a direct pandas computation on a series
built here, crossing year ends and with gaps, a zero and a spike."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from fxledger.operators.anomalies import rate_anomalies

OBS = ("rate_daily_id bigint, currency string, time_period date, series_key string, "
       "obs_value decimal(18,6), obs_status string")


def brute_force(rows, lookback=30, jump=0.05, z=4.0, min_points=5):
    df = pd.DataFrame(rows, columns=["id", "day", "v"]).sort_values(["day", "id"])
    df = df[df["v"].notna()].reset_index(drop=True)
    out = {}
    for i, r in df.iterrows():
        prev = df.loc[i - 1, "v"] if i > 0 else None
        window = df[(df["day"] < r["day"]) & (df["day"] >= r["day"] - dt.timedelta(days=lookback))]["v"]
        mean = window.mean() if len(window) else None
        sd = window.std(ddof=1) if len(window) > 1 else None
        change = (r["v"] / prev - 1) if prev not in (None, 0) else None
        score = (r["v"] - mean) / sd if len(window) >= min_points and sd and sd > 0 else None
        label = ("zero" if r["v"] == 0 else "jump" if change is not None and abs(change) > jump
                 else "outlier" if score is not None and abs(score) > z else None)
        out[r["day"]] = (prev, change, score, label)
    return out


def test_scores_match_direct_computation(spark):
    start = dt.date(2022, 11, 20)
    rows = []
    for i in range(120):
        day = start + dt.timedelta(days=i)
        if day.weekday() >= 5 or i in (40, 41, 42, 43, 44, 45, 46, 47, 48, 49, 50):
            continue
        v = 1.0 + 0.001 * (i % 7)
        if i == 60:
            v = 0.0
        if i == 80:
            v = 1.3
        rows.append((i, day, v))
    rows.append((999, start + dt.timedelta(days=10), None))
    data = [(i, "AAA", d, "EXR.D.AAA.EUR.SP00.A", None if v is None else Decimal(str(v)), "A") for i, d, v in rows]
    got = {r["time_period"]: r for r in rate_anomalies(spark.createDataFrame(data, OBS)).collect()}
    want = brute_force([(i, d, v) for i, d, v in rows])
    assert set(got) == set(want)
    for day, (prev, change, score, label) in want.items():
        r = got[day]
        assert r["prev_value"] == pytest.approx(prev), day
        assert (r["pct_change"] is None) == (change is None) and (change is None or r["pct_change"] == pytest.approx(change))
        assert (r["zscore"] is None) == (score is None) and (score is None or r["zscore"] == pytest.approx(score))
        assert r["anomaly"] == label, day
    assert {r["anomaly"] for r in got.values()} >= {"zero", "jump"}
