"""Approximate profiles stay within their stated distance of the exact values."""

from __future__ import annotations

import numpy as np

from fxledger.plans import runs
from fxledger.sources.tables import read_table


def test_distinct_counts(spark, folder):
    exact = {r.column_name: r for r in runs.column_profile(spark, folder).collect()}
    near = {r.column_name: r for r in runs.approx_column_profile(spark, folder).collect()}
    assert exact.keys() == near.keys()
    for name, r in exact.items():
        assert (near[name].column_type, near[name].n_missing, near[name].pct_missing) == (r.column_type, r.n_missing, r.pct_missing)
        assert abs(near[name].n_distinct - r.n_distinct) <= 0.05 * r.n_distinct + 1, name


def test_quantiles(spark, folder):
    exact = {r.variable: r for r in runs.numeric_summary(spark, folder).collect()}
    near = {r.variable: r for r in runs.approx_numeric_summary(spark, folder).collect()}
    assert exact.keys() == near.keys()
    history = read_table(spark, folder, "currency_history").toPandas()
    for name, r in near.items():
        assert (r.n_missing, r.p0, r.p100) == (exact[name].n_missing, exact[name].p0, exact[name].p100)
        values = np.sort(history[name].dropna().astype(float).to_numpy())
        for q, value in ((.25, r.p25), (.5, r.p50), (.75, r.p75)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert low <= high, f"{name}: {value} is no stored value"
            wanted = q * (len(values) - 1) + 1
            assert low - 0.01 * len(values) <= wanted <= high + 0.01 * len(values), name
