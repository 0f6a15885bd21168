"""Return correlations against a plain computation per pair."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tidemark.plans.correlation import return_correlation


@pytest.mark.parametrize("per_block", [2, 256])
def test_correlations_match_brute_force(spark, per_block):
    rng, rows, series = random.Random(8), [], {}
    for t in range(9):
        price, before = 50.0, None
        for d in range(rng.choice([3, 90, 200])):
            if rng.random() < 0.2:
                continue
            price = 0.0 if rng.random() < 0.02 else max(price, 1) * (1 + rng.uniform(-0.05, 0.05)) if t else 2.0 ** len(rows)
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            rows.append((f"T{t}", day, None if rng.random() < 0.05 else price))
            if rows[-1][2] is None:
                continue
            if before:
                series.setdefault(f"T{t}", {})[day] = price / before - 1
            before = price
    got = {(r.ticker_a, r.ticker_b): r for r in return_correlation(spark.createDataFrame(rows, "ticker string, day date, close double"), per_block).collect()}
    expected = 0
    for a in series:
        for b in series:
            days = sorted(series[a].keys() & series[b].keys())
            if a >= b or not days:
                continue
            expected += 1
            x, y = (np.array([series[t][d] for d in days]) for t in (a, b))
            row = got[a, b]
            assert row.common_days == len(days)
            if len(days) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
                assert row.correlation is None
            else:
                assert row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert len(got) == expected > 20


def test_a_pair_leaves_its_task_as_its_result(spark):
    """Sums per pair and stretch of days are not rows: their number would grow with the square of the tickers, times the days."""
    rows = [("A", dt.date(2024, 1, 1), 1.0), ("B", dt.date(2024, 1, 1), 2.0)]
    result = return_correlation(spark.createDataFrame(rows, "ticker string, day date, close double"))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("FlatMapGroupsInArrow")
