"""Intervals of the inflow rate."""

from __future__ import annotations

import numpy as np
import pytest

from loanlens.plans import inflow
from tests.builders import d, saved, snapshot, tables


def test_one_large_loan_widens_the_interval(spark):
    snaps = []
    for site in (10, 20, 30):  # a tenth of the balance goes overdue: in many small loans, or in one
        for k in range(400):
            loan, large = site * 1000 + k, site == 20 and k == 0
            snaps.append(snapshot(loan, site, d(4, 30), 0, 4000 if large else 100))
            if large or (site == 10 and k % 10 == 0):
                snaps.append(snapshot(loan, site, d(5, 5), 3, 4000 if large else 100))
    rows = {r.site_id: r for r in inflow.inflow_rate_interval(spark, saved(tables(spark, snapshots=snaps))).collect()}
    assert sorted(rows, key=str) == [10, 20, 30, None]
    assert (rows[10].loans, rows[10].overdue_loans, float(rows[10].rate_pct)) == (400, 40, 10.0)
    assert (rows[None].loans, rows[None].overdue_loans) == (1200, 41)
    spread = 1.96 * np.sqrt(0.1 * 0.9 / 400) * 100
    assert rows[10].rate_low == pytest.approx(10 - spread, abs=0.5) and rows[10].rate_high == pytest.approx(10 + spread, abs=0.5)
    assert rows[20].rate_low == 0 and rows[20].rate_high > 20
    assert rows[30].rate_pct is None and rows[30].rate_low is None and rows[30].rate_high is None
    assert rows[10].rate_low < rows[None].rate_high and rows[None].rate_low < float(rows[None].rate_pct) < rows[None].rate_high


def test_no_loans_still_give_a_row(spark):
    rows = inflow.inflow_rate_interval(spark, saved(tables(spark, snapshots=[snapshot(1, 10, d(4, 1), 0)]))).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, None, None, None)]
