"""Golden cases of the inflow report."""

from __future__ import annotations

import pytest

from loanlens.config import InflowConfig
from loanlens.operators import inflow as inf
from tests.builders import d, snapshot, tables

CFG = InflowConfig()


@pytest.fixture(scope="module")
def parts(spark):
    snaps = [
        # N1: current, goes overdue on 7 May with a lower balance.
        snapshot(1, 10, d(4, 30), 0, 1000),
        snapshot(1, 10, d(5, 6), 0, 950),
        snapshot(1, 10, d(5, 7), 1, 900),
        snapshot(1, 10, d(5, 8), 0, 880),
        # N2: current all month.
        snapshot(2, 10, d(4, 30), 0, 3000),
        snapshot(2, 10, d(5, 10), 0, 2900),
        # N3: fact site; the snapshot says 9 days but there is no fact, so current.
        snapshot(3, 1158, d(4, 30), 9, 2000),
        snapshot(3, 1158, d(5, 31), 40, 1500),
        # N4: overdue on the base date.
        snapshot(4, 10, d(4, 30), 4, 5000),
        snapshot(4, 10, d(5, 2), 6, 5000),
        # N5: zero balance.
        snapshot(5, 10, d(4, 30), 0, 0),
        snapshot(5, 10, d(5, 2), 3, 100),
        # N6: head office.
        snapshot(6, 10, d(4, 30), 0, 7000, branch_id=1),
        snapshot(6, 10, d(5, 2), 3, 7000, branch_id=1),
        # N7: unknown commercial type, still in scope.
        snapshot(7, 10, d(4, 30), 0, 4000, commercial_type_id=99),
        # Out of scope: collateral sale.
        snapshot(8, 10, d(4, 30), 0, 6000, commercial_type_id=7),
    ]
    facts = [(3, 1158, d(5, 3), 1), (3, 1158, d(5, 4), 0)]
    t = tables(spark, snapshots=snaps, dpd_facts=facts)
    cohort = inf.current_cohort(
        t["snapshots"], t["dpd_facts"], t["fx_rates"], t["commercial_types"],
        t["loan_requests"], t["loan_types"], CFG,
    )
    exposures = inf.first_overdue(cohort, t["snapshots"], t["dpd_facts"], t["fx_rates"], CFG)
    return cohort, exposures


def test_cohort(parts):
    cohort, _ = parts
    got = {r["deal_id"]: r for r in cohort.collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[7]["commercial_type_label"] == "99-"


def test_report_rows_and_rate(parts):
    cohort, exposures = parts
    rows = inf.inflow_report(cohort, exposures, CFG).collect()
    assert [r["deal_id"] for r in rows] == [3, 1, None]
    assert rows[0]["first_overdue_date"] == d(5, 3) and rows[0]["entry_balance"] == pytest.approx(2000)
    assert rows[1]["first_overdue_date"] == d(5, 7) and rows[1]["entry_balance"] == pytest.approx(900)
    total = rows[2]
    assert total["sort_order"] == 2 and total["deal_no"] == CFG.total_caption
    assert total["denominator"] == pytest.approx(10000) and total["numerator"] == pytest.approx(2900)
    assert float(total["inflow_rate_pct"]) == pytest.approx(29.00)
    assert total["first_overdue_date"] == d(5, 31)


def test_total_row_present_without_inflow(spark):
    t = tables(spark, snapshots=[snapshot(1, 10, d(4, 30), 0, 100)])
    cohort = inf.current_cohort(
        t["snapshots"], t["dpd_facts"], t["fx_rates"], t["commercial_types"],
        t["loan_requests"], t["loan_types"], CFG,
    )
    exposures = inf.first_overdue(cohort, t["snapshots"], t["dpd_facts"], t["fx_rates"], CFG)
    rows = inf.inflow_report(cohort, exposures, CFG).collect()
    assert len(rows) == 1 and rows[0]["numerator"] is None and rows[0]["inflow_rate_pct"] is None
    assert rows[0]["denominator"] == pytest.approx(100)


def test_breakdowns_add_up(spark, data_dir):
    from loanlens.plans import inflow as jobs

    root = f"{data_dir}/odd"
    total = jobs.inflow_rate(spark, root).first()
    for job in (jobs.inflow_by_site, jobs.inflow_by_product, jobs.inflow_by_branch):
        parts = job(spark, root).collect()
        assert sum(r["numerator"] or 0 for r in parts) == pytest.approx(total["numerator"] or 0)
        assert sum(r["denominator"] or 0 for r in parts) == pytest.approx(total["denominator"] or 0)
    days = jobs.inflow_daily_cumulative(spark, root).collect()
    assert len(days) == 31
    assert days[-1]["cumulative_balance"] == pytest.approx(total["numerator"] or 0)


def test_details_sum_to_total_and_are_cohort_loans(spark, data_dir):
    from loanlens.plans import inflow as jobs

    root = f"{data_dir}/sf0.01"
    rows = jobs.inflow_report(spark, root).collect()
    details, total = rows[:-1], rows[-1]
    assert sum(r["entry_balance"] or 0 for r in details) == pytest.approx(total["numerator"])
    cohort = {r["deal_id"] for r in jobs.current_cohort(spark, root).collect()}
    assert {r["deal_id"] for r in details} <= cohort


def test_one_pass_series_equals_each_month_alone(spark, data_dir):
    from dataclasses import replace
    from datetime import date

    from loanlens.plans import inflow as jobs

    root = f"{data_dir}/odd"
    series = {r["base_date"]: r for r in jobs.inflow_rate_series(spark, root).collect()}
    windows = jobs.month_end_windows(date(2026, 3, 31), date(2026, 4, 30))
    assert sorted(series) == [w[0] for w in windows]
    for base, start, end in windows:
        alone = jobs.inflow_rate(spark, root, replace(CFG, base_date=base, start=start, end=end)).first()
        row = series[base]
        assert row["window_end"] == end
        assert row["denominator"] == pytest.approx(alone["denominator"])
        assert row["numerator"] == pytest.approx(alone["numerator"])
        assert row["inflow_rate_pct"] == alone["inflow_rate_pct"]


def test_scope_drops_missing_deal_type_or_branch(spark):
    from loanlens.config import Scope
    from loanlens.operators.scope import eligible_loans

    rows = [
        snapshot(1, 10, d(4, 30), 0),
        snapshot(2, 10, d(4, 30), 0, deal_type_id=None),
        snapshot(3, 10, d(4, 30), 0, branch_id=None),
        snapshot(4, 10, d(4, 30), 0, commercial_type_id=None),
        snapshot(5, 10, d(4, 30), 0, deal_type_id=400),
    ]
    t = tables(spark, snapshots=rows)
    got = {r["deal_id"]: r["commercial_type_label"] for r in eligible_loans(
        t["snapshots"], t["commercial_types"], Scope(), d(4, 30), d(4, 30)).collect()}
    assert got == {1: "2-Сельское хозяйство кредит, программа 26", 4: "-"}


def test_may_scan_rechecks_deal_type_only(spark):
    snaps = [
        snapshot(1, 10, d(4, 30), 0, 1000),
        # Moves to the head office in May: still counted.
        snapshot(1, 10, d(5, 3), 2, 800, branch_id=1),
        snapshot(2, 10, d(4, 30), 0, 1000),
        # Becomes another deal type in May: that row is not an entry.
        snapshot(2, 10, d(5, 3), 2, 700, deal_type_id=400),
        snapshot(2, 10, d(5, 9), 3, 600),
    ]
    t = tables(spark, snapshots=snaps)
    cohort = inf.current_cohort(
        t["snapshots"], t["dpd_facts"], t["fx_rates"], t["commercial_types"],
        t["loan_requests"], t["loan_types"], CFG,
    )
    got = {r["deal_id"]: r for r in inf.first_overdue(cohort, t["snapshots"], t["dpd_facts"], t["fx_rates"], CFG).collect()}
    assert got[1]["first_overdue_date"] == d(5, 3) and got[1]["entry_balance"] == pytest.approx(800)
    assert got[2]["first_overdue_date"] == d(5, 9) and got[2]["entry_balance"] == pytest.approx(600)


def test_rate_can_exceed_one_hundred(spark):
    snaps = [snapshot(1, 10, d(4, 30), 0, 100), snapshot(1, 10, d(5, 2), 1, 250)]
    t = tables(spark, snapshots=snaps)
    cohort = inf.current_cohort(
        t["snapshots"], t["dpd_facts"], t["fx_rates"], t["commercial_types"],
        t["loan_requests"], t["loan_types"], CFG,
    )
    exposures = inf.first_overdue(cohort, t["snapshots"], t["dpd_facts"], t["fx_rates"], CFG)
    assert float(inf.inflow_totals(cohort, exposures).first()["inflow_rate_pct"]) == pytest.approx(250.00)
