"""Golden cases of the migration panel and report."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.config import MigrationConfig
from loanlens.operators import panel as pnl
from loanlens.operators.migration import migration_report
from loanlens.plans import migration as jobs
from loanlens.plans.portfolio import cure_rate_report
from loanlens.sources.tables import LoanTables
from tests.builders import d, saved, snapshot, tables

CFG = MigrationConfig()


def rows_of(deal: int, spec: str, site: int = 10) -> list[dict]:
    """Snapshot rows from ``"MM-DD:dpd, ..."``."""
    out = []
    for item in spec.split(","):
        day, dpd = item.strip().split(":")
        month, dom = day.split("-")
        out.append(snapshot(deal, site, d(int(month), int(dom)), int(dpd), major=1000.0 + deal))
    return out


CASES = {
    1: ("03-31:0, 04-10:1, 05-10:31", 1, 31, "degraded"),
    2: ("03-31:0, 04-10:1, 04-20:0", 1, None, "cured"),
    3: ("03-31:0, 05-05:1", None, 1, "second_period_only"),
    4: ("03-31:0, 04-10:1, 04-20:0, 05-05:1", 1, 1, "other"),
    5: ("03-31:180, 04-01:181, 05-26:236", 181, None, "cured"),
    6: ("04-01:95", 91, None, "cured"),
    7: ("03-31:0, 04-28:1, 05-26:29, 05-28:31", 1, None, "cured"),
    8: ("03-31:200, 04-01:201", None, None, None),
    9: ("03-31:0, 04-10:1, 05-10:65", 1, 61, "other"),
    10: ("03-31:0, 04-05:1, 04-08:0, 04-20:1", 1, None, "cured"),
    11: ("03-31:0, 04-10:0", 1, None, "cured"),
}


@pytest.fixture(scope="module")
def report(spark):
    snaps = [r for deal, (spec, *_) in CASES.items() for r in rows_of(deal, spec)]
    # Case 11: the facts mart says 5 days overdue where the snapshot says 0.
    facts = [(11, 10, d(4, 10), 5)]
    t = tables(spark, snapshots=snaps, dpd_facts=facts)
    out = migration_report(
        t["snapshots"], t["dpd_facts"], t["legacy_balances"], t["fx_rates"],
        t["commercial_types"], t["loan_request_dim"], t["counterparties"], CFG,
    )
    return {r["deal_id"]: r for r in out.collect()}


@pytest.mark.parametrize("deal", sorted(CASES))
def test_migration_cases(report, deal):
    _, april, may, status = CASES[deal]
    if status is None:
        assert deal not in report
        return
    row = report[deal]
    assert (row["april_threshold"], row["may_threshold"], row["status"]) == (april, may, status)


def test_entry_details(report):
    assert report[10]["april_entry_date"] == d(4, 5)
    assert report[11]["april_dpd"] == 5
    assert report[1]["april_bucket"] == "1-30" and report[1]["may_bucket"] == "31-60"
    assert report[3]["april_balance"] == 0 and report[3]["april_entry_date"] is None
    assert float(report[1]["may_balance"]) == pytest.approx(1001.0)


def test_fill_carries_earlier_then_later_values(spark):
    rows = spark.createDataFrame(
        [(1, 1, d(4, k + 1), v) for k, v in enumerate([None, 10.0, None, 30.0, None])],
        "deal_id long, site_id int, snapshot_date date, balance double",
    )
    got = rows.select("snapshot_date", pnl.filled("balance").alias("f")).orderBy("snapshot_date").collect()
    assert [r.f for r in got] == [10.0, 10.0, 10.0, 30.0, 30.0]


def test_latest_counterparty_type_is_last_known(spark):
    snaps = [
        snapshot(1, 10, d(4, 1), 0, counterparty_id=100),
        snapshot(1, 10, d(4, 2), 0, counterparty_id=200),
        snapshot(1, 10, d(4, 3), 0, counterparty_id=300),
        snapshot(1, 10, d(4, 4), 0, counterparty_id=400),
    ]
    # Borrowers 200 and 300 have types; 100 and 400 do not.
    cps = [(100, 10, None), (200, 10, 8), (300, 10, 11)]
    t = tables(spark, snapshots=snaps, counterparties=cps, loan_request_dim=[(1, "Микрокредит")])
    panel = pnl.build_panel(
        t["snapshots"], t["dpd_facts"], t["legacy_balances"], t["fx_rates"], t["commercial_types"], CFG
    )
    row = pnl.latest_attributes(panel, t["loan_request_dim"], t["counterparties"]).first()
    assert (row["loan_type_name"], row["counterparty_type"]) == ("Микрокредит", "11")


def test_reconcile_sources_and_fact_only_scope(spark):
    snaps = rows_of(1, "03-31:0, 04-10:2") + [snapshot(2, 10, d(4, 10), 0, branch_id=1)]
    # Loan 1: fact-only day with missing dpd; loan 2 is out of scope, so its facts are dropped.
    facts = [(1, 10, d(4, 11), None), (1, 10, d(4, 10), 3), (2, 10, d(4, 10), 4), (1, 10, d(4, 12), 7)]
    t = tables(spark, snapshots=snaps, dpd_facts=facts)
    panel = pnl.build_panel(
        t["snapshots"], t["dpd_facts"], t["legacy_balances"], t["fx_rates"], t["commercial_types"], CFG
    )
    got = {(r.deal_id, r.snapshot_date): (r.dpd, r.source, r.prev_dpd) for r in panel.collect()}
    assert got == {
        (1, d(3, 31)): (0, "seed", None),
        (1, d(4, 10)): (3, "both", 0),
        (1, d(4, 11)): (None, "fact", 3),
        (1, d(4, 12)): (7, "fact", None),
    }


def test_peak_from_panel_equals_peak_from_first_entries(spark, data_dir):
    t = LoanTables(spark, f"{data_dir}/sf0.01")
    panel = pnl.build_panel(t.snapshots, t.dpd_facts, t.legacy_balances, t.fx_rates, t.commercial_types, CFG)
    fused = pnl.peak_entries_by_loan(panel, CFG)
    stepwise = pnl.peak_entry_pivot(pnl.first_entries(pnl.threshold_crossings(panel, CFG), CFG), CFG)
    assert fused.count() == stepwise.count()
    assert fused.exceptAll(stepwise).count() == 0


def test_one_row_per_loan_and_unchanged_known_balances(spark, data_dir):
    root = f"{data_dir}/odd"
    report = jobs.migration_report(spark, root, check_keys=False)
    assert report.count() == report.select("deal_id", "site_id").distinct().count()
    panel = jobs.panel_of(LoanTables(spark, root), CFG)
    changed = panel.filter(F.col("balance").isNotNull() & (F.col("balance") != F.col("filled_balance")))
    assert changed.count() == 0
    repeated = panel.groupBy("deal_id", "site_id", "snapshot_date").count().filter("count > 1")
    assert repeated.count() == 0


def test_panel_table_rerun_replaces_the_window(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    path = os.path.join(tempfile.mkdtemp(prefix="panel-test-"), "panel")
    first = jobs.loan_daily_panel(spark, root, path=path).count()
    again = jobs.loan_daily_panel(spark, root, path=path)
    assert again.count() == first
    assert again.select("deal_id", "site_id", "snapshot_date").distinct().count() == first
    days = {r[0] for r in again.select("snapshot_date").distinct().collect()}
    assert min(days) == CFG.seed_date and max(days) <= CFG.end
    assert len(os.listdir(path)) >= len(days)


def test_panel_rerun_drops_days_that_the_input_lost(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="panel-test-"), "panel")
    rows = rows_of(1, "03-31:0, 04-10:2, 04-11:3")
    jobs.loan_daily_panel(spark, saved(tables(spark, snapshots=rows)), path=path)
    again = jobs.loan_daily_panel(spark, saved(tables(spark, snapshots=rows[:2])), path=path)
    assert {r.snapshot_date for r in again.collect()} == {d(3, 31), d(4, 10)}


def test_window_facts_and_opening_state(spark):
    snaps = rows_of(1, "03-31:5, 04-10:2") + [snapshot(2, 10, d(3, 31), None), snapshot(3, 10, d(4, 1), 0, branch_id=1)]
    facts = [(1, 10, d(3, 31), 9), (1, 10, d(4, 12), None), (1, 10, d(4, 12), None), (2, 10, d(4, 1), 1), (3, 10, d(4, 1), 1)]
    root = saved(tables(spark, snapshots=snaps, dpd_facts=facts))
    # Loan 2 has no window day in scope; loan 3 belongs to the head office.
    assert [tuple(r) for r in jobs.scoped_dpd_facts(spark, root).collect()] == [(1, 10, d(4, 12), None)]
    opening = {r.deal_id: (r.snapshot_date, r.dpd) for r in jobs.opening_state(spark, root).collect()}
    assert opening == {1: (d(3, 31), 9), 2: (d(3, 31), 0)}


def test_balance_weighted_cure_rates(spark):
    # In April all three loans enter 1-30; in May one goes on to 31-60, one cures and one enters 91-120.
    snaps = []
    for loan, may, major in ((1, 40, 100.0), (2, 0, 200.0), (3, 95, 500.0)):
        snaps += [snapshot(loan, 10, day, dpd, major) for day, dpd in ((d(3, 31), 0), (d(4, 20), 5), (d(5, 10), may))]
    rows = cure_rate_report(spark, saved(tables(spark, snapshots=snaps))).collect()
    assert [(r.loans, r.april_balance, r.degraded_balance, r.cured_balance) for r in rows] == [(3, 800, 100, 200)]
    assert (rows[0].degradation_rate_pct, rows[0].cure_rate_pct) == (Decimal("12.50"), Decimal("25.00"))


def test_report_counts_repeated_and_conflicting_keys(spark):
    rows = rows_of(1, "03-31:0, 04-10:2") + rows_of(1, "04-10:2") + rows_of(2, "04-10:2, 04-10:3, 06-01:1, 06-01:1")
    path = os.path.join(tempfile.mkdtemp(prefix="report-test-"), "report")
    jobs.migration_report(spark, saved(tables(spark, snapshots=rows)), path=path)
    counts = {r.table: r for r in spark.read.parquet(f"{path}-input-keys").collect()}
    found = counts["snapshots"]
    assert (found.rows, found.repeated_rows, found.conflicting_keys) == (5, 1, 1)
