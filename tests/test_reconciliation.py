"""Hand-worked cases of the jobs that compare the reports and explain overdue balances."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from loanlens.plans import inflow, reconciliation
from tests.builders import d, saved, snapshot, tables


def history(loan: int, *days: tuple, site: int = 10) -> list[dict]:
    """Snapshot rows from ``(day, dpd, balance)``."""
    return [snapshot(loan, site, day, dpd, major) for day, dpd, major in days]


def test_cured_loans_that_stay_overdue(spark):
    snaps = history(1, (d(3, 31), 0, 100), (d(4, 20), 5, 100), (d(5, 10), 0, 100))
    # Loan 2 stays in the bucket that it entered in April.
    snaps += history(2, (d(3, 31), 0, 300), (d(4, 29), 1, 300), (d(5, 20), 22, 300))
    row = reconciliation.cured_loans_check(spark, saved(tables(spark, snapshots=snaps))).first()
    assert (row.cured_loans, row.current_loans, row.overdue_loans) == (2, 1, 1)
    assert (row.cured_balance, row.current_balance, row.confirmed_pct) == (400, 100, Decimal("25.00"))


def test_every_outcome_of_newly_overdue_loans(spark):
    ends = {1: (d(5, 5), 3), 2: (d(5, 28), 2)}
    snaps = [r for k, (day, dpd) in ends.items() for r in history(k, (d(4, 30), 0, 100), (day, dpd, 90))]
    # Loan 3 is new in May. Loan 4 is overdue by a fact on the day before its snapshot is.
    snaps += history(3, (d(5, 7), 1, 100)) + history(4, (d(4, 30), 0, 100), (d(5, 8), 0, 100), (d(5, 9), 1, 100))
    # Loan 5 is overdue by a fact only; loan 6's fact says current where the snapshot does not.
    snaps += history(5, (d(4, 30), 0, 100), (d(5, 8), 0, 100)) + history(6, (d(4, 30), 0, 100), (d(5, 8), 1, 100))
    facts = [(4, 10, d(5, 8), 1), (5, 10, d(5, 8), 1), (6, 10, d(5, 8), 0)]
    root = saved(tables(spark, snapshots=snaps, dpd_facts=facts))
    found = {r.deal_id: r for r in reconciliation.newly_overdue_reconciliation(spark, root).collect()}
    assert {k: r.outcome for k, r in found.items()} == {
        1: "same_day", 2: "after_window", 3: "outside_cohort", 4: "other_day", 5: "migration_only", 6: "inflow_only",
    }
    assert (found[1].inflow_date, found[1].inflow_balance, found[3].inflow_date) == (d(5, 5), 90.0, None)


def test_bridge_explains_every_loan_once(spark):
    a, b = d(3, 31), d(4, 30)
    snaps = history(1, (a, 5, 100), (b, 35, 80)) + history(2, (a, 0, 10), (b, 1, 20)) + history(3, (b, 9, 40))
    snaps += history(4, (a, 3, 7), (b, 0, 6)) + history(5, (a, 3, 9)) + history(6, (a, 0, 1), (b, 0, 1))
    root = saved(tables(spark, snapshots=snaps))
    rows = {r.month_end: r.asDict() for r in reconciliation.overdue_balance_bridge(spark, root).collect()}
    april = {"opening": 116, "newly_overdue": 20, "arrived": 40, "cured": -7, "departed": -9, "fx_effect": 0, "other_change": -20, "closing": 140}
    assert rows[b] == {"month_end": b, "site_id": 10} | april
    assert (rows[d(5, 31)]["opening"], rows[d(5, 31)]["departed"], rows[d(5, 31)]["closing"]) == (140, -140, 0)


def test_bridge_adds_up(spark, data_dir):
    moves = ("newly_overdue", "arrived", "cured", "departed", "fx_effect", "other_change")
    rows = reconciliation.overdue_balance_bridge(spark, f"{data_dir}/sf0.01").collect()
    assert any(r.fx_effect for r in rows)
    for r in rows:
        assert r.opening + sum(r[m] for m in moves) == pytest.approx(r.closing, abs=0.01)


def test_archive_replaces_only_the_month_that_is_run_again(spark):
    snaps = history(1, (d(3, 31), 0, 100), (d(4, 5), 2, 100)) + history(2, (d(4, 30), 0, 50), (d(5, 5), 2, 50))
    path = os.path.join(tempfile.mkdtemp(prefix="archive-test-"), "archive")
    inflow.inflow_report_archive(spark, saved(tables(spark, snapshots=snaps)), path=path)
    # Loan 2 is gone when May is run again.
    root = saved(tables(spark, snapshots=snaps[:2]))
    rows = inflow.inflow_report_archive(spark, root, (d(4, 30),), path).collect()
    assert sorted((r.base_date, r.sort_order, r.counterparty_name, r.inflow_rate_pct) for r in rows) == [
        (d(3, 31), 1, "Borrower 1", None),
        (d(3, 31), 2, "АПРЕЛЬ 2026 (355+356)", Decimal("100.00")),
        (d(4, 30), 2, "МАЙ 2026 (355+356)", None),
    ]
