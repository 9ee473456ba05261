"""A panel extended day by day equals one built at once."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace
from datetime import timedelta

import pytest

from loanlens.config import MigrationConfig, Period
from loanlens.plans import migration, migration_daily, portfolio
from loanlens.plans.migration_daily import add_days, stored_panel
from tests.builders import d, saved, snapshot, tables

CFG = MigrationConfig()


def until(day):
    return replace(CFG, end=day, periods=(CFG.periods[0], Period("may", d(5, 1), max(day, d(5, 1)))))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def new_path():
    return os.path.join(tempfile.mkdtemp(prefix="panel-"), "panel")


def test_days_change_what_earlier_days_left_open(spark):
    snaps = [
        # Loan 1 has facts before its first day in scope, and a balance only on its second.
        snapshot(1, 10, d(3, 31), 2),
        snapshot(1, 10, d(4, 16), None, principal=None, principal_eq=None, overdue=None, overdue_eq=None),
        snapshot(1, 10, d(4, 17), 40, 700),
        # Loan 2 is never in scope within the window, loan 3 changes its borrower.
        snapshot(2, 10, d(3, 31), 5),
        snapshot(3, 10, d(4, 16), 0, counterparty_id=1),
        snapshot(3, 10, d(4, 18), 35, counterparty_id=2),
    ]
    facts = [(1, 10, d(4, 2), 1), (1, 10, d(4, 3), None), (2, 10, d(4, 2), 7), (4, 10, d(4, 2), 9), (3, 10, d(4, 17), 31)]
    given = tables(spark, snapshots=snaps, dpd_facts=facts, counterparties=[(1, 10, 8)], loan_request_dim=[(1, "Автокредит"), (3, "Микрокредит")])
    root, path = saved(given), new_path()
    for k in range(4):
        day = d(4, 15) + timedelta(days=k)
        for _ in range(2 if k == 2 else 1):  # the third day runs twice
            add_days(spark, root, path, day, CFG)
        assert rows(stored_panel(spark, root, path, CFG)) == rows(migration.loan_daily_panel(spark, root, until(day)))
    with pytest.raises(ValueError, match="later days"):
        add_days(spark, root, path, d(4, 15), CFG)


def test_daily_reports_of_a_folder(spark, data_dir):
    root, path = f"{data_dir}/odd", new_path()
    cfg = replace(CFG, end=d(5, 3), periods=(CFG.periods[0], Period("may", d(5, 1), d(5, 3))))
    found = migration_daily.migration_daily_run(spark, root, cfg, path).collect()
    for day in (d(5, 1), d(5, 3)):
        whole = migration.build_migration_report(migration.LoanTables(spark, root), until(day)).groupBy("status")
        wanted = {r[0]: tuple(r)[1:] for r in whole.agg({"*": "count", "april_balance": "sum", "may_balance": "sum"}).collect()}
        own = {r.status: r for r in found if r.report_day == day}
        assert {s: {r.loans, r.april_balance, r.may_balance} for s, r in own.items()} == {s: set(r) for s, r in wanted.items()}
    # The rest in one step ends with the same panel and totals as a full build.
    add_days(spark, root, path, CFG.end, CFG)
    assert rows(stored_panel(spark, root, path, CFG)) == rows(migration.loan_daily_panel(spark, root))


def test_inputs_are_read_once_for_all_missing_days(spark, monkeypatch):
    snaps = [snapshot(1, 10, d(3, 31) + timedelta(days=k), 10 * k, 700) for k in range(34)]
    root, path = saved(tables(spark, snapshots=snaps)), new_path()
    cfg = replace(CFG, end=d(5, 3), periods=(CFG.periods[0], Period("may", d(5, 1), d(5, 3))))
    add_days(spark, root, path, d(4, 20), cfg)
    reads, merged = [], migration_daily.pnl.merged_loan_days
    monkeypatch.setattr(migration_daily.pnl, "merged_loan_days", lambda *given: reads.append(given) or merged(*given))
    found = rows(migration_daily.migration_daily_run(spark, root, cfg, path).select("report_day", "loans"))
    assert found == [(d(5, 1), 1), (d(5, 2), 1), (d(5, 3), 1)]
    assert len(reads) == 1
