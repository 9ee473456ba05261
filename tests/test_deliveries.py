"""Missing deliveries, entries that data gaps make up, and balances expected to default."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from loanlens.plans import history, migration, portfolio, quality, reconciliation, valuation
from tests.builders import d, saved, snapshot, tables


def test_missing_loans_day_by_day(spark, data_dir):
    root = f"{data_dir}/odd"
    days, sites = defaultdict(dict), defaultdict(lambda: [0, 0, 0, 0.0])
    for r in valuation.principal_daily_fx(spark, root).collect():
        days[r.deal_id, r.site_id][r.snapshot_date] = r.balance
    facts = {tuple(r)[:3] for r in spark.read.parquet(f"{root}/dpd_facts.parquet").where("dpd is not null").select("deal_id", "site_id", "snapshot_date").collect()}
    for (deal, site), own in days.items():
        day, balance = min(own), None
        while day <= max(own):
            row = sites[day, site]
            row[0] += 1
            if day in own:
                row[1] += 1
                balance = balance if own[day] is None else own[day]
            else:
                row[2] += (deal, site, day) in facts
                row[3] += float(balance or 0)
            day += timedelta(days=1)
    found = {(r.snapshot_date, r.site_id): tuple(r)[2:] for r in quality.site_delivery_check(spark, root).collect()}
    assert found.keys() == sites.keys()
    assert all(found[key][:3] == tuple(row[:3]) and found[key][3] == pytest.approx(row[3], abs=1e-4) for key, row in sites.items())
    missing = sum(r.days_missing for r in history.panel_gaps(spark, root).collect())
    assert sum(r[0] - r[1] for r in found.values()) == missing > 0


def test_entries_from_gaps_and_dips(spark):
    def loan(deal, *days):
        return [snapshot(deal, 10, day, dpd, major) for day, dpd, major in days]

    # Loan 1 dips to 0 for a day, so that it seems to enter 1+ and 31+ again in May. Loan 2 enters after a gap in its
    # rows, and loan 3 as it should. Loan 4 only seems to enter.
    snaps = loan(1, (d(4, 20), 20, 50), (d(5, 2), 0, 60), (d(5, 3), 33, 70)) + loan(2, (d(3, 31), 0, 10), (d(4, 20), 2, 20))
    snaps += loan(3, (d(3, 31), 0, 10), (d(4, 20), 1, 30), (d(5, 20), 31, 40)) + loan(4, (d(4, 16), 0, 5), (d(4, 17), 40, 5))
    root = saved(tables(spark, snapshots=snaps))
    rows = {r.deal_id: tuple(r)[2:] for r in reconciliation.migration_false_entries(spark, root).collect()}
    fifty, twenty, thirty, five = (Decimal(f"{x}.00") for x in (50, 20, 30, 5))
    assert rows == {
        1: (3, 2, 1, 31, fifty, "degraded", 1, None, fifty, "cured"),
        2: (1, 0, 1, None, twenty, "cured", 1, None, twenty, "cured"),
        3: (2, 0, 1, 31, thirty, "degraded", 1, 31, thirty, "degraded"),
        4: (2, 2, 31, None, five, "cured", None, None, Decimal("0.00"), "none"),
    }


def test_reported_columns_are_those_of_the_report(spark, data_dir):
    root, columns = f"{data_dir}/odd", ["deal_id", "site_id", "april_threshold", "may_threshold", "april_balance", "status"]
    rows = reconciliation.migration_false_entries(spark, root)
    report = migration.build_migration_report(migration.LoanTables(spark, root))
    assert sorted(map(str, rows.select(*columns).collect())) == sorted(map(str, report.select(*columns).collect()))
    assert rows.where("false_crossings = 0 and status != corrected_status").isEmpty()


def test_share_of_balances_that_default(spark):
    ends = (d(3, 31), d(4, 30), d(5, 31))
    # Half of the current balance rolls into 61-90 in a month, and all of that into 91+.
    history_of = {1: (0, 0, 0), 2: (0, 70, 95), 3: (0, 0, 0), 4: (0, 75, 200), 5: (None, None, 40)}
    snaps = [snapshot(deal, 10, day, dpd, 100) for deal, own in history_of.items() for day, dpd in zip(ends, own, strict=True) if dpd is not None]
    rows = {r.bucket: r for r in portfolio.expected_default_balance(spark, saved(tables(spark, snapshots=snaps)), months=2).collect()}
    # Current: 400 in March, of which 200 moved; 200 in April, of which none did. A third moves in a month.
    assert {b: (r.loans, r.balance, round(r.default_share, 6)) for b, r in rows.items()} == {
        "0": (2, 200, round(1 / 3, 6)), "91+": (2, 200, 1), "31-60": (1, 100, 0),
    }
    assert rows["0"].expected_default == pytest.approx(200 / 3)
