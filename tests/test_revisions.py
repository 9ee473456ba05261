"""What late deliveries change: the inflow rate day by day, and a loan's known borrower type."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loanlens.plans import inflow, valuation
from loanlens.sources.tables import read_table
from tests.builders import d, saved, snapshot, tables


def loaded(day: date, hour: int = 9) -> datetime:
    return datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def test_late_rows_revise_the_rate(spark):
    snaps = [
        snapshot(1, 10, d(4, 30), 0, 1000, loaded_at=loaded(d(5, 1))),
        snapshot(1, 10, d(5, 7), 3, 800, loaded_at=loaded(d(5, 8))),
        # Arrives late and moves the first overdue day forward.
        snapshot(1, 10, d(5, 5), 1, 900, loaded_at=loaded(d(5, 12), 23)),
        # In the cohort only from 10 May, though overdue since the 3rd; the balance of its entry is missing.
        snapshot(2, 10, d(4, 30), 0, 3000, loaded_at=loaded(d(5, 10))),
        snapshot(2, 10, d(5, 3), 2, 2500, loaded_at=loaded(d(5, 4))),
        snapshot(3, 1158, d(4, 30), 9, 500, loaded_at=loaded(d(5, 1), 0)),
    ]
    root = saved(tables(spark, snapshots=snaps, dpd_facts=[(3, 1158, d(5, 20), 1), (3, 1158, d(5, 21), 2)]))
    rows = {r.as_of: r for r in inflow.inflow_rate_revisions(spark, root).collect()}
    assert sorted(rows) == [d(5, 1) + timedelta(k) for k in range(46)]
    found = {day: (r.entered_loans, r.denominator, r.numerator) for day, r in rows.items()}
    assert found[d(5, 1)] == found[d(5, 7)] == (0, 1500, None)
    assert found[d(5, 8)] == (1, 1500, 800)
    assert found[d(5, 10)] == found[d(5, 11)] == (2, 4500, 3300)
    assert found[d(5, 12)] == found[d(5, 20)] == (2, 4500, 3400)
    assert found[d(5, 21)] == found[d(6, 15)] == (3, 4500, 3900)
    assert float(rows[d(6, 15)].inflow_rate_pct) == pytest.approx(86.67)


def test_each_day_equals_a_run_over_what_was_loaded(spark, data_dir):
    root = f"{data_dir}/odd"
    revisions = {r.as_of: r for r in inflow.inflow_rate_revisions(spark, root).collect()}
    for day in (d(5, 1), d(5, 13), d(6, 15)):
        given = {n: read_table(spark, root, n) for n in ("snapshots", "dpd_facts", "fx_rates", "commercial_types", "loan_requests", "loan_types")}
        given["snapshots"] = given["snapshots"].where(F.unix_seconds("loaded_at") < loaded(day + timedelta(1), 0).timestamp())
        given["dpd_facts"] = given["dpd_facts"].where(F.col("snapshot_date") < day)
        row = inflow.inflow_rate(spark, saved(given)).first()
        assert tuple(revisions[day])[2:] == pytest.approx(tuple(row))


def test_later_rows_without_a_known_type_keep_the_earlier_one(spark):
    snaps = [snapshot(deal, 10, d(4, 1), 0, counterparty_id=1) for deal in (1, 2, 3, 4)]
    # A missing borrower, one that is not listed, and one without a type; the fourth has a newer type.
    snaps += [snapshot(deal, 10, d(4, 2), 0, counterparty_id=b) for deal, b in ((1, None), (2, 99), (3, 2), (4, 3))]
    given = tables(spark, snapshots=snaps, counterparties=[(1, 10, 8), (2, 10, None), (3, 10, 11)], loan_request_dim=[(k, "Микрокредит") for k in (1, 2, 3, 4)])
    found = {r.deal_id: (r.counterparty_type, r.product_group) for r in valuation.product_group(spark, saved(given)).collect()}
    assert found == dict.fromkeys((1, 2, 3), ("8", "Микрокредит (ФЛ)")) | {4: ("11", "Микрокредит ИП")}
