"""Cases in which input is missing: empty months, other time zones, unknown days past due."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loanlens.operators.features import loan_day_features, with_future_label
from loanlens.plans import history, inflow, models
from loanlens.sources.tables import LoanTables
from tests.builders import d, saved, snapshot, tables


def test_month_without_a_cohort_has_a_row(spark):
    snaps = [snapshot(1, 10, d(4, 30), 0), snapshot(1, 10, d(5, 5), 3)]
    rows = inflow.inflow_rate_series(spark, saved(tables(spark, snapshots=snaps))).collect()
    assert [(r.base_date, r.window_end, r.denominator) for r in rows] == [
        (d(3, 31), d(4, 30), None),
        (d(4, 30), d(5, 31), 1000.0),
    ]


def test_inflow_by_site_and_branch(spark):
    snaps = [snapshot(k, 10 + k % 2, d(4, 30), 0, 100.0 * k, branch_id=5 + k) for k in (1, 2, 3)]
    snaps += [snapshot(3, 11, d(5, 4), 1, 150.0), snapshot(2, 10, d(5, 4), 0, 150.0)]
    root = saved(tables(spark, snapshots=snaps))
    sites = {r.site_id: (r.loans, r.overdue_loans, r.denominator, r.numerator) for r in inflow.inflow_by_site(spark, root).collect()}
    assert sites == {10: (1, 0, 200.0, None), 11: (2, 1, 400.0, 150.0)}
    branches = {r.branch_id: r.rate_pct for r in inflow.inflow_by_branch(spark, root).collect()}
    assert branches[8] == 50 and branches[6] is branches[7] is None


def test_delay_is_the_same_in_every_time_zone(spark):
    loaded = datetime.fromisoformat("2026-04-02T06:00:00+00:00")
    root = saved(tables(spark, snapshots=[snapshot(1, 10, d(4, 1), 0, loaded_at=loaded)]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    for name in ("UTC", "Asia/Tashkent"):
        spark.conf.set("spark.sql.session.timeZone", name)
        try:
            assert history.late_arrival_report(spark, root).first().max_delay_hours == 30
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)


def test_unknown_dpd_is_neither_cured_nor_current(spark):
    snaps = [snapshot(1, 10, d(4, 1), 5), snapshot(1, 10, d(4, 2), None), snapshot(2, 10, d(4, 1), 5), snapshot(2, 10, d(4, 2), 0)]
    t = tables(spark, snapshots=snaps)
    features = loan_day_features(t["snapshots"], t["dpd_facts"], t["loan_request_dim"], t["counterparties"])
    rows = with_future_label(features, F.col("dpd") == 0, 30, "cured").collect()
    assert {(r.deal_id, r.snapshot_date.day): (r.dpd, r.cured) for r in rows} == {
        (1, 1): (5, None),
        (1, 2): (None, None),
        (2, 1): (5, 1.0),
        (2, 2): (0, None),
    }


def test_model_rows_are_shared_by_more_tasks_as_the_table_grows(spark, tmp_path, monkeypatch):
    snaps = [snapshot(loan, 10, d(4, day), loan % 3) for loan in range(40) for day in range(1, 5)]
    t = tables(spark, snapshots=snaps)
    t["snapshots"].write.parquet(f"{tmp_path}/snapshots.parquet")
    stored = LoanTables(spark, str(tmp_path))
    assert models._tasks(stored) is None
    monkeypatch.setattr(models, "TASK_BYTES", stored.stored_bytes("snapshots") // 9)
    tasks = models._tasks(stored)
    features = loan_day_features(stored.snapshots, t["dpd_facts"], t["loan_request_dim"], t["counterparties"], partitions=tasks)
    assert features.count() == 160
    assert features.rdd.getNumPartitions() == tasks >= 9
