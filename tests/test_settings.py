"""Reports for other months, and inputs from the session's catalog."""

from __future__ import annotations

import tempfile

from loanlens.__main__ import jobs, month_settings
from loanlens.config import InflowConfig, MigrationConfig
from loanlens.operators.scope import with_counterparty_type
from loanlens.plans import inflow, migration
from loanlens.sources.tables import SCHEMAS
from tests.builders import d, saved, snapshot, tables


def test_default_periods_are_those_of_may():
    assert InflowConfig.for_month(d(5, 1)) == InflowConfig()
    assert MigrationConfig.for_month(d(5, 1), d(5, 26)) == MigrationConfig()


def test_another_month_has_its_own_caption(spark):
    snaps = [snapshot(1, 10, d(5, 31), 0), snapshot(1, 10, d(6, 5), 3)]
    settings = month_settings(jobs()["inflow_report"], d(6, 1))
    rows = inflow.inflow_report(spark, saved(tables(spark, snapshots=snaps)), **settings).collect()
    assert [r.counterparty_name for r in rows] == ["Borrower 1", "ИЮНЬ 2026 (355+356)"]
    assert InflowConfig(end=d(6, 15)).period_caption == "01.05.2026–15.06.2026 (355+356)"


def test_migration_of_another_month_names_its_columns(spark):
    snaps = [snapshot(1, 10, day, dpd) for day, dpd in ((d(4, 30), 0), (d(5, 10), 1), (d(6, 10), 31))]
    cfg = MigrationConfig.for_month(d(6, 1))
    row = migration.migration_report(spark, saved(tables(spark, snapshots=snaps)), cfg).first()
    assert (row["may_threshold"], row["june_threshold"], row["status"]) == (1, 31, "degraded")


def test_jobs_without_a_month_take_none():
    assert month_settings(jobs()["panel_gaps"], d(6, 1)) == {}
    assert month_settings(jobs()["inflow_rate_series"], d(6, 1)) == {}


def test_jobs_read_catalog_tables(spark):
    snaps = [snapshot(k, 10, day, dpd) for k in (1, 2) for day, dpd in ((d(4, 30), 0), (d(5, 5), k - 1))]
    folder = saved(tables(spark, snapshots=snaps))
    spark.sql(f"CREATE DATABASE lending LOCATION '{tempfile.mkdtemp(prefix='lending-')}'")
    try:
        for name in SCHEMAS:
            spark.sql(f"CREATE TABLE lending.{name} USING parquet LOCATION '{folder}/{name}.parquet'")
        assert inflow.inflow_rate(spark, "catalog:lending").first() == inflow.inflow_rate(spark, folder).first()
    finally:
        spark.sql("DROP DATABASE lending CASCADE")


def test_rows_without_a_borrower_stay_and_match_nothing(spark):
    # Deal 7 has no borrower; its number is also a borrower's.
    snaps = [snapshot(7, 10, d(4, 1), 0, counterparty_id=None), snapshot(8, 10, d(4, 1), 0, counterparty_id=7)]
    t = tables(spark, snapshots=snaps, counterparties=[(7, 10, 8), (7, 11, 11)])
    found = with_counterparty_type(t["snapshots"], t["counterparties"]).collect()
    assert {r.deal_id: r.counterparty_type for r in found} == {7: None, 8: "8"}
