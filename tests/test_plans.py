"""Physical-plan properties the jobs are designed to have."""

from __future__ import annotations

from loanlens.plans import inflow, migration, portfolio, reconciliation, valuation
from loanlens.sources.tables import LoanTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_workers_in_report_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    reports = (migration.build_migration_report(LoanTables(spark, root)), inflow.build_inflow_report(spark, root))
    for df in reports:
        text = plan_of(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_dpd_jobs_read_no_balances(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs = (migration.reconcile_dpd, migration.previous_dpd, migration.threshold_crossings, migration.latest_attributes)
    for job in (*jobs, portfolio.approx_dpd_quantiles):
        text = plan_of(job(spark, root))
        assert "snapshots.parquet" in text and "legacy_balances" not in text and "fx_rates" not in text
        assert "principal" not in text


def test_scope_filter_comes_before_the_first_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (valuation.eligible_loans, valuation.enrich_loans):
        lines = plan_of(job(spark, root)).splitlines()
        last_shuffle = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(deal_id" in line and "snapshot_date" in line)
        assert any("Contains(" in line or "Реализация" in line for line in lines[last_shuffle:])


def test_date_filters_reach_the_snapshot_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    text = plan_of(inflow.current_cohort(spark, root))
    assert "PushedFilters" in text and "snapshot_date" in text.split("PushedFilters")[1][:400]


def test_panel_merges_copies_map_side_then_shuffles_by_loan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = migration.reconcile_dpd(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = text.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2, [lines[i] for i in exchanges]
    by_loan, by_day = (lines[i] for i in exchanges)
    assert "snapshot_date" not in by_loan and "snapshot_date" in by_day
    # The loan-day merge is aggregated partially before its shuffle.
    below = "\n".join(lines[exchanges[1] :])
    assert "HashAggregate" in below.split("Exchange hashpartitioning")[1]


def test_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = portfolio.top_overdue_exposures(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_migration_report_reads_snapshots_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_of(migration.build_migration_report(LoanTables(spark, root)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("snapshots.parquet") == 1
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line or "Exchange range" in line]
    assert len(shuffles) <= 3, shuffles


def test_cured_loans_check_builds_the_panel_once(spark, data_dir):
    assert plan_of(reconciliation.cured_loans_check(spark, f"{data_dir}/sf0.001")).count("snapshots.parquet") == 1
