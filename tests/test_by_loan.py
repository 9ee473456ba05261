"""Tables stored by loan give the same results without shuffles by loan."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.plans import history
from loanlens.sources.by_loan import append_by_loan, store_by_loan
from loanlens.sources.tables import read_table
from tests.test_plans import plan_of

JOBS = (history.delinquency_episodes, history.panel_gaps, history.monthly_max_dpd, history.delinquency_entries_history)


@pytest.fixture
def database(spark):
    spark.sql(f"CREATE DATABASE by_loan LOCATION '{tempfile.mkdtemp(prefix='by-loan-')}'")
    yield "by_loan"
    spark.sql("DROP DATABASE by_loan CASCADE")


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_give_the_same_rows_without_shuffles_by_loan(spark, data_dir, database, folder):
    root = f"{data_dir}/{folder}"
    store_by_loan(spark, root, database, buckets=3)
    for job in JOBS:
        stored = job(spark, f"catalog:{database}")
        assert "Exchange hashpartitioning(deal_id" in plan_of(job(spark, root)), job
        assert "Exchange hashpartitioning(deal_id" not in plan_of(stored), job
        assert rows_of(stored) == rows_of(job(spark, root)), job


def test_appended_days_keep_the_layout(spark, data_dir, database, tmp_path):
    root, last = f"{data_dir}/sf0.001", F.lit("2026-05-20").cast("date")
    every = read_table(spark, root, "snapshots")
    every.where(F.col("snapshot_date") < last).write.parquet(f"{tmp_path}/snapshots.parquet")
    for name in ("dpd_facts", "legacy_balances", "fx_rates", "commercial_types", "loan_request_dim", "loan_requests", "loan_types", "counterparties"):
        read_table(spark, root, name).write.parquet(f"{tmp_path}/{name}.parquet")
    store_by_loan(spark, str(tmp_path), database, buckets=3)
    for _ in range(2):  # a repeated delivery changes no result
        append_by_loan(every.where(F.col("snapshot_date") >= last), database, "snapshots")
    stored = history.delinquency_episodes(spark, f"catalog:{database}")
    assert "Exchange hashpartitioning(deal_id" not in plan_of(stored)
    assert rows_of(stored) == rows_of(history.delinquency_episodes(spark, root))


def test_only_tables_stored_by_loan_take_deliveries(spark, data_dir, database):
    store_by_loan(spark, f"{data_dir}/sf0.001", database, buckets=2)
    with pytest.raises(ValueError, match="not stored by loan"):
        append_by_loan(read_table(spark, f"{data_dir}/sf0.001", "fx_rates"), database, "fx_rates")
