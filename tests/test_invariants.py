"""Results do not depend on input order, partitioning or exact repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.config import InflowConfig, MigrationConfig
from loanlens.operators import inflow as inf
from loanlens.operators.migration import migration_report
from loanlens.sources.tables import LoanTables
from tests.compare import diff_rows


def shuffled(df, parts: int):
    return df.repartition(parts).orderBy(F.rand(7)).repartition(parts)


def reports(t: dict):
    mig = migration_report(
        t["snapshots"], t["dpd_facts"], t["legacy_balances"], t["fx_rates"],
        t["commercial_types"], t["loan_request_dim"], t["counterparties"], MigrationConfig(),
    )
    cfg = InflowConfig()
    cohort = inf.current_cohort(
        t["snapshots"], t["dpd_facts"], t["fx_rates"], t["commercial_types"], t["loan_requests"], t["loan_types"], cfg
    )
    exposures = inf.first_overdue(cohort, t["snapshots"], t["dpd_facts"], t["fx_rates"], cfg)
    return [tuple(r) for r in mig.collect()], [tuple(r) for r in inf.inflow_report(cohort, exposures, cfg).collect()]


def test_reports_ignore_partitioning_order_and_repeats(spark, data_dir):
    lt = LoanTables(spark, f"{data_dir}/sf0.001")
    names = ["snapshots", "dpd_facts", "legacy_balances", "fx_rates", "commercial_types",
             "loan_request_dim", "loan_requests", "loan_types", "counterparties"]
    plain = {n: getattr(lt, n) for n in names}
    base_mig, base_inflow = reports(plain)
    messy = dict(plain)
    # Every snapshot and fact row delivered three times, in random order over many partitions.
    messy["snapshots"] = shuffled(plain["snapshots"].unionByName(plain["snapshots"]).unionByName(plain["snapshots"]), 7)
    messy["dpd_facts"] = shuffled(plain["dpd_facts"].unionByName(plain["dpd_facts"]), 5)
    got_mig, got_inflow = reports(messy)
    assert got_mig == base_mig
    assert not diff_rows(base_inflow, got_inflow)
