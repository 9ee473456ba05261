"""Data-quality jobs: key checks, scope audit, attribute drift, source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loanlens.config import MigrationConfig, Scope
from loanlens.functions.labels import commercial_type_label
from loanlens.operators.quality import key_summary, site_delivery
from loanlens.operators.scope import LOAN, LOAN_DAY
from loanlens.operators.valuation import principal_daily_fx
from loanlens.plans.sql_common import EXCLUDED_TEXT
from loanlens.sources.tables import KEYS, SCHEMAS, LoanTables, collapse_copies

KEY_CHECK_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
        StructField("null_key_rows", LongType()),
        StructField("repeated_rows", LongType()),
        StructField("conflicting_keys", LongType()),
    ]
)


class KeyConflictError(ValueError):
    """An input table carries keys with differing rows."""


def input_key_check(spark: SparkSession, root: str, fail_on_conflict: bool = True) -> DataFrame:
    """Per input table: rows, null-key rows, exact repeats and conflicting keys.

    The run fails when any keyed table has conflicting keys. The nine
    one-row summaries are computed on the cluster; only those rows are
    brought back to check them.
    """
    t = LoanTables(spark, root)
    parts = [
        key_summary(getattr(t, name), KEYS[name]).select(F.lit(name).alias("table_name"), "*")
        for name in SCHEMAS
    ]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    rows = summary.collect()
    conflicts = [r["table_name"] for r in rows if r["conflicting_keys"]]
    if fail_on_conflict and conflicts:
        raise KeyConflictError(f"conflicting keys in: {', '.join(conflicts)}")
    return spark.createDataFrame([tuple(r) for r in rows], KEY_CHECK_SCHEMA)


def site_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """What each site failed to deliver on each day, before reports run: loans, their principal, and facts in their place."""
    t = LoanTables(spark, root)
    valued = collapse_copies(principal_daily_fx(t.snapshots, t.small("fx_rates")))
    return site_delivery(valued, t.dpd_facts)


def excluded_loans_audit(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Rows and loans of the window by the first eligibility rule they fail."""
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    scope: Scope = cfg.scope
    rows = t.distinct("snapshots").filter(F.col("snapshot_date").between(F.lit(cfg.start), F.lit(cfg.end)))
    types = t.small("commercial_types").select("commercial_type_id", "description")
    labelled = rows.join(types, "commercial_type_id", "left").withColumn(
        "_label", commercial_type_label(F.col("commercial_type_id"), F.col("description"))
    )
    deal_type_ok = F.col("deal_type_id").isin(list(scope.deal_types))
    branch_ok = ~F.col("branch_id").isin(list(scope.excluded_branches))
    reason = (
        F.when(deal_type_ok.isNull() | ~deal_type_ok, F.lit("deal_type"))
        .when(branch_ok.isNull() | ~branch_ok, F.lit("head_office"))
        .when(F.col("_label").contains(scope.excluded_text), F.lit("collateral_sale"))
        .otherwise(F.lit("eligible"))
    )
    return labelled.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(*LOAN).alias("loans")
    )


ATTRIBUTES = (
    ("deal_type_id", "deal_types"),
    ("branch_id", "branches"),
    ("commercial_type_id", "commercial_types"),
    ("currency_id", "currencies"),
    ("counterparty_id", "counterparties"),
)


def loan_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose deal type, branch, commercial type, currency or borrower changes.

    A cheap min/max pass finds the loans with any change; the exact distinct
    counts are then taken for those loans only.
    """
    t = LoanTables(spark, root)
    snaps = t.snapshots.select(*LOAN, *[c for c, _ in ATTRIBUTES])
    changed = None
    aggs = []
    for col, _ in ATTRIBUTES:
        aggs += [F.min(col).alias(f"_min_{col}"), F.max(col).alias(f"_max_{col}")]
        cond = F.col(f"_min_{col}") != F.col(f"_max_{col}")
        changed = cond if changed is None else changed | cond
    drifting = snaps.groupBy(*LOAN).agg(*aggs).filter(changed).select(*LOAN)
    subset = snaps.join(drifting, LOAN, "left_semi")
    return subset.groupBy(*LOAN).agg(
        *[F.countDistinct(col).cast(IntegerType()).alias(name) for col, name in ATTRIBUTES]
    )


def merged_sources(t: LoanTables) -> DataFrame:
    """Every loan-day of snapshots or facts, with presence flags and both dpd values.

    The two sources are stacked and merged by one aggregate on the loan-day
    instead of a full outer join; copies collapse.
    """
    snap = t.snapshots.select(
        *LOAN_DAY,
        F.lit(True).alias("in_snapshots"),
        F.col("dpd").alias("snapshot_dpd"),
        F.lit(False).alias("in_facts"),
        F.lit(None).cast("int").alias("fact_dpd"),
    )
    fact = t.dpd_facts.select(
        *LOAN_DAY,
        F.lit(False).alias("in_snapshots"),
        F.lit(None).cast("int").alias("snapshot_dpd"),
        F.lit(True).alias("in_facts"),
        F.col("dpd").alias("fact_dpd"),
    )
    return snap.unionByName(fact).groupBy(*LOAN_DAY).agg(
        F.max("in_snapshots").alias("in_snapshots"),
        F.max("snapshot_dpd").alias("snapshot_dpd"),
        F.max("in_facts").alias("in_facts"),
        F.max("fact_dpd").alias("fact_dpd"),
    )


def dpd_source_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per day and site: loan-days in one source only, agreeing, differing or null on a side."""
    days = merged_sources(LoanTables(spark, root))
    both = F.col("in_snapshots") & F.col("in_facts")
    known = F.col("snapshot_dpd").isNotNull() & F.col("fact_dpd").isNotNull()

    def n(cond):
        return F.count(F.when(cond, 1)).cast(LongType())

    return days.groupBy("snapshot_date", "site_id").agg(
        n(F.col("in_snapshots") & ~F.col("in_facts")).alias("snapshot_only"),
        n(F.col("in_facts") & ~F.col("in_snapshots")).alias("fact_only"),
        n(both & known & (F.col("snapshot_dpd") == F.col("fact_dpd"))).alias("agree"),
        n(both & known & (F.col("snapshot_dpd") != F.col("fact_dpd"))).alias("differ"),
        n(both & ~known).alias("null_side"),
    )


def site_fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site: how much of the snapshot panel the facts mart covers and how often it differs."""
    days = merged_sources(LoanTables(spark, root))
    both = F.col("in_snapshots") & F.col("in_facts")

    def n(cond):
        return F.count(F.when(cond, 1)).cast(LongType())

    agg = days.groupBy("site_id").agg(
        n(F.col("in_snapshots")).alias("snapshot_days"),
        n(F.col("in_facts")).alias("fact_days"),
        n(both).alias("both_days"),
        n(
            both
            & F.col("snapshot_dpd").isNotNull()
            & F.col("fact_dpd").isNotNull()
            & (F.col("snapshot_dpd") != F.col("fact_dpd"))
        ).alias("disagree_days"),
    )
    share = F.col("both_days") / F.nullif(F.col("snapshot_days"), F.lit(0))
    return agg.select("site_id", "snapshot_days", "fact_days", "both_days", share.alias("fact_share"), "disagree_days")


# Reference statements (DuckDB dialect) of what these jobs return.
EXCLUDED_LOANS_AUDIT_SQL = f"""WITH s AS (
    SELECT s.*, concat(coalesce(CAST(s.commercial_type_id AS VARCHAR), ''), '-', coalesce(ct.description, '')) AS label
    FROM (SELECT DISTINCT * FROM snapshots) s
    LEFT JOIN commercial_types ct ON ct.commercial_type_id = s.commercial_type_id
    WHERE s.snapshot_date BETWEEN DATE '2026-04-01' AND DATE '2026-05-26'
)
SELECT CASE WHEN deal_type_id IS NULL OR deal_type_id NOT IN (355, 356) THEN 'deal_type'
            WHEN branch_id IS NULL OR branch_id = 1 THEN 'head_office'
            WHEN strpos(label, '{EXCLUDED_TEXT}') > 0 THEN 'collateral_sale'
            ELSE 'eligible' END AS reason,
       count(*) AS rows, count(DISTINCT (deal_id, site_id)) AS loans
FROM s GROUP BY ALL"""

_MERGED = """WITH s AS (SELECT deal_id, site_id, snapshot_date, max(dpd) AS dpd FROM snapshots GROUP BY ALL),
f AS (SELECT deal_id, site_id, snapshot_date, max(dpd) AS dpd FROM dpd_facts GROUP BY ALL),
m AS (
    SELECT coalesce(s.deal_id, f.deal_id) AS deal_id, coalesce(s.site_id, f.site_id) AS site_id,
           coalesce(s.snapshot_date, f.snapshot_date) AS snapshot_date,
           s.deal_id IS NOT NULL AS in_s, f.deal_id IS NOT NULL AS in_f, s.dpd AS s_dpd, f.dpd AS f_dpd
    FROM s FULL OUTER JOIN f
      ON s.deal_id = f.deal_id AND s.site_id = f.site_id AND s.snapshot_date = f.snapshot_date
)"""

DPD_SOURCE_MISMATCH_SQL = f"""{_MERGED}
SELECT snapshot_date, site_id,
       count(*) FILTER (WHERE in_s AND NOT in_f) AS snapshot_only,
       count(*) FILTER (WHERE in_f AND NOT in_s) AS fact_only,
       count(*) FILTER (WHERE in_s AND in_f AND s_dpd = f_dpd) AS agree,
       count(*) FILTER (WHERE in_s AND in_f AND s_dpd <> f_dpd) AS differ,
       count(*) FILTER (WHERE in_s AND in_f AND (s_dpd IS NULL OR f_dpd IS NULL)) AS null_side
FROM m GROUP BY ALL"""

SITE_FACT_COVERAGE_SQL = f"""{_MERGED}
SELECT site_id, count(*) FILTER (WHERE in_s) AS snapshot_days, count(*) FILTER (WHERE in_f) AS fact_days,
       count(*) FILTER (WHERE in_s AND in_f) AS both_days,
       count(*) FILTER (WHERE in_s AND in_f) / nullif(count(*) FILTER (WHERE in_s), 0) AS fact_share,
       count(*) FILTER (WHERE in_s AND in_f AND s_dpd <> f_dpd) AS disagree_days
FROM m GROUP BY site_id"""

LOAN_ATTRIBUTE_CONFLICTS_SQL = """SELECT * FROM (
    SELECT deal_id, site_id,
           CAST(count(DISTINCT deal_type_id) AS INTEGER) AS deal_types,
           CAST(count(DISTINCT branch_id) AS INTEGER) AS branches,
           CAST(count(DISTINCT commercial_type_id) AS INTEGER) AS commercial_types,
           CAST(count(DISTINCT currency_id) AS INTEGER) AS currencies,
           CAST(count(DISTINCT counterparty_id) AS INTEGER) AS counterparties
    FROM snapshots GROUP BY deal_id, site_id
) WHERE greatest(deal_types, branches, commercial_types, currencies, counterparties) > 1"""
