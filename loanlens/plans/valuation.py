"""Jobs for scope, enrichment, valuation and product grouping of snapshot rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.config import MigrationConfig, Scope
from loanlens.functions.labels import product_group as group_of
from loanlens.operators import scope as scp
from loanlens.operators import valuation as val
from loanlens.operators.scope import LOAN, LOAN_DAY
from loanlens.plans.sql_common import (
    daily_balance_sql,
    eligible_cte,
    fixed_balance_sql,
    legacy_balance_sql,
    product_group_sql,
)
from loanlens.sources.tables import LoanTables, collapse_copies

DEFAULT_FIXED_FX_DATE = date(2026, 4, 30)


def _balance_double(df: DataFrame) -> DataFrame:
    return df.withColumn("balance", F.col("balance").cast(DoubleType()))


def eligible_loans(
    spark: SparkSession,
    root: str,
    start: date | None = None,
    end: date | None = None,
    scope: Scope | None = None,
) -> DataFrame:
    """In-scope snapshot rows of a date range (the migration window by default)."""
    t, m = LoanTables(spark, root), MigrationConfig()
    return collapse_copies(
        scp.eligible_loans(t.snapshots, t.small("commercial_types"), scope or m.scope, start or m.start, end or m.end)
    )


def enrich_loans(
    spark: SparkSession,
    root: str,
    start: date | None = None,
    end: date | None = None,
    scope: Scope | None = None,
) -> DataFrame:
    """In-scope rows with both loan-type names, counterparty type and label."""
    t, m = LoanTables(spark, root), MigrationConfig()
    rows = collapse_copies(
        scp.in_scope(t.snapshots, t.small("commercial_types"), scope or m.scope, start or m.start, end or m.end)
    )
    enriched = scp.enrich_loans(
        rows, t.loan_request_dim, t.loan_requests, t.small("loan_types"), t.counterparties
    )
    return enriched.select(
        *LOAN_DAY, "request_type_name", "coded_type_name", "counterparty_type", "commercial_type_label"
    )


def principal_daily_fx(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct snapshot row valued at the same day's rate."""
    t = LoanTables(spark, root)
    return _balance_double(collapse_copies(val.principal_daily_fx(t.snapshots, t.small("fx_rates"))))


def principal_fixed_fx(spark: SparkSession, root: str, fx_date: date = DEFAULT_FIXED_FX_DATE) -> DataFrame:
    """Every distinct snapshot row valued at one fixed date's rate."""
    t = LoanTables(spark, root)
    return _balance_double(collapse_copies(val.principal_fixed_fx(t.snapshots, t.small("fx_rates"), fx_date)))


def legacy_principal(spark: SparkSession, root: str) -> DataFrame:
    """Every older-system row's balance."""
    t = LoanTables(spark, root)
    return _balance_double(val.legacy_principal(t.legacy_balances))


def hybrid_principal(spark: SparkSession, root: str, cutover: date | None = None) -> DataFrame:
    """Older-system balance before the cutover, same-day-rate balance from it."""
    t = LoanTables(spark, root)
    out = val.hybrid_principal(
        t.snapshots, t.legacy_balances, t.small("fx_rates"), cutover or MigrationConfig().cutover
    )
    return _balance_double(out)


def product_group(spark: SparkSession, root: str) -> DataFrame:
    """Product group of every loan, from its loan-type name and its latest known borrower type.

    A later row whose borrower is missing, unknown or without a type does not
    erase the type of an earlier one. The counterparty lookup runs on one row
    per loan and borrower.
    """
    t = LoanTables(spark, root)
    borrowers = t.snapshots.groupBy(*LOAN, "counterparty_id").agg(F.max("snapshot_date").alias("_last_day"))
    typed = scp.with_counterparty_type(borrowers, t.counterparties)
    known = F.when(F.col("counterparty_type").isNotNull(), F.struct("_last_day", "counterparty_type"))
    latest = typed.groupBy(*LOAN).agg(F.max(known)["counterparty_type"].alias("counterparty_type"))
    loans = latest.join(t.loan_request_dim.select("deal_id", "loan_type_name"), "deal_id", "left")
    return loans.select(
        *LOAN,
        "loan_type_name",
        "counterparty_type",
        group_of(F.col("loan_type_name"), F.col("counterparty_type")).alias("product_group"),
    )


# Reference statements (DuckDB dialect) of what these jobs return.
ELIGIBLE_LOANS_SQL = f"""WITH {eligible_cte('e', "s.snapshot_date BETWEEN DATE '2026-04-01' AND DATE '2026-05-26'")}
SELECT deal_id, site_id, snapshot_date, dpd, deal_type_id, branch_id, commercial_type_id, commercial_type_label
FROM e"""

ENRICH_LOANS_SQL = f"""WITH {eligible_cte('e', "s.snapshot_date BETWEEN DATE '2026-04-01' AND DATE '2026-05-26'")}
SELECT e.deal_id, e.site_id, e.snapshot_date, d.loan_type_name AS request_type_name,
       lt.loan_type_name AS coded_type_name, CAST(c.counterparty_type_id AS VARCHAR) AS counterparty_type,
       e.commercial_type_label
FROM e
LEFT JOIN loan_request_dim d ON d.deal_id = e.deal_id
LEFT JOIN loan_requests rq ON rq.deal_id = e.deal_id
LEFT JOIN loan_types lt ON lt.loan_type_code = rq.loan_type_code
LEFT JOIN counterparties c ON c.counterparty_id = e.counterparty_id AND c.site_id = e.site_id"""

PRINCIPAL_DAILY_FX_SQL = f"""SELECT s.deal_id, s.site_id, s.snapshot_date, s.currency_id,
       (s.currency_id <> 0 AND r.rate IS NOT NULL) AS used_rate, {daily_balance_sql('s', 'r')} AS balance
FROM (SELECT DISTINCT * FROM snapshots) s
LEFT JOIN fx_rates r ON r.snapshot_date = s.snapshot_date AND r.currency_id = s.currency_id AND r.rate IS NOT NULL"""

PRINCIPAL_FIXED_FX_SQL = f"""SELECT s.deal_id, s.site_id, s.snapshot_date, s.currency_id, {fixed_balance_sql('s', 'r')} AS balance
FROM (SELECT DISTINCT * FROM snapshots) s
LEFT JOIN fx_rates r ON r.snapshot_date = DATE '2026-04-30' AND r.currency_id = s.currency_id AND r.rate IS NOT NULL"""

LEGACY_PRINCIPAL_SQL = f"""SELECT l.deal_id, l.site_id, l.snapshot_date, {legacy_balance_sql('l')} AS balance
FROM legacy_balances l"""

HYBRID_PRINCIPAL_SQL = f"""SELECT s.deal_id, s.site_id, s.snapshot_date,
       CASE WHEN s.snapshot_date < DATE '2026-04-15' THEN 'legacy' ELSE 'snapshot' END AS source,
       CASE WHEN s.snapshot_date < DATE '2026-04-15' THEN {legacy_balance_sql('l')}
            ELSE {daily_balance_sql('s', 'r')} END AS balance
FROM (SELECT DISTINCT * FROM snapshots) s
LEFT JOIN fx_rates r ON r.snapshot_date = s.snapshot_date AND r.currency_id = s.currency_id AND r.rate IS NOT NULL
LEFT JOIN legacy_balances l ON l.deal_id = s.deal_id AND l.site_id = s.site_id AND l.snapshot_date = s.snapshot_date"""

PRODUCT_GROUP_SQL = f"""WITH typed AS (
    SELECT s.deal_id, s.site_id,
           arg_max(CAST(c.counterparty_type_id AS VARCHAR), s.snapshot_date)
               FILTER (WHERE c.counterparty_type_id IS NOT NULL) AS counterparty_type
    FROM snapshots s
    LEFT JOIN counterparties c ON c.counterparty_id = s.counterparty_id AND c.site_id = s.site_id
    GROUP BY s.deal_id, s.site_id
)
SELECT t.deal_id, t.site_id, d.loan_type_name, t.counterparty_type,
       {product_group_sql('d.loan_type_name', 't.counterparty_type')} AS product_group
FROM typed t
LEFT JOIN loan_request_dim d ON d.deal_id = t.deal_id"""
