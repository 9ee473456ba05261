"""Portfolio jobs: balances, buckets, concentration, FX effects and report summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from loanlens.config import DEFAULT_THRESHOLDS, MigrationConfig, Scope
from loanlens.functions.labels import dpd_bucket, product_group
from loanlens.functions.valuation import legacy_balance
from loanlens.operators import migration as mig
from loanlens.operators import portfolio as pf
from loanlens.operators.inflow import rate_pct
from loanlens.operators.panel import dpd_panel
from loanlens.operators.scope import LOAN, LOAN_DAY, in_scope, with_counterparty_type, with_request_type
from loanlens.operators.valuation import with_daily_fx_balance, with_fixed_fx_balance
from loanlens.plans.sql_common import (
    bucket_sql,
    daily_balance_sql,
    eligible_cte,
    fixed_balance_sql,
    legacy_balance_sql,
    product_group_sql,
)
from loanlens.session import work_dir
from loanlens.sources.tables import LoanTables, collapse_copies

REPORT_DAY = date(2026, 5, 26)
MONTH_ENDS = (date(2026, 3, 31), date(2026, 4, 30), date(2026, 5, 31))
FIXED_FX_DATE = date(2026, 4, 30)


def _scoped_valued(t: LoanTables, start: date | None, end: date | None, scope: Scope | None = None) -> DataFrame:
    """In-scope rows of the range valued at the same day's rate, copies counted once."""
    rows = in_scope(t.snapshots, t.small("commercial_types"), scope or Scope(), start, end)
    return collapse_copies(with_daily_fx_balance(rows, t.small("fx_rates")))


def portfolio_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily in-scope balance per site and currency, in local major units."""
    t = LoanTables(spark, root)
    return pf.balance_by_site_currency(_scoped_valued(t, None, None))


def portfolio_at_risk_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily in-scope balance per dpd bucket with each bucket's share of the day."""
    t = LoanTables(spark, root)
    return pf.at_risk_by_bucket(pf.with_fact_preferred_dpd(_scoped_valued(t, None, None), t.dpd_facts))


def top_overdue_exposures(spark: SparkSession, root: str, day: date = REPORT_DAY, k: int = 10) -> DataFrame:
    """Per site, the ``k`` largest overdue in-scope loans by balance on ``day``."""
    t = LoanTables(spark, root)
    facts = t.dpd_facts.filter(F.col("snapshot_date") == F.lit(day))
    rows = pf.with_fact_preferred_dpd(_scoped_valued(t, day, day), facts)
    candidates = rows.filter((F.col("dpd") >= 1) & F.col("balance").isNotNull())
    return pf.top_k_per_site(candidates, k)


def counterparty_exposure(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    """Per borrower on ``day``: loans, sites, balance and worst dpd."""
    t = LoanTables(spark, root)
    return pf.counterparty_exposure(_scoped_valued(t, day, day))


def counterparty_concentration(spark: SparkSession, root: str, day: date = REPORT_DAY, k: int = 10) -> DataFrame:
    """Per site on ``day``, the balance share of its ``k`` largest borrowers."""
    t = LoanTables(spark, root)
    return pf.counterparty_concentration(_scoped_valued(t, day, day), k)


def _month_end_rows(t: LoanTables, days: tuple[date, ...]) -> DataFrame:
    rows = _scoped_valued(t, min(days), max(days)).filter(F.col("snapshot_date").isin(list(days)))
    facts = t.dpd_facts.filter(F.col("snapshot_date").isin(list(days)))
    rows = pf.with_fact_preferred_dpd(rows, facts)
    return rows.withColumn("bucket", dpd_bucket(F.col("dpd"), DEFAULT_THRESHOLDS))


def _grouped_month_end_rows(t: LoanTables, days: tuple[date, ...]) -> DataFrame:
    rows = with_counterparty_type(with_request_type(_month_end_rows(t, days), t.loan_request_dim), t.counterparties)
    return rows.withColumn("product_group", product_group(F.col("request_type_name"), F.col("counterparty_type")))


def month_end_bucket_balance(spark: SparkSession, root: str, days: tuple[date, ...] = MONTH_ENDS) -> DataFrame:
    """Month-end in-scope balance per product group and dpd bucket."""
    return _grouped_month_end_rows(LoanTables(spark, root), days).groupBy(
        F.col("snapshot_date").alias("month_end"), "product_group", "bucket"
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        pf.sum_or_zero(F.col("balance")).cast(DoubleType()).alias("balance"),
    )


def expected_default_balance(
    spark: SparkSession, root: str, days: tuple[date, ...] = MONTH_ENDS, months: int = 12
) -> DataFrame:
    """How much of the balance on the last of ``days`` will be 91+ days overdue within ``months``, for provisions.

    Balances move between buckets in the monthly shares seen between the given
    month ends, by product group; 91+ is never left. Spark reduces all rows to
    those shares, at most 25 for each product group, and only they reach the
    driver, where they are applied month by month.
    """
    t, default = LoanTables(spark, root), "91+"
    bucket = F.when(F.col("dpd") > 90, F.lit(default)).otherwise(F.col("bucket"))
    rows = _grouped_month_end_rows(t, days).withColumn("bucket", bucket)
    work_dir(spark)
    rows = rows.select(*LOAN, "snapshot_date", "product_group", "bucket", "balance").checkpoint(eager=True)
    by_month = Window.partitionBy(*LOAN).orderBy("snapshot_date")
    following = F.create_map(*[F.lit(day) for pair in zip(days, days[1:], strict=False) for day in pair])
    later = F.lead(F.struct("snapshot_date", "bucket")).over(by_month)
    pairs = rows.withColumn("_later", later).filter(F.col("_later.snapshot_date") == following[F.col("snapshot_date")])
    moved = pairs.groupBy("product_group", "bucket", F.col("_later.bucket").alias("to_bucket")).agg(pf.sum_or_zero(F.col("balance")).alias("moved"))
    shares: dict[tuple, dict[str, float]] = {}
    for r in moved.collect():
        shares.setdefault((r.product_group, r.bucket), {})[r.to_bucket] = float(r.moved)
    held = rows.filter(F.col("snapshot_date") == F.lit(days[-1])).groupBy("product_group", "bucket").agg(
        F.count(F.lit(1)).alias("loans"), pf.sum_or_zero(F.col("balance")).cast(DoubleType()).alias("balance")
    )
    groups, names = {group for group, _ in shares}, ["0", "1-30", "31-60", "61-90", default]
    reached = {(group, name): float(name == default) for group in groups for name in names}
    for _ in range(months):
        after = dict(reached)
        for (group, name), to in shares.items():
            if name != default and sum(to.values()) > 0:
                after[group, name] = sum(part * reached[group, b] for b, part in to.items()) / sum(to.values())
        reached = after
    known = spark.createDataFrame([(*key, share) for key, share in reached.items()], "product_group string, bucket string, _share double")
    share = F.coalesce("_share", (F.col("bucket") == default).cast(DoubleType()))
    return held.join(F.broadcast(known), ["product_group", "bucket"], "left").select(
        "product_group", "bucket", "loans", "balance", share.alias("default_share"), (F.col("balance") * share).alias("expected_default")
    )


def month_end_roll_rates(
    spark: SparkSession, root: str, from_day: date = MONTH_ENDS[1], to_day: date = MONTH_ENDS[2]
) -> DataFrame:
    """Balance-weighted bucket roll rates between two month ends.

    Each loan's two month-end rows are pivoted by one aggregate on the loan
    key (no self-join); loans present on only one day are left out.
    """
    t = LoanTables(spark, root)
    rows = _month_end_rows(t, (from_day, to_day))
    at_from = F.col("snapshot_date") == F.lit(from_day)
    per_loan = rows.groupBy(*LOAN).agg(
        F.max(F.when(at_from, F.col("bucket"))).alias("from_bucket"),
        F.max(F.when(~at_from, F.col("bucket"))).alias("to_bucket"),
        F.max(F.when(at_from, F.col("balance"))).alias("_balance"),
    )
    pairs = (
        per_loan.filter(F.col("from_bucket").isNotNull() & F.col("to_bucket").isNotNull())
        .groupBy("from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("loans"), pf.sum_or_zero(F.col("_balance")).alias("_from_balance"))
    )
    shared = pf.roll_shares(pairs, "from_bucket", "_from_balance", "roll_share")
    return shared.select(
        "from_bucket",
        "to_bucket",
        "loans",
        F.col("_from_balance").cast(DoubleType()).alias("from_balance"),
        "roll_share",
    )


def roll_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Balance-weighted bucket roll rates for every pair of consecutive month ends in the data.

    In-scope rows dated on a month end are paired with the same loan's row
    on the previous month end (a window over the loan's month-end rows);
    loans missing on either date are left out. Month ends come from the data
    itself, so the job needs no calendar parameter.
    """
    t = LoanTables(spark, root)
    month_end = F.col("snapshot_date") == F.last_day("snapshot_date")
    rows = pf.with_fact_preferred_dpd(_scoped_valued(t, None, None).filter(month_end), t.dpd_facts.filter(month_end))
    valued = rows.withColumn("bucket", dpd_bucket(F.col("dpd"), DEFAULT_THRESHOLDS))
    by_month = Window.partitionBy(*LOAN).orderBy("snapshot_date")
    pairs = valued.select(
        F.lag("snapshot_date").over(by_month).alias("from_date"),
        F.col("snapshot_date").alias("to_date"),
        F.lag("bucket").over(by_month).alias("from_bucket"),
        F.col("bucket").alias("to_bucket"),
        F.lag("balance").over(by_month).alias("_from_balance"),
    ).filter(F.col("from_date") == F.last_day(F.add_months("to_date", -1)))
    agg = pairs.groupBy("from_date", "to_date", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans"), pf.sum_or_zero(F.col("_from_balance")).alias("from_balance")
    )
    total = F.sum("from_balance").over(Window.partitionBy("from_date", "from_bucket"))
    return agg.withColumn(
        "roll_share", F.col("from_balance") / F.nullif(total, F.lit(0.0))
    )


def fx_revaluation_effect(spark: SparkSession, root: str, fx_date: date = FIXED_FX_DATE) -> DataFrame:
    """Per day and foreign currency, daily-rate minus fixed-date-rate valuation."""
    t = LoanTables(spark, root)
    foreign = t.snapshots.filter(F.col("currency_id") != 0)
    daily = with_daily_fx_balance(foreign, t.small("fx_rates")).withColumnRenamed("balance", "_daily")
    both = collapse_copies(with_fixed_fx_balance(daily.drop("used_rate"), t.small("fx_rates"), fx_date))
    both = both.filter(F.col("_daily").isNotNull() & F.col("balance").isNotNull())
    agg = both.groupBy("snapshot_date", "currency_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_daily").alias("_d"), F.sum("balance").alias("_f")
    )
    return agg.select(
        "snapshot_date",
        "currency_id",
        "loans",
        F.col("_d").cast(DoubleType()).alias("daily_total"),
        F.col("_f").cast(DoubleType()).alias("fixed_total"),
        (F.col("_d") - F.col("_f")).cast(DoubleType()).alias("effect"),
    )


def legacy_cutover_check(spark: SparkSession, root: str, cutover: date | None = None) -> DataFrame:
    """Older-system versus snapshot-formula balances on loan-days before the cutover."""
    t = LoanTables(spark, root)
    cut = cutover or MigrationConfig().cutover
    before = F.col("snapshot_date") < F.lit(cut)
    snaps = collapse_copies(
        with_daily_fx_balance(t.snapshots.filter(before), t.small("fx_rates")).select(
            *LOAN_DAY, F.col("balance").alias("_snap")
        )
    )
    legacy = t.legacy_balances.filter(before).select(*LOAN_DAY, legacy_balance().alias("_legacy"))
    both = snaps.join(legacy, LOAN_DAY).filter(F.col("_snap").isNotNull() & F.col("_legacy").isNotNull())
    return both.select(
        *LOAN_DAY,
        F.col("_legacy").cast(DoubleType()).alias("legacy_balance"),
        F.col("_snap").cast(DoubleType()).alias("snapshot_balance"),
        (F.col("_legacy") - F.col("_snap")).cast(DoubleType()).alias("difference"),
    )


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days and foreign currencies in snapshots without a usable exchange rate."""
    t = LoanTables(spark, root)
    used = (
        t.snapshots.filter(F.col("currency_id") != 0)
        .select("snapshot_date", "currency_id", *LOAN)
        .distinct()
        .groupBy("snapshot_date", "currency_id")
        .agg(F.count(F.lit(1)).alias("loan_days"))
    )
    rates = t.small("fx_rates").groupBy("snapshot_date", "currency_id").agg(
        F.max(F.col("rate").isNotNull().cast("int")).alias("_usable")
    )
    joined = used.join(rates, ["snapshot_date", "currency_id"], "left").filter(
        F.col("_usable").isNull() | (F.col("_usable") == 0)
    )
    return joined.select(
        "snapshot_date",
        "currency_id",
        "loan_days",
        F.when(F.col("_usable").isNull(), F.lit("no_row")).otherwise(F.lit("null_rate")).alias("missing_kind"),
    )


def approx_dpd_quantiles(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Approximate median and 90th percentile of overdue panel dpd per site.

    The quantile sketch merges map-side, so a large site is summarised in
    pieces; relative rank error is about 1/10000.
    """
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    panel = dpd_panel(t.snapshots, t.dpd_facts, t.small("commercial_types"), cfg)
    overdue = panel.filter(
        F.col("snapshot_date").between(F.lit(cfg.start), F.lit(cfg.end)) & (F.col("dpd") >= 1)
    )
    q = F.percentile_approx("dpd", [0.5, 0.9], 10000)
    return overdue.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "site_id",
        "rows",
        F.col("_q")[0].cast(IntegerType()).alias("dpd_p50"),
        F.col("_q")[1].cast(IntegerType()).alias("dpd_p90"),
    )


def approx_distinct_overdue_loans(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-site count of distinct overdue deals from a HyperLogLog++ sketch."""
    t = LoanTables(spark, root)
    return (
        t.snapshots.filter(F.col("dpd") >= 1)
        .groupBy("snapshot_date", "site_id")
        .agg(F.approx_count_distinct("deal_id", 0.01).cast(DoubleType()).alias("overdue_loans_estimate"))
    )


def _report(t: LoanTables, cfg: MigrationConfig) -> DataFrame:
    return mig.migration_report(
        t.snapshots,
        t.dpd_facts,
        t.legacy_balances,
        t.small("fx_rates"),
        t.small("commercial_types"),
        t.loan_request_dim,
        t.counterparties,
        cfg,
    )


def roll_rate_matrix(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Migration-report loans and balances by first-period against second-period bucket."""
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    a, b = cfg.periods[0].name, cfg.periods[1].name
    report = _report(t, cfg)
    return report.groupBy(
        F.coalesce(f"{a}_bucket", F.lit("none")).alias(f"{a}_bucket"),
        F.coalesce(f"{b}_bucket", F.lit("none")).alias(f"{b}_bucket"),
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(f"{a}_balance").cast(mig.MONEY_2).alias(f"{a}_balance"),
        F.sum(f"{b}_balance").cast(mig.MONEY_2).alias(f"{b}_balance"),
    )


def cure_rate_report(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Balance-weighted degradation and cure rate per product group and first-period bucket.

    The first period's balance weighs both rates: a cured loan has no entry,
    and so no balance, in the second. Loans that did neither count in the
    denominator only.
    """
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    a = cfg.periods[0].name
    balance = F.col(f"{a}_balance")

    def balance_of(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, balance)), F.lit(0)).cast(mig.MONEY_2)

    report = _report(t, cfg).filter(F.col(f"{a}_threshold").isNotNull())
    sums = report.groupBy("product_group", f"{a}_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(balance).cast(mig.MONEY_2).alias(f"{a}_balance"),
        balance_of("degraded").alias("degraded_balance"),
        balance_of("cured").alias("cured_balance"),
    )
    return sums.withColumns(
        {
            "degradation_rate_pct": rate_pct(F.col("degraded_balance"), balance),
            "cure_rate_pct": rate_pct(F.col("cured_balance"), balance),
        }
    )


def cure_rate_by_product(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Per product group and first-period bucket: degraded, cured and other loans."""
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    a = cfg.periods[0].name
    report = _report(t, cfg).filter(F.col(f"{a}_threshold").isNotNull())

    def count_status(s: str):
        return F.count(F.when(F.col("status") == s, 1)).cast(LongType())

    agg = report.groupBy("product_group", f"{a}_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        count_status("degraded").alias("degraded"),
        count_status("cured").alias("cured"),
        count_status("other").alias("other"),
        F.sum(f"{a}_balance").cast(mig.MONEY_2).alias(f"{a}_balance"),
    )
    return agg.select(
        "product_group",
        f"{a}_bucket",
        "loans",
        "degraded",
        "cured",
        "other",
        (F.col("cured") / F.col("loans")).alias("cure_rate"),
        (F.col("degraded") / F.col("loans")).alias("degrade_rate"),
        f"{a}_balance",
    )


def migration_status_summary(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Migration-report loans and balances per status."""
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    a, b = cfg.periods[0].name, cfg.periods[1].name
    return _report(t, cfg).groupBy("status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(f"{a}_balance").cast(mig.MONEY_2).alias(f"{a}_balance"),
        F.sum(f"{b}_balance").cast(mig.MONEY_2).alias(f"{b}_balance"),
    )


# Reference statements (DuckDB dialect) of what these jobs return.
_ALL_DAYS = eligible_cte("e", "TRUE")
_DAILY_VALUED = f"""{_ALL_DAYS},
    v AS (
        SELECT e.*, {daily_balance_sql('e', 'r')} AS balance
        FROM e LEFT JOIN fx_rates r ON r.snapshot_date = e.snapshot_date AND r.currency_id = e.currency_id
            AND r.rate IS NOT NULL
    )"""
_FACT_DPD = """LEFT JOIN (SELECT DISTINCT deal_id, site_id, snapshot_date, dpd FROM dpd_facts WHERE dpd IS NOT NULL) f
        ON f.deal_id = v.deal_id AND f.site_id = v.site_id AND f.snapshot_date = v.snapshot_date"""

PORTFOLIO_BALANCE_DAILY_SQL = f"""WITH {_DAILY_VALUED}
SELECT snapshot_date, site_id, currency_id, count(*) AS loans, coalesce(sum(balance), 0) AS balance_total,
       count(*) FILTER (WHERE balance IS NULL) AS null_balances
FROM v GROUP BY snapshot_date, site_id, currency_id"""

PORTFOLIO_AT_RISK_DAILY_SQL = f"""WITH {_DAILY_VALUED},
    b AS (
        SELECT v.snapshot_date, {bucket_sql('coalesce(f.dpd, v.dpd, 0)')} AS bucket, v.balance
        FROM v {_FACT_DPD}
    ),
    g AS (SELECT snapshot_date, bucket, count(*) AS loans, coalesce(sum(balance), 0) AS balance
          FROM b GROUP BY snapshot_date, bucket)
SELECT snapshot_date, bucket, loans, balance,
       balance / nullif(sum(balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share
FROM g"""

TOP_OVERDUE_EXPOSURES_SQL = f"""WITH {_DAILY_VALUED},
    c AS (
        SELECT v.site_id, v.deal_id, CAST(coalesce(f.dpd, v.dpd, 0) AS INTEGER) AS dpd, v.balance
        FROM v {_FACT_DPD}
        WHERE v.snapshot_date = DATE '2026-05-26' AND coalesce(f.dpd, v.dpd, 0) >= 1 AND v.balance IS NOT NULL
    ),
    r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY balance DESC, deal_id) AS rank FROM c)
SELECT site_id, CAST(rank AS INTEGER) AS rank, deal_id, dpd, balance FROM r WHERE rank <= 10"""

COUNTERPARTY_EXPOSURE_SQL = f"""WITH {_DAILY_VALUED}
SELECT counterparty_id, count(DISTINCT (deal_id, site_id)) AS loans, count(DISTINCT site_id) AS sites,
       coalesce(sum(balance), 0) AS balance_total, CAST(max(coalesce(dpd, 0)) AS INTEGER) AS max_dpd
FROM v WHERE snapshot_date = DATE '2026-05-26' GROUP BY counterparty_id"""

COUNTERPARTY_CONCENTRATION_SQL = f"""WITH {_DAILY_VALUED},
    b AS (SELECT site_id, counterparty_id, coalesce(sum(balance), 0) AS balance
          FROM v WHERE snapshot_date = DATE '2026-05-26' GROUP BY site_id, counterparty_id),
    r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY balance DESC) AS rn FROM b)
SELECT site_id, count(*) AS borrowers, sum(balance) AS site_total,
       sum(balance) FILTER (WHERE rn <= 10) AS top_k_total,
       sum(balance) FILTER (WHERE rn <= 10) / nullif(sum(balance), 0) AS top_k_share
FROM r GROUP BY site_id"""

MONTH_END_ROLL_RATES_SQL = f"""WITH {_DAILY_VALUED},
    b AS (
        SELECT v.deal_id, v.site_id, v.snapshot_date, {bucket_sql('coalesce(f.dpd, v.dpd, 0)')} AS bucket, v.balance
        FROM v {_FACT_DPD}
        WHERE v.snapshot_date IN (DATE '2026-04-30', DATE '2026-05-31')
    ),
    p AS (
        SELECT a.bucket AS from_bucket, z.bucket AS to_bucket, a.balance
        FROM b a JOIN b z ON z.deal_id = a.deal_id AND z.site_id = a.site_id
        WHERE a.snapshot_date = DATE '2026-04-30' AND z.snapshot_date = DATE '2026-05-31'
    ),
    g AS (SELECT from_bucket, to_bucket, count(*) AS loans, coalesce(sum(balance), 0) AS from_balance
          FROM p GROUP BY ALL)
SELECT *, from_balance / nullif(sum(from_balance) OVER (PARTITION BY from_bucket), 0) AS roll_share FROM g"""

MONTH_END_BUCKET_BALANCE_SQL = f"""WITH {_DAILY_VALUED},
    b AS (
        SELECT v.snapshot_date AS month_end,
               {product_group_sql('d.loan_type_name', 'CAST(c.counterparty_type_id AS VARCHAR)')} AS product_group,
               {bucket_sql('coalesce(f.dpd, v.dpd, 0)')} AS bucket, v.balance
        FROM v {_FACT_DPD}
        LEFT JOIN loan_request_dim d ON d.deal_id = v.deal_id
        LEFT JOIN counterparties c ON c.counterparty_id = v.counterparty_id AND c.site_id = v.site_id
        WHERE v.snapshot_date IN (DATE '2026-03-31', DATE '2026-04-30', DATE '2026-05-31')
    )
SELECT month_end, product_group, bucket, count(*) AS loans, coalesce(sum(balance), 0) AS balance
FROM b GROUP BY ALL"""

FX_REVALUATION_EFFECT_SQL = f"""WITH s AS (SELECT DISTINCT * FROM snapshots WHERE currency_id <> 0),
    v AS (
        SELECT s.snapshot_date, s.currency_id, {daily_balance_sql('s', 'r')} AS daily,
               {fixed_balance_sql('s', 'x')} AS fixed
        FROM s
        LEFT JOIN fx_rates r ON r.snapshot_date = s.snapshot_date AND r.currency_id = s.currency_id AND r.rate IS NOT NULL
        LEFT JOIN fx_rates x ON x.snapshot_date = DATE '2026-04-30' AND x.currency_id = s.currency_id AND x.rate IS NOT NULL
    )
SELECT snapshot_date, currency_id, count(*) AS loans, sum(daily) AS daily_total, sum(fixed) AS fixed_total,
       sum(daily) - sum(fixed) AS effect
FROM v WHERE daily IS NOT NULL AND fixed IS NOT NULL GROUP BY ALL"""

LEGACY_CUTOVER_CHECK_SQL = f"""WITH s AS (SELECT DISTINCT * FROM snapshots WHERE snapshot_date < DATE '2026-04-15'),
    v AS (
        SELECT s.deal_id, s.site_id, s.snapshot_date, {daily_balance_sql('s', 'r')} AS snapshot_balance,
               {legacy_balance_sql('l')} AS legacy_balance
        FROM s
        JOIN legacy_balances l ON l.deal_id = s.deal_id AND l.site_id = s.site_id AND l.snapshot_date = s.snapshot_date
        LEFT JOIN fx_rates r ON r.snapshot_date = s.snapshot_date AND r.currency_id = s.currency_id AND r.rate IS NOT NULL
    )
SELECT deal_id, site_id, snapshot_date, legacy_balance, snapshot_balance, legacy_balance - snapshot_balance AS difference
FROM v WHERE legacy_balance IS NOT NULL AND snapshot_balance IS NOT NULL"""

FX_RATE_GAPS_SQL = """SELECT s.snapshot_date, s.currency_id, count(DISTINCT (s.deal_id, s.site_id)) AS loan_days,
       CASE WHEN max(r.currency_id) IS NULL THEN 'no_row' ELSE 'null_rate' END AS missing_kind
FROM snapshots s
LEFT JOIN fx_rates r ON r.snapshot_date = s.snapshot_date AND r.currency_id = s.currency_id
WHERE s.currency_id <> 0
GROUP BY s.snapshot_date, s.currency_id
HAVING count(r.rate) = 0"""


ROLL_RATE_SERIES_SQL = f"""WITH {_DAILY_VALUED},
    b AS (
        SELECT v.deal_id, v.site_id, v.snapshot_date, {bucket_sql('coalesce(f.dpd, v.dpd, 0)')} AS bucket, v.balance
        FROM v {_FACT_DPD}
        WHERE v.snapshot_date = last_day(v.snapshot_date)
    ),
    p AS (
        SELECT a.snapshot_date AS from_date, z.snapshot_date AS to_date, a.bucket AS from_bucket,
               z.bucket AS to_bucket, a.balance
        FROM b a JOIN b z ON z.deal_id = a.deal_id AND z.site_id = a.site_id
        WHERE a.snapshot_date = last_day(z.snapshot_date - INTERVAL 1 MONTH)
    ),
    g AS (SELECT from_date, to_date, from_bucket, to_bucket, count(*) AS loans,
                 coalesce(sum(balance), 0) AS from_balance
          FROM p GROUP BY ALL)
SELECT *, from_balance / nullif(sum(from_balance) OVER (PARTITION BY from_date, from_bucket), 0) AS roll_share
FROM g"""
