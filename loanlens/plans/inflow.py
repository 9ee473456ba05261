"""Jobs of the inflow report, its stages and its breakdowns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.config import InflowConfig
from loanlens.operators import inflow as inf
from loanlens.operators.intervals import rate_intervals
from loanlens.operators.scope import LOAN
from loanlens.session import run_folder, work_dir
from loanlens.sources.keyed_table import write_partitions
from loanlens.sources.sinks import write_table
from loanlens.sources.tables import LoanTables


def _cfg(cfg: InflowConfig | None) -> InflowConfig:
    return cfg or InflowConfig()


def cohort_of(t: LoanTables, cfg: InflowConfig) -> DataFrame:
    return inf.current_cohort(
        t.snapshots,
        t.dpd_facts,
        t.small("fx_rates"),
        t.small("commercial_types"),
        t.loan_requests,
        t.small("loan_types"),
        cfg,
    )


def cohort_and_exposures(t: LoanTables, cfg: InflowConfig) -> tuple[DataFrame, DataFrame]:
    """The cohort and its newly overdue loans, each computed once.

    Both are loan-grain tables used by several branches of a report (detail
    rows, totals, breakdowns); they are checkpointed to the shared work
    folder so the day's and the month's scans run once.
    """
    work_dir(t.spark)
    cohort = cohort_of(t, cfg).checkpoint(eager=True)
    exposures = inf.first_overdue(cohort, t.snapshots, t.dpd_facts, t.small("fx_rates"), cfg)
    return cohort, exposures.checkpoint(eager=True)


def _double(name: str):
    return F.col(name).cast(DoubleType()).alias(name)


def routed_dpd(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Base-date dpd per in-scope loan, routed to the facts mart at fact sites."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    rows = inf.routed_dpd(t.snapshots, t.dpd_facts, t.small("commercial_types"), cfg)
    return rows.select(*LOAN, "snapshot_dpd", "routed_dpd")


def current_cohort(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """The denominator population: current loans with positive base balance."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return cohort_of(t, cfg).withColumn("base_balance", F.col("base_balance").cast(DoubleType()))


def first_delinquency(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """First overdue day in the window of each cohort loan."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return cohort_and_exposures(t, cfg)[1].select(*LOAN, "first_overdue_date")


def exposure_at_entry(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Balance of each newly overdue loan on its first overdue day."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    exposures = cohort_and_exposures(t, cfg)[1]
    return exposures.select(*LOAN, "first_overdue_date", _double("base_balance"), _double("entry_balance"))


def inflow_rate(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """One row: denominator, numerator and the balance-weighted inflow rate."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    totals = inf.inflow_totals(*cohort_and_exposures(t, cfg))
    return totals.select(_double("denominator"), _double("numerator"), "inflow_rate_pct")


def inflow_rate_revisions(
    spark: SparkSession, root: str, cfg: InflowConfig | None = None, last_day: date = date(2026, 6, 15)
) -> DataFrame:
    """The inflow rate as it could be known at the end of each day, to see when a published figure settled."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    revisions = inf.inflow_revisions(t.snapshots, t.dpd_facts, t.small("fx_rates"), t.small("commercial_types"), cfg, last_day)
    return revisions.select("as_of", "entered_loans", _double("denominator"), _double("numerator"), "inflow_rate_pct")


def build_inflow_report(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Newly overdue loans of the window plus a total row, as a DataFrame."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    cohort, exposures = cohort_and_exposures(t, cfg)
    return inf.inflow_report(cohort, exposures, cfg)


def inflow_report(
    spark: SparkSession, root: str, cfg: InflowConfig | None = None, path: str | None = None
) -> DataFrame:
    """Write the inflow report (details and total row) as one table and read it back.

    ``path`` must be a new folder; by default one is made in the work folder.
    """
    target = path or run_folder(spark, "inflow-report")
    write_table(build_inflow_report(spark, root, cfg), target)
    return spark.read.parquet(target).orderBy(
        "sort_order", F.asc_nulls_last("first_overdue_date"), F.asc_nulls_last("deal_id")
    )


def inflow_report_archive(
    spark: SparkSession,
    root: str,
    base_dates: tuple[date, ...] = (date(2026, 3, 31), date(2026, 4, 30)),
    path: str | None = None,
) -> DataFrame:
    """Add the inflow reports of the months after some month ends to one table, and read it back.

    ``path`` is the table of all months so far, by default a new one in the
    work folder. Running a base date again replaces its rows whole and leaves
    those of other months alone.
    """
    if not base_dates:
        raise ValueError("at least one base date is needed")
    target = path or run_folder(spark, "inflow-archive")
    for base in base_dates:
        report = build_inflow_report(spark, root, InflowConfig.for_month(base + timedelta(days=1)))
        write_partitions(report, target, "base_date")
    return spark.read.parquet(target).select(*report.columns)


def _breakdown(spark: SparkSession, root: str, by: str, cfg: InflowConfig | None) -> DataFrame:
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return inf.inflow_breakdown(*cohort_and_exposures(t, cfg), by)


def inflow_by_site(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Inflow rate per site."""
    return _breakdown(spark, root, "site_id", cfg)


def inflow_rate_interval(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Inflow rate per site and, with a null site, overall, with the 95 % interval that resampled loans give."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    cohort, exposures = cohort_and_exposures(t, cfg)
    by_site = inf.inflow_breakdown(cohort, exposures, "site_id")
    overall = inf.inflow_breakdown(cohort.withColumn("site", F.lit(None).cast("int")), exposures, "site").withColumnRenamed("site", "site_id")
    # Without any loan there is still a row for all sites.
    overall = overall.unionByName(spark.range(1).select(F.lit(0).alias("loans")), allowMissingColumns=True)
    overall = overall.orderBy(F.desc("loans")).limit(1).fillna(0, ["overdue_loans"])
    loans = cohort.join(exposures.select(*LOAN, "entry_balance"), LOAN, "left")
    ends = rate_intervals(loans, "site_id", LOAN, "entry_balance", "base_balance").withColumnRenamed("site_id", "_site")
    rates = by_site.unionByName(overall).join(ends, F.col("site_id").eqNullSafe(F.col("_site")), "left")
    known = F.col("rate_pct").isNotNull()
    return rates.select(
        "site_id", "loans", "overdue_loans", "rate_pct", F.when(known, F.col("rate_low")).alias("rate_low"), F.when(known, F.col("rate_high")).alias("rate_high")
    )


def inflow_by_product(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Inflow rate per loan-type name."""
    return _breakdown(spark, root, "loan_type_name", cfg)


def inflow_by_branch(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Inflow rate per branch."""
    return _breakdown(spark, root, "branch_id", cfg)


def inflow_daily_cumulative(spark: SparkSession, root: str, cfg: InflowConfig | None = None) -> DataFrame:
    """Day-by-day new overdue loans and the cumulative inflow rate."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return inf.inflow_by_day(*cohort_and_exposures(t, cfg), cfg)


def _month_end(year: int, month: int) -> date:
    return date(year + month // 12, month % 12 + 1, 1) - timedelta(days=1)


def month_end_windows(first_base: date, last_base: date) -> list[tuple[date, date, date]]:
    """(base date, window start, window end) for each month end in the range.

    The window is the calendar month after the base date.
    """
    out = []
    year, month = first_base.year, first_base.month
    while (base := _month_end(year, month)) <= last_base:
        if base >= first_base:
            start = base + timedelta(days=1)
            out.append((base, start, _month_end(start.year, start.month)))
        year, month = year + month // 12, month % 12 + 1
    return out


def inflow_rate_series(
    spark: SparkSession,
    root: str,
    first_base: date = date(2026, 3, 31),
    last_base: date = date(2026, 4, 30),
    cfg: InflowConfig | None = None,
) -> DataFrame:
    """The inflow rate for each month-end base date, with the next month as window.

    All base dates are computed in one pass over the tables.
    """
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    bases = [base for base, _, _ in month_end_windows(first_base, last_base)]
    rates = inf.monthly_inflow_rates(
        t.snapshots, t.dpd_facts, t.small("fx_rates"), t.small("commercial_types"), bases, cfg
    )
    return rates.select(
        "base_date", "window_end", _double("denominator"), _double("numerator"), "inflow_rate_pct"
    ).orderBy("base_date")
