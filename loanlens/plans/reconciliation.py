"""Jobs that check the two reports against each other and explain how overdue balances moved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.config import InflowConfig, MigrationConfig, Scope
from loanlens.functions.labels import migration_status
from loanlens.operators import inflow as inf
from loanlens.operators import panel as pnl
from loanlens.operators.migration import MONEY_2
from loanlens.operators.portfolio import sum_or_zero, with_fact_preferred_dpd
from loanlens.operators.scope import LOAN, in_scope
from loanlens.operators.valuation import with_daily_fx_balance
from loanlens.plans.migration import build_migration_report, panel_of
from loanlens.plans.portfolio import MONTH_ENDS
from loanlens.session import work_dir
from loanlens.sources.tables import LoanTables, collapse_copies


def cured_loans_check(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Of the loans that the migration report calls cured, how many are current by their last known dpd.

    The report calls a loan cured if it enters no bucket in the second period,
    which is also true of one that stays overdue in the bucket it was in.
    """
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    a = cfg.periods[0].name
    cured = build_migration_report(t, cfg, "last_dpd").filter(F.col("status") == "cured")
    current, balance = F.col("last_dpd") < 1, F.col(f"{a}_balance")
    sums = cured.groupBy("product_group", f"{a}_bucket").agg(
        F.count(F.lit(1)).alias("cured_loans"),
        F.count_if(current).alias("current_loans"),
        F.count_if(~current).alias("overdue_loans"),
        F.sum(balance).cast(MONEY_2).alias("cured_balance"),
        sum_or_zero(F.when(current, balance)).cast(MONEY_2).alias("current_balance"),
    )
    return sums.withColumn("confirmed_pct", inf.rate_pct(F.col("current_balance"), F.col("cured_balance")))


def migration_false_entries(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Threshold entries that only arise from a gap or dip in the days past due, and each loan's status without them.

    Days past due grow by one a day, so a crossing tells on which day the loan
    reached the threshold. If that is before the loan's previous panel row, that
    row's value was missing or too low, and the entry came earlier. One
    aggregate over the crossings gives the peaks with and without such entries.
    """
    t, cfg = LoanTables(spark, root), cfg or MigrationConfig()
    panel = panel_of(t, cfg).withColumn("_previous_day", F.lag("snapshot_date").over(pnl.by_day()))
    reached = F.date_sub("snapshot_date", F.col("dpd") - F.col("threshold"))
    crossings = pnl.threshold_crossings(panel, cfg, "_previous_day").withColumn("_false", F.coalesce(reached < F.col("_previous_day"), F.lit(False)))
    entry = F.struct("threshold", -F.unix_date("snapshot_date"), F.col("filled_balance").alias("balance"))
    kinds = {"": F.lit(True), "corrected_": ~F.col("_false")}
    peaks = {
        f"{kind}{p.name}": F.max(F.when(counts & F.col("snapshot_date").between(p.start, p.end), entry)) for kind, counts in kinds.items() for p in cfg.periods
    }
    loans = crossings.groupBy(*LOAN).agg(
        F.count("*").alias("crossings"), F.count_if("_false").alias("false_crossings"), *[peak.alias(f"_{name}") for name, peak in peaks.items()]
    )
    first, second = (p.name for p in cfg.periods[:2])
    columns = []
    for kind in kinds:
        before, after = F.col(f"_{kind}{first}"), F.col(f"_{kind}{second}")
        status = migration_status(before["threshold"], after["threshold"], cfg.step)
        columns += [
            before["threshold"].alias(f"{kind}{first}_threshold"),
            after["threshold"].alias(f"{kind}{second}_threshold"),
            F.round(F.coalesce(before["balance"], F.lit(0)), 2).cast(MONEY_2).alias(f"{kind}{first}_balance"),
            F.when(before.isNull() & after.isNull(), F.lit("none")).otherwise(status).alias(f"{kind}status"),
        ]
    return loans.filter(F.coalesce(f"_{first}", f"_{second}").isNotNull()).select(*LOAN, "crossings", "false_crossings", *columns)


def newly_overdue_reconciliation(
    spark: SparkSession, root: str, inflow_cfg: InflowConfig | None = None, migration_cfg: MigrationConfig | None = None
) -> DataFrame:
    """Loan by loan, whom the inflow and the migration report count as newly overdue, and how they differ.

    The reports differ in their last day, in which loans they follow and in the
    source of days past due; ``outcome`` names what applies to the loan.
    """
    t, icfg, mcfg = LoanTables(spark, root), inflow_cfg or InflowConfig(), migration_cfg or MigrationConfig()
    rates, types = t.small("fx_rates"), t.small("commercial_types")
    work_dir(spark)
    cohort = inf.current_loans(t.snapshots, t.dpd_facts, rates, types, icfg)
    cohort = cohort.select(*LOAN, F.col("balance").alias("base_balance")).checkpoint(eager=True)
    exposures = inf.first_overdue(cohort, t.snapshots, t.dpd_facts, rates, icfg).select(
        *LOAN, F.col("first_overdue_date").alias("inflow_date"), F.col("entry_balance").cast(DoubleType()).alias("inflow_balance")
    )
    entries = pnl.first_entries(pnl.threshold_crossings(panel_of(t, mcfg), mcfg), mcfg)
    entries = entries.filter((F.col("threshold") == mcfg.thresholds[0]) & (F.col("period") == mcfg.periods[-1].name)).select(
        *LOAN, F.col("entry_date").alias("migration_date"), F.col("entry_balance").cast(DoubleType()).alias("migration_balance")
    )
    followed = cohort.select(*LOAN, F.lit(True).alias("_in_cohort")).join(exposures, LOAN, "left")
    both = followed.join(entries, LOAN, "full").filter("inflow_date is not null or migration_date is not null")
    inflow_day, migration_day = F.col("inflow_date"), F.col("migration_date")
    outcome = (
        F.when(inflow_day == migration_day, "same_day")
        .when(inflow_day.isNotNull() & migration_day.isNotNull(), "other_day")
        .when(inflow_day > F.lit(mcfg.end), "after_window")
        .when(inflow_day.isNotNull(), "inflow_only")
        .when(F.col("_in_cohort").isNull(), "outside_cohort")
        .otherwise("migration_only")
    )
    return both.select(*LOAN, "inflow_date", "inflow_balance", "migration_date", "migration_balance", outcome.alias("outcome"))


def overdue_balance_bridge(
    spark: SparkSession, root: str, days: tuple[date, ...] = MONTH_ENDS, scope: Scope | None = None
) -> DataFrame:
    """Per site, what moved the overdue balance from each month end to the next.

    ``days`` are consecutive month ends. Every row counts towards the month that
    it closes and the one that it opens, and one aggregate brings a loan's two
    rows together. ``opening`` plus the six movements is ``closing``.
    """
    t = LoanTables(spark, root)
    day = F.col("snapshot_date")
    on_days = day.isin(list(days))
    rows = in_scope(t.snapshots, t.small("commercial_types"), scope or Scope(), min(days), max(days)).filter(on_days)
    daily = with_daily_fx_balance(rows, t.small("fx_rates")).withColumnRenamed("balance", "_daily")
    before = F.last_day(F.add_months(day, -1))
    valued = inf.with_rate_of_day(daily, inf.usable_rates_on(t.small("fx_rates"), list(days)), before)
    loans = with_fact_preferred_dpd(collapse_copies(valued), t.dpd_facts.filter(on_days))

    ends = F.array(
        F.struct(day.alias("month_end"), F.lit(True).alias("closes")),
        F.struct(F.last_day(F.date_add(day, 1)).alias("month_end"), F.lit(False).alias("closes")),
    )
    ends = F.filter(ends, lambda e: e.month_end.isin(sorted(days)[1:]))
    fx = F.coalesce(F.col("_daily") - F.col("balance"), F.lit(0.0))
    sides = loans.select(*LOAN, "dpd", F.coalesce("_daily", F.lit(0.0)).alias("balance"), fx.alias("fx"), F.inline(ends))
    closes = F.col("closes")
    pairs = sides.groupBy("month_end", *LOAN).agg(
        *(F.max(F.when(~closes, F.col(c))).alias(f"{c}_a") for c in ("dpd", "balance")),
        *(F.max(F.when(closes, F.col(c))).alias(f"{c}_b") for c in ("dpd", "balance", "fx")),
    )
    a, b, moved = F.col("balance_a"), F.col("balance_b"), F.col("fx_b")
    was, is_now = (F.coalesce(F.col(c) >= 1, F.lit(False)) for c in ("dpd_a", "dpd_b"))
    known_a, known_b = F.col("dpd_a").isNotNull(), F.col("dpd_b").isNotNull()
    parts = {
        "opening": F.when(was, a),
        "newly_overdue": F.when(is_now & ~was & known_a, b),
        "arrived": F.when(is_now & ~known_a, b),
        "cured": F.when(was & ~is_now & known_b, 0 - a),
        "departed": F.when(was & ~known_b, 0 - a),
        "fx_effect": F.when(was & is_now, moved),
        "other_change": F.when(was & is_now, b - a - moved),
        "closing": F.when(is_now, b),
    }
    sums = [sum_or_zero(part).cast(DoubleType()).alias(name) for name, part in parts.items()]
    return pairs.filter(was | is_now).groupBy("month_end", "site_id").agg(*sums)
