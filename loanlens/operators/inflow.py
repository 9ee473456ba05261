"""The current-to-overdue inflow report and its parts.

The cohort is one day of snapshots (loan grain). The month's scan is
filtered to overdue rows before anything else, reduced to one row per loan
by a map-side-combined aggregate that keeps the first overdue day together
with that day's balance, and only then joined to the cohort; no loan-day
row of the month is ever joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType

from loanlens.config import InflowConfig
from loanlens.functions.valuation import BALANCE, fixed_fx_balance
from loanlens.operators.scope import LOAN, LOAN_DAY, in_scope, with_coded_type
from loanlens.operators.valuation import with_fixed_fx_balance

RATE = DecimalType(38, 2)
# Sums in which amounts are taken back later are kept in decimals, so that nothing is left of them.
EXACT = DecimalType(28, 8)


def _fact_site(cfg: InflowConfig):
    return F.col("site_id").isin(list(cfg.fact_sites))


def routed_dpd(
    snapshots: DataFrame, dpd_facts: DataFrame, commercial_types: DataFrame, cfg: InflowConfig
) -> DataFrame:
    """In-scope base-date rows with ``snapshot_dpd`` and the routed ``routed_dpd``.

    At a fact site the value is the facts mart's (missing as 0) whatever the
    snapshot says; elsewhere the snapshot's (missing as 0). All snapshot
    columns and the label are kept.
    """
    rows = in_scope(snapshots, commercial_types, cfg.scope, cfg.base_date, cfg.base_date)
    rows = rows.dropDuplicates(LOAN_DAY)
    facts = (
        dpd_facts.filter(
            (F.col("snapshot_date") == F.lit(cfg.base_date)) & _fact_site(cfg)
        )
        .dropDuplicates(LOAN_DAY)
        .select(*LOAN, F.col("dpd").alias("_fact_dpd"))
    )
    joined = rows.join(facts, LOAN, "left")
    routed = F.when(_fact_site(cfg), F.coalesce("_fact_dpd", F.lit(0))).otherwise(
        F.coalesce("dpd", F.lit(0))
    )
    return joined.withColumn("snapshot_dpd", F.col("dpd")).withColumn(
        "routed_dpd", routed.cast(IntegerType())
    ).drop("_fact_dpd")


def current_loans(
    snapshots: DataFrame, dpd_facts: DataFrame, fx_rates: DataFrame, commercial_types: DataFrame, cfg: InflowConfig
) -> DataFrame:
    """Base-date rows of loans that are current and have a positive ``balance`` at the base-date rate."""
    routed = routed_dpd(snapshots, dpd_facts, commercial_types, cfg).filter(F.col("routed_dpd") == 0)
    return with_fixed_fx_balance(routed, fx_rates, cfg.rate_date).filter(F.col("balance") > 0)


def current_cohort(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    fx_rates: DataFrame,
    commercial_types: DataFrame,
    loan_requests: DataFrame,
    loan_types: DataFrame,
    cfg: InflowConfig,
) -> DataFrame:
    """Loans current on the base date with a positive base-date-rate balance.

    ``base_balance`` is decimal; ``loan_type_name`` is the name of the deal's
    loan-type code.
    """
    valued = current_loans(snapshots, dpd_facts, fx_rates, commercial_types, cfg)
    named = with_coded_type(valued, loan_requests, loan_types)
    return named.select(
        *LOAN,
        "deal_no",
        "counterparty_id",
        "counterparty_name",
        "branch_id",
        "branch_name",
        F.col("coded_type_name").alias("loan_type_name"),
        "commercial_type_label",
        F.col("balance").alias("base_balance"),
    )


def overdue_facts(dpd_facts: DataFrame, cfg: InflowConfig) -> DataFrame:
    """Facts of the window that say overdue, at the sites that use facts."""
    window = F.col("snapshot_date").between(F.lit(cfg.start), F.lit(cfg.end))
    return dpd_facts.filter(window & _fact_site(cfg) & (F.col("dpd") >= cfg.min_dpd))


def overdue_snapshots(snapshots: DataFrame, fx_rates: DataFrame, cfg: InflowConfig) -> DataFrame:
    """Overdue snapshot rows of the window at the other sites, with ``balance`` at the base-date rate."""
    rows = snapshots.filter(
        F.col("snapshot_date").between(F.lit(cfg.start), F.lit(cfg.end))
        & ~_fact_site(cfg)
        & (F.coalesce("dpd", F.lit(0)) >= cfg.min_dpd)
        & F.col("deal_type_id").isin(list(cfg.scope.deal_types))
    )
    return with_fixed_fx_balance(rows, fx_rates, cfg.rate_date)


def first_overdue(
    cohort: DataFrame,
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    fx_rates: DataFrame,
    cfg: InflowConfig,
) -> DataFrame:
    """First window day each cohort loan went overdue, with that day's balance.

    Fact sites use the facts mart and keep their base balance (they have no
    daily snapshots). Other sites use snapshot rows of a listed deal type
    (branch and label are not rechecked) and the balance of the snapshot row
    of that day at the base-date rate. A later cure does not undo the entry.
    Columns: key, ``first_overdue_date``, ``base_balance``, ``entry_balance``.
    """
    fact_firsts = (
        overdue_facts(dpd_facts, cfg)
        .groupBy(*LOAN)
        .agg(F.min("snapshot_date").alias("first_overdue_date"))
        .withColumn("_entry", F.lit(None).cast(BALANCE))
        .withColumn("_from_fact", F.lit(True))
    )
    valued = overdue_snapshots(snapshots, fx_rates, cfg)
    snap_firsts = (
        valued.groupBy(*LOAN)
        .agg(F.min(F.struct("snapshot_date", "balance")).alias("_first"))
        .select(
            *LOAN,
            F.col("_first.snapshot_date").alias("first_overdue_date"),
            F.col("_first.balance").alias("_entry"),
            F.lit(False).alias("_from_fact"),
        )
    )
    firsts = fact_firsts.unionByName(snap_firsts)
    joined = firsts.join(cohort.select(*LOAN, "base_balance"), LOAN)
    entry = F.when(F.col("_from_fact"), F.col("base_balance")).otherwise(F.col("_entry"))
    return joined.select(*LOAN, "first_overdue_date", "base_balance", entry.alias("entry_balance"))


def inflow_totals(cohort: DataFrame, exposures: DataFrame) -> DataFrame:
    """One row: cohort balance, overdue balance and their ratio in percent.

    Both sums come from a single global aggregate over the stacked inputs, so
    no join is needed. A missing numerator, or a missing or zero
    denominator, gives a missing rate; the rate may exceed 100.
    """
    stacked = cohort.select(
        F.col("base_balance").alias("_den"), F.lit(None).cast(BALANCE).alias("_num")
    ).unionByName(
        exposures.select(F.lit(None).cast(BALANCE).alias("_den"), F.col("entry_balance").alias("_num"))
    )
    sums = stacked.agg(F.sum("_den").alias("denominator"), F.sum("_num").alias("numerator"))
    return sums.select(
        "denominator", "numerator", rate_pct(F.col("numerator"), F.col("denominator")).alias(
            "inflow_rate_pct"
        )
    )


def rate_pct(numerator, denominator):
    """``numerator / denominator * 100`` rounded half away from zero to 2 places."""
    ratio = F.try_divide(numerator * F.lit(100), F.nullif(denominator, F.lit(0)))
    return F.round(ratio, 2).cast(RATE)


def inflow_report(
    cohort: DataFrame, exposures: DataFrame, cfg: InflowConfig
) -> DataFrame:
    """Detail rows of newly overdue loans, then one total row that is always present."""
    details = exposures.join(cohort.drop("base_balance"), LOAN).select(
        F.col("deal_id"),
        "deal_no",
        "counterparty_id",
        "counterparty_name",
        "loan_type_name",
        "commercial_type_label",
        F.lit(cfg.base_date).alias("base_date"),
        "first_overdue_date",
        F.col("base_balance").cast(DoubleType()).alias("base_balance"),
        F.col("entry_balance").cast(DoubleType()).alias("entry_balance"),
        F.lit(None).cast(DoubleType()).alias("denominator"),
        F.lit(None).cast(DoubleType()).alias("numerator"),
        F.lit(None).cast(RATE).alias("inflow_rate_pct"),
        F.lit(1).alias("sort_order"),
    )
    totals = inflow_totals(cohort, exposures).select(
        F.lit(None).cast(LongType()).alias("deal_id"),
        F.lit(cfg.total_caption).alias("deal_no"),
        F.lit(None).cast(LongType()).alias("counterparty_id"),
        F.lit(cfg.period_caption).alias("counterparty_name"),
        F.lit(None).cast(StringType()).alias("loan_type_name"),
        F.lit(None).cast(StringType()).alias("commercial_type_label"),
        F.lit(cfg.base_date).alias("base_date"),
        F.lit(cfg.end).alias("first_overdue_date"),
        F.col("denominator").cast(DoubleType()).alias("base_balance"),
        F.col("numerator").cast(DoubleType()).alias("entry_balance"),
        F.col("denominator").cast(DoubleType()).alias("denominator"),
        F.col("numerator").cast(DoubleType()).alias("numerator"),
        "inflow_rate_pct",
        F.lit(2).alias("sort_order"),
    )
    return details.unionByName(totals).orderBy(
        "sort_order", F.asc_nulls_last("first_overdue_date"), F.asc_nulls_last("deal_id")
    )


def inflow_breakdown(cohort: DataFrame, exposures: DataFrame, by: str) -> DataFrame:
    """Inflow rate per value of one cohort column; a missing value is its own group.

    The group numerators add up to the report's numerator.
    """
    flagged = cohort.join(
        exposures.select(*LOAN, F.lit(True).alias("_overdue"), "entry_balance"), LOAN, "left"
    )
    agg = flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("_overdue").alias("overdue_loans"),
        F.sum("base_balance").alias("_den"),
        F.sum("entry_balance").alias("_num"),
    )
    return agg.select(
        by,
        "loans",
        "overdue_loans",
        F.col("_den").cast(DoubleType()).alias("denominator"),
        F.col("_num").cast(DoubleType()).alias("numerator"),
        rate_pct(F.col("_num"), F.col("_den")).alias("rate_pct"),
    )


def inflow_by_day(cohort: DataFrame, exposures: DataFrame, cfg: InflowConfig) -> DataFrame:
    """Every window day: new overdue loans, their balance, and the running rate.

    The calendar is generated from the one-row denominator, so the window's
    days are present even with no inflow; the running sum is over at most
    the window's number of rows.
    """
    per_day = exposures.groupBy(F.col("first_overdue_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("entry_balance").alias("_bal")
    )
    calendar = cohort.agg(F.sum("base_balance").alias("_den")).select(
        F.explode(F.sequence(F.lit(cfg.start), F.lit(cfg.end))).alias("day"), "_den"
    )
    days = calendar.join(per_day, "day", "left")
    zero = F.lit(0).cast(BALANCE)
    running = F.sum(F.coalesce("_bal", zero)).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "day",
        F.coalesce("_n", F.lit(0)).cast(LongType()).alias("new_loans"),
        F.coalesce("_bal", zero).cast(DoubleType()).alias("new_balance"),
        running.cast(DoubleType()).alias("cumulative_balance"),
        rate_pct(running, F.col("_den")).alias("cumulative_rate_pct"),
    ).orderBy("day")


def load_day(loaded_at: str = "loaded_at"):
    """The UTC day of a load time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86_400).cast("int"))


def inflow_revisions(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    fx_rates: DataFrame,
    commercial_types: DataFrame,
    cfg: InflowConfig,
    last_day: date,
) -> DataFrame:
    """The inflow rate as it was known at the end of each day, from the window's start to ``last_day``.

    A snapshot row is known from the day it was loaded, a fact from the day
    after its date. A row matters only on the day it brings a loan into the
    cohort, or gives it an earlier first overdue day than known before. Those
    changes are summed by day, and running totals over the days give every
    day's result: the tables are read once, however many days are asked for.
    """
    cohort = current_loans(snapshots, dpd_facts, fx_rates, commercial_types, cfg).select(
        *LOAN, F.col("balance").alias("base_balance"), load_day().alias("_joined")
    )
    entries = overdue_snapshots(snapshots, fx_rates, cfg).select(*LOAN, load_day().alias("_known"), "snapshot_date", "balance", F.lit(False).alias("_fact"))
    facts = overdue_facts(dpd_facts, cfg).select(
        *LOAN, F.date_add("snapshot_date", 1).alias("_known"), "snapshot_date", F.lit(None).cast(BALANCE).alias("balance"), F.lit(True).alias("_fact")
    )
    entries = entries.unionByName(facts).groupBy(*LOAN, "_known").agg(F.min(F.struct("snapshot_date", "balance", "_fact")).alias("_first"))

    by_load = Window.partitionBy(*LOAN).orderBy("_known")
    earlier = F.min("_first.snapshot_date").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    entries = entries.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull() | (F.col("_first.snapshot_date") < F.col("_earlier")))
    # An entry holds until a row loaded later shows an earlier one.
    entries = entries.withColumn("_until", F.lead("_known").over(by_load)).join(cohort, LOAN)
    amount = F.when(F.col("_first._fact"), F.col("base_balance")).otherwise(F.col("_first.balance"))

    def change(day, sign: int, balance=None, entry=None):
        nothing = F.lit(None).cast(EXACT)
        counts = [(F.lit(0) if value is None else F.when(value.isNotNull(), sign).otherwise(0)) for value in (balance, entry)]
        return F.struct(
            F.greatest(day, F.lit(cfg.start)).alias("as_of"),
            (nothing if balance is None else balance.cast(EXACT)).alias("_den"),
            counts[0].alias("_dens"),
            (nothing if entry is None else (entry * sign).cast(EXACT)).alias("_num"),
            counts[1].alias("_nums"),
            F.lit(0 if entry is None else sign).alias("_loans"),
        )

    begin, end = F.greatest("_known", "_joined"), F.greatest("_until", "_joined")
    ended = F.when(F.col("_until").isNotNull(), F.array(change(end, -1, entry=amount)))
    changes = entries.select(F.inline(F.concat(F.array(change(begin, 1, entry=amount)), F.coalesce(ended, F.array()))))
    changes = changes.unionByName(cohort.select(F.inline(F.array(change(F.col("_joined"), 1, balance=F.col("base_balance"))))))
    names = ("_den", "_dens", "_num", "_nums", "_loans")
    daily = changes.groupBy("as_of").agg(*[F.sum(c).alias(c) for c in names])
    days = snapshots.sparkSession.range(1).select(F.explode(F.sequence(F.lit(cfg.start), F.lit(last_day))).alias("as_of"))
    so_far = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.join(daily, "as_of", "left").select("as_of", *[F.sum(c).over(so_far).alias(c) for c in names])
    denominator, numerator = (F.when(F.col(n) > 0, F.col(c)).cast(BALANCE) for n, c in (("_dens", "_den"), ("_nums", "_num")))
    return totals.select(
        "as_of",
        F.coalesce("_loans", F.lit(0)).cast(LongType()).alias("entered_loans"),
        denominator.alias("denominator"),
        numerator.alias("numerator"),
        rate_pct(numerator, denominator).alias("inflow_rate_pct"),
    ).orderBy("as_of")


def monthly_inflow_rates(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    fx_rates: DataFrame,
    commercial_types: DataFrame,
    base_dates: list,
    cfg: InflowConfig,
) -> DataFrame:
    """Inflow rate for several month-end base dates in one pass over the data.

    Each base date's window is the calendar month after it, and its rate date
    is the base date itself. Every snapshot or fact row of a window is tagged
    with its base date (the last day of the previous month), so cohorts,
    first overdue days and totals are all grouped by (base date, loan) and
    the tables are scanned once however many months are asked for. The other
    rules are those of :func:`current_cohort` and :func:`first_overdue`.
    """
    bases = list(base_dates)
    base_of = F.last_day(F.add_months(F.col("snapshot_date"), -1))
    rates = usable_rates_on(fx_rates, bases)
    on_base = F.col("snapshot_date").isin(bases)

    rows = in_scope(snapshots, commercial_types, cfg.scope, min(bases), max(bases)).filter(on_base)
    rows = rows.dropDuplicates(LOAN_DAY)
    facts = (
        dpd_facts.filter(on_base & _fact_site(cfg))
        .dropDuplicates(LOAN_DAY)
        .select(*LOAN_DAY, F.col("dpd").alias("_fact_dpd"))
    )
    routed = F.when(_fact_site(cfg), F.coalesce("_fact_dpd", F.lit(0))).otherwise(F.coalesce("dpd", F.lit(0)))
    cohort = (
        with_rate_of_day(rows.join(facts, LOAN_DAY, "left").filter(routed == 0), rates, F.col("snapshot_date"))
        .filter(F.col("balance") > 0)
        .select(F.col("snapshot_date").alias("base_date"), *LOAN, F.col("balance").alias("base_balance"))
    )

    # The plain range prunes the scans; the list leaves out months between the base dates.
    in_windows = F.col("snapshot_date").between(min(bases), F.last_day(F.date_add(F.lit(max(bases)), 1))) & base_of.isin(bases)
    fact_firsts = (
        dpd_facts.filter(in_windows & _fact_site(cfg) & (F.col("dpd") >= cfg.min_dpd))
        .groupBy(base_of.alias("base_date"), *LOAN)
        .agg(F.min("snapshot_date").alias("first_overdue_date"))
        .select("base_date", *LOAN, F.lit(None).cast(BALANCE).alias("_entry"), F.lit(True).alias("_from_fact"))
    )
    overdue = snapshots.filter(
        in_windows
        & ~_fact_site(cfg)
        & (F.coalesce("dpd", F.lit(0)) >= cfg.min_dpd)
        & F.col("deal_type_id").isin(list(cfg.scope.deal_types))
    )
    snap_firsts = (
        with_rate_of_day(overdue, rates, base_of)
        .groupBy(base_of.alias("base_date"), *LOAN)
        .agg(F.min(F.struct("snapshot_date", "balance")).alias("_first"))
        .select("base_date", *LOAN, F.col("_first.balance").alias("_entry"), F.lit(False).alias("_from_fact"))
    )
    exposures = fact_firsts.unionByName(snap_firsts).join(cohort, ["base_date", *LOAN]).select(
        "base_date",
        F.when(F.col("_from_fact"), F.col("base_balance")).otherwise(F.col("_entry")).alias("_num"),
    )
    stacked = cohort.select("base_date", F.col("base_balance").alias("_den"), F.lit(None).cast(BALANCE).alias("_num"))
    stacked = stacked.unionByName(exposures.select("base_date", F.lit(None).cast(BALANCE).alias("_den"), "_num"))
    dates = stacked.sparkSession.createDataFrame([(b,) for b in bases], "base_date date")
    sums = stacked.groupBy("base_date").agg(F.sum("_den").alias("denominator"), F.sum("_num").alias("numerator"))
    return dates.join(sums, "base_date", "left").select(
        "base_date",
        F.last_day(F.date_add("base_date", 1)).alias("window_end"),
        "denominator",
        "numerator",
        rate_pct(F.col("numerator"), F.col("denominator")).alias("inflow_rate_pct"),
    )


def usable_rates_on(fx_rates: DataFrame, days: list) -> DataFrame:
    """Usable rates of the given days, keyed by day and currency."""
    return fx_rates.filter(F.col("rate").isNotNull() & F.col("snapshot_date").isin(list(days))).select(
        F.col("snapshot_date").alias("_rate_day"), "currency_id", F.col("rate").alias("_rate"), F.col("base").alias("_base")
    )


def with_rate_of_day(rows: DataFrame, rates: DataFrame, rate_day) -> DataFrame:
    """Value rows at the rate of ``rate_day`` (a column), falling back to equivalents."""
    keyed = rows.withColumn("_rate_day", rate_day)
    joined = keyed.join(rates, ["_rate_day", "currency_id"], "left")
    return joined.withColumn("balance", fixed_fx_balance(F.col("_rate"), F.col("_base"))).drop(
        "_rate_day", "_rate", "_base"
    )
