"""The loan-day panel behind the migration report.

Snapshots, days-past-due facts and older-system balances are three sources
of the same loan-day grain. Instead of chaining full outer joins (each of
which would re-shuffle the data), the sources are stacked as tagged rows and
merged per loan-day by one aggregate. That aggregate combines map-side, so
exact copies collapse before any shuffle, however many there are of one row.
The merged panel is then shuffled once by loan, and every later step
(scoping of fact-only days, previous value, balance fill, crossings and
per-loan and per-borrower aggregates) runs on that partitioning without
another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from loanlens.config import MigrationConfig
from loanlens.functions.labels import crossed_thresholds, highest_crossed
from loanlens.functions.valuation import BALANCE, legacy_balance
from loanlens.operators.scope import LOAN, LOAN_DAY, in_scope, with_counterparty_type
from loanlens.operators.valuation import with_daily_fx_balance

SEED, BOTH, SNAPSHOT, FACT = "seed", "both", "snapshot", "fact"
# A period's peak entry: the highest threshold first, then the earliest day.
PEAK_TYPE = f"struct<threshold:int,_earliest:int,entry_date:date,entry_dpd:int,entry_balance:{BALANCE.simpleString()}>"


def by_day():
    """A loan's rows in date order."""
    return Window.partitionBy(*LOAN).orderBy("snapshot_date")


def whole_loan():
    return by_day().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def up_to_row():
    return by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _in_window(cfg: MigrationConfig) -> Column:
    return F.col("snapshot_date").between(F.lit(cfg.start), F.lit(cfg.end))


def _is_seed(cfg: MigrationConfig) -> Column:
    return F.col("snapshot_date") == F.lit(cfg.seed_date)


def _tagged(df: DataFrame, **cols: Column) -> DataFrame:
    """Project one source onto the common stacked layout."""
    layout = {
        "is_snapshot": F.lit(False),
        "snapshot_dpd": F.lit(None).cast(IntegerType()),
        "snapshot_balance": F.lit(None).cast(BALANCE),
        "counterparty_id": F.lit(None).cast(LongType()),
        "is_fact": F.lit(False),
        "fact_dpd": F.lit(None).cast(IntegerType()),
        "legacy_balance": F.lit(None).cast(BALANCE),
    }
    layout.update(cols)
    return df.select(*LOAN_DAY, *[c.alias(n) for n, c in layout.items()])


def filled(col: str) -> Column:
    """A loan's value, else its nearest earlier known value, else its nearest later one.

    The backward fallback reads the loan's first known value over the whole
    partition: it is only reached when no earlier value exists, so the first
    known value is the nearest later one, and a whole-partition frame is
    linear where a "following rows" frame would be quadratic.
    """
    return F.coalesce(
        F.col(col),
        F.last(col, ignorenulls=True).over(up_to_row()),
        F.first(col, ignorenulls=True).over(whole_loan()),
    )


def merged_loan_days(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    legacy_balances: DataFrame | None,
    fx_rates: DataFrame | None,
    commercial_types: DataFrame,
    cfg: MigrationConfig,
) -> DataFrame:
    """One row per loan-day of the seed day and the window, all sources merged.

    Columns: key, ``is_snapshot`` (an in-scope snapshot row exists),
    ``snapshot_dpd``, ``snapshot_balance`` (same-day rate), ``counterparty_id``,
    ``is_fact``, ``fact_dpd``, ``legacy_balance``. Exact copies in any input
    collapse here, map-side first. Without older-system balances or rates, the
    balances that they give are missing.
    """
    days = _is_seed(cfg) | _in_window(cfg)
    scoped = in_scope(snapshots, commercial_types, cfg.scope, cfg.seed_date, cfg.end).filter(days)
    balance = {}
    if fx_rates is not None:
        scoped = with_daily_fx_balance(scoped, fx_rates)
        balance["snapshot_balance"] = F.col("balance")
    snap = _tagged(
        scoped,
        is_snapshot=F.lit(True),
        snapshot_dpd=F.col("dpd"),
        counterparty_id=F.col("counterparty_id"),
        **balance,
    )
    facts = _tagged(
        dpd_facts.filter(days),
        is_fact=F.lit(True),
        fact_dpd=F.col("dpd"),
    )
    stacked = snap.unionByName(facts)
    if legacy_balances is not None:
        before_cutover = _in_window(cfg) & (F.col("snapshot_date") < F.lit(cfg.cutover))
        legacy = _tagged(legacy_balances.filter(before_cutover), legacy_balance=legacy_balance())
        stacked = stacked.unionByName(legacy)
    return stacked.groupBy(*LOAN_DAY).agg(
        F.max("is_snapshot").alias("is_snapshot"),
        F.max("snapshot_dpd").alias("snapshot_dpd"),
        F.max("snapshot_balance").alias("snapshot_balance"),
        F.max("counterparty_id").alias("counterparty_id"),
        F.max("is_fact").alias("is_fact"),
        F.max("fact_dpd").alias("fact_dpd"),
        F.max("legacy_balance").alias("legacy_balance"),
    )


def reconciled(days: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Merged loan-days with one ``dpd``, its ``source`` and the day's own ``balance``; see :func:`build_panel`."""
    seed = _is_seed(cfg)
    dpd = (
        F.when(seed, F.coalesce("fact_dpd", "snapshot_dpd", F.lit(0)))
        .when(F.col("fact_dpd").isNotNull(), F.col("fact_dpd"))
        .when(F.col("is_snapshot"), F.coalesce("snapshot_dpd", F.lit(0)))
    )
    source = (
        F.when(seed, F.lit(SEED))
        .when(F.col("is_snapshot") & F.col("is_fact"), F.lit(BOTH))
        .when(F.col("is_snapshot"), F.lit(SNAPSHOT))
        .otherwise(F.lit(FACT))
    )
    balance = F.when(seed | ~F.col("is_snapshot"), F.lit(None).cast(BALANCE)).when(
        F.col("snapshot_date") < F.lit(cfg.cutover), F.col("legacy_balance")
    ).otherwise(F.col("snapshot_balance"))
    return days.select(
        *LOAN_DAY,
        dpd.cast(IntegerType()).alias("dpd"),
        source.alias("source"),
        balance.alias("balance"),
        (~seed & F.col("is_snapshot")).alias("is_window_snapshot"),
        F.col("counterparty_id"),
    )


def build_panel(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    legacy_balances: DataFrame | None,
    fx_rates: DataFrame | None,
    commercial_types: DataFrame,
    cfg: MigrationConfig,
) -> DataFrame:
    """The reconciled loan-day panel with previous dpd and filled balance.

    Rows: every in-scope snapshot day of the window; every fact day of the
    window of a loan in scope on at least one window day; one seed row per
    loan in scope on the seed day.

    dpd: the fact value when one exists and is not missing; else, on a
    snapshot day, the snapshot value with missing as 0; else missing. Seed
    rows take fact, else snapshot, else 0.

    balance: older-system balance before the cutover, same-day-rate balance
    from it, only on snapshot days. ``filled_balance`` carries the nearest
    earlier known balance, else the nearest later one. ``prev_dpd`` is the dpd
    of the loan's previous row however far back.
    """
    days = merged_loan_days(
        snapshots, dpd_facts, legacy_balances, fx_rates, commercial_types, cfg
    )
    seed = _is_seed(cfg)
    window_snapshot = (~seed & F.col("is_snapshot")).cast("int")
    scoped = days.withColumn("loan_in_scope", F.max(window_snapshot).over(whole_loan()) == 1).filter(
        (seed & F.col("is_snapshot"))
        | (~seed & F.col("is_snapshot"))
        | (~seed & F.col("is_fact") & F.col("loan_in_scope"))
    )
    rows = reconciled(scoped, cfg)
    return rows.select(
        "*",
        F.lag("dpd").over(by_day()).alias("prev_dpd"),
        filled("balance").alias("filled_balance"),
    )


def dpd_panel(
    snapshots: DataFrame, dpd_facts: DataFrame, commercial_types: DataFrame, cfg: MigrationConfig
) -> DataFrame:
    """The panel for uses that need no balances: the same rows, with both balance columns missing.

    It reads neither older-system balances nor rates, and no amount columns.
    """
    return build_panel(snapshots, dpd_facts, None, None, commercial_types, cfg)


def _by_borrower(panel: DataFrame, extra: list[Column]) -> DataFrame:
    """Reduce the panel to one row per loan and borrower (on its own partitioning).

    ``_has_days``: the loan has in-scope window snapshot days under this
    borrower; ``_last_day``: the latest of them.
    """
    window_day = F.col("is_window_snapshot")
    return panel.groupBy(*LOAN, "counterparty_id").agg(
        F.max(window_day.cast("int")).alias("_has_days"),
        F.max(F.when(window_day & F.col("counterparty_id").isNotNull(), F.col("snapshot_date"))).alias("_last_day"),
        *extra,
    )


def _with_type(borrowers: DataFrame, counterparties: DataFrame) -> DataFrame:
    return with_counterparty_type(borrowers, counterparties).withColumnRenamed("counterparty_type", "_type")


def _latest_type() -> Column:
    known = F.col("_last_day").isNotNull() & F.col("_type").isNotNull()
    return F.max(F.when(known, F.struct("_last_day", "_type")))["_type"]


def named(loans: DataFrame, loan_request_dim: DataFrame) -> DataFrame:
    """Add ``loan_type_name`` to loans that have in-scope days in the window (``_has_days``)."""
    names = loan_request_dim.select("deal_id", F.col("loan_type_name").alias("_name"))
    return loans.join(names, "deal_id", "left").withColumn(
        "loan_type_name", F.when(F.col("_has_days") == 1, F.col("_name"))
    ).drop("_name", "_has_days")


def latest_attributes(
    panel: DataFrame, loan_request_dim: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Per panel loan, the last known loan-type name and counterparty type.

    Both come from the loan's in-scope snapshot days of the window. The name
    is looked up by deal id alone, so it is the same on all of a loan's rows;
    the counterparty type is that of the latest such day whose borrower has a
    known type. The lookups run at loan-and-borrower grain, not loan-day
    grain, after one aggregate on the panel's own partitioning.
    """
    typed = _with_type(_by_borrower(panel, []), counterparties)
    loans = typed.groupBy(*LOAN).agg(
        F.max("_has_days").alias("_has_days"), _latest_type().alias("counterparty_type")
    )
    return named(loans, loan_request_dim).select(*LOAN, "loan_type_name", "counterparty_type")


def scoped_dpd_facts(
    dpd_facts: DataFrame, snapshots: DataFrame, commercial_types: DataFrame, cfg: MigrationConfig
) -> DataFrame:
    """Window facts of loans in scope on at least one window day (any day)."""
    loans = in_scope(snapshots, commercial_types, cfg.scope, cfg.start, cfg.end).select(*LOAN)
    facts = dpd_facts.filter(_in_window(cfg)).dropDuplicates(LOAN_DAY)
    return facts.join(loans, LOAN, "left_semi").select(*LOAN_DAY, "dpd")


def opening_state(
    snapshots: DataFrame, dpd_facts: DataFrame, commercial_types: DataFrame, cfg: MigrationConfig
) -> DataFrame:
    """One seed row per loan in scope on the seed day; dpd fact, else snapshot, else 0."""
    seed_rows = (
        in_scope(snapshots, commercial_types, cfg.scope, cfg.seed_date, cfg.seed_date)
        .select(*LOAN_DAY, "dpd")
        .dropDuplicates(LOAN_DAY)
    )
    facts = (
        dpd_facts.filter(_is_seed(cfg) & F.col("dpd").isNotNull())
        .dropDuplicates(LOAN_DAY)
        .select(*LOAN_DAY, F.col("dpd").alias("_fact"))
    )
    return seed_rows.join(facts, LOAN_DAY, "left").select(
        *LOAN_DAY, F.coalesce("_fact", "dpd", F.lit(0)).cast(IntegerType()).alias("dpd")
    )


def threshold_crossings(panel: DataFrame, cfg: MigrationConfig, *kept: str) -> DataFrame:
    """One row per window panel row and threshold ``t`` with ``prev < t <= dpd``.

    A missing previous value counts as 0, so a loan first seen overdue enters
    every threshold up to its dpd; seed rows and missing dpd emit nothing.
    ``kept`` names further columns of the panel row to return.
    """
    prev = F.coalesce(F.col("prev_dpd"), F.lit(0))
    rows = panel.filter(_in_window(cfg)).select(
        *LOAN_DAY,
        F.explode(crossed_thresholds(prev, F.col("dpd"), cfg.thresholds)).alias("threshold"),
        "dpd",
        "filled_balance",
        *kept,
    )
    return rows.filter(F.col("threshold").isNotNull())


def period_of(cfg: MigrationConfig) -> Column:
    """Name of the period a panel row's date falls in, missing outside all periods."""
    expr = None
    for p in cfg.periods:
        cond = F.col("snapshot_date").between(F.lit(p.start), F.lit(p.end))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(p.name))
    return expr


def first_entries(crossings: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Per loan, threshold and period, the first crossing with its dpd and balance."""
    tagged = crossings.withColumn("period", period_of(cfg)).filter(F.col("period").isNotNull())
    first = F.min(F.struct("snapshot_date", "dpd", "filled_balance"))
    return tagged.groupBy(*LOAN, "threshold", "period").agg(first.alias("_e")).select(
        *LOAN,
        "threshold",
        "period",
        F.col("_e.snapshot_date").alias("entry_date"),
        F.col("_e.dpd").alias("entry_dpd"),
        F.col("_e.filled_balance").alias("entry_balance"),
    )


def peak_entry_pivot(entries: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """One row per loan: per period, the highest threshold entered and that entry."""
    aggs = []
    for p in cfg.periods:
        peak = F.max(
            F.when(
                F.col("period") == p.name,
                F.struct("threshold", "entry_date", "entry_dpd", "entry_balance"),
            )
        )
        aggs.append(peak.alias(p.name))
    pivot = entries.groupBy(*LOAN).agg(*aggs)
    return pivot.select(*LOAN, *period_columns(cfg))


def period_columns(cfg: MigrationConfig) -> list[Column]:
    cols = []
    for p in cfg.periods:
        cols += [
            F.col(f"{p.name}.threshold").alias(f"{p.name}_threshold"),
            F.col(f"{p.name}.entry_date").alias(f"{p.name}_entry_date"),
            F.col(f"{p.name}.entry_dpd").alias(f"{p.name}_dpd"),
            F.col(f"{p.name}.entry_balance").alias(f"{p.name}_balance"),
        ]
    return cols


def _top_crossed(cfg: MigrationConfig) -> Column:
    """Highest threshold a panel row crosses (missing when none)."""
    return highest_crossed(F.coalesce(F.col("prev_dpd"), F.lit(0)), F.col("dpd"), cfg.thresholds)


def _peak_aggregates(cfg: MigrationConfig, combine: bool = False) -> list[Column]:
    """Per period, the max of (highest crossed threshold, earliest date, entry details).

    With ``combine``, re-aggregate already reduced peak structs: max is
    associative, so partial maxima combine exactly.
    """
    aggs = []
    for p in cfg.periods:
        if combine:
            aggs.append(F.max(p.name).alias(p.name))
            continue
        entry = F.struct(
            F.col("_top").alias("threshold"),
            (-F.unix_date("snapshot_date")).alias("_earliest"),
            F.col("snapshot_date").alias("entry_date"),
            F.col("dpd").alias("entry_dpd"),
            F.col("filled_balance").alias("entry_balance"),
        )
        aggs.append(F.max(F.when((F.col("_p") == p.name) & F.col("_top").isNotNull(), entry)).alias(p.name))
    return aggs


def _entered(cfg: MigrationConfig) -> Column:
    cond = None
    for p in cfg.periods:
        c = F.col(p.name).isNotNull()
        cond = c if cond is None else cond | c
    return cond


def _window_rows(panel: DataFrame, cfg: MigrationConfig) -> DataFrame:
    return panel.filter(_in_window(cfg)).withColumn("_top", _top_crossed(cfg)).withColumn("_p", period_of(cfg))


def peak_entries_by_loan(panel: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """The same result as :func:`peak_entry_pivot`, straight from the panel.

    A row's highest crossed threshold is the period's peak only if no row of
    the period crosses a higher one, and every row that crosses the peak has
    it as its own highest crossing. So the peak entry is the maximum, per
    loan and period, of (highest crossed threshold, earliest date) — one
    aggregate on the panel's own partitioning, with no explode.
    """
    pivot = _window_rows(panel, cfg).groupBy(*LOAN).agg(*_peak_aggregates(cfg))
    return pivot.filter(_entered(cfg)).select(*LOAN, *period_columns(cfg))


def peaks_with_attributes(
    panel: DataFrame, cfg: MigrationConfig, loan_request_dim: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Per loan with an entry: period peaks, latest loan-type name and counterparty type, and ``last_dpd``, the last known dpd.

    One aggregate by loan and borrower on the panel's partitioning yields the
    partial peaks, the borrower's last in-scope day and its last known dpd;
    after the borrower-type lookup (at that small grain) a second aggregate by
    loan combines them. The panel is therefore computed once.
    """
    known = F.max(F.when(F.col("dpd").isNotNull(), F.struct("snapshot_date", "dpd"))).alias("_known")
    borrowers = _by_borrower(_window_rows(panel, cfg), [known, *_peak_aggregates(cfg)])
    typed = _with_type(borrowers, counterparties)
    loans = typed.groupBy(*LOAN).agg(
        F.max("_has_days").alias("_has_days"),
        _latest_type().alias("counterparty_type"),
        F.max("_known")["dpd"].alias("last_dpd"),
        *_peak_aggregates(cfg, combine=True),
    ).filter(_entered(cfg))
    return named(loans, loan_request_dim).select(*LOAN, *period_columns(cfg), "loan_type_name", "counterparty_type", "last_dpd")
