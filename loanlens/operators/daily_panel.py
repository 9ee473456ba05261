"""The loan-day panel kept up to date by adding days.

What later days need of a loan is one row: its last days past due, its last
known balance, the latest known borrower type and its peak entries so far. Panel
rows are settled, and never change again, once the loan has a known balance.
Until then they stay open in the loan's row: the first known balance fills
earlier days, and facts only count from the loan's first day in scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.config import MigrationConfig
from loanlens.functions.labels import highest_crossed
from loanlens.functions.valuation import BALANCE
from loanlens.operators.panel import SEED, PEAK_TYPE, by_day, reconciled, up_to_row
from loanlens.operators.scope import LOAN, with_counterparty_type

ROWS = f"array<struct<snapshot_date:date,dpd:int,source:string,prev_dpd:int,filled_balance:{BALANCE.simpleString()}>>"


def stored_schema(cfg: MigrationConfig) -> str:
    """Columns of the stored table; ``through`` is the last day that a row covers."""
    types = {"deal_id": "bigint", "site_id": "int"} | _state_types(cfg) | {"settled": ROWS, "through": "date"}
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


def _state_types(cfg: MigrationConfig) -> dict[str, str]:
    """What is stored of each loan beside its key and the rows settled last."""
    peaks = {p.name: PEAK_TYPE for p in cfg.periods}
    return {"in_scope": "boolean", "last_dpd": "int", "last_balance": BALANCE.simpleString(), "counterparty_type": "string", "open": ROWS} | peaks


def _peak(rows: Column, period, cfg: MigrationConfig) -> Column:
    """The entry into the highest threshold that the rows cross in a period, the earliest such."""

    def entry(row: Column) -> Column:
        top = highest_crossed(F.coalesce(row["prev_dpd"], F.lit(0)), row["dpd"], cfg.thresholds)
        inside = row["snapshot_date"].between(period.start, period.end) & (row["source"] != SEED)
        found = F.struct(top, -F.unix_date(row["snapshot_date"]), row["snapshot_date"], row["dpd"], row["filled_balance"])
        return F.when(inside & top.isNotNull(), found).cast(PEAK_TYPE)

    return F.array_max(F.transform(rows, entry))


def with_days(state: DataFrame | None, days: DataFrame, counterparties: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """The state of every loan after some more ``days`` (merged loan-days), and the panel rows that they ``settled``.

    ``state`` is the result for the days before, None at the start. The days
    may be one or many; adding them one by one or together ends the same.
    """
    listed = days.filter(F.col("is_snapshot") | (F.col("is_fact") & (F.col("snapshot_date") != F.lit(cfg.seed_date))))
    rows = with_counterparty_type(reconciled(listed, cfg), counterparties).withColumns(
        {"prev_dpd": F.lag("dpd").over(by_day()), "filled_balance": F.last("balance", ignorenulls=True).over(up_to_row())}
    )
    typed = F.when(F.col("is_window_snapshot") & F.col("counterparty_type").isNotNull(), F.struct("snapshot_date", "counterparty_type"))
    valued = F.when(F.col("balance").isNotNull(), F.struct("snapshot_date", "balance"))
    added = rows.groupBy(*LOAN).agg(
        F.sort_array(F.collect_list(F.struct("snapshot_date", "dpd", "source", "prev_dpd", "filled_balance"))).alias("_new"),
        F.max("is_window_snapshot").alias("_seen"),
        F.max(typed)["counterparty_type"].alias("_type"),
        F.min(valued)["balance"].alias("_first"),
    )
    types = _state_types(cfg)
    if state is None:
        loans = added.withColumns({name: F.lit(None).cast(kind) for name, kind in types.items()})
    else:
        loans = state.select(*LOAN, *types).join(added, LOAN, "full")
    none = F.array().cast(ROWS)
    loans = loans.withColumns(
        {"_new": F.coalesce("_new", none), "open": F.coalesce("open", none), "_first": F.coalesce("last_balance", "_first")}
    )

    def panel_row(row: Column, i: Column) -> Column:
        before = F.when(i == 0, F.col("last_dpd")).otherwise(row["prev_dpd"])
        return F.struct(row["snapshot_date"], row["dpd"], row["source"], before, F.coalesce(row["filled_balance"], F.col("_first")))

    # Open rows have no balance yet, so the first known one is theirs.
    opened = F.transform("open", lambda row: row.withField("filled_balance", F.col("_first")))
    loans = loans.withColumn("_rows", F.concat(opened, F.transform("_new", panel_row).cast(ROWS)))
    loans = loans.withColumn("settled", F.when(F.col("_first").isNotNull(), F.col("_rows")).otherwise(none))
    newest = F.try_element_at("_new", F.lit(-1))
    after = {
        "in_scope": F.coalesce("in_scope", F.lit(False)) | F.coalesce("_seen", F.lit(False)),
        "last_dpd": F.when(F.size("_new") > 0, newest["dpd"]).otherwise(F.col("last_dpd")),
        "last_balance": F.coalesce(newest["filled_balance"], F.col("last_balance")),
        "counterparty_type": F.coalesce("_type", "counterparty_type"),
        "open": F.when(F.col("_first").isNull(), F.col("_rows")).otherwise(none),
    }
    after |= {p.name: F.greatest(F.col(p.name), _peak(F.col("settled"), p, cfg)) for p in cfg.periods}
    return loans.select(*LOAN, *[after[name].cast(kind).alias(name) for name, kind in types.items()], "settled")


def visible_open_rows() -> Column:
    """Open rows that the panel already shows: without a balance as yet, but of a loan in scope, or its seed row."""
    return F.filter("open", lambda row: F.col("in_scope") | (row["source"] == SEED))


def peaks_so_far(state: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """``state`` with each period's peak entry over settled and open rows, for loans that have one."""
    peaks = {p.name: F.greatest(F.col(p.name), _peak(visible_open_rows(), p, cfg)) for p in cfg.periods}
    return state.withColumns(peaks).filter(F.coalesce(*[F.col(p.name) for p in cfg.periods]).isNotNull())
