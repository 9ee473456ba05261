"""Jobs of the migration report and of each of its stages."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.config import MigrationConfig
from loanlens.operators import migration as mig
from loanlens.operators import panel as pnl
from loanlens.operators.quality import key_summary
from loanlens.operators.scope import LOAN, LOAN_DAY
from loanlens.plans.sql_common import W_END, W_START, eligible_cte
from loanlens.session import run_folder, work_dir
from loanlens.sources.keyed_table import empty_partitions, table_exists, write_partitions
from loanlens.sources.sinks import write_table
from loanlens.sources.tables import KEYS, LoanTables

log = logging.getLogger(__name__)


def _cfg(cfg: MigrationConfig | None) -> MigrationConfig:
    return cfg or MigrationConfig()


def panel_of(t: LoanTables, cfg: MigrationConfig) -> DataFrame:
    return pnl.build_panel(
        t.snapshots,
        t.dpd_facts,
        t.legacy_balances,
        t.small("fx_rates"),
        t.small("commercial_types"),
        cfg,
    )


def dpd_panel_of(t: LoanTables, cfg: MigrationConfig) -> DataFrame:
    return pnl.dpd_panel(t.snapshots, t.dpd_facts, t.small("commercial_types"), cfg)


def _double(name: str):
    return F.col(name).cast(DoubleType()).alias(name)


def scoped_dpd_facts(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Window facts of loans in scope on at least one window day."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return pnl.scoped_dpd_facts(t.dpd_facts, t.snapshots, t.small("commercial_types"), cfg)


def opening_state(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Seed rows carrying each in-scope loan's opening days past due."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return pnl.opening_state(t.snapshots, t.dpd_facts, t.small("commercial_types"), cfg)


def reconcile_dpd(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """The panel's loan-days with reconciled dpd and where each came from."""
    cfg = _cfg(cfg)
    return dpd_panel_of(LoanTables(spark, root), cfg).select(*LOAN_DAY, "dpd", "source")


def fill_balance(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """The panel's loan-days with own and gap-filled balance."""
    cfg = _cfg(cfg)
    return panel_of(LoanTables(spark, root), cfg).select(
        *LOAN_DAY, _double("balance"), _double("filled_balance")
    )


def previous_dpd(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """The panel's loan-days with the previous row's dpd."""
    cfg = _cfg(cfg)
    return dpd_panel_of(LoanTables(spark, root), cfg).select(*LOAN_DAY, "dpd", "prev_dpd")


def latest_attributes(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Per panel loan, its last known loan-type name and counterparty type."""
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    return pnl.latest_attributes(dpd_panel_of(t, cfg), t.loan_request_dim, t.counterparties)


def threshold_crossings(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Threshold-entry events of the window panel."""
    cfg = _cfg(cfg)
    crossings = pnl.threshold_crossings(dpd_panel_of(LoanTables(spark, root), cfg), cfg)
    return crossings.select(*LOAN_DAY, "threshold", "dpd")


def first_entries(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """First entry per loan, threshold and period."""
    cfg = _cfg(cfg)
    crossings = pnl.threshold_crossings(panel_of(LoanTables(spark, root), cfg), cfg)
    return pnl.first_entries(crossings, cfg).withColumn(
        "entry_balance", F.col("entry_balance").cast(DoubleType())
    )


def peak_entry_pivot(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Per loan, the highest threshold entered in each period and that entry."""
    cfg = _cfg(cfg)
    peaks = pnl.peak_entries_by_loan(panel_of(LoanTables(spark, root), cfg), cfg)
    for p in cfg.periods:
        peaks = peaks.withColumn(f"{p.name}_balance", F.col(f"{p.name}_balance").cast(DoubleType()))
    return peaks


PANEL_COLUMNS = [
    *LOAN_DAY,
    "dpd",
    "source",
    "prev_dpd",
    "filled_balance",
    "loan_type_name",
    "counterparty_type",
    "product_group",
]


def write_panel(panel: DataFrame, path: str, first_day: date, last_day: date) -> None:
    """Write the panel of a window as a table partitioned by snapshot date.

    Rerunning a window replaces all of its days, also those without rows now,
    and leaves other windows' days alone.
    """
    spark = panel.sparkSession
    before = []
    if table_exists(spark, path):
        days = spark.read.parquet(path).select("snapshot_date").distinct()
        before = [r[0] for r in days.filter(F.col("snapshot_date").between(first_day, last_day)).collect()]
    write_partitions(panel, path, "snapshot_date")
    if before:
        empty_partitions(panel, path, "snapshot_date", before)


def loan_daily_panel(
    spark: SparkSession, root: str, cfg: MigrationConfig | None = None, path: str | None = None
) -> DataFrame:
    """Persist the panel with dpd, previous dpd, filled balance and loan attributes.

    The panel feeds both the rows and the per-loan attributes, so it is
    checkpointed once; the result is written partitioned by day to ``path``
    (a new folder in the work folder by default) and read back.
    """
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    work_dir(spark)
    panel = panel_of(t, cfg).checkpoint(eager=True)
    attributes = mig.with_product_group(
        pnl.latest_attributes(panel, t.loan_request_dim, t.counterparties)
    )
    rows = panel.join(attributes, LOAN, "left").select(
        *[_double(c) if c == "filled_balance" else F.col(c) for c in PANEL_COLUMNS]
    )
    target = path or run_folder(spark, "loan-daily-panel")
    write_panel(rows, target, cfg.seed_date, cfg.end)
    return spark.read.parquet(target).select(*PANEL_COLUMNS)


def input_key_counts(t: LoanTables, cfg: MigrationConfig) -> DataFrame:
    """Rows, repeated rows and conflicting keys of each loan-day input on the days that the report reads."""
    read = F.col("snapshot_date").between(cfg.seed_date, cfg.end)
    counts = [
        key_summary(getattr(t, name).filter(read), KEYS[name]).select(F.lit(name).alias("table"), "*")
        for name in ("snapshots", "dpd_facts", "legacy_balances")
    ]
    return reduce(DataFrame.unionByName, counts)


def migration_report(
    spark: SparkSession,
    root: str,
    cfg: MigrationConfig | None = None,
    check_keys: bool = True,
    path: str | None = None,
) -> DataFrame:
    """Write the loan-level migration report as a table sorted by loan and read it back.

    ``path`` must be a new folder; by default one is made in the work folder.
    With ``check_keys`` a small table beside it, ``<path>-input-keys``, counts
    repeated and conflicting loan-days of the inputs. Repeats collapse in the
    report; conflicts are also logged as warnings.
    """
    t, cfg = LoanTables(spark, root), _cfg(cfg)
    target = path or run_folder(spark, "migration-report")
    if check_keys:
        write_table(input_key_counts(t, cfg), f"{target}-input-keys")
        for row in spark.read.parquet(f"{target}-input-keys").filter("conflicting_keys > 0").collect():
            log.warning("%s has %d keys with differing rows", row["table"], row["conflicting_keys"])
    write_table(build_migration_report(t, cfg), target)
    return spark.read.parquet(target).orderBy(F.asc_nulls_last("deal_id"), F.asc_nulls_last("site_id"))


def build_migration_report(t: LoanTables, cfg: MigrationConfig | None = None, *kept: str) -> DataFrame:
    """The loan-level migration report as a DataFrame sorted by loan; ``kept`` as in the operator."""
    cfg = _cfg(cfg)
    return mig.migration_report(
        t.snapshots,
        t.dpd_facts,
        t.legacy_balances,
        t.small("fx_rates"),
        t.small("commercial_types"),
        t.loan_request_dim,
        t.counterparties,
        cfg,
        *kept,
    )


# Plain SQL (DuckDB dialect) of what the job returns.
SCOPED_DPD_FACTS_SQL = f"""WITH {eligible_cte('e', f's.snapshot_date BETWEEN {W_START} AND {W_END}')}
SELECT DISTINCT f.deal_id, f.site_id, f.snapshot_date, f.dpd
FROM dpd_facts f
WHERE f.snapshot_date BETWEEN {W_START} AND {W_END}
  AND EXISTS (SELECT 1 FROM e WHERE e.deal_id = f.deal_id AND e.site_id = f.site_id)"""
