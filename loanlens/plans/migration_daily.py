"""The migration panel and report, brought up to date one day at a time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import MigrationConfig
from loanlens.operators import daily_panel as daily
from loanlens.operators import panel as pnl
from loanlens.operators.migration import MONEY_2, label_migration, with_product_group
from loanlens.operators.scope import LOAN
from loanlens.plans.migration import PANEL_COLUMNS
from loanlens.session import run_folder
from loanlens.sources.keyed_table import partition_values, write_partitions
from loanlens.sources.tables import LoanTables


def _stored(spark: SparkSession, path: str, cfg: MigrationConfig) -> DataFrame:
    return spark.read.schema(daily.stored_schema(cfg)).parquet(path)


def _arrived(t: LoanTables, first: date, until: date, cfg: MigrationConfig) -> DataFrame:
    """The merged loan-days of ``first..until``."""
    new = F.col("snapshot_date").between(first, until)
    return pnl.merged_loan_days(
        t.snapshots.filter(new), t.dpd_facts.filter(new), t.legacy_balances.filter(new), t.small("fx_rates"), t.small("commercial_types"), cfg
    )


def _by_day(rows: DataFrame) -> DataFrame:
    """Loan-days stored with a folder for each day, so that reading a day costs as much as that day holds."""
    path = run_folder(rows.sparkSession, "loan-days")
    write_partitions(rows, path, "snapshot_date")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def add_days(
    spark: SparkSession, root: str, path: str, until: date, cfg: MigrationConfig | None = None, arrived: DataFrame | None = None
) -> None:
    """Extend the panel stored at ``path`` up to ``until``.

    Reads the dated rows after the last stored day and that day's state of each
    loan, and writes one new partition. A first run starts with the seed day.
    Running the latest day again writes the same partition; days must not be
    added before a stored one. ``arrived`` holds the merged loan-days if they
    are at hand, other days' among them or not; by default the input tables are read.
    """
    cfg = cfg or MigrationConfig()
    days = [date.fromisoformat(day) for day in partition_values(spark, path)]
    if any(day > until for day in days):
        raise ValueError(f"later days than {until} are stored")
    before = max((day for day in days if day < until), default=None)
    first = before + timedelta(days=1) if before else cfg.seed_date
    t = LoanTables(spark, root)
    if arrived is None:
        rows = _arrived(t, first, until, cfg)
    else:
        rows = arrived.filter(F.col("snapshot_date").between(first, until))
    state = _stored(spark, path, cfg).filter(F.col("through") == before) if before else None
    after = daily.with_days(state, rows, t.counterparties, cfg)
    write_partitions(after.withColumn("through", F.lit(until)), path, "through", single=True)


def stored_panel(spark: SparkSession, root: str, path: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """The whole panel up to the last day added, as ``loan_daily_panel`` would build it."""
    cfg = cfg or MigrationConfig()
    table, last = _stored(spark, path, cfg), max(partition_values(spark, path))
    state = table.filter(F.col("through") == F.lit(last).cast("date"))
    rows = table.select(*LOAN, F.inline("settled")).unionByName(state.select(*LOAN, F.inline(daily.visible_open_rows())))
    loans = state.select(*LOAN, "counterparty_type", F.col("in_scope").cast("int").alias("_has_days"))
    attributes = with_product_group(pnl.named(loans, LoanTables(spark, root).loan_request_dim))
    return rows.join(attributes, LOAN, "left").select(*PANEL_COLUMNS)


def migration_daily_run(
    spark: SparkSession, root: str, cfg: MigrationConfig | None = None, path: str | None = None
) -> DataFrame:
    """Add the days of the report's last period one by one, and total the report of each day by status.

    The days before that period are added together. ``path`` is the stored
    panel, by default a new one in the work folder; days that it already holds
    are not added again. The input tables need not be sorted by day, so they
    are read once for all days to add, not once a day.
    """
    cfg = cfg or MigrationConfig()
    path = path or run_folder(spark, "stored-panel")
    first = cfg.periods[-1].start
    done = max(partition_values(spark, path), default="")
    days = [first + timedelta(days=k) for k in range(-1, (cfg.end - first).days + 1)]
    missing = [day for day in days if day.isoformat() > done]
    if missing:
        start = date.fromisoformat(done) + timedelta(days=1) if done else cfg.seed_date
        arrived = _by_day(_arrived(LoanTables(spark, root), start, cfg.end, cfg))
        for day in missing:
            add_days(spark, root, path, day, cfg, arrived)
    states = _stored(spark, path, cfg).filter(F.col("through").between(first, cfg.end))
    peaks = daily.peaks_so_far(states, cfg).withColumn("loan_type_name", F.lit(None).cast("string"))
    columns = ["through", *LOAN, "loan_type_name", "counterparty_type"]
    report = label_migration(peaks.select(*columns, *pnl.period_columns(cfg)), cfg, "through")
    balances = [f"{p.name}_balance" for p in cfg.periods]
    return report.groupBy(F.col("through").alias("report_day"), "status").agg(
        F.count("*").alias("loans"), *[F.sum(b).cast(MONEY_2).alias(b) for b in balances]
    )
