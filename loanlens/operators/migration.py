"""The loan-level bucket migration report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.config import MigrationConfig
from loanlens.functions.labels import bucket_label, migration_status, product_group
from loanlens.operators.panel import build_panel, peaks_with_attributes

MONEY_2 = DecimalType(38, 2)


def with_product_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "product_group", product_group(F.col("loan_type_name"), F.col("counterparty_type"))
    )


def label_migration(peaks: DataFrame, cfg: MigrationConfig, *kept: str) -> DataFrame:
    """Turn per-loan peak entries into report rows, sorted by loan.

    ``peaks`` carries the loan's ``loan_type_name`` and ``counterparty_type``.
    Balances become ``round(coalesce(x, 0), 2)`` half away from zero; the
    status compares the first two periods' peaks. ``kept`` names further columns to return.
    """
    rows = with_product_group(peaks)
    cols = [*map(F.col, kept), F.col("deal_id"), F.col("site_id"), F.col("product_group")]
    for p in cfg.periods:
        cols += [
            F.col(f"{p.name}_threshold"),
            bucket_label(F.col(f"{p.name}_threshold"), cfg.thresholds).alias(f"{p.name}_bucket"),
            F.col(f"{p.name}_entry_date"),
            F.col(f"{p.name}_dpd"),
            F.round(F.coalesce(F.col(f"{p.name}_balance"), F.lit(0)), 2)
            .cast(MONEY_2)
            .alias(f"{p.name}_balance"),
        ]
    first, second = cfg.periods[0].name, cfg.periods[1].name if len(cfg.periods) > 1 else None
    second_col = F.col(f"{second}_threshold") if second else F.lit(None).cast("int")
    status = migration_status(F.col(f"{first}_threshold"), second_col, cfg.step)
    return rows.select(*cols, status.alias("status")).orderBy(
        F.asc_nulls_last("deal_id"), F.asc_nulls_last("site_id")
    )


def migration_report(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    legacy_balances: DataFrame,
    fx_rates: DataFrame,
    commercial_types: DataFrame,
    loan_request_dim: DataFrame,
    counterparties: DataFrame,
    cfg: MigrationConfig,
    *kept: str,
) -> DataFrame:
    """Highest bucket each loan entered per period and how it moved between them.

    One row per loan with at least one threshold entry in a period. ``kept``
    names further columns of :func:`peaks_with_attributes` to return.
    """
    panel = build_panel(snapshots, dpd_facts, legacy_balances, fx_rates, commercial_types, cfg)
    return label_migration(peaks_with_attributes(panel, cfg, loan_request_dim, counterparties), cfg, *kept)
