"""Portfolio views over in-scope snapshot rows: balances, buckets, concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from loanlens.config import DEFAULT_THRESHOLDS
from loanlens.functions.labels import dpd_bucket
from loanlens.operators.scope import LOAN_DAY


def _double(c: Column, name: str) -> Column:
    return c.cast(DoubleType()).alias(name)


def sum_or_zero(c: Column) -> Column:
    """Sum of the non-missing values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0))


def with_fact_preferred_dpd(rows: DataFrame, dpd_facts: DataFrame, unknown: int | None = 0) -> DataFrame:
    """Replace ``dpd`` by the facts mart's value of the loan-day when it is known.

    Otherwise the snapshot's value is used, with missing as ``unknown``.
    """
    facts = (
        dpd_facts.filter(F.col("dpd").isNotNull())
        .dropDuplicates(LOAN_DAY)
        .select(*LOAN_DAY, F.col("dpd").alias("_fact_dpd"))
    )
    return rows.join(facts, LOAN_DAY, "left").withColumn(
        "dpd", F.coalesce("_fact_dpd", "dpd", F.lit(unknown)).cast(IntegerType())
    ).drop("_fact_dpd")


def balance_by_site_currency(valued: DataFrame) -> DataFrame:
    """Per day, site and currency: loans, total balance and rows without a balance.

    ``valued`` holds one row per loan-day with a decimal ``balance``.
    """
    return valued.groupBy("snapshot_date", "site_id", "currency_id").agg(
        F.count(F.lit(1)).alias("loans"),
        _double(sum_or_zero(F.col("balance")), "balance_total"),
        F.count(F.when(F.col("balance").isNull(), 1)).alias("null_balances"),
    )


def at_risk_by_bucket(valued: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per day and dpd bucket: rows, balance and the bucket's share of the day's balance."""
    per_bucket = valued.groupBy("snapshot_date", dpd_bucket(F.col("dpd"), thresholds).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), sum_or_zero(F.col("balance")).alias("_balance")
    )
    day_total = F.sum("_balance").over(Window.partitionBy("snapshot_date"))
    return per_bucket.select(
        "snapshot_date",
        "bucket",
        "loans",
        _double(F.col("_balance"), "balance"),
        (F.col("_balance").cast(DoubleType()) / F.nullif(day_total, F.lit(0)).cast(DoubleType())).alias(
            "balance_share"
        ),
    )


def top_k_per_site(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest balances per site, ties to the smaller deal id.

    The rank filter is planned as a window group limit, so each map task
    keeps at most ``k`` rows per site before the shuffle and a large site
    never ships all its rows to one task.
    """
    order = Window.partitionBy("site_id").orderBy(F.desc("balance"), F.asc("deal_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "site_id", F.col("rank").cast(IntegerType()), "deal_id", "dpd", _double(F.col("balance"), "balance")
    )


def counterparty_exposure(valued: DataFrame) -> DataFrame:
    """Per borrower: loans, sites, total balance and worst snapshot dpd."""
    return valued.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.countDistinct("site_id").alias("sites"),
        _double(sum_or_zero(F.col("balance")), "balance_total"),
        F.max(F.coalesce("dpd", F.lit(0))).cast(IntegerType()).alias("max_dpd"),
    )


def counterparty_concentration(valued: DataFrame, k: int) -> DataFrame:
    """Per site, the share of balance held by its ``k`` largest borrowers."""
    borrowers = valued.groupBy("site_id", "counterparty_id").agg(
        sum_or_zero(F.col("balance")).alias("_balance")
    )
    order = Window.partitionBy("site_id").orderBy(F.desc("_balance"))
    top = (
        borrowers.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= k)
        .groupBy("site_id")
        .agg(F.sum("_balance").alias("_top"))
    )
    sites = borrowers.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("borrowers"), F.sum("_balance").alias("_total")
    )
    return sites.join(top, "site_id", "left").select(
        "site_id",
        F.col("borrowers").cast(LongType()),
        _double(F.col("_total"), "site_total"),
        _double(F.coalesce("_top", F.lit(0)), "top_k_total"),
        (F.col("_top").cast(DoubleType()) / F.nullif(F.col("_total"), F.lit(0)).cast(DoubleType())).alias(
            "top_k_share"
        ),
    )


def roll_shares(pairs: DataFrame, from_col: str, weight: str, share: str) -> DataFrame:
    """Add ``share``: the row's ``weight`` over the total weight of its ``from_col``.

    Runs on already aggregated rows (one per bucket pair).
    """
    total = F.sum(weight).over(Window.partitionBy(from_col))
    return pairs.withColumn(
        share, F.col(weight).cast(DoubleType()) / F.nullif(total, F.lit(0)).cast(DoubleType())
    )
