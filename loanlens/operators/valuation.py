"""Valuing snapshot rows: same-day rate, fixed-date rate, older system, hybrid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.valuation import (
    BALANCE,
    daily_fx_balance,
    fixed_fx_balance,
    legacy_balance,
)
from loanlens.operators.scope import LOAN_DAY


def usable_rates(fx_rates: DataFrame) -> DataFrame:
    """Rate rows that can convert: a non-missing rate."""
    return fx_rates.filter(F.col("rate").isNotNull()).select(
        "snapshot_date", "currency_id", "rate", "base"
    )


def with_daily_fx_balance(snapshots: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``used_rate`` and decimal ``balance`` at the same day's rate.

    Local currency (0) and days without a usable rate are valued from the
    stored equivalents; other rows convert nominal amounts.
    """
    rates = usable_rates(fx_rates).withColumnRenamed("rate", "_rate").withColumnRenamed(
        "base", "_base"
    )
    joined = snapshots.join(rates, ["snapshot_date", "currency_id"], "left")
    used = (F.col("currency_id") != 0) & F.col("_rate").isNotNull()
    return joined.select(
        *snapshots.columns,
        used.alias("used_rate"),
        daily_fx_balance(F.col("currency_id"), F.col("_rate"), F.col("_base")).alias("balance"),
    )


def with_fixed_fx_balance(snapshots: DataFrame, fx_rates: DataFrame, fx_date: date) -> DataFrame:
    """Add decimal ``balance`` valued at the rate of one fixed date.

    There is no special case for local currency beyond its having no rate.
    """
    rates = (
        usable_rates(fx_rates)
        .filter(F.col("snapshot_date") == F.lit(fx_date))
        .select("currency_id", F.col("rate").alias("_rate"), F.col("base").alias("_base"))
    )
    joined = snapshots.join(rates, "currency_id", "left")
    return joined.select(
        *snapshots.columns,
        fixed_fx_balance(F.col("_rate"), F.col("_base")).alias("balance"),
    )


def principal_daily_fx(snapshots: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Key, currency, whether a rate was used, and the same-day-rate balance."""
    return with_daily_fx_balance(snapshots, fx_rates).select(
        *LOAN_DAY, "currency_id", "used_rate", "balance"
    )


def principal_fixed_fx(snapshots: DataFrame, fx_rates: DataFrame, fx_date: date) -> DataFrame:
    """Key, currency and the balance at ``fx_date``'s rate."""
    return with_fixed_fx_balance(snapshots, fx_rates, fx_date).select(
        *LOAN_DAY, "currency_id", "balance"
    )


def legacy_principal(legacy_balances: DataFrame) -> DataFrame:
    """Key and the older system's balance in local major units."""
    return legacy_balances.select(*LOAN_DAY, legacy_balance().alias("balance"))


def hybrid_principal(
    snapshots: DataFrame, legacy_balances: DataFrame, fx_rates: DataFrame, cutover: date
) -> DataFrame:
    """Older-system balance before ``cutover``, same-day-rate balance from it.

    Before the cutover a loan-day without an older-system row has no balance;
    the snapshot's own amounts are not used as a fallback. Rows are valued
    first and copies collapsed on the narrow result, which also partitions
    them by loan-day for the join with the older system.
    """
    before = F.col("snapshot_date") < F.lit(cutover)
    legacy = legacy_principal(
        legacy_balances.filter(F.col("snapshot_date") < F.lit(cutover))
    ).withColumnRenamed("balance", "_legacy")
    valued = with_daily_fx_balance(snapshots, fx_rates).select(*LOAN_DAY, "balance").dropDuplicates(LOAN_DAY)
    joined = valued.join(legacy, LOAN_DAY, "left")
    return joined.select(
        *LOAN_DAY,
        F.when(before, F.lit("legacy")).otherwise(F.lit("snapshot")).alias("source"),
        F.when(before, F.col("_legacy")).otherwise(F.col("balance")).cast(BALANCE).alias("balance"),
    )
