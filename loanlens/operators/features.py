"""Loan-day features and forward-looking labels for delinquency models.

Everything is computed with windows partitioned by loan and ordered by day
number, using range frames so the look-back and look-ahead spans are in
calendar days regardless of gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.labels import product_group
from loanlens.operators.portfolio import with_fact_preferred_dpd
from loanlens.operators.scope import LOAN, LOAN_DAY, with_counterparty_type
from loanlens.operators.valuation import with_daily_fx_balance


def _days(frame_start: int, frame_end: int):
    return Window.partitionBy(*LOAN).orderBy(F.unix_date("snapshot_date")).rangeBetween(frame_start, frame_end)


def loan_day_features(
    snapshots: DataFrame,
    dpd_facts: DataFrame,
    loan_request_dim: DataFrame,
    counterparties: DataFrame,
    fx_rates: DataFrame | None = None,
    lookback_days: int = 30,
    partitions: int | None = None,
) -> DataFrame:
    """One row per loan-day with dpd (facts preferred, null if unknown), history features and descriptors.

    Features: dpd, worst dpd and number of overdue rows over the look-back,
    worst dpd so far, days since the last overdue row, the change since the
    previous row, days since the loan's first row, whether the currency is foreign, the
    log balance (when rates are given), product group and counterparty type.
    ``partitions`` sets the number of tasks that share the sorts by loan-day and
    by loan; adaptive execution would otherwise merge small stored partitions
    into ones that are large in memory.
    """

    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(partitions, *keys) if partitions else rows

    # Valued before the first shuffle, which then carries one balance instead of every amount.
    if fx_rates is not None:
        valued = with_daily_fx_balance(snapshots, fx_rates)
    else:
        valued = snapshots.withColumn("balance", F.lit(None).cast("double"))
    rows = with_fact_preferred_dpd(dealt(valued.dropDuplicates(LOAN_DAY), *LOAN_DAY), dpd_facts, unknown=None)
    names = loan_request_dim.select("deal_id", "loan_type_name")
    # Dealt by deal, rows meet their names and then their loan's other days without another shuffle.
    rows = dealt(with_counterparty_type(rows, counterparties), "deal_id").join(names, "deal_id", "left")
    past = _days(-lookback_days, -1)
    history = Window.partitionBy(*LOAN).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    first_day = F.min("snapshot_date").over(Window.partitionBy(*LOAN))
    last_overdue = F.max(F.when(F.col("dpd") >= 1, F.col("snapshot_date"))).over(history)
    return rows.select(
        *LOAN_DAY,
        "dpd",
        F.coalesce(F.max("dpd").over(past), F.lit(0)).alias("past_max_dpd"),
        F.count(F.when(F.col("dpd") >= 1, 1)).over(past).alias("past_overdue_rows"),
        F.coalesce(F.max("dpd").over(history), F.lit(0)).alias("ever_max_dpd"),
        F.coalesce(F.datediff("snapshot_date", last_overdue), F.lit(9999)).alias("days_since_overdue"),
        (F.col("dpd") - F.coalesce(F.lag("dpd").over(Window.partitionBy(*LOAN).orderBy("snapshot_date")), F.col("dpd")))
        .alias("dpd_change"),
        F.datediff("snapshot_date", first_day).alias("age_days"),
        (F.col("currency_id") != 0).cast("double").alias("foreign"),
        F.log1p(F.greatest(F.coalesce("balance", F.lit(0.0)), F.lit(0.0))).alias("log_balance"),
        F.col("balance"),
        product_group(F.col("loan_type_name"), F.col("counterparty_type")).alias("product_group"),
        F.coalesce("counterparty_type", F.lit("unknown")).alias("counterparty_type"),
    )


def with_future_label(features: DataFrame, condition: Column, horizon_days: int, name: str) -> DataFrame:
    """Add ``name``: 1 if a row of the loan within the next ``horizon_days`` meets ``condition``, else 0.

    Null if the condition is unknown on all of these rows, or there are none.
    """
    hit = F.max(condition.cast("int")).over(_days(1, horizon_days))
    return features.withColumn(name, hit.cast("double"))
