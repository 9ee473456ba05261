"""Streaming portfolio totals and the latest state of each loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import Scope
from loanlens.operators.portfolio import balance_by_site_currency
from loanlens.operators.scope import LOAN, LOAN_DAY, in_scope
from loanlens.operators.valuation import with_daily_fx_balance
from loanlens.sources.change_log import WHOLE_EVERY, add_changes, newest_rows
from loanlens.sources.keyed_table import append_rows, replace_keys

TOTAL_KEYS = ["snapshot_date", "site_id", "currency_id"]


def update_totals(
    spark: SparkSession,
    batch: DataFrame,
    commercial_types: DataFrame,
    fx_rates: DataFrame,
    path: str,
    scope: Scope | None = None,
) -> None:
    """Add the batch's rows to ``<path>-arrived`` and replace the totals of its days at ``path``.

    Both tables are partitioned by day. The totals of a day come from all of
    its rows, so it does not matter how late one arrives; copies count once.
    An empty batch changes nothing.
    """
    touched = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
    if not touched:
        return
    append_rows(batch, f"{path}-arrived", "snapshot_date")
    arrived = spark.read.parquet(f"{path}-arrived").filter(F.col("snapshot_date").isin(touched))
    # Valued before copies collapse, so that the shuffle carries one balance instead of every amount.
    valued = with_daily_fx_balance(in_scope(arrived, commercial_types, scope or Scope(), None, None), fx_rates)
    totals = balance_by_site_currency(valued.select(*LOAN_DAY, "currency_id", "balance").dropDuplicates(LOAN_DAY))
    days = spark.createDataFrame([(day,) for day in touched], "snapshot_date date")
    replace_keys(spark, path, totals, ["snapshot_date"], "snapshot_date", replaced=days)


def start_daily_totals(
    spark: SparkSession,
    snapshots: DataFrame,
    commercial_types: DataFrame,
    fx_rates: DataFrame,
    totals_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Keep the totals table at ``totals_path`` (keyed by day, site, currency) current.

    Late rows update the totals of the day they belong to; a batch rewrites
    only the days it has rows of.
    """

    def update(batch: DataFrame, _: int) -> None:
        update_totals(spark, batch, commercial_types, fx_rates, totals_path)

    writer = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        *TOTAL_KEYS, "loans", "balance_total", "null_balances"
    )


def latest_states(snapshots: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Streaming latest row per loan: the greatest day wins whatever the arrival order.

    The streaming aggregate keeps one struct per loan; an older late row
    compares lower and never replaces it.
    """
    valued = with_daily_fx_balance(snapshots, fx_rates)
    latest = F.max(F.struct("snapshot_date", "dpd", "balance", "loaded_at"))
    return valued.groupBy(*LOAN).agg(latest.alias("_s")).select(
        *LOAN,
        F.col("_s.snapshot_date").alias("latest_date"),
        F.col("_s.dpd").alias("dpd"),
        F.col("_s.balance").alias("balance"),
        F.col("_s.loaded_at").alias("loaded_at"),
    )


def start_latest_states(
    spark: SparkSession,
    snapshots: DataFrame,
    fx_rates: DataFrame,
    states_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    whole_every: int = WHOLE_EVERY,
):
    """Upsert each changed loan's latest state into the result at ``states_path``; :func:`read_states` returns it.

    A batch writes only the loans that it has rows of.
    """

    def update(batch: DataFrame, number: int) -> None:
        add_changes(batch, number, states_path, LOAN, whole_every)

    writer = latest_states(snapshots, fx_rates).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(update)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_states(spark: SparkSession, path: str) -> DataFrame:
    return newest_rows(spark, path, LOAN).select(*LOAN, "latest_date", "dpd", "balance", "loaded_at")
