"""Merging delivered days-past-due facts into one keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.scope import LOAN_DAY
from loanlens.session import run_folder
from loanlens.sources.keyed_table import replace_keys, table_exists
from loanlens.sources.tables import read_table


def resolve_facts(rows: DataFrame) -> DataFrame:
    """One row per loan-day; exact copies collapse.

    Differing rows of one key (which the facts mart should not deliver) are
    resolved by the greatest dpd, a rule that does not depend on delivery
    order, so merging in pieces and in any order gives the same table.
    """
    best = F.max(F.struct(F.col("dpd").isNotNull().alias("_known"), F.col("dpd")))
    return rows.groupBy(*LOAN_DAY).agg(best["dpd"].alias("dpd"))


def merge_dpd_facts(spark: SparkSession, delivery: DataFrame, path: str) -> None:
    """Upsert one delivery into the facts table at ``path`` (partitioned by date).

    A key already in the table is resolved together with its delivered rows,
    so rerunning a delivery changes nothing.
    """
    incoming = delivery.select(*LOAN_DAY, "dpd")
    if table_exists(spark, path):
        dates = incoming.select("snapshot_date").distinct()
        current = spark.read.parquet(path).join(dates, "snapshot_date", "left_semi")
        keys = incoming.select(*LOAN_DAY).distinct()
        incoming = incoming.unionByName(current.join(keys, LOAN_DAY, "left_semi").select(*LOAN_DAY, "dpd"))
    replace_keys(spark, path, resolve_facts(incoming), LOAN_DAY, "snapshot_date")


def dpd_fact_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole facts table, as one delivery and then again, into a new keyed table."""
    path = run_folder(spark, "dpd-facts")
    delivery = read_table(spark, root, "dpd_facts")
    merge_dpd_facts(spark, delivery, path)
    merge_dpd_facts(spark, delivery, path)
    return spark.read.parquet(path).select(*LOAN_DAY, "dpd")
