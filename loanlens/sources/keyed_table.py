"""Keyed parquet tables updated in place, one partition at a time.

A keyed table is a parquet folder partitioned by one column. An update
replaces the rows of given keys: only partitions holding those keys are
read and rewritten (dynamic partition overwrite), so the cost of an update
follows the size of the touched partitions, not of the table. Updates are
idempotent: applying the same update twice leaves the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import work_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the partitioned table at ``path`` holds any data file."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*=*", "*.parquet"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def partition_values(spark: SparkSession, path: str) -> list[str]:
    """The partition values of the table at ``path``, sorted as text; none if there is no table."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*=*"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getName().split("=", 1)[1] for f in found or [])


def replace_keys(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    keys: list[str],
    partition_col: str,
    replaced: DataFrame | None = None,
) -> None:
    """Make ``rows`` the only rows of their keys in the table at ``path``.

    ``keys`` is the full key; ``partition_col`` is part of it or a function of
    it. ``replaced`` (default: the keys of ``rows``) lists keys whose current
    rows are dropped; it must carry ``partition_col``. The touched partition values
    are collected to prune the read; they are few (one per distinct value of
    the partition column in the update). The merged partitions are
    checkpointed before the write so the rewrite never reads the files it
    replaces.
    """
    work_dir(spark)
    join_keys = list(dict.fromkeys([*keys, partition_col]))
    replaced = (replaced if replaced is not None else rows).select(*join_keys).distinct()
    touched = [r[0] for r in replaced.select(partition_col).distinct().collect()]
    existed = table_exists(spark, path)
    if existed:
        current = spark.read.parquet(path).filter(F.col(partition_col).isin(touched))
        kept = current.join(replaced, join_keys, "left_anti")
        merged = kept.unionByName(rows.select(*current.columns))
    else:
        merged = rows
    # Rebalance by the partition column: one file per small partition value,
    # while adaptive execution splits a large one over several tasks.
    merged = merged.checkpoint(eager=True)
    write_partitions(merged, path, partition_col)
    if existed:
        empty_partitions(merged, path, partition_col, touched)


def write_partitions(rows: DataFrame, path: str, partition_col: str, single: bool = False) -> None:
    """Write ``rows`` over the partitions that they belong to; other partitions stay.

    Rows of a ``single`` partition are written by the tasks that hold them, without a shuffle.
    """
    (
        (rows if single else rows.hint("rebalance", partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def empty_partitions(rows: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Empty those partitions ``values`` of which ``rows``, the table's new content for them, has no row."""
    filled = {r[0] for r in rows.select(partition_col).distinct().collect()}
    for value in set(values) - filled:
        rows.limit(0).drop(partition_col).write.mode("overwrite").parquet(os.path.join(path, f"{partition_col}={value}"))


def append_rows(rows: DataFrame, path: str, partition_col: str) -> None:
    """Add ``rows`` to the partitioned table at ``path``."""
    rows.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def persisted(batch: DataFrame, write) -> None:
    """Run ``write`` on a micro-batch, computing the batch a single time.

    The batch is checkpointed to the shared work folder (a cached micro-batch
    of a stateful query cannot be re-read reliably), so the several reads of
    an update neither recompute the stateful step nor depend on executors
    that may be lost. Empty batches write nothing.
    """
    work_dir(batch.sparkSession)
    materialized = batch.checkpoint(eager=True)
    if not materialized.isEmpty():
        write(materialized)
