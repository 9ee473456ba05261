"""Keyed results of a stream, kept as the changes of each batch.

A batch adds a folder with the new rows of the keys that it changed and reads
nothing of what is stored. Every so many batches the folder holds the newest
row of all keys instead, so that readers never open more than that one and the
few after it. A replayed batch adds copies of its rows, which count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 16


def _finished(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """The completely written folders of a kind (``changes`` or ``whole``) by batch number."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, kind, "batch=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [f.getPath().getParent() for f in found or []]
    return {int(folder.getName().split("=")[1]): folder.toString() for folder in folders}


def newest_rows(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The newest row of every key, from all batches or those ``before`` one; None if there is none."""

    def earlier(kind: str) -> dict[int, str]:
        return {n: folder for n, folder in _finished(spark, path, kind).items() if before is None or n < before}

    whole = earlier("whole")
    start = max(whole, default=-1)
    parts = {n: folder for n, folder in earlier("changes").items() if n > start}
    if whole:
        parts[start] = whole[start]
    rows = None
    for n, folder in sorted(parts.items()):
        part = spark.read.parquet(folder).withColumn("_batch", F.lit(n))
        rows = part if rows is None else rows.unionByName(part)
    return rows if rows is None else _newest(rows, keys)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return newest.select(*keys, "_row.*")


def add_changes(changes: DataFrame, batch: int, path: str, keys: list[str], whole_every: int = WHOLE_EVERY) -> None:
    """Store ``changes``, the new rows of some keys, as those of the batch with this number."""
    kind, rows = "changes", changes
    if batch % whole_every == whole_every - 1:
        stored = newest_rows(changes.sparkSession, path, keys, before=batch)
        if stored is not None:
            both = stored.withColumn("_batch", F.lit(0)).unionByName(changes.withColumn("_batch", F.lit(1)))
            kind, rows = "whole", _newest(both, keys)
    rows.hint("rebalance").write.mode("append").parquet(os.path.join(path, kind, f"batch={batch}"))
