"""Threshold-entry events kept up to date from the snapshot stream.

Events are defined by snapshot-date order, not arrival order: a row that
arrives late can add or remove events of the loan's next row. The stream
therefore keeps the days and dpd of each loan month as its state. A batch looks
at the months that it has rows of, however late, and at nothing else. Only a
month's first row depends on an earlier month, and its events are worked out
when the result is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.config import DEFAULT_THRESHOLDS
from loanlens.functions.labels import crossed_thresholds
from loanlens.operators.scope import LOAN, LOAN_DAY
from loanlens.sources.change_log import WHOLE_EVERY, add_changes, newest_rows

LOAN_MONTH = [*LOAN, "month"]
EVENT = "struct<snapshot_date:date,threshold:int,dpd:int,prev_dpd:int>"


def _events(row: Column, before: Column, thresholds: Sequence[int]) -> Column:
    """The events of a row of ``snapshot_date`` and ``dpd`` whose previous row has the dpd ``before``."""
    crossed = F.filter(crossed_thresholds(before, row["dpd"], thresholds), lambda t: t.isNotNull())
    return F.transform(crossed, lambda t: F.struct(row["snapshot_date"], t, row["dpd"], before).cast(EVENT))


def month_events(snapshots: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per loan and month: its ``first`` row, its ``last_dpd`` and the ``events`` of all rows but the first.

    Rows without a dpd are not part of the history. Copies count once; of rows
    that differ on one day, that with the greatest dpd counts.
    """
    known = snapshots.filter(F.col("dpd").isNotNull())
    months = known.groupBy(*LOAN, F.trunc("snapshot_date", "month").alias("month")).agg(
        F.array_sort(F.collect_set(F.struct("snapshot_date", "dpd"))).alias("_all")
    )
    last_of_day = F.filter("_all", lambda row, i: ~F.get("_all", i + 1)["snapshot_date"].eqNullSafe(row["snapshot_date"]))
    days = months.withColumn("_days", last_of_day)
    later = F.transform(
        F.slice("_days", F.lit(2), F.size("_days")), lambda row, i: _events(row, F.get("_days", i)["dpd"], thresholds)
    )
    return days.select(
        *LOAN_MONTH, F.get("_days", F.lit(0)).alias("first"), F.element_at("_days", -1)["dpd"].alias("last_dpd"), F.flatten(later).alias("events")
    )


def read_events(spark: SparkSession, path: str, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The events stored at ``path``, one row per loan, date and threshold; ``thresholds`` are those of the stream."""
    months = newest_rows(spark, path, LOAN_MONTH)
    before = F.coalesce(F.lag("last_dpd").over(Window.partitionBy(*LOAN).orderBy("month")), F.lit(0))
    events = F.concat(_events(F.col("first"), F.col("_before"), thresholds), F.col("events"))
    rows = months.withColumn("_before", before).select(*LOAN, F.inline(events))
    return rows.select(*LOAN_DAY, "threshold", "dpd", "prev_dpd")


def start_crossing_events(
    spark: SparkSession,
    snapshots: DataFrame,
    events_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    whole_every: int = WHOLE_EVERY,
):
    """Start the stream that keeps the events at ``events_path`` current; :func:`read_events` returns them.

    Progress and state live in ``checkpoint``, so a restarted query resumes
    after the last committed batch.
    """

    def update(batch: DataFrame, number: int) -> None:
        add_changes(batch, number, events_path, LOAN_MONTH, whole_every)

    writer = month_events(snapshots, thresholds).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(update)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
