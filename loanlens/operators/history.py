"""Operators over each loan's whole snapshot history.

All per-loan sequence logic runs in windows partitioned by loan (a loan has
at most one row per day), and every later aggregate reuses that
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from loanlens.config import DEFAULT_THRESHOLDS
from loanlens.functions.labels import crossed_thresholds, dpd_bucket
from loanlens.operators.scope import LOAN, LOAN_DAY


def _by_day():
    return Window.partitionBy(*LOAN).orderBy("snapshot_date")


def known_dpd_rows(snapshots: DataFrame) -> DataFrame:
    """One row per loan-day with a known dpd (copies collapse)."""
    return snapshots.filter(F.col("dpd").isNotNull()).select(*LOAN_DAY, "dpd").dropDuplicates(LOAN_DAY)


def entries_history(rows: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Every threshold entry over the loans' histories.

    ``prev_dpd`` is the previous known row's dpd, 0 on a loan's first row;
    one row per row and threshold ``t`` with ``prev < t <= dpd``.
    """
    prev = F.coalesce(F.lag("dpd").over(_by_day()), F.lit(0))
    with_prev = rows.withColumn("prev_dpd", prev.cast(IntegerType()))
    crossed = crossed_thresholds(F.col("prev_dpd"), F.col("dpd"), thresholds)
    events = with_prev.select(*LOAN_DAY, F.explode(crossed).alias("threshold"), "dpd", "prev_dpd")
    return events.filter(F.col("threshold").isNotNull())


def episodes(rows: DataFrame) -> DataFrame:
    """Maximal runs of overdue rows (dpd >= 1) per loan, gaps in days ignored.

    A run starts on an overdue row whose previous row is current or absent;
    the running count of starts numbers the runs. ``cure_date`` is the date
    of the row after the run's last row.
    """
    w = _by_day()
    overdue = F.col("dpd") >= 1
    prev_overdue = F.coalesce(F.lag(overdue).over(w), F.lit(False))
    marked = rows.select(
        *LOAN_DAY,
        "dpd",
        overdue.alias("_overdue"),
        (overdue & ~prev_overdue).cast("int").alias("_start"),
        F.lead("snapshot_date").over(w).alias("_next"),
        F.min("snapshot_date").over(Window.partitionBy(*LOAN)).alias("_first"),
    )
    numbered = marked.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.filter("_overdue").groupBy(*LOAN, "_run").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max(F.struct("snapshot_date", "_next")).alias("_last"),
        F.max("dpd").alias("max_dpd"),
        F.count(F.lit(1)).cast(IntegerType()).alias("rows"),
        F.min("_first").alias("_first"),
    )
    return runs.select(
        *LOAN,
        "start_date",
        F.col("_last.snapshot_date").alias("end_date"),
        F.col("_last._next").alias("cure_date"),
        "max_dpd",
        "rows",
        (F.col("start_date") == F.col("_first")).alias("left_open"),
    )


def survival_curve(episode_rows: DataFrame, horizon: int) -> DataFrame:
    """Kaplan-Meier share of episodes still uncured after ``k`` days, k = 1..horizon.

    Durations are first reduced to counts per (capped) duration, so the
    step-by-step product runs over at most ``horizon + 1`` rows.
    """
    cured = F.col("cure_date").isNotNull()
    duration = F.when(cured, F.datediff("cure_date", "start_date")).otherwise(
        F.datediff("end_date", "start_date") + 1
    )
    per_duration = (
        episode_rows.filter(~F.col("left_open"))
        .select(F.least(duration, F.lit(horizon + 1)).alias("k"), cured.alias("_cured"), duration.alias("_d"))
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(F.col("_cured") & (F.col("_d") <= horizon), 1)).alias("cured"),
        )
    )
    grid = episode_rows.sparkSession.range(1, horizon + 2).select(F.col("id").cast(IntegerType()).alias("k"))
    steps = grid.join(per_duration, "k", "left").select(
        "k", F.coalesce("_n", F.lit(0)).alias("_n"), F.coalesce("cured", F.lit(0)).alias("cured")
    )
    # Both windows run over the horizon's few rows, not over episodes.
    at_risk = F.sum("_n").over(Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0))
    with_risk = steps.withColumn("at_risk", at_risk).filter(F.col("k") <= horizon)
    factor = F.when(F.col("at_risk") == 0, F.lit(1.0)).otherwise(
        1.0 - F.col("cured").cast(DoubleType()) / F.col("at_risk")
    )
    survival = F.product(factor).over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    return with_risk.select(
        F.col("k").cast(IntegerType()),
        F.col("at_risk").cast(LongType()),
        F.col("cured").cast(LongType()),
        survival.alias("survival"),
    ).orderBy("k")


def default_within(rows: DataFrame, horizon_days: int, default_dpd: int) -> DataFrame:
    """Flag each loan-day that is followed, within ``horizon_days``, by a row at ``default_dpd``+.

    A range frame over the day number slides along each loan's rows.
    """
    day = F.unix_date("snapshot_date")
    w = Window.partitionBy(*LOAN).orderBy(day).rangeBetween(1, horizon_days)
    hit = F.max((F.col("dpd") >= default_dpd).cast("int")).over(w)
    return rows.withColumn("defaulted", F.coalesce(hit, F.lit(0)) == 1)


def next_day_transitions(rows: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Bucket pairs of a loan's rows on consecutive calendar days, with counts and shares."""
    w = _by_day()
    pairs = rows.select(
        dpd_bucket(F.lag("dpd").over(w), thresholds).alias("from_bucket"),
        dpd_bucket(F.col("dpd"), thresholds).alias("to_bucket"),
        (F.datediff("snapshot_date", F.lag("snapshot_date").over(w)) == 1).alias("_next_day"),
    ).filter(F.col("_next_day"))
    counts = pairs.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy("from_bucket"))
    return counts.withColumn("share", F.col("pairs") / total)


def loan_spans(snapshots: DataFrame) -> DataFrame:
    """Per loan: first and last snapshot day and the number of distinct days."""
    return snapshots.groupBy(*LOAN).agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.countDistinct("snapshot_date").cast(IntegerType()).alias("days_present"),
    )
