"""Data-quality checks on the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.operators.scope import LOAN, LOAN_DAY


def row_fingerprint(df: DataFrame) -> F.Column:
    """A compact identity of a whole row: two 64/32-bit hashes and the null mask.

    Grouping by it instead of by all columns shuffles a few bytes per
    distinct row rather than the row itself.
    """
    cols = [F.col(c) for c in df.columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(F.xxhash64(*cols).alias("h64"), F.hash(*cols).alias("h32"), mask.alias("nulls"))


def key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, null_key_rows, repeated_rows, conflicting_keys.

    repeated_rows is rows minus distinct rows; conflicting_keys counts
    non-null keys carried by two or more distinct rows. Nothing is dropped.
    Both aggregation steps combine map-side, so a hot key never sends its
    rows through one task.
    """
    keys = list(keys)
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    variants = df.groupBy(*keys, row_fingerprint(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_n")
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.col("_n") - F.col("_variants")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(~any_null & (F.col("_variants") > 1), 1)), F.lit(0))
        .cast("long")
        .alias("conflicting_keys"),
    )


def site_delivery(valued: DataFrame, dpd_facts: DataFrame) -> DataFrame:
    """Per day and site: loans expected, delivered and known from facts only, and the balance of the missing ones.

    ``valued`` has one row per loan-day with its ``balance``. A loan is expected
    every day from its first to its last row. Its missing days are never listed
    one by one: each run of them adds the last known balance on its first day
    and takes it back on the day after, and running totals by site do the rest.
    Balances are summed as decimals, so that nothing is left of them.
    """
    by_day = Window.partitionBy(*LOAN).orderBy("snapshot_date")
    rows = valued.select(
        *LOAN_DAY,
        F.lag("snapshot_date").over(by_day).alias("_before"),
        F.lead("snapshot_date").over(by_day).alias("_next"),
        F.last("balance", ignorenulls=True).over(by_day).cast(DecimalType(28, 8)).alias("_known"),
    )
    day_after, nothing = F.date_add("snapshot_date", 1), F.lit(0).cast(DecimalType(28, 8))
    amount = F.coalesce("_known", nothing)
    gap = F.col("_next") > day_after

    def change(day, loans: int, delivered: int, balance=nothing):
        return F.struct(
            day.alias("snapshot_date"), F.lit(loans).alias("loans"), F.lit(delivered).alias("delivered"), balance.cast(DecimalType(28, 8)).alias("balance")
        )

    listed = [
        F.array(change(F.col("snapshot_date"), 0, 1)),
        F.when(F.col("_before").isNull(), F.array(change(F.col("snapshot_date"), 1, 0))),
        F.when(F.col("_next").isNull(), F.array(change(day_after, -1, 0))),
        F.when(gap, F.array(change(day_after, 0, 0, amount), change(F.col("_next"), 0, 0, -amount))),
    ]
    changes = rows.select("site_id", F.inline(F.flatten(F.array_compact(F.array(*listed)))))
    daily = changes.groupBy("site_id", "snapshot_date").agg(*[F.sum(c).alias(c) for c in ("loans", "delivered", "balance")])
    # Days on which nothing changes at a site still have a row.
    calendar = daily.groupBy("site_id").agg(F.min("snapshot_date").alias("a"), F.max("snapshot_date").alias("b"))
    calendar = calendar.select("site_id", F.explode(F.sequence("a", "b")).alias("snapshot_date"))
    so_far = Window.partitionBy("site_id").orderBy("snapshot_date")
    totals = calendar.join(daily, ["site_id", "snapshot_date"], "left").select(
        "site_id",
        "snapshot_date",
        F.sum("loans").over(so_far).alias("expected_loans"),
        F.coalesce("delivered", F.lit(0)).alias("delivered_loans"),
        F.sum("balance").over(so_far).cast("double").alias("missing_balance"),
    )
    known = dpd_facts.filter(F.col("dpd").isNotNull()).select(*LOAN_DAY).distinct()
    gaps = rows.filter(gap).select(*LOAN, F.col("snapshot_date").alias("_from"), "_next")
    covered = known.join(gaps, LOAN).filter((F.col("snapshot_date") > F.col("_from")) & (F.col("snapshot_date") < F.col("_next")))
    covered = covered.groupBy("site_id", "snapshot_date").agg(F.count("*").alias("_facts"))
    return totals.filter("expected_loans > 0").join(covered, ["site_id", "snapshot_date"], "left").select(
        "snapshot_date", "site_id", "expected_loans", "delivered_loans", F.coalesce("_facts", F.lit(0)).alias("fact_only_loans"), "missing_balance"
    )
