"""Jobs over each loan's whole snapshot history: gaps, episodes, entries, transitions."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from loanlens.config import DEFAULT_THRESHOLDS
from loanlens.functions.labels import dpd_bucket, dpd_bucket_names
from loanlens.functions.valuation import BALANCE
from loanlens.operators import history as hist
from loanlens.operators.scope import LOAN
from loanlens.operators.valuation import with_daily_fx_balance
from loanlens.plans.sql_common import bucket_sql, daily_balance_sql
from loanlens.sources.tables import LoanTables, collapse_copies


def panel_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per loan, days missing between its first and last snapshot."""
    spans = hist.loan_spans(LoanTables(spark, root).snapshots)
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days_present")
    return spans.withColumn("days_missing", F.greatest(missing, F.lit(0)).cast(IntegerType()))


def delinquency_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's overdue episodes with start, last overdue day, cure day and peak."""
    return hist.episodes(hist.known_dpd_rows(LoanTables(spark, root).snapshots))


def cure_time_survival(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    """Share of fully observed overdue episodes still uncured after k days."""
    return hist.survival_curve(delinquency_episodes(spark, root), horizon)


def bucket_default_rate(
    spark: SparkSession,
    root: str,
    first_day: date = date(2026, 3, 25),
    last_day: date = date(2026, 5, 3),
    horizon_days: int = 30,
    default_dpd: int = 91,
) -> DataFrame:
    """Per day and early bucket, the share of loans reaching ``default_dpd`` within the horizon."""
    t = LoanTables(spark, root)
    in_reach = F.col("snapshot_date").between(first_day, last_day + timedelta(days=horizon_days))
    rows = t.snapshots.filter(in_reach).select(
        *LOAN, "snapshot_date", F.coalesce("dpd", F.lit(0)).alias("dpd")
    ).dropDuplicates([*LOAN, "snapshot_date"])
    flagged = hist.default_within(rows, horizon_days, default_dpd)
    early = dpd_bucket_names(DEFAULT_THRESHOLDS)[:4]
    scoped = flagged.filter(F.col("snapshot_date").between(F.lit(first_day), F.lit(last_day))).withColumn(
        "bucket", dpd_bucket(F.col("dpd"))
    ).filter(F.col("bucket").isin(early))
    agg = scoped.groupBy("snapshot_date", "bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("defaulted"), 1)).alias("defaulted")
    )
    return agg.withColumn("rate", F.col("defaulted") / F.col("loans"))


def delinquency_entries_history(spark: SparkSession, root: str) -> DataFrame:
    """Every threshold entry over each loan's whole history, regardless of scope."""
    return hist.entries_history(hist.known_dpd_rows(LoanTables(spark, root).snapshots))


def monthly_max_dpd(spark: SparkSession, root: str) -> DataFrame:
    """Per loan and month: worst dpd, last row's date and dpd, and rows counted."""
    rows = hist.known_dpd_rows(LoanTables(spark, root).snapshots)
    agg = rows.groupBy(*LOAN, F.trunc("snapshot_date", "month").alias("month_start")).agg(
        F.max("dpd").alias("max_dpd"),
        F.max(F.struct("snapshot_date", "dpd")).alias("_last"),
        F.count(F.lit(1)).cast(IntegerType()).alias("rows"),
    )
    return agg.select(
        *LOAN,
        "month_start",
        "max_dpd",
        F.col("_last.snapshot_date").alias("last_date"),
        F.col("_last.dpd").alias("last_dpd"),
        "rows",
    )


def daily_bucket_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of loans moving between buckets from one day to the next."""
    return hist.next_day_transitions(hist.known_dpd_rows(LoanTables(spark, root).snapshots))


def bucket_markov_projection(spark: SparkSession, root: str, steps: int = 30) -> DataFrame:
    """Bucket mix projected ``steps`` days ahead with the observed daily transition shares.

    Spark reduces all rows to the bucket-by-bucket transition matrix and the
    latest day's bucket mix; only those (at most buckets² and buckets values)
    reach the driver, where the small matrix power is taken.
    """
    t = LoanTables(spark, root)
    rows = hist.known_dpd_rows(t.snapshots)
    names = dpd_bucket_names(DEFAULT_THRESHOLDS)
    index = {n: i for i, n in enumerate(names)}
    shares = hist.next_day_transitions(rows).collect()
    latest = t.snapshots.agg(F.max("snapshot_date")).first()[0]
    mix = (
        rows.filter(F.col("snapshot_date") == F.lit(latest))
        .groupBy(dpd_bucket(F.col("dpd")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    p = np.zeros((len(names), len(names)))
    for r in shares:
        p[index[r["from_bucket"]], index[r["to_bucket"]]] = r["share"]
    for i in range(len(names)):
        if p[i].sum() == 0:
            p[i, i] = 1.0
    v = np.zeros(len(names))
    for r in mix:
        v[index[r["bucket"]]] = r["n"]
    if v.sum() > 0:
        v = v / v.sum()
    out = []
    for k in range(steps + 1):
        out += [(k, names[i], float(v[i])) for i in range(len(names))]
        v = v @ p
    schema = StructType(
        [StructField("step", IntegerType()), StructField("bucket", StringType()), StructField("share", DoubleType())]
    )
    return spark.createDataFrame(out, schema)


def vintage_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Share of loans 30+, 60+ and 90+ days overdue by vintage and months on book.

    A loan's vintage is the month of its first snapshot. For every month end
    in the data, loans with a row that day are grouped by vintage; months on
    book is the number of month boundaries between the vintage and the month
    end. The first snapshot day comes from a window over each loan's rows,
    so no join is needed.
    """
    t = LoanTables(spark, root)
    rows = t.snapshots.select(*LOAN, "snapshot_date", F.coalesce("dpd", F.lit(0)).alias("dpd")).dropDuplicates(
        [*LOAN, "snapshot_date"]
    )
    first_day = F.min("snapshot_date").over(Window.partitionBy(*LOAN))
    tagged = rows.withColumn("vintage", F.trunc(first_day, "month")).filter(
        F.col("snapshot_date") == F.last_day("snapshot_date")
    )
    agg = tagged.groupBy("vintage", F.col("snapshot_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("dpd") >= 30, 1)).alias("_d30"),
        F.count(F.when(F.col("dpd") >= 60, 1)).alias("_d60"),
        F.count(F.when(F.col("dpd") >= 90, 1)).alias("_d90"),
    )
    months_on_book = F.months_between(F.trunc("month_end", "month"), F.col("vintage")).cast(IntegerType())
    return agg.select(
        "vintage",
        "month_end",
        months_on_book.alias("months_on_book"),
        "loans",
        (F.col("_d30") / F.col("loans")).alias("dpd30_share"),
        (F.col("_d60") / F.col("loans")).alias("dpd60_share"),
        (F.col("_d90") / F.col("loans")).alias("dpd90_share"),
    )


def late_arrival_report(spark: SparkSession, root: str, late_after_days: int = 2) -> DataFrame:
    """Per snapshot day: rows, rows arriving late, worst delay in hours and late share."""
    t = LoanTables(spark, root)
    # Arrival times are stored without a zone, so both sides count from the same midnight in any session.
    day_us = 86_400_000_000
    delay_us = F.unix_micros(F.col("loaded_at")) - F.unix_date("snapshot_date") * F.lit(day_us)
    late = delay_us >= late_after_days * day_us
    agg = t.snapshots.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
    return agg.withColumn("share_late", F.col("late_rows") / F.col("rows"))


def new_and_closed_loans_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, loans first appearing and loans last seen.

    The data's first and last day (two scalars) mark where every loan would
    look new or closed; those counts are written as 0.
    """
    t = LoanTables(spark, root)
    spans = t.snapshots.groupBy(*LOAN).agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date")
    )
    bounds = t.snapshots.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    data_first, data_last = bounds[0], bounds[1]
    events = spans.select(
        "site_id",
        F.explode(
            F.array(
                F.struct(F.col("first_date").alias("snapshot_date"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                F.struct(F.col("last_date").alias("snapshot_date"), F.lit(0).alias("o"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).select("site_id", "e.*")
    agg = events.groupBy("site_id", "snapshot_date").agg(
        F.sum("o").alias("_opened"), F.sum("c").alias("_last")
    )
    opened = F.when(F.col("snapshot_date") == F.lit(data_first), F.lit(0)).otherwise(F.col("_opened"))
    last_seen = F.when(F.col("snapshot_date") == F.lit(data_last), F.lit(0)).otherwise(F.col("_last"))
    return agg.select(
        "site_id",
        "snapshot_date",
        opened.cast(LongType()).alias("opened"),
        last_seen.cast(LongType()).alias("last_seen"),
    ).filter((F.col("opened") > 0) | (F.col("last_seen") > 0))


def balance_movement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, principal paid down and added against each loan's previous row."""
    t = LoanTables(spark, root)
    valued = collapse_copies(
        with_daily_fx_balance(t.snapshots, t.small("fx_rates")).select(*LOAN, "snapshot_date", "balance")
    ).filter(F.col("balance").isNotNull())
    prev = F.lag("balance").over(Window.partitionBy(*LOAN).orderBy("snapshot_date"))
    pairs = valued.select("site_id", "snapshot_date", "balance", prev.alias("_prev")).filter(
        F.col("_prev").isNotNull()
    )
    zero = F.lit(0).cast(BALANCE)
    agg = pairs.groupBy("site_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.greatest(F.col("_prev") - F.col("balance"), zero)).alias("_dec"),
        F.sum(F.greatest(F.col("balance") - F.col("_prev"), zero)).alias("_inc"),
    )
    return agg.select(
        "site_id",
        "snapshot_date",
        "loans",
        F.col("_dec").cast(DoubleType()).alias("decrease_total"),
        F.col("_inc").cast(DoubleType()).alias("increase_total"),
    )


# Reference statements (DuckDB dialect) of what these jobs return.
_KNOWN = "(SELECT DISTINCT deal_id, site_id, snapshot_date, dpd FROM snapshots WHERE dpd IS NOT NULL)"

PANEL_GAPS_SQL = """SELECT deal_id, site_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_present,
       CAST(greatest(max(snapshot_date) - min(snapshot_date) + 1 - count(DISTINCT snapshot_date), 0) AS INTEGER)
           AS days_missing
FROM snapshots GROUP BY deal_id, site_id"""

MONTHLY_MAX_DPD_SQL = f"""SELECT deal_id, site_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start,
       max(dpd) AS max_dpd, max(snapshot_date) AS last_date, arg_max(dpd, snapshot_date) AS last_dpd,
       CAST(count(*) AS INTEGER) AS rows
FROM {_KNOWN} k GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = """SELECT snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(snapshot_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 3600000000.0 AS max_delay_hours,
       count(*) FILTER (WHERE loaded_at >= CAST(snapshot_date + INTERVAL 2 DAY AS TIMESTAMP)) / count(*) AS share_late
FROM snapshots GROUP BY snapshot_date"""

DELINQUENCY_ENTRIES_HISTORY_SQL = f"""WITH p AS (
    SELECT *, CAST(coalesce(lag(dpd) OVER (PARTITION BY deal_id, site_id ORDER BY snapshot_date), 0) AS INTEGER)
        AS prev_dpd
    FROM {_KNOWN} k
)
SELECT p.deal_id, p.site_id, p.snapshot_date, t.threshold, p.dpd, p.prev_dpd
FROM p JOIN (VALUES (1), (31), (61), (91), (121), (151), (181)) t(threshold)
  ON p.prev_dpd < t.threshold AND t.threshold <= p.dpd"""

DAILY_BUCKET_TRANSITIONS_SQL = f"""WITH p AS (
    SELECT *, lag(dpd) OVER w AS prev_dpd, lag(snapshot_date) OVER w AS prev_date
    FROM {_KNOWN} k WINDOW w AS (PARTITION BY deal_id, site_id ORDER BY snapshot_date)
),
g AS (
    SELECT {bucket_sql('prev_dpd')} AS from_bucket, {bucket_sql('dpd')} AS to_bucket, count(*) AS pairs
    FROM p WHERE prev_date = snapshot_date - 1 GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY from_bucket) AS share FROM g"""

NEW_AND_CLOSED_LOANS_DAILY_SQL = """WITH spans AS (
    SELECT deal_id, site_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM snapshots GROUP BY deal_id, site_id
),
bounds AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM snapshots),
ev AS (
    SELECT site_id, first_date AS snapshot_date, 1 AS o, 0 AS c FROM spans
    UNION ALL SELECT site_id, last_date, 0, 1 FROM spans
),
g AS (
    SELECT ev.site_id, ev.snapshot_date,
           CASE WHEN ev.snapshot_date = b.lo THEN 0 ELSE sum(o) END AS opened,
           CASE WHEN ev.snapshot_date = b.hi THEN 0 ELSE sum(c) END AS last_seen
    FROM ev, bounds b GROUP BY ev.site_id, ev.snapshot_date, b.lo, b.hi
)
SELECT site_id, snapshot_date, CAST(opened AS BIGINT) AS opened, CAST(last_seen AS BIGINT) AS last_seen
FROM g WHERE opened > 0 OR last_seen > 0"""

BALANCE_MOVEMENT_DAILY_SQL = f"""WITH v AS (
    SELECT s.deal_id, s.site_id, s.snapshot_date, {daily_balance_sql('s', 'r')} AS balance
    FROM (SELECT DISTINCT * FROM snapshots) s
    LEFT JOIN fx_rates r ON r.snapshot_date = s.snapshot_date AND r.currency_id = s.currency_id AND r.rate IS NOT NULL
),
p AS (
    SELECT *, lag(balance) OVER (PARTITION BY deal_id, site_id ORDER BY snapshot_date) AS prev
    FROM v WHERE balance IS NOT NULL
)
SELECT site_id, snapshot_date, count(*) AS loans, sum(greatest(prev - balance, 0)) AS decrease_total,
       sum(greatest(balance - prev, 0)) AS increase_total
FROM p WHERE prev IS NOT NULL GROUP BY ALL"""

BUCKET_DEFAULT_RATE_SQL = f"""WITH k AS (
    SELECT DISTINCT deal_id, site_id, snapshot_date, coalesce(dpd, 0) AS dpd FROM snapshots
),
f AS (
    SELECT a.snapshot_date, {bucket_sql('a.dpd')} AS bucket,
           EXISTS (SELECT 1 FROM k b WHERE b.deal_id = a.deal_id AND b.site_id = a.site_id
                   AND b.snapshot_date > a.snapshot_date AND b.snapshot_date <= a.snapshot_date + 30
                   AND b.dpd >= 91) AS defaulted
    FROM k a WHERE a.snapshot_date BETWEEN DATE '2026-03-25' AND DATE '2026-05-03'
)
SELECT snapshot_date, bucket, count(*) AS loans, count(*) FILTER (WHERE defaulted) AS defaulted,
       count(*) FILTER (WHERE defaulted) / count(*) AS rate
FROM f WHERE bucket IN ('0', '1-30', '31-60', '61-90') GROUP BY ALL"""

VINTAGE_DELINQUENCY_SQL = """WITH k AS (
    SELECT DISTINCT deal_id, site_id, snapshot_date, coalesce(dpd, 0) AS dpd FROM snapshots
),
v AS (
    SELECT *, date_trunc('month', min(snapshot_date) OVER (PARTITION BY deal_id, site_id)) AS vintage FROM k
)
SELECT CAST(vintage AS DATE) AS vintage, snapshot_date AS month_end,
       CAST(datediff('month', vintage, date_trunc('month', snapshot_date)) AS INTEGER) AS months_on_book,
       count(*) AS loans,
       count(*) FILTER (WHERE dpd >= 30) / count(*) AS dpd30_share,
       count(*) FILTER (WHERE dpd >= 60) / count(*) AS dpd60_share,
       count(*) FILTER (WHERE dpd >= 90) / count(*) AS dpd90_share
FROM v WHERE snapshot_date = last_day(snapshot_date)
GROUP BY ALL"""

DELINQUENCY_EPISODES_SQL = f"""WITH p AS (
    SELECT *, lag(dpd) OVER w AS prev_dpd, lead(snapshot_date) OVER w AS next_date,
           min(snapshot_date) OVER (PARTITION BY deal_id, site_id) AS first_date
    FROM {_KNOWN} k WINDOW w AS (PARTITION BY deal_id, site_id ORDER BY snapshot_date)
),
r AS (
    SELECT *, sum(CASE WHEN dpd >= 1 AND coalesce(prev_dpd, 0) < 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY deal_id, site_id ORDER BY snapshot_date) AS run
    FROM p
)
SELECT deal_id, site_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       arg_max({{'d': next_date}}, snapshot_date).d AS cure_date, max(dpd) AS max_dpd, CAST(count(*) AS INTEGER) AS rows,
       min(snapshot_date) = min(first_date) AS left_open
FROM r WHERE dpd >= 1 GROUP BY deal_id, site_id, run"""

CURE_TIME_SURVIVAL_SQL = f"""WITH episodes AS ({DELINQUENCY_EPISODES_SQL}),
durations AS (
    SELECT cure_date IS NOT NULL AS cured,
           CASE WHEN cure_date IS NOT NULL THEN cure_date - start_date ELSE end_date - start_date + 1 END AS days
    FROM episodes WHERE NOT left_open
),
steps AS (
    SELECT CAST(k AS INTEGER) AS k,
           (SELECT count(*) FROM durations WHERE days >= k) AS at_risk,
           (SELECT count(*) FROM durations WHERE cured AND days = k) AS cured
    FROM range(1, 61) r(k)
)
SELECT k, at_risk, cured,
       product(CASE WHEN at_risk = 0 THEN 1.0 ELSE 1.0 - cured / at_risk END) OVER (ORDER BY k) AS survival
FROM steps"""
