"""Catalog tables in which all rows of a loan lie in one bucket.

Most jobs look at a loan's days together, so over plain files they shuffle the
largest tables by loan, every time they run. Tables stored here are shuffled
once, when rows arrive. Read them with ``catalog:<database>`` as the folder of
any job: windows, aggregates and joins by loan then need no shuffle. Only the
migration panel still does, as Spark does not keep the layout of stacked tables
with constant columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.tables import SCHEMAS, read_table

LOAN = ("deal_id", "site_id")
BY_LOAN = ("snapshots", "dpd_facts", "legacy_balances")


def store_by_loan(spark: SparkSession, root: str, database: str, buckets: int) -> None:
    """Write the input tables of ``root`` as new tables of an existing ``database``.

    The loan-day tables get ``buckets`` buckets each. A bucket is read by one
    task, so choose as many as keep the days that a job reads of ``snapshots``
    near 128 MB a bucket; a cluster also needs one for each core. Buckets are
    sorted by day, so that date filters skip most of a file. Rows are stored as
    they are, repeats included. A table that exists is an error.
    """
    for name in SCHEMAS:
        rows, table = read_table(spark, root, name), f"{database}.{name}"
        if name in BY_LOAN:
            _dealt(rows, buckets).write.bucketBy(buckets, *LOAN).sortBy("snapshot_date", *LOAN).saveAsTable(table)
        else:
            rows.write.saveAsTable(table)


def append_by_loan(rows: DataFrame, database: str, name: str) -> None:
    """Add newly arrived ``rows`` to the loan-day table ``name``, one file a bucket.

    Files of one delivery hold few days, so later reads skip most of them by
    date. A delivery that is appended twice leaves exact repeats, which the
    jobs count once.
    """
    table = f"{database}.{name}"
    described = rows.sparkSession.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    if described is None:
        raise ValueError(f"{table} is not stored by loan")
    _dealt(rows.to(SCHEMAS[name]), int(described["data_type"])).write.insertInto(table)


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """One partition for each bucket, so that each bucket becomes one file."""
    return rows.repartition(buckets, *LOAN)
