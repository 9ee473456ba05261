"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the session's shared work folder and read back.

    Later steps read the table instead of repeating the work, also after an
    executor is lost, and see the same rows in the same order each time.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(column: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def in_hold_out(doc_id: Column) -> Column:
    """True for the quarter of documents on which models are judged and never trained."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def hashed_share(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, always the same ones, picked by a hash of ``key``."""
    if rows >= total:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
