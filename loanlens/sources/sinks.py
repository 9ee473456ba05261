"""Writing report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as a new parquet table at ``path``; an existing table there is an error.

    Rows are written in the DataFrame's order (a sorted report stays sorted
    file by file).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
