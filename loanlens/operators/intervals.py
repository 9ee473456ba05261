"""Resampling intervals for balance-weighted rates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
PARTS = 8  # tasks among which the rows of a large group are dealt
LOW, HIGH = 0.025, 0.975


def _summed(rows: DataFrame, schema: str, amounts) -> DataFrame:
    """Adds up, for each stretch of rows with one group, the arrays that ``amounts`` makes of a row's other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, total = None, None
        for batch in batches:
            for own, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if total is not None and own != group:
                    yield partial(group, total)
                    total = None
                group, total = own, amounts(*values) if total is None else total + amounts(*values)
        if total is not None:
            yield partial(group, total)

    def partial(group, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["group", "sums"])

    return rows.mapInArrow(run, schema)


def rate_intervals(loans: DataFrame, by: str, key: list[str], numerator: str, denominator: str) -> DataFrame:
    """``(by, rate_low, rate_high)``: a 95 % interval for ``numerator / denominator`` in percent, by group and, with null, overall.

    In each resample a loan counts an independent random number of times
    (Poisson, mean 1), so all resamples come from one pass over the loans:
    every loan adds its share to each of them, and no loan is sent more than
    once. A few large loans widen the interval of their group. The draws of a
    loan depend on its ``key`` only, so a rerun gives the same interval. Missing
    numerators count as zero; resamples without a denominator are left out.
    """

    def drawn(seed: int, part: float | None, whole: float) -> np.ndarray:
        counts = np.random.Generator(np.random.Philox(seed & (1 << 64) - 1)).poisson(1.0, RESAMPLES)
        return np.stack([counts * (part or 0.0), counts * whole])

    def restored(sums: bytes) -> np.ndarray:
        return np.frombuffer(sums).reshape(2, -1)

    seeded = loans.select(F.col(by).cast("int").alias("group"), F.xxhash64(*key).alias("seed"), F.col(numerator).cast("double"), F.col(denominator).cast("double"))
    dealt = seeded.repartition("group", F.pmod("seed", F.lit(PARTS))).sortWithinPartitions("group", "seed")
    schema = "group int, sums binary"
    partial = _summed(dealt, schema, drawn)
    groups = _summed(partial.repartition("group").sortWithinPartitions("group", "sums"), schema, restored)
    # One row of 64 KB for each group comes together here.
    groups = groups.checkpoint()
    everything = _summed(groups.select(F.lit(None).cast("int").alias("group"), "sums").coalesce(1).sortWithinPartitions("sums"), schema, restored)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for sums in batch.column(1):
                part, whole = restored(sums.as_py())
                rates = part[whole > 0] / whole[whole > 0] * 100
                ends.append(np.quantile(rates, [LOW, HIGH], method="inverted_cdf") if len(rates) else [None, None])
            low, high = zip(*ends, strict=True) if ends else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(low, pa.float64()), pa.array(high, pa.float64())], names=[by, "rate_low", "rate_high"])

    return groups.unionByName(everything).mapInArrow(run, f"{by} int, rate_low double, rate_high double")
