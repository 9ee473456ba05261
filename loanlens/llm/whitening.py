"""Whitens embeddings by Golub-Kahan-Lanczos bidiagonalisation, many directions at a time.

Each step multiplies the centred rows X by a block of right vectors v and,
in the same pass over the table, the result u by X'. Every new block is made
orthogonal to all earlier ones on both sides. The left vectors are as long as
the table, so they are never stored: each is X times a short weight vector, and
tasks work out their rows of it again. The singular values of the small matrix
u'Xv and its vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.common import read_table, stored
from loanlens.llm.nearest import whole_numbers

COMPONENTS = 32
SCALE = 64
BLOCK = 16  # right vectors per pass over the table
#: Directions with a smaller share of the largest variance count as constant.
LEAST_VARIANCE = 1e-13
CONVERGED = 1e-12
LARGEST_LONG = float(2**63 - 1024)
_ROWS = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.int64)


def _added(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over the table of the arrays that ``work`` makes of whole-numbered matrices of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"place int, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r.place)])


def _beside(directions: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Orthonormal directions that span what ``directions`` add to ``earlier``."""
    for _ in range(3):
        directions = np.linalg.qr(directions - earlier @ (earlier.T @ directions))[0]
    return directions


def bidiagonalised(products: Callable[[np.ndarray, np.ndarray], tuple], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and, as columns, their right vectors.

    ``products(a, b)`` returns X'Xa, (Xa)'Xa and (Xb)'Xa. Steps end once the
    wanted vectors no longer change, also after fresh random directions were
    added, or when the directions span the whole space.
    """
    rng = np.random.default_rng(0)
    right, weights, images = (np.empty((dims, 0)) for _ in range(3))  # left vectors are X @ weights, images X' @ left vectors
    ahead, largest, before = np.empty((dims, 0)), 0.0, None
    while right.shape[1] < dims:
        size = min(BLOCK, dims - right.shape[1])
        new = _beside(np.c_[ahead, rng.standard_normal((dims, size))][:, :size], right)
        right = np.c_[right, new]
        own = new - weights @ (images.T @ new)
        image, square, overlap = products(own, weights)
        # Rounding leaves a little of the earlier left vectors, which goes here.
        own, image, square = own - weights @ overlap, image - images @ overlap, square - overlap.T @ overlap
        variance, turn = np.linalg.eigh(square)
        largest = max(largest, variance[-1])
        kept = variance > LEAST_VARIANCE * largest
        turn = turn[:, kept] / np.sqrt(variance[kept])
        weights, images = np.c_[weights, own @ turn], np.c_[images, image @ turn]
        if not images.shape[1]:
            continue
        left_part, values, right_part = np.linalg.svd(images.T @ right, full_matrices=False)
        values, found = values[:wanted], (right @ right_part.T)[:, :wanted]
        errors = np.linalg.norm(images @ left_part[:, :wanted] - found * values, axis=0)
        ahead = image @ turn
        ahead = ahead - right @ (right.T @ ahead)
        ahead = ahead[:, np.linalg.norm(ahead, axis=0) > CONVERGED * values[0]]
        if len(values) == wanted and errors.max() <= CONVERGED * values[0]:
            if before is not None and np.allclose(before, values, rtol=CONVERGED, atol=0):
                break
            before, ahead = values, np.empty((dims, 0))
    if not images.shape[1]:
        return np.empty(0), np.empty((dims, 0))
    kept = values**2 > LEAST_VARIANCE * values[0] ** 2
    return values[kept], found[:, kept]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows of ``vectors(id, vector)`` along their principal components, each scaled to variance one.

    Vectors hold whole numbers as doubles (see ``whole_numbers``). Returns for
    each row and component: ``id``, ``component`` (from 1, by falling variance),
    ``n`` (vectors used), ``deviation`` (sum over dimensions of the squares of
    n times the entry less the column's sum; null beyond a long), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the results is from the
    identity at most). Null vectors take no part, nor do vectors of another
    length than most have. Repeated rows count and return each time. Components
    without variance are left out, so equal vectors, a single one or an empty
    table give no rows.
    """
    vectors = stored(vectors.where("vector is not null").select("id", "vector"), "vectors")
    sizes = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, n = (sizes["dims"], sizes["count"]) if sizes else (0, 0)
    vectors = vectors.where(F.size("vector") == dims)
    schema = StructType([vectors.schema["id"], *StructType.fromDDL(_ROWS).fields])
    if not dims:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _added(vectors, lambda x: x.sum(0), "bigint")

    def products(own: np.ndarray, earlier: np.ndarray) -> tuple:
        def work(x: np.ndarray) -> np.ndarray:
            rows = (n * x - sums) / n
            left = rows @ own
            return np.concatenate([(rows.T @ left).ravel(), (left.T @ left).ravel(), ((rows @ earlier).T @ left).ravel()])

        k = own.shape[1]
        parts = np.split(_added(vectors, work, "double"), [dims * k, (dims + k) * k])
        return tuple(part.reshape(-1, k) for part in parts)

    values, directions = bidiagonalised(products, dims, min(components, dims))
    scaled = directions * (np.sqrt(n) / values)
    count = len(values)

    def squares(x: np.ndarray) -> np.ndarray:
        rows, k = (n * x - sums) / n, np.arange(dims)
        own = rows @ scaled
        return np.concatenate([(own.T @ own).ravel(), own.sum(0), [(rows[:, k] ** 2).sum()]])

    totals = _added(vectors, squares, "double") / n
    covariance = totals[: count * count].reshape(count, count) - np.outer(totals[count * count : -1], totals[count * count : -1])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))
    explained = values**2 / n / totals[-1] if count else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _matrix(batch.column(1)) - sums
            fits = (off.astype(float) ** 2).sum(1) < LARGEST_LONG
            deviation = pa.array((off**2).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(off)), count)
            columns = [batch.column(0).take(pa.array(each)), np.tile(np.arange(1, count + 1, dtype=np.int32), len(off)), np.full(len(each), n)]
            columns += [deviation.take(pa.array(each)), (off / n @ scaled).ravel(), np.tile(explained, len(off)), np.full(len(each), error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding, in steps of 1/64, along the 32 main components of all of them."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), SCALE).alias("vector"))
    return whitened(vectors).withColumnRenamed("id", "vec_id")
