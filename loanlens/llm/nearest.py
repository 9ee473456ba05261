"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards, and each shard builds a ball tree. No vector in
a ball can have a larger product with a query than the ball's centre plus the
query's norm times the radius, so balls are visited from the largest such bound
down and left out once the bound is below the query's k-th score so far. That
score is first found in one shard, a different one for each block of queries,
and then shared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens.llm.common import read_table, stored

LEAF_VECTORS = 256
SHARD_VECTORS = 16_384
QUERY_BLOCK = 2048
#: Query blocks that meet a shard in one task; each further task gets its own copy of the shard.
TASK_BLOCKS = 8
QUERY_EVERY = 50
SCALE = 256
TOP = 5


class BallTree:
    """A ball tree over whole-numbered vectors, the rows of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        self._split(np.arange(len(ids)))
        centres = [vectors[m].mean(0) for m in self.members]
        radii = [np.sqrt(((vectors[m] - c) ** 2).sum(1).max()) for m, c in zip(self.members, centres, strict=True)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _split(self, members: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(members)
        self.children.append(None)
        if len(members) > LEAF_VECTORS:
            # Halves by the order along the line between two far apart members.
            own = self.vectors[members]
            far = own[((own - own[0]) ** 2).sum(1).argmax()]
            farther = own[((own - far) ** 2).sum(1).argmax()]
            order = np.argsort(own @ (farther - far), kind="stable")
            half = len(order) // 2
            self.children[node] = (self._split(members[order[:half]]), self._split(members[order[half:]]))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query, ids, scores)`` of up to ``top`` vectors for each query, its own id left out.

        Only scores of ``least`` or more are sought, one number for each query.
        """
        norms = np.sqrt((queries**2).sum(1))
        # A little slack covers rounding of the bound.
        bounds = (queries @ self.centres.T + norms[:, None] * self.radii) * (1 + 1e-9 * np.sign(queries @ self.centres.T)) + 1e-3
        for q in range(len(queries)):
            floor, best_ids, best = least[q], np.empty(0, np.int64), np.empty(0)
            leaves, level = [], [0]
            while level:  # down the tree, without balls that cannot reach the floor
                level = [n for n in level if bounds[q, n] >= floor]
                leaves += [n for n in level if self.children[n] is None]
                level = [c for n in level if self.children[n] for c in self.children[n]]
            for node in sorted(leaves, key=lambda n: -bounds[q, n]):
                if bounds[q, node] < floor:
                    break
                members = self.members[node]
                members = members[self.ids[members] != query_ids[q]]
                ids, scores = np.r_[best_ids, self.ids[members]], np.r_[best, self.vectors[members] @ queries[q]]
                order = np.lexsort((ids, -scores))[:top]
                best_ids, best = ids[order], scores[order]
                if len(best) == top:
                    floor = max(floor, best[-1])
            yield q, best_ids, best


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null if the vector is null or holds a null or non-finite component."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale).cast("double")))


def _blocks(vectors: DataFrame, rows_per_block: int, name: str) -> tuple[DataFrame, dict[int, int]]:
    """Blocks of about that many vectors of one length, and the number of blocks of each length."""
    counts = {r.dims: -(-r["count"] // rows_per_block) for r in vectors.groupBy("dims").count().collect()}
    block = F.pmod(F.xxhash64("id", F.lit(name)), _per_length(counts))
    rows = F.array_sort(F.collect_list(F.struct("id", "vector", "least")))
    return vectors.groupBy("dims", block.cast("int").alias("block")).agg(rows.alias("rows")), counts


def _per_length(counts: dict[int, int]) -> Column:
    """The count for the row's vector length, null if there is none."""
    numbers = F.create_map(*(F.lit(x) for kv in counts.items() for x in kv)) if counts else F.lit(None).cast("map<int,int>")
    return numbers[F.col("dims")]


def _search(shards: DataFrame, queries: DataFrame, parts: Column, top: int) -> DataFrame:
    """``(query_id, id, score)``: up to ``top`` per query and shard.

    ``queries`` names the shard to search in ``block``, and in ``part`` which of
    the shard's ``parts`` tasks does it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(4)[i].values
                ids = rows.field("id").to_numpy(zero_copy_only=False)
                matrix = rows.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                if not batch.column(3)[i].as_py():  # a shard comes before its queries
                    tree = BallTree(ids, matrix)
                    continue
                least = rows.field("least").to_numpy(zero_copy_only=False)
                found = list(tree.search(ids, matrix, least, top))
                if found:
                    query = np.repeat([ids[q] for q, *_ in found], [len(x) for _, x, _ in found])
                    columns = [query.astype(np.int64), np.concatenate([x for _, x, _ in found]), np.concatenate([x for *_, x in found]).astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    copies = shards.withColumn("parts", parts).where("parts > 0").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    both = copies.select("dims", "block", "part", F.lit(False).alias("asks"), "rows")
    both = both.unionByName(queries.select("dims", "block", "part", F.lit(True).alias("asks"), "rows"))
    both = both.repartition("dims", "block", "part").sortWithinPartitions("dims", "block", "part", "asks")
    return both.mapInArrow(run, "query_id bigint, id bigint, score bigint")


def largest_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``top`` vectors with the largest inner products for each query.

    Both tables have ``id`` (unique, never null) and ``vector`` (whole numbers
    as doubles). Ties go to the smaller id, and a vector with the query's own
    id does not count. Null vectors take no part; vectors are only compared
    with those of the same length. Queries meet the shards in blocks.
    """
    vectors, queries = (
        t.where("vector is not null").select("id", "vector", F.size("vector").alias("dims"), F.lit(float("-inf")).alias("least"))
        for t in (vectors, queries)
    )
    shards, counts = _blocks(vectors, SHARD_VECTORS, "shard")
    shards = stored(shards, "shards")
    asked, blocks = _blocks(queries, QUERY_BLOCK, "query")
    n_shards, n_blocks = _per_length(counts), _per_length(blocks)
    # Query block b first asks shard b modulo their number, in turns of TASK_BLOCKS blocks a task.
    turn = F.floor(F.col("block") / n_shards / TASK_BLOCKS).cast("int")
    dealt = asked.where(n_shards.isNotNull()).select("dims", F.pmod("block", n_shards).alias("block"), turn.alias("part"), "rows")
    first = _search(shards, dealt, F.ceil((n_blocks - F.col("block")) / n_shards / TASK_BLOCKS).cast("int"), top)
    first = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    first = stored(first.where(F.col("n") == top).select(F.col("query_id").alias("id"), F.col("kth").cast("double")), "kth-scores")
    queries = queries.join(first, "id", "left").withColumn("least", F.coalesce("kth", "least")).drop("kth")
    asked, _ = _blocks(queries, QUERY_BLOCK, "query")
    everywhere = asked.where(n_shards.isNotNull()).withColumn("part", F.floor(F.col("block") / TASK_BLOCKS).cast("int"))
    everywhere = everywhere.withColumn("block", F.explode(F.sequence(F.lit(0), n_shards - 1)))
    found = _search(shards, everywhere, F.ceil(n_blocks / TASK_BLOCKS).cast("int"), top)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth embedding, against all others."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    found = largest_products(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
    return found.withColumnRenamed("id", "vec_id")
