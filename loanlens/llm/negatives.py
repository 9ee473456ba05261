"""Mines hard negatives by exact search with coordinate pruning.

Vectors are dealt into buckets of similar length. A score that matters asks for
an angle with the query that no vector of a bucket may exceed, which leaves a
range of feasible values for each coordinate. Each bucket keeps its directions
in order of every coordinate, so the few coordinates where a query is largest
may give a short candidate list. Then only vectors within all of these ranges
are multiplied out. Queries without a short list are multiplied with the whole
bucket, many at once. A bucket goes to a task once, ahead of all its queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens.llm.common import read_table, stored
from loanlens.llm.nearest import whole_numbers

BUCKET_VECTORS = 16_384
BLOCK_QUERIES = 512
#: Query blocks that meet a bucket in one task; each further task gets its own copy of the bucket.
TASK_BLOCKS = 32
#: Queries multiplied with a whole bucket at once.
PRODUCT_QUERIES = 64
BAND = 1.1  # lengths within a band differ by a tenth
FOCUS = 5  # coordinates whose ranges a candidate must meet
SHORT_LIST = 0.1  # of a bucket's vectors, for a candidate list to save time
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95
ANCHOR_EVERY = 50
CLASSES = 10
_QUERY = "struct<id:bigint,label:bigint,vector:array<double>,wants:array<struct<want:int,low:double,high:double>>>"


class Bucket:
    """Vectors of similar length, with their directions in order of each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(1))
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.directions = (vectors / np.where(lengths, lengths, 1)[:, None]).T
        self.order = np.argsort(self.directions, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """Places of all vectors whose product with ``query`` may reach ``least``; every place if no list of them is short."""
        length = np.sqrt(query @ query)
        reach = length * (self.longest if least > 0 else self.shortest)
        cosine = (least - 1e-6 * abs(least)) / reach if reach else (np.inf if least > 0 else -1)
        if cosine > 1:
            return np.empty(0, np.int64)
        if cosine <= -1:
            return np.arange(len(self.ids))
        focus = np.argsort(-np.abs(query))[:FOCUS]
        own, angle = np.arccos(query[focus] / length), np.arccos(cosine)
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        ends = [(self.sorted[f].searchsorted(a), self.sorted[f].searchsorted(b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        size, k = min((end - start, k) for k, (start, end) in enumerate(ends))
        if size > SHORT_LIST * len(self.ids):
            return np.arange(len(self.ids))
        places = self.order[focus[k], slice(*ends[k])]
        values = self.directions[focus[:, None], places]
        return places[((values >= low[:, None]) & (values <= high[:, None])).all(0)]

    def best(self, queries: list[dict], top: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(id, want, ids, scores)``: the ``top`` vectors in each wanted range of scores, of the query's label or of others."""
        whole = []
        for query in queries:
            vector = np.array(query["vector"])
            places = self.candidates(vector, min(w["low"] for w in query["wants"]))
            if len(places) == len(self.ids):
                whole.append((query, vector))
            elif len(places):
                yield from self._wanted(query, places, self.vectors[places] @ vector, top, same_label)
        for k in range(0, len(whole), PRODUCT_QUERIES):
            part = whole[k : k + PRODUCT_QUERIES]
            for (query, _), scores in zip(part, np.array([v for _, v in part]) @ self.vectors.T, strict=True):
                places = np.flatnonzero(scores >= min(w["low"] for w in query["wants"]))
                yield from self._wanted(query, places, scores[places], top, same_label)

    def _wanted(self, query: dict, places: np.ndarray, scores: np.ndarray, top: int, same_label: bool) -> Iterator[tuple]:
        usable = ((self.labels[places] == query["label"]) == same_label) & (self.ids[places] != query["id"])
        ids, scores = self.ids[places[usable]], scores[usable]
        for want in query["wants"]:
            inside = np.flatnonzero((scores >= want["low"]) & (scores <= want["high"]))
            if len(inside) > top:
                last = np.partition(scores[inside], -top)[-top]
                inside = inside[scores[inside] >= last]
            if len(inside):
                inside = inside[np.lexsort((ids[inside], -scores[inside]))[:top]]
                yield query["id"], want["want"], ids[inside], scores[inside]


def _buckets(rows: DataFrame) -> tuple[DataFrame, int]:
    """``(bucket, rows)`` of up to about ``BUCKET_VECTORS`` vectors of similar length, and their number."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("band", F.coalesce(F.floor(F.log(square) / (2 * np.log(BAND))), F.lit(-1)).cast("int"))
    # A few hundred bands at most. Neighbouring small ones share a bucket, large ones are dealt to several.
    counts = sorted(((r.band, r["count"]) for r in rows.groupBy("band").count().collect()), reverse=True)
    buckets, number, open_rows = {}, 0, 0
    for band, count in counts:
        if open_rows and open_rows + count > BUCKET_VECTORS:
            number, open_rows = number + 1, 0
        parts = -(-count // BUCKET_VECTORS)
        buckets[band] = (number, parts)
        number, open_rows = number + parts - 1, count if parts == 1 and not open_rows else open_rows + count
    if not buckets:
        return rows.select(F.lit(0).alias("bucket"), F.array(F.struct("id", "label", "vector")).alias("rows")), 0
    first, parts = (F.create_map(*(F.lit(x) for band, own in buckets.items() for x in (band, own[k])))[F.col("band")] for k in (0, 1))
    bucket = (first + F.pmod(F.xxhash64("id"), parts)).cast("int").alias("bucket")
    return rows.groupBy(bucket).agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")), number + 1


def _searched(buckets: DataFrame, count: int, queries: DataFrame, parts: int, top: int, same_label: bool) -> DataFrame:
    """``(id, want, found, score)`` for blocks of queries, each with the ``bucket`` to search and which of its ``parts`` tasks does it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, bucket = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column(0)[i].is_valid:  # a bucket comes before its queries
                    rows, bucket = batch.column(0)[i].values, None
                    continue
                if bucket is None:
                    ids, labels = (rows.field(k).to_numpy(zero_copy_only=False) for k in ("id", "label"))
                    bucket = Bucket(ids, labels, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1))
                out = list(bucket.best(batch.column(1)[i].as_py(), top, same_label))
                if out:
                    sizes = [len(ids) for _, _, ids, _ in out]
                    columns = [np.repeat([o[0] for o in out], sizes), np.repeat(np.array([o[1] for o in out], np.int32), sizes)]
                    columns += [np.concatenate([o[2] for o in out]), np.concatenate([o[3] for o in out]).astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "want", "found", "score"])

    copies = buckets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("asks", F.lit(False))
    both = copies.unionByName(queries.select("bucket", "part", F.lit(True).alias("asks"), "queries"), allowMissingColumns=True)
    both = both.repartition(min(count * parts, 10_000), "bucket", "part").sortWithinPartitions("bucket", "part", "asks")
    return both.select("rows", "queries").mapInArrow(run, "id bigint, want int, found bigint, score bigint")


def _best(buckets: DataFrame, count: int, queries: DataFrame, blocks: int, top: int, same_label: bool) -> DataFrame:
    """``(id, want, rank, found, score)``: the ``top`` vectors of all buckets for each wanted range of scores."""

    def blocked(queries: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
        return queries.groupBy(block).agg(F.collect_list(F.struct("id", "label", "vector", "wants").cast(_QUERY)).alias("queries"))

    # One bucket for each block first: scores below the last of its best need not be sought elsewhere.
    turn = F.floor(F.col("block") / (count * TASK_BLOCKS)).cast("int")
    one = blocked(queries).withColumns({"bucket": F.col("block") % count, "part": turn})
    floors = _searched(buckets, count, one, -(-blocks // (count * TASK_BLOCKS)), top, same_label).groupBy("id", "want").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    floors = floors.where(F.col("n") == top).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("want", "floor"))).alias("floors"))
    raised = F.transform("wants", lambda w: w.withField("low", F.greatest(w["low"], F.try_element_at("floors", w["want"]).cast("double"))))
    queries = queries.join(stored(floors, "score-floors"), "id", "left").withColumn("wants", raised)
    everywhere = blocked(queries).withColumn("part", F.floor(F.col("block") / TASK_BLOCKS).cast("int"))
    everywhere = everywhere.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    found = _searched(buckets, count, everywhere, -(-blocks // TASK_BLOCKS), top, same_label)
    rank = F.row_number().over(Window.partitionBy("id", "want").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score 50 to 95 % of the positive.

    ``vectors`` and ``anchors``, some of them, have ``id``, ``label`` (whole
    numbers) and ``vector`` (whole numbers as doubles, all of one length).
    Positives share the anchor's label, negatives have another. Scores are
    inner products; ties go to the smaller id. Rows with a null take no part,
    and of rows with one id only the one with the smallest label, then vector.
    An anchor without positives, or a positive without negatives in its range,
    gives no rows, nor does an empty table. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """

    def usable(table: DataFrame) -> DataFrame:
        rows = table.where("id is not null and label is not null and vector is not null")
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        return rows.select(F.col("id").cast("bigint"), F.col("row.label").cast("bigint").alias("label"), "row.vector")

    buckets, count = _buckets(stored(usable(vectors), "vectors"))
    buckets, asked = stored(buckets, "buckets"), stored(usable(anchors), "anchors")
    blocks = -(-asked.count() // BLOCK_QUERIES)
    if not count or not blocks:
        count, blocks, asked = 1, 1, asked.limit(0)
    anything = F.array(F.struct(F.lit(0).alias("want"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _best(buckets, count, asked.withColumn("wants", anything), blocks, positives, True)
    near = stored(near.select("id", F.col("rank").alias("want"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score") * LEAST_PERCENT / 100).cast("double")
    high = F.floor(F.col("positive_score") * MOST_PERCENT / 100).cast("double")
    ranges = near.where(low <= high).groupBy("id").agg(F.collect_list(F.struct("want", low.alias("low"), high.alias("high"))).alias("wants"))
    hard = _best(buckets, count, asked.join(ranges, "id"), blocks, negatives, False).join(near, ["id", "want"])
    return hard.select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; the labels of every seventh are moved on by one class."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % CLASSES).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives(vectors, vectors.where(F.col("id") % ANCHOR_EVERY == 0))
