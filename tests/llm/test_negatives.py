"""Hard negatives, against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import negatives
from loanlens.llm.negatives import Bucket, embedding_negatives, hard_negatives


def searched(rows: list[tuple], anchors: set) -> set[tuple]:
    out = set()
    for a, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(vector, v)), i, own == label) for i, own, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            hard = [(-s, i) for s, i, same in scored if not same and -50 * p <= -100 * s <= -95 * p]
            out |= {(a, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(hard[:3])}
    return out


def test_candidates_hold_every_vector_that_reaches_a_score():
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((400, 6)) * 50)
    vectors[:3] = 0
    bucket = Bucket(np.arange(400), np.zeros(400), vectors)
    pruned = 0
    for query in [*vectors[:60], vectors[5] * 1000]:
        for least in (-9000, -1, 0, 1, 4000, 12_000, 1e9):
            found = bucket.candidates(query, least)
            assert set(np.flatnonzero(vectors @ query >= least)) <= set(found)
            pruned += len(found) < 200
    assert pruned > 60


def test_negatives_match_all_pairs(spark, monkeypatch):
    """With many small buckets, ties, lengths far apart, zero vectors, nulls and repeated ids."""
    monkeypatch.setattr(negatives, "BUCKET_VECTORS", 40)
    monkeypatch.setattr(negatives, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((300, 4)) * 3 * 10 ** rng.integers(0, 3, (300, 1)))
    vectors[50:60], vectors[60:63] = vectors[50], 0
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None, [1.0] * 4), (301, 1, None), (None, 1, [1.0] * 4), rows[20], (21, 99, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<double>")
    found = [tuple(r) for r in hard_negatives(table, table.where("id % 9 = 0 or id > 290 or id is null")).collect()]
    wanted = searched(rows, {i for i in range(300) if i % 9 == 0 or i > 290})
    assert len(found) == len(wanted) and set(found) == wanted
    assert hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0


def test_queries_are_streamed_to_the_buckets(spark):
    """A join of buckets and queries could broadcast the queries once for every bucket, which grows with the square of the table."""
    table = spark.range(200).select("id", (F.col("id") % 3).alias("label"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    plan = hard_negatives(table, table)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("bucket#" in line for line in joins)


def test_every_anchor_of_a_folder(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()
    rows = []
    for r in table:
        if r.label is not None and r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, np.floor(np.array(r.embedding) * 256)))
    found = [tuple(r) for r in embedding_negatives(spark, f"{data_dir}/odd").collect()]
    wanted = searched(rows, {r[0] for r in rows if r[0] % 50 == 0})
    assert len(found) == len(wanted) and set(found) == wanted and wanted
