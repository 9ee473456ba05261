import random

from pyspark.sql import functions as F

from loanlens.llm import nearest


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_VECTORS", 8)
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    monkeypatch.setattr(nearest, "TASK_BLOCKS", 2)
    rng = random.Random(1)
    vectors = {i: [float(rng.randrange(-5, 6)) for _ in range(6)] for i in range(500)}
    vectors |= {i: vectors[3] for i in range(500, 600)}  # a hot vector, with ties throughout
    vectors |= {900: None, 901: [1.0, 2.0], 902: [3.0, 4.0], 903: []}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<double>")
    queries = table.where((F.col("id") % 20 == 0) | (F.col("id") > 899))
    found: dict = {r.id: [] for r in queries.collect()}
    for r in sorted(nearest.largest_products(table, queries).collect(), key=lambda r: r["rank"]):
        found[r.query_id].append((-r.score, r.id))
    for q, rows in found.items():
        same = {i: v for i, v in vectors.items() if v is not None and vectors[q] is not None and len(v) == len(vectors[q]) and i != q}
        assert rows == sorted((-int(sum(a * b for a, b in zip(v, vectors[q], strict=True))), i) for i, v in same.items())[:5]
    assert nearest.largest_products(table.limit(0), queries.limit(0)).count() == 0


def test_no_task_gets_all_queries(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    monkeypatch.setattr(nearest, "TASK_BLOCKS", 2)
    asked, search = [], nearest._search

    def seen(shards, queries, *others):
        asked.append(queries)
        return search(shards, queries, *others)

    monkeypatch.setattr(nearest, "_search", seen)
    table = spark.range(400).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    assert nearest.largest_products(table, table).count() == 400 * nearest.TOP
    for queries in asked:
        tasks = queries.groupBy("dims", "block", "part").agg(F.count("*").alias("blocks")).collect()
        assert len(tasks) >= 20 and max(t.blocks for t in tasks) <= 2


def test_unusable_vectors_are_null(spark):
    rows = [[0.5, -0.001], [1.0, None], [float("nan")], [float("inf")], None]
    table = spark.createDataFrame([(r,) for r in rows], "v array<float>").select(nearest.whole_numbers(F.col("v")))
    assert [r[0] for r in table.collect()] == [[128.0, -1.0], None, None, None, None]
