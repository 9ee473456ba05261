"""Mixing overlapping sources to target weights.

Documents are summed up by membership pattern, the set of sources they belong
to. A min-cost flow routes the words of each pattern to the quotas of its
sources; every repetition of a word costs more than the one before, so nothing
is repeated while fresh text is left. Within a pattern, documents are lined up
in seeded order and taken from the front.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens.llm.common import read_table, stored

MAX_COPIES = 2
WEIGHTS = (5, 2, 1)
SHARE_OF_WORDS = 1.5
ROWS_PER_BUCKET = 1000
Pattern = tuple[str | None, ...]


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(F.coalesce(spaced, F.lit("")) == "", 0).otherwise(F.size(F.split(spaced, " +"))).cast("bigint")


def capped_shares(sizes: dict, weights: dict, total: float, cap: float) -> dict[object, float]:
    """``total`` shared by weight, no share above ``cap`` times its size; what is cut off is shared again."""
    shares: dict = {}
    free = set(sizes)
    while free:
        rest, weight = total - sum(shares.values()), sum(weights[k] for k in free)
        full = {k for k in free if rest * weights[k] / weight > cap * sizes[k]}
        if not full:
            return shares | {k: rest * weights[k] / weight for k in free}
        shares |= {k: float(cap * sizes[k]) for k in full}
        free -= full
    return shares


def route(patterns: dict[Pattern, int], quotas: dict[str | None, int], copies: int) -> dict[tuple[Pattern, str | None], int]:
    """Words that each pattern gives to each of its sources, by successive cheapest paths.

    The n-th use of a word costs n squared. If the quotas can't all be filled,
    as much as possible is.
    """
    capacity: dict = defaultdict(int)
    cost: dict = {}
    arcs: dict = defaultdict(set)

    def link(a: tuple, b: tuple, room: int, price: int) -> None:
        capacity[a, b] += room
        cost[a, b], cost[b, a] = price, -price
        arcs[a].add(b)
        arcs[b].add(a)

    start, end = ("start",), ("end",)
    for pattern, words in patterns.items():
        for n in range(1, copies + 1):
            link(start, ("use", pattern, n), words, n * n)
            link(("use", pattern, n), ("pattern", pattern), words, 0)
        for source in set(pattern) & quotas.keys():
            link(("pattern", pattern), ("source", source), copies * words, 0)
    for source, quota in quotas.items():
        link(("source", source), end, quota, 0)
    while True:
        price, before, queue = {start: 0}, {}, [start]
        while queue:  # cheapest paths, negative prices included
            following = []
            for a in queue:
                for b in sorted(arcs[a], key=repr):
                    if capacity[a, b] > 0 and price[a] + cost[a, b] < price.get(b, 1 << 60):
                        price[b], before[b] = price[a] + cost[a, b], a
                        following.append(b)
            queue = list(dict.fromkeys(following))
        if end not in price:
            break
        path, b = [], end
        while b != start:
            path.append((before[b], b))
            b = before[b]
        flow = min(capacity[step] for step in path)
        for a, b in path:
            capacity[a, b] -= flow
            capacity[b, a] += flow
    used = {(p, s): capacity[("source", s), ("pattern", p)] for p in patterns for s in set(p) & quotas.keys()}
    return {k: v for k, v in used.items() if v}


def mix(docs: DataFrame, quotas: dict[str | None, float], seed: int = 0, copies: int = MAX_COPIES) -> DataFrame:
    """``(id, credits)`` for every distinct id of ``docs(id, size, sources)``.

    ``sources`` is the array of a document's sources and ``credits`` holds, for
    each time the mix takes the document, the source whose quota it counts
    for; it is empty for documents left out. Whole documents are taken, so a
    source misses its quota by about half a document for each of its patterns.
    Rows that share an id are taken or left together. Null sizes count as 0,
    documents of size 0 or without a source are left out.
    """
    spark = docs.sparkSession
    sources = F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("s")), {"ignoreNullFields": "false"})
    docs = docs.groupBy("id").agg(F.sum(F.coalesce("size", F.lit(0))).alias("size"), F.min(sources).alias("pattern"))
    docs = stored(docs, "sizes")
    totals = docs.groupBy("pattern").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.first(F.from_json("pattern", "s array<string>").s).alias("s")
    )
    found = {r.pattern: (tuple(r.s or ()), r.size, r.n) for r in totals.collect()}  # one row a pattern, not a document
    flow = route({s: size for s, size, _ in found.values() if size}, {s: int(q) for s, q in quotas.items()}, copies)

    # Each pattern's line of words is cut into the stretches that its sources get.
    cuts = []
    for pattern, (members, size, _) in found.items():
        end, stretches = 0, []
        for source in sorted({s for p, s in flow if p == members}, key=lambda s: (s is None, s or "")):
            end += flow[members, source]
            stretches.append((end, source))
        cuts.append((pattern, size, stretches))
    cuts = spark.createDataFrame(cuts, "pattern string, total bigint, stretches array<struct<end:bigint,source:string>>")

    # Positions on the line: words in earlier buckets, then a running sum within the bucket.
    buckets = 1 + max((n for *_, n in found.values()), default=0) // ROWS_PER_BUCKET
    order = F.xxhash64("id", F.lit(seed))
    docs = docs.withColumn("order", order).withColumn("bucket", F.pmod(F.xxhash64("order"), F.lit(buckets)))
    earlier = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
    starts = starts.select("pattern", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    ahead = Window.partitionBy("pattern", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.withColumn("run", F.sum("size").over(ahead))
    placed = placed.join(starts, ["pattern", "bucket"]).join(F.broadcast(cuts), "pattern")
    middle = F.col("start") + F.col("run") - F.col("size") / 2
    turns = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda n: middle + n * F.col("total"))
    hits = F.transform(turns, lambda at: F.filter("stretches", lambda s: at < s.end))
    credits = F.transform(F.filter(hits, lambda h: F.size(h) > 0), lambda h: h[0].source)
    return placed.select("id", F.when(F.col("size") > 0, credits).otherwise(F.array().cast("array<string>")).alias("credits"))


def weighted_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Target words of each source: weights repeat over the sources in code point order, null last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    return capped_shares(sizes, weights, SHARE_OF_WORDS * sum(sizes.values()), MAX_COPIES)


def _sizes(docs: DataFrame) -> tuple[DataFrame, dict[str | None, int]]:
    rows = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    rows = stored(rows, "words")
    return rows, {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` mixed to the weighted targets of their ``source``: documents left out go, repeated ones come repeatedly."""
    rows, sizes = _sizes(docs)
    mixed = mix(rows.withColumn("sources", F.array("source")), weighted_targets(sizes), seed)
    taken = mixed.where(F.size("credits") > 0).select(F.col("id").alias("__id"), F.size("credits").alias("__copies"))
    repeated = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
    repeated = repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(*(docs[c] for c in docs.columns))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix to weighted source targets takes, repetitions counted."""
    rows, sizes = _sizes(read_table(spark, folder, "documents"))
    targets = weighted_targets(sizes)
    mixed = mix(rows.withColumn("sources", F.array("source")), targets)
    quotas = [(s, sizes[s], targets[s]) for s in sizes]
    quotas = spark.createDataFrame(quotas, "name string, source_size bigint, target double")
    joined = rows.join(mixed.withColumnRenamed("id", "mixed_id"), F.col("id").eqNullSafe(F.col("mixed_id")))
    joined = joined.join(F.broadcast(quotas), F.col("source").eqNullSafe(F.col("name")))
    taken = (F.col("size") * F.size("credits")).alias("taken")
    return joined.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", taken)
