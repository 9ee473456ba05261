import random

import corpora
from pyspark.sql import functions as F

from loanlens.llm import mixing


def test_shares_above_the_cap_are_shared_again():
    shares = mixing.capped_shares({"a": 100, "b": 10, "c": 50}, {"a": 1, "b": 5, "c": 2}, 240, 2)
    assert shares == {"b": 20, "c": 100, "a": 120}


def test_flow_repeats_only_what_fresh_text_cannot_cover():
    patterns = {("a",): 100, ("a", "b"): 50, ("b",): 20}
    flow = mixing.route(patterns, {"a": 110, "b": 60}, 2)
    assert sum(v for (_, s), v in flow.items() if s == "a") == 110
    assert sum(v for (_, s), v in flow.items() if s == "b") == 60
    used = {p: sum(v for (q, _), v in flow.items() if q == p) for p in patterns}
    assert all(used[p] <= patterns[p] for p in patterns)
    flow = mixing.route(patterns, {"a": 1000, "b": 0}, 2)
    assert flow == {(("a",), "a"): 200, (("a", "b"), "a"): 100}


def test_overlapping_sources_meet_their_quotas(spark):
    rng = random.Random(7)
    kinds = [["a"], ["b"], ["b", "a"], [None, "b"], []]
    rows = [(i, rng.randrange(30), rng.choice(kinds)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, ["a"]), (None, 7, ["a"])], "id bigint, size bigint, sources array<string>")
    size = {i: n for i, n, _ in rows} | {None: 7, 5000: 0}
    quotas = {"a": 20_000, "b": 14_000, None: 3000}
    found = mixing.mix(docs, quotas).collect()
    assert len(found) == 3002 and found == mixing.mix(docs, quotas).collect()
    taken = {s: sum(size[r.id] * r.credits.count(s) for r in found) for s in quotas}
    assert all(abs(taken[s] - q) < 100 for s, q in quotas.items())
    members = {i: s for i, _, s in rows}
    assert all(set(r.credits) <= set(members.get(r.id, ["a"])) and len(r.credits) <= 2 for r in found)


def test_documents_follow_their_copies(spark):
    docs = corpora.documents(spark, corpora.odd_texts(random.Random(8)))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = dict(mixed.groupBy("doc_id").count().collect())
    assert max(counts.values()) <= 2 and not counts.keys() & {0, 1, 2}
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_words_are_split_at_ascii_white_space(spark):
    texts = [None, "", " \t\n", "a  b\x0bc\r\n\x0cd", "no break"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text")))
    assert [r[0] for r in rows.collect()] == [0, 0, 0, 4, 1]
