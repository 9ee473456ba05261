"""Benchmark passages in documents, against a search of every window."""

from __future__ import annotations

import hashlib
import random
import re

from corpora import documents, odd_texts, sentence
from loanlens.llm.decontamination import benchmark_leaks, benchmark_overlaps, without_leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def searched(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(item)
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= ids - {None}
        out.append((len(own), len(hit), sorted(found)))
    return out


def items_table(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_overlaps_match_a_search_of_every_window(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([40, 9, 10, 11, 3, 25, 60])]
    items += [(7, items[0][1]), (8, None), (9, " .,; "), (None, sentence(rng, 15)), (12, "a a a a a a a a a a a a b"), (12, "a a a a a a a a a a a a b")]
    items += [(13 + i, f"{items[5][1]} {i}") for i in range(30)]
    texts = odd_texts(rng)
    for _ in range(60):
        own = words(rng.choice(items)[1])
        a = rng.randrange(len(own) + 1)
        piece = own[a : a + rng.choice([9, 10, 11, 30])]
        texts.append(sentence(rng, rng.randrange(30)) + " -- " + ",\n".join(piece).upper() + "! " + sentence(rng, rng.randrange(30)))
    texts += ["a " * 5000 + "b", "a a a a a a a a a", items[4][1], items[6][1] + " " + items[6][1]]
    docs = documents(spark, texts)
    found = benchmark_overlaps(docs, items_table(spark, items))
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "id", "n_words", "n_hit", "items"]
    assert [(r.n_words, r.n_hit, r["items"]) for r in found.orderBy("doc_id").collect()] == searched(texts, items)


def test_clean_documents_stay(spark):
    rng = random.Random(6)
    item = sentence(rng, 30)
    texts = [sentence(rng, 50), "Look: " + item, None, item[:60], item]
    kept = without_leaks(documents(spark, texts), items_table(spark, [(1, item)]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_no_items_and_no_documents(spark):
    docs, items = documents(spark, ["one two", None]), items_table(spark, [(1, "one two")])
    none = benchmark_overlaps(docs, items.limit(0)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in none] == [(2, 0, []), (0, 0, [])]
    assert benchmark_overlaps(docs.limit(0), items).count() == 0


def test_every_document_of_a_folder(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
        items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/benchmark.parquet").collect()]
        wanted = []
        for doc, (n, hit, found) in zip(docs, searched([d.text for d in docs], items), strict=True):
            ids = ",".join(sorted(str(i) for i in found))
            wanted.append((doc.doc_id, n, hit, len(found), hashlib.sha256(ids.encode()).hexdigest(), hit > 0))
        rows = [tuple(r) for r in benchmark_leaks(spark, f"{data_dir}/{folder}").collect()]
        assert sorted(rows, key=str) == sorted(wanted, key=str)
        assert any(r[-1] for r in rows)
