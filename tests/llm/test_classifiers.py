"""Held-out accuracy and odd rows of the operators that learn from labelled documents."""

import os
import random

import corpora
import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import language, quality, toxicity
from loanlens.llm.common import in_hold_out

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY_FILE)


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(1)
    # Made-up insults stand for toxic words.
    texts, toxic = {}, {}
    for i in range(600):
        toxic[i] = int(rng.random() < 0.2)
        words = corpora.sentence(rng, 80).split()
        if toxic[i]:
            words[rng.randrange(80)], words[rng.randrange(80)] = "Blorgface,", "snarkwit" + rng.choice(["s", "ted", ""])
        texts[i] = " ".join(words)
    docs = corpora.documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 2], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.with_toxicity(docs, model).where(in_hold_out(F.col("doc_id"))).collect()
    assert len(scored) > 100
    assert np.mean([(r.toxicity >= 0.3) == toxic[r.doc_id] for r in scored]) > 0.97
    odd = corpora.documents(spark, corpora.odd_texts(rng))
    assert toxicity.with_toxicity(odd, model).where("toxicity between 0 and 0.29").count() == odd.count()
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() < docs.count()


def test_toxicity_without_labels(spark):
    docs = corpora.documents(spark, corpora.odd_texts(random.Random(2)))
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_risk_of_clean_text_does_not_turn_negative():
    rng = np.random.default_rng(3)
    toxic = np.c_[rng.random((50, 1)) < 0.9, rng.random((50, 30)) < 0.5, np.ones(50)].astype(float)
    mixed = np.c_[rng.random((500, 1)) < 0.2, rng.random((500, 30)) < 0.5, np.ones(500)].astype(float)
    weights = toxicity.fit_non_negative_pu(toxic, mixed, 0.2)
    assert weights.argmax() == 0
    loud = [1 / (1 + np.exp(-x @ weights)) for x in (toxic, mixed)]
    assert loud[1].mean() - 0.2 * loud[0].mean() > -0.05


def test_word_chance_sums_over_all_segmentations():
    pieces = language.pieces_of(VOCABULARY)
    chances = np.random.default_rng(4).random((pieces.count, 2)) / 100

    def known(piece: str) -> np.ndarray | int:
        found = [k for start, end, _, k in pieces.arcs([piece]) if start == 0 and end == len(piece)]
        return chances[found[0][0]] if found else 0

    def total(word: str) -> np.ndarray:
        return sum(known(word[:k]) * total(word[k:]) for k in range(1, len(word) + 1)) if word else np.ones(2)

    words = ["the", "hello", "straße", "x", "漢字"]
    found = language.word_scores(pieces, chances, words)
    assert np.allclose(found, [np.log(total(language.WORD_START + w)) for w in words])
    # With equal weights, expected piece lengths add up to the words' lengths.
    counts = language.expected_counts(pieces, chances, ["hello"], np.array([1]), np.array([3]))
    assert counts[:, 0].sum() == 0 and 3 <= counts.sum() <= 18


def test_language_of_held_out_documents(spark):
    rng = random.Random(5)
    syllables = {"aa": ["the", "ing", "wh", "ould"], "bb": ["ung", "sch", "keit", "ver"], "cc": ["ción", "que", "ado", "ll"]}
    rows = []
    for i in range(450):
        name = rng.choice(sorted(syllables))
        rows.append((i, " ".join("".join(rng.choices(syllables[name], k=2)) for _ in range(30)), name))
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !", "bb"), (1003, "the" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.with_language(docs, language.train(docs, VOCABULARY)).collect()
    held_out = [r for r in found if r.doc_id < 1000]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) == 1
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 1000} == {1000: "und", 1001: "und", 1002: "und", 1003: "aa"}
    assert all(0 <= r.score <= 1 for r in found)
    assert language.train(docs.where("lang is null"), VOCABULARY) is None
    assert [r.lang_pred for r in language.with_language(docs.limit(2), None).collect()] == ["und"] * 2


def slow_counts(text: str) -> list[int]:
    words, lines = text.encode().split(), [x for x in text.split("\n") if x.encode().strip()]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return [len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)]


def test_text_counts_match_brute_force():
    rng = random.Random(6)
    parts = ["a ", "b ", "\n", "é#", "漢 ", "\x0b", "\r", "<", "\xa0"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.choice([0, 3, 20, 90])))
        assert list(quality.text_counts(text.encode())[:5]) == slow_counts(text)


def test_forest_drops_what_labels_call_poor(spark):
    rng = random.Random(7)
    texts: dict = {i: corpora.sentence(rng, rng.randrange(30, 300)) for i in range(500)}
    poor = [i for i in texts if i % 40 == 0]
    for i in poor:
        texts[i] = texts[i].replace(" ", "%%% ").upper()
    texts |= {1000 + i: t for i, t in enumerate(corpora.odd_texts(rng))}
    docs = corpora.documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i not in poor)) for i in range(0, 500, 2)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert len(found) == len(texts)
    assert sum(found[i].kept for i in poor) <= 2
    assert sum(not found[i].kept for i in range(500) if i not in poor) <= 5
    assert [found[1000 + i].base_failed for i in range(4)] == [True] * 4
    unlabelled = quality.quality_verdicts(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0
    assert quality.quality_verdicts(docs.limit(0), labels).count() == 0
