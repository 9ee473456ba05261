import random
from collections import Counter

import corpora
import numpy as np
import pytest

from loanlens.llm import repeats, suffixes


def removed(texts: list[bytes], length: int) -> list[bytes]:
    """What is left of each text, by looking at every window."""
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rest = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        rest.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return rest


@pytest.mark.parametrize("length", [95, 130, 400])
def test_sorted_windows_match_brute_force(length):
    rng = random.Random(length)
    base = bytes(rng.choice(b"ab") for _ in range(700))
    text = b""
    for _ in range(6):
        part = bytearray(base[rng.randrange(100) : rng.randrange(450, 700)])
        part[rng.randrange(len(part))] = 65 + rng.randrange(9)
        text += part
    starts = np.arange(len(text) - length + 1)
    count = Counter(text[i : i + length] for i in starts)
    found = suffixes.repeated_windows(np.frombuffer(text, np.uint8), starts, length)
    assert found.tolist() == [count[text[i : i + length]] > 1 for i in starts]


@pytest.mark.parametrize(("length", "bucket_bytes"), [(400, repeats.BUCKET_BYTES), (400, 1500), (130, 0)])
def test_rest_matches_brute_force(spark, monkeypatch, length, bucket_bytes):
    """Also where buckets are dealt again once, and down to single windows."""
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(5)
    passages = [corpora.sentence(rng, n) for n in (45, 60, 90, 300)]
    texts = [t if t is None or len(t) < 2000 else t[:2000] for t in corpora.odd_texts(rng)]
    for _ in range(40):
        cut = rng.choice(passages)
        cut = cut[rng.randrange(60) :] if rng.random() < 0.5 else cut
        texts.append(f"{corpora.sentence(rng, rng.randrange(60))} {cut} {corpora.sentence(rng, rng.randrange(60))}é")
    docs = corpora.documents(spark, texts)
    found = {r.doc_id: r for r in repeats.without_repeats(docs, length).collect()}
    want = removed([(t or "").encode() for t in texts], length)
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    assert found[0].text is None and found[3].text == "word"
    kept = repeats.drop_repeats(docs, length)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if want[i] or not t}


def test_rows_of_one_document_and_no_rows(spark):
    text = corpora.sentence(random.Random(6), 200)
    twice = corpora.documents(spark, {4: text}).unionAll(corpora.documents(spark, {4: text}))
    assert [r.n_removed for r in repeats.without_repeats(twice).collect()] == [len(text)] * 2
    assert repeats.without_repeats(twice.limit(0)).count() == 0


def test_passages_of_fifty_words_go_and_unique_text_stays(spark):
    rng = random.Random(7)
    passage = " ".join(rng.choice(["of", "the", "light", "river", "garden", "then", "old"]) + rng.choice("abcdefgh") for _ in range(51))
    own = [corpora.sentence(rng, 60) for _ in range(4)]
    docs = corpora.documents(spark, [f"{own[0]} {passage}. {own[1]}", f"{own[2]}\n{passage}", own[3]])
    rest = {r.doc_id: r.text for r in repeats.drop_repeats(docs, repeats.PASSAGE_BYTES).collect()}
    assert rest[2] == own[3] and len(rest) == 3
    assert rest[0].startswith(own[0]) and rest[0].endswith(own[1]) and len(rest[0]) < len(own[0] + own[1]) + 5
    assert rest[1].startswith(own[2]) and len(rest[1]) < len(own[2]) + 5
