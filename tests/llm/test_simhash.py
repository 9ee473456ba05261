import random

import numpy as np
import xxhash
import corpora

from loanlens.llm import simhash


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = corpora.odd_texts(rng)
    for _ in range(12):
        base = corpora.sentence(rng, 400).split()
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.randrange(400)] = "changed"
    docs = corpora.documents(spark, texts)
    found = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t or "") for t in texts]
    assert {i: r.fingerprint & (2**64 - 1) for i, r in found.items()} == dict(enumerate(prints))
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
    assert [found[i].component for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs.columns


def test_different_texts_with_one_id_or_none_stay(spark):
    rng = random.Random(3)
    a, b, c, d = (corpora.sentence(rng, 50) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, d), (None, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)


def test_every_close_pair_is_found(spark):
    rng = random.Random(2)
    prints = {0, 2**64 - 1}
    while len(prints) < 400:
        p = rng.choice(sorted(prints)) if rng.random() < 0.7 else rng.getrandbits(64)
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in [*signed, None]], "fingerprint bigint")
    for bits in range(4):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        assert {tuple(r) for r in simhash.close_pairs(rows, bits).collect()} == want


def test_no_rows(spark):
    docs = corpora.documents(spark, [])
    assert simhash.near_duplicates(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
