import os
import random
import zlib

import corpora
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm import packing, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
PLAIN = Tokenizer.from_file(PATH)


def plain_ids(text: str) -> list[int]:
    return PLAIN.encode(text, add_special_tokens=False).ids


@settings(deadline=None)  # the first example loads the tokenizer
@given(st.text(st.sampled_from("aAbé É ñß' \t\n.,!1२ΣσςİI漢é̀ 😀<|endoftext|>'s're"), max_size=20))
def test_ids_match_the_tokenizer(text):
    assert np.frombuffer(tokens.word_tokenizer(PATH).encode(text.encode()), "<u4").tolist() == plain_ids(text)


def test_every_token_is_packed_once(spark):
    rng = random.Random(3)
    texts = [*corpora.odd_texts(rng), *(corpora.sentence(rng, rng.randrange(1, 900)) for _ in range(150))]
    docs = corpora.documents(spark, texts).unionAll(corpora.documents(spark, {None: "no id"}))
    rows = sorted(packing.pack_documents(docs, PATH).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends: dict[int, int] = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        ids = [*plain_ids("no id" if r.doc_id is None else texts[r.doc_id] or ""), 1]
        piece = ids[r.start : r.start + r.length]
        assert len(piece) == min(4096, len(ids) - 4096 * r.piece) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
    assert max(ends.values()) <= 4096
    assert len(ends) <= -(-sum(ends.values()) // 4096) + 1
    total = sum(len(plain_ids(t or "")) + 1 for t in texts) + len(plain_ids("no id")) + 1
    assert sum(r.length for r in rows) == total


def test_crossover_keeps_every_piece():
    rng = random.Random(4)
    lengths = [rng.randrange(1, 60) for _ in range(300)]
    parents = []
    for _ in range(2):
        bins = packing.Bins(lengths, 100)
        bins.best_fit(rng.sample(range(300), 300))
        parents.append(bins.items)
    for _ in range(20):
        child = packing.crossover(*parents, lengths, 100, rng)
        assert sorted(i for b in child for i in b) == list(range(300))
        assert max(sum(lengths[i] for i in b) for b in child) <= 100
        parents = [child, parents[0]]


def test_no_rows(spark):
    assert packing.pack_documents(corpora.documents(spark, []), PATH).count() == 0
