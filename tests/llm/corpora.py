"""Small text tables for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone light winter garden letter market bridge window silver forest morning paper island harbour music".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None]) -> DataFrame:
    """Rows with the columns of ``documents`` and one more, named as operators might name their own."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(i, t, "en", f"s{(i or 0) % 2}", len(t or ""), "own") for i, t in pairs]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, id string")


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, white space, one word, a very long text, one without spaces, and repeated rows."""
    same = sentence(rng, 120)
    return [None, "", " \t\n", "word", sentence(rng, 20_000), "x" * 50_000, same, same, same, "ÉÜ ñ 漢字 😀   end"]
