"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before it kept and returns documents with the same columns; the last returns
where every piece of text lies in the packed sequences. The folder holds the
table ``labels`` from which toxicity is learned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.common import read_table, stored
from loanlens.llm.mixing import mix_documents
from loanlens.llm.packing import TOKENIZER_FILE, pack_documents
from loanlens.llm.repeats import PASSAGE_BYTES, drop_repeats
from loanlens.llm.simhash import drop_near_duplicates
from loanlens.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of some fifty words and more that also stand elsewhere are cut out."""
    return drop_repeats(docs, PASSAGE_BYTES)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are left out or repeated until each source has its share of the words."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are tokenised and packed into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace("_", "-"))
    return STAGES[-1][1](spark, docs, folder)
