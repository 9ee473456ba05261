"""Finds passages of benchmark items in documents by winnowing.

Of every stretch of neighbouring word groups, the group with the smallest hash
becomes a fingerprint. The choice depends on the words of the stretch alone, so
a span of ``shared`` words that stands in a document and in an item gives both
the same fingerprint. Fingerprints that an item has too are then extended to
the windows of ``shared`` words around them, and these are compared as text.
An item shorter than a window is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

from loanlens.llm.common import read_table, stored, text_bytes

SHARED_WORDS = 10
GRAM_WORDS = 6  # words in a fingerprint, less for shorter items
#: Size of the bit map of item fingerprints that every task holds (2 MB), whatever the number of items.
BITMAP_BITS = 1 << 24
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MARK = "struct<shared:int,hash:bigint,first:bigint,words:array<string>>"


def _folding() -> np.ndarray:
    """Bytes of words, A-Z in lower case, and 0 for bytes between words."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    digit, letter = (table >= ord("0")) & (table <= ord("9")), (table >= ord("a")) & (table <= ord("z"))
    return np.where(digit | letter | (table >= 128), table, 0).astype(np.uint8)


FOLDING = _folding()
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LAST = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = numbers * _MIX
    return (numbers ^ (numbers >> np.uint64(29))) * _MIX


class Words:
    """The words of a text: where they stand, and a number for each that equal words share."""

    def __init__(self, text: bytes) -> None:
        self.folded = FOLDING[np.frombuffer(text, np.uint8)]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = self.folded != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]

    def __len__(self) -> int:
        return len(self.starts)

    def numbers(self) -> np.ndarray:
        """From the first and last eight bytes and the length; long words may share one, which only costs a comparison."""
        padded = np.zeros(len(self.folded) + 16, np.uint8)
        padded[8:-8] = self.folded
        eight = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))
        sizes = self.ends - self.starts
        short = np.minimum(sizes, 8)
        return _mixed(_mixed(eight[self.starts + 8] & _FIRST[short]) + (eight[self.ends] & _LAST[short]) + sizes.astype(np.uint64))

    def texts(self, first: int, end: int) -> list[str]:
        return [self.folded[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.starts[first:end], self.ends[first:end], strict=True)]


def gram_words(shared: int) -> int:
    """Words in the fingerprints of windows of that length."""
    return GRAM_WORDS if shared >= SHARED_WORDS else shared


def fingerprints(numbers: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the word groups kept, at least one in any ``shared`` words."""
    gram = gram_words(shared)
    if len(numbers) < shared:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    groups = np.full(len(numbers) - gram + 1, shared, np.uint64)
    for k in range(gram):
        groups = groups * _MIX + numbers[k : k + len(groups)]
    groups = _mixed(groups)
    # The place in the lower half settles ties, and for equal stretches alike.
    keys = (groups & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(groups), dtype=np.uint64)
    count = len(numbers) - shared + 1
    least = keys[:count]
    for k in range(1, shared - gram + 1):
        least = np.minimum(least, keys[k : k + count])
    least &= np.uint64(0xFFFFFFFF)
    places = least[np.r_[True, least[1:] != least[:-1]]].astype(np.int64)
    return places, groups[places]


def _marks(words: Words, lengths: list[int], bitmap: np.ndarray | None) -> Iterator[dict]:
    """Fingerprints for windows of each length, with the words of all windows that hold them."""
    numbers = words.numbers()
    for shared in lengths:
        places, hashes = fingerprints(numbers, shared)
        if bitmap is not None:
            bits = hashes & np.uint64(BITMAP_BITS - 1)
            known = (bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            places, hashes = places[known], hashes[known]
        gram = gram_words(shared)
        for at, value in zip(places.tolist(), hashes.view(np.int64).tolist(), strict=True):
            first = max(0, at + gram - shared)
            yield {"shared": shared, "hash": value, "first": first, "words": words.texts(first, at + shared)}


def _marked(texts: DataFrame, shared: int, lengths: list[int] | None = None, bitmap: np.ndarray | None = None) -> DataFrame:
    """``texts`` with ``n_words`` and ``marks`` in place of ``text``; without ``lengths``, windows are as long as the text allows."""
    names = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, marks = [], []
            for value in batch.column(len(names)):
                words = Words(value.as_py())
                counts.append(len(words))
                wanted = lengths if lengths is not None else [min(shared, len(words))]
                marks.append(list(_marks(words, wanted, bitmap)) if len(words) else [])
            columns = [*batch.columns[: len(names)], pa.array(counts, pa.int64()), pa.array(marks, mark_type)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_words", "marks"])

    mark_type = pa.list_(
        pa.struct([("shared", pa.int32()), ("hash", pa.int64()), ("first", pa.int64()), ("words", pa.list_(pa.string()))])
    )
    fields = [texts.schema[c] for c in names]
    added = StructType.fromDDL(f"n_words bigint, marks array<{_MARK}>")
    return texts.select(*names, text_bytes("text").alias("text")).mapInArrow(run, StructType([*fields, *added.fields]))


def _windows(marks: DataFrame, *keys: str) -> DataFrame:
    """The windows around each fingerprint, once each: ``keys``, ``start``, ``shared`` and ``passage``."""
    offset = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("shared"))).alias("offset")
    around = marks.select(*keys, "shared", "first", "words", offset)
    passage = F.concat_ws(" ", F.slice("words", F.col("offset") + 1, F.col("shared")))
    return around.select(*keys, (F.col("first") + F.col("offset")).alias("start"), "shared", passage.alias("passage")).distinct()


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each remainder of the hashes, so that tasks can pass over most other fingerprints."""
    bit = F.col("hash").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1  # Spark's bit maps count from one
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.collect():  # at most 2 MB
        begin = (row.part - 1) * len(row.bits)
        bits[begin : begin + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def benchmark_overlaps(docs: DataFrame, items: DataFrame, shared: int = SHARED_WORDS) -> DataFrame:
    """How much of each document stands in ``items(item_id, text)``, in spans of ``shared`` words or more.

    Returns a row for every row of ``docs``: its columns other than ``text``,
    and ``n_words``, ``n_hit`` (words inside such spans) and ``items`` (sorted
    ids of the items that share one); columns of these names are replaced.
    Letters A-Z count as lower case, and only letters, digits and characters
    beyond ASCII make words. An item with fewer words must occur whole. Null
    and empty texts have no words. Repeated rows get equal results, repeated
    items count once, and an item without an id marks words but is not named.
    Without items nothing is hit; without documents the result is empty.
    """
    if shared < SHARED_WORDS:
        raise ValueError(f"spans must have at least {SHARED_WORDS} words")
    docs = docs.drop("n_words", "n_hit", "items", "marks", "__row")
    items = stored(_marked(items.select("item_id", "text"), shared), "item-marks")
    item_marks = items.select("item_id", F.inline("marks"))
    known = stored(item_marks.select("shared", "hash").distinct(), "item-fingerprints")
    # At most one length for each number of words below a window's.
    lengths = sorted(r.shared for r in known.select("shared").distinct().collect())
    # Items that share a passage are listed once, under a number that their windows carry.
    owners = _windows(item_marks, "item_id").groupBy("shared", "passage").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    owners = stored(owners.withColumn("list", F.sha2(F.to_json("items"), 256)), "item-windows")

    marked = stored(_marked(docs, shared, lengths, _bitmap(known)).withColumn("__row", F.when(F.size("marks") > 0, F.expr("uuid()"))), "document-marks")
    hits = marked.where("__row is not null").select("__row", F.inline("marks")).join(known, ["shared", "hash"], "left_semi")
    spans = _windows(hits, "__row").join(owners.select("shared", "passage", "list"), ["shared", "passage"])
    spans = spans.select("__row", "start", (F.col("start") + F.col("shared")).alias("end"), "list")
    # Words that no earlier span has covered.
    before = Window.partitionBy("__row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    found = spans.withColumn("fresh", fresh).groupBy("__row").agg(F.sum("fresh").alias("n_hit"), F.collect_set("list").alias("lists"))
    found = stored(found, "document-hits")
    named = found.select("__row", F.explode("lists").alias("list")).join(owners.select("list", "items").dropDuplicates(["list"]), "list")
    named = named.groupBy("__row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    found = found.select("__row", "n_hit").join(named, "__row")

    none = F.array().cast(ArrayType(items.schema["item_id"].dataType))
    clean = marked.where("__row is null").withColumns({"n_hit": F.lit(0).cast("bigint"), "items": none})
    leaky = marked.where("__row is not null").join(found, "__row", "left").withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", none)})
    return clean.drop("marks", "__row").unionByName(leaky.drop("marks", "__row"))


def without_leaks(docs: DataFrame, items: DataFrame, shared: int = SHARED_WORDS) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` that share no span with ``items``; see ``benchmark_overlaps``."""
    keys = {"__k1": F.xxhash64("doc_id"), "__k2": F.xxhash64("text")}
    leaks = benchmark_overlaps(docs.withColumns(keys).select(*keys, "text"), items, shared).where("n_hit > 0")
    return docs.withColumns(keys).join(leaks.select(*keys).distinct(), list(keys), "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in spans of ten words or more of ``benchmark``, and a digest of the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
