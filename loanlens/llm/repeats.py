"""Removal of long passages that repeat within or across documents.

A byte goes if it lies in a window of ``length`` bytes that also starts
elsewhere. Sorting every suffix of the corpus would move each byte many times
over, so suffixes are first dealt by content. Each window picks an anchor, the
place near its start where a hash of the text is smallest; equal windows pick
the same place. A run is a stretch of windows with one anchor. Runs whose text
after the anchor is unique hold no repeated window, and runs whose whole text
repeats hold nothing else. Only the others, around the ends of repeated
passages, are gathered by the text after their anchor, and their suffixes are
sorted with difference-cover ranks (``suffixes``).

A passage with very many copies gathers more runs than one task can sort. Such
a bucket is dealt again: its runs are cut into shorter ones, whose windows have
more text in common, and the same rules settle these, up to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loanlens.llm.common import read_table, stored, text_bytes
from loanlens.llm.suffixes import repeated_windows

WINDOW_BYTES = 400
PASSAGE_BYTES = 250  # a passage of fifty words, of four letters and a space each
GRAM = 8
SLICE_WINDOWS = 1 << 18
BATCH_RUNS = 10_000  # runs that a task holds before it hands them on
BLOCK_BYTES = 1 << 18  # text that one task sorts at a time, in whole buckets
BUCKET_BYTES = 1 << 18  # larger buckets are dealt again, by so many times more of their text:
FINER = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: np.ndarray, length: int, reach: int) -> np.ndarray:
    """For each window of ``text``, the position of its anchor."""
    n = len(text) - length + 1
    grams = np.zeros(n + reach - 1, np.uint64)
    for k in range(GRAM):
        grams |= text[k : k + len(grams)].astype(np.uint64) << np.uint64(8 * k)
    grams *= _MIX
    grams ^= grams >> np.uint64(29)
    grams *= _MIX
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    # Smallest key of every stretch of `reach`: the end of one block and the start of the next.
    padded = np.r_[keys, np.full(-len(keys) % reach, np.iinfo(np.uint64).max)].reshape(-1, reach)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(text: bytes, length: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """``(first window, number of windows, anchor)`` of every run of a text."""
    whole = np.frombuffer(text, np.uint8)
    for base in range(0, len(text) - length + 1, SLICE_WINDOWS):
        found = anchors(whole[base : base + SLICE_WINDOWS + length - 1], length, reach)
        first = np.flatnonzero(np.r_[True, np.diff(found) != 0])
        for a, n, p in zip((first + base).tolist(), np.diff(np.r_[first, len(found)]).tolist(), (found[first] + base).tolist(), strict=True):
            yield a, n, p


def _keys(text: Column) -> list[Column]:
    """Two hashes that stand for a document: its id and its text."""
    return [F.xxhash64("doc_id").alias("k1"), F.xxhash64(text).alias("k2")]


def _hashes(text: memoryview, core: slice, whole: slice) -> tuple[int, int]:
    """Hashes of the text that all windows of a run share and of all its text, 128 bits together."""
    return xxhash.xxh3_64_intdigest(text[core]), xxhash.xxh3_64_intdigest(text[whole], seed=1)


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _runs(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """``(k1, k2, start, windows, lead, core, whole)``; ``lead`` is the distance from the start to the anchor."""

    names = ["k1", "k2", "start", "windows", "lead", "core", "whole"]

    def table(batch: pa.RecordBatch, rows: list[tuple], hashes: list[tuple]) -> pa.RecordBatch:
        doc, start, count, lead = np.array(rows, np.int64).T
        core, whole = zip(*hashes, strict=True)
        at = pa.array(doc)
        columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(start), pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32))]
        return pa.RecordBatch.from_arrays([*columns, _signed(core), _signed(whole)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for i, value in enumerate(batch.column(2)):
                text = value.as_py()
                view = memoryview(text)
                for a, n, p in runs(text, length, reach):
                    rows.append((i, a, n, p - a))
                    hashes.append(_hashes(view, slice(p, p + length + 1 - reach), slice(a, a + n - 1 + length)))
                    if len(rows) == BATCH_RUNS:
                        yield table(batch, rows, hashes)
                        rows, hashes = [], []
            if rows:
                yield table(batch, rows, hashes)

    texts = docs.select(*_keys(F.col("text")), text_bytes("text").alias("text")).where(F.octet_length("text") >= length)
    return texts.mapInArrow(run, "k1 bigint, k2 bigint, start bigint, windows int, lead int, core bigint, whole bigint")


def _settled(found: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that hold nothing but repeated windows, and one run for each text that may hold some."""
    cores = found.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    cores = cores.where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed"))
    # Read back from a table, a core with very many runs can be split over tasks in the join.
    shared = stored(found.join(stored(cores, "shared-cores"), "core"), "shared-runs")
    mixed = shared.where("mixed").drop("mixed")
    copied = stored(mixed.groupBy("core", "whole").count().where("count > 1").select("core", "whole"), "copied-runs")
    span = ["k1", "k2", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")]
    spans = shared.where("not mixed").select(*span).unionByName(mixed.join(copied, ["core", "whole"]).select(*span))
    return stored(spans, "copied-spans"), mixed.dropDuplicates(["core", "whole"])


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The ``wanted(k1, k2, start, windows, lead, core)`` runs with their ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, pieces = batch.column(2)[i].as_py(), batch.column(3)[i].values
                own = [pieces.field(c) for c in ("start", "windows", "lead", "core")]
                cuts = [text[a : a + n - 1 + length] for a, n in zip(own[0].to_pylist(), own[1].to_pylist(), strict=True)]
                same = pa.array(np.full(len(cuts), i, np.int32))
                columns = [batch.column(0).take(same), batch.column(1).take(same), *own, pa.array(cuts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["k1", "k2", "start", "windows", "lead", "core", "text"])

    lists = wanted.groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "windows", "lead", "core")).alias("pieces"))
    texts = docs.select(*_keys(F.col("text")), text_bytes("text").alias("text")).join(lists, ["k1", "k2"])
    # Documents that share id and text are the same one here.
    texts = texts.select("k1", "k2", "text", "pieces")
    cut = texts.mapInArrow(run, "k1 bigint, k2 bigint, start bigint, windows int, lead int, core bigint, text binary")
    return cut.dropDuplicates(["k1", "k2", "start"])


def _finer(pieces: DataFrame, length: int, reach: int) -> DataFrame:
    """The runs cut into shorter ones, of windows whose distances to their anchor differ by less than ``reach``."""
    names = ["k1", "k2", "start", "windows", "lead", "core", "whole", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k1, k2, start, windows, lead, text in zip(*(batch.column(k).to_pylist() for k in range(6)), strict=True):
                view, first = memoryview(text), 0
                while first < windows:
                    own = lead - first  # distance to the anchor
                    nearest = own // reach * reach
                    count = min(own - nearest + 1, windows - first)
                    whole = slice(first, first + count - 1 + length)
                    hashes = _hashes(view, slice(lead - nearest, lead - nearest - reach + 1 + length), whole)
                    rows.append((k1, k2, start + first, count, own, *hashes, text[whole]))
                    first += count
                if len(rows) > 5000:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        k1, k2, start, count, lead, core, whole, text = zip(*rows, strict=True)
        columns = [pa.array(c, t) for c, t in ((k1, pa.int64()), (k2, pa.int64()), (start, pa.int64()), (count, pa.int32()), (lead, pa.int32()))]
        return pa.RecordBatch.from_arrays([*columns, _signed(core), _signed(whole), pa.array(text, pa.binary())], names=names)

    pieces = pieces.select("k1", "k2", "start", "windows", "lead", "text")
    return pieces.mapInArrow(run, "k1 bigint, k2 bigint, start bigint, windows int, lead int, core bigint, whole bigint, text binary")


_SPANS = StructType([StructField(c, LongType()) for c in ("k1", "k2", "start", "end")])


def _sorted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows among the runs that share a core; whole groups are sorted block by block."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[4] for r in rows]
        counts = np.array([len(t) - length + 1 for t in texts])
        bases = np.r_[0, np.cumsum([len(t) for t in texts])[:-1]]
        owner = np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeated_windows(np.frombuffer(b"".join(texts), np.uint8), bases[owner] + offset, length)
        owner, offset = owner[found], offset[found]
        first = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1)][: len(owner)])
        last = np.r_[first[1:], len(owner)][: len(first)] - 1
        own = [rows[i] for i in owner[first]]
        start = np.array([r[2] for r in own], np.int64)
        columns = [np.array([r[k] for r in own], np.int64) for k in (0, 1)]
        columns += [start + offset[first], start + offset[last] + length]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_SPANS.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if size >= BLOCK_BYTES and row[3] != block[-1][3]:
                    yield spans(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[4])
        if block:
            yield spans(block)

    grouped = pieces.select("k1", "k2", "start", "core", "text").repartition("core").sortWithinPartitions("core")
    return grouped.mapInArrow(run, _SPANS)


def repeated_spans(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """``(k1, k2, start, end)``: spans of bytes of ``docs(doc_id, text)`` that repeated windows cover; they may overlap."""
    reach = length * 3 // 4  # an anchor lies within so many bytes from the start of its window
    spans, wanted = _settled(stored(_runs(docs, length, reach), "runs"), length)
    pieces = stored(_cut(docs, wanted, length), "run-texts")
    while True:
        sizes = pieces.groupBy("core").agg(F.sum(F.octet_length("text")).alias("size"))
        large = stored(sizes.where(F.col("size") > BUCKET_BYTES).select("core"), "large-buckets")
        spans = spans.unionByName(_sorted_spans(pieces.join(large, "core", "left_anti"), length))
        if large.isEmpty():
            return spans
        reach = -(-reach // FINER)
        more, pieces = _settled(stored(_finer(pieces.join(large, "core", "left_semi"), length, reach), "finer-runs"), length)
        spans, pieces = spans.unionByName(more), stored(pieces, "finer-texts")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    spans = repeated_spans(docs, length).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    spans = spans.withColumnsRenamed({"k1": "__k1", "k2": "__k2"})
    k1, k2 = _keys(F.col("text"))
    return docs.join(spans, (k1 == F.col("__k1")) & (k2 == F.col("__k2")), "left").drop("__k1", "__k2")


def without_repeats(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """All rows and columns of ``docs``, with the remaining text in place of ``text`` and the columns below.

    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs); the caller's columns of these names are replaced. A
    character of which some bytes go is dropped from ``text``. Null texts stay
    null and count as empty; texts shorter than ``length`` stay whole; repeated
    rows are repeats of each other; an empty table stays empty.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "__spans")
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, texts = [], [], []
            for raw, spans in zip(batch.column(len(names)), batch.column(len(names) + 1), strict=True):
                text, gone = raw.as_py(), merged(spans.as_py() or [])
                ends = [0, *(x for span in gone for x in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)) if gone else text
                kept.append(rest)
                texts.append(rest.decode("utf-8", "ignore"))
                counts.append((len(text), len(text) - len(rest), len(gone)))
            columns = list(batch.columns[: len(names)])
            columns[at] = pa.compute.if_else(columns[at].is_null(), None, pa.array(texts, pa.string()))
            totals = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
            added = ["kept", "n_bytes", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), *totals], names=[*names, *added])

    rows = _with_spans(docs, length).select(*names, text_bytes("text").alias("__bytes"), "__spans")
    added = StructType.fromDDL("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return rows.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def drop_repeats(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` without repeated passages. Documents of which nothing is left go; ``n_chars`` follows the text."""
    rest = without_repeats(docs, length).where("n_removed = 0 or octet_length(kept) > 0")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return rest.select(*docs.columns)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in repeated 400-byte strings, and a digest of the others."""
    rest = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
