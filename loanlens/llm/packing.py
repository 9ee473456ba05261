"""Packing tokenised documents into fixed-length training sequences.

Documents are cut only where they exceed a whole sequence. The pieces are
packed by a grouping genetic algorithm: a solution is a set of bins, and
crossover hands whole well-filled bins from one parent to the other, drops the
bins that now hold pieces twice and puts the displaced pieces back by best fit.
Pieces are dealt at random into blocks of bounded size; for each block several
islands evolve apart and hand their best solution on after every epoch.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table, stored, text_bytes
from loanlens.llm.tokens import word_tokenizer

CAPACITY = 4096
END_ID = 1
BLOCK_PIECES = 16_384
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CHILDREN = 6
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(row_id, doc_id, piece, start, length, ids_crc32)``: each document's ids and ``end_id``, cut after ``capacity`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        end = end_id.to_bytes(4, "little")
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc, piece, length, crc = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = memoryview(words.encode(text.as_py()) + end)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    doc.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            piece = np.array(piece, np.int32)
            columns = {
                "row_id": row_id + np.arange(len(piece)),
                "doc_id": batch.column(0).take(pa.array(doc, pa.int32())),
                "piece": piece,
                "start": piece.astype(np.int64) * capacity,
                "length": np.array(length, np.int64),
                "ids_crc32": np.array(crc, np.int64),
            }
            row_id += len(piece)
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row_id bigint, doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", text_bytes("text").alias("text")).mapInArrow(run, schema)


class Bins:
    """Bins of pieces under construction, found by the space that is left in them."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.spaces: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0  # bit s is set if some bin has s left

    def add(self, items: list[int], left: int) -> None:
        self.spaces[left].append(len(self.items))
        self.items.append(items)
        self.open |= 1 << left

    def best_fit(self, items: list[int]) -> None:
        """Put each item into the fullest bin that can take it, else into a new one."""
        for item in items:
            length = self.lengths[item]
            fitting = self.open >> length
            if not fitting:
                self.add([item], self.capacity - length)
                continue
            left = (fitting & -fitting).bit_length() - 1
            bins = self.spaces[left + length]
            target = bins.pop()
            if not bins:
                self.open ^= 1 << (left + length)
            self.items[target].append(item)
            self.spaces[left].append(target)
            self.open |= 1 << left


def fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better; among as many, unevenly filled ones, which leave more room to improve."""
    return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def crossover(first: list[list[int]], second: list[list[int]], lengths: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """``first`` with some well-filled bins of ``second`` injected and the displaced pieces put back by best fit."""
    fills = [sum(lengths[i] for i in b) for b in second]
    well_filled = sorted(range(len(second)), key=lambda b: (-fills[b], rng.random()))[: max(1, len(second) // 2)]
    injected = rng.sample(well_filled, max(1, len(well_filled) // 2))
    taken = {i for b in injected for i in second[b]}
    child, displaced = Bins(lengths, capacity), []
    for b in injected:
        child.add(list(second[b]), capacity - fills[b])
    spare = capacity // 50
    for b in first:
        if taken.isdisjoint(b):
            left = capacity - sum(lengths[i] for i in b)
            # Poorly filled bins are opened too, so that their pieces can meet others.
            if left <= spare:
                child.add(list(b), left)
                continue
        displaced += [i for i in b if i not in taken]
    displaced.sort(key=lambda i: -lengths[i] * (1 + 0.02 * rng.random()))
    child.best_fit(displaced)
    return child.items


def evolve(lengths: list[int], elites: list[list[list[int]]], seed: str, capacity: int, population: int, children: int) -> list[list[int]]:
    """The best bins that one island finds in one epoch, starting from ``elites`` and random best-fit packings."""
    rng = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    pool = list(elites)
    while len(pool) < population:
        noise = 0.3 * len(pool) / population
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + noise * rng.random()))
        bins = Bins(lengths, capacity)
        bins.best_fit(order)
        pool.append(bins.items)
        if len(bins.items) <= fewest:
            return bins.items
    ranked = sorted(((fitness(b, lengths), k, b) for k, b in enumerate(pool)), reverse=True)
    for n in range(children):
        if -ranked[0][0][0] <= fewest:
            break
        first, second = rng.sample(ranked, 2)
        child = crossover(first[2], second[2], lengths, capacity, rng)
        ranked = sorted([*ranked, (fitness(child, lengths), len(pool) + n, child)], reverse=True)[:population]
    return ranked[0][2]


def _bins(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _epoch(state: DataFrame, epoch: int, capacity: int) -> DataFrame:
    """Each island's best packing after one more epoch; ``elites`` holds bin numbers by piece."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                lengths = row.lengths.tolist()
                elites = [_bins(np.frombuffer(e, "<i4")) for e in row.elites]
                found = evolve(lengths, elites, f"{row.block}/{row.island}/{epoch}", capacity, POPULATION, CHILDREN)
                numbers = np.empty(len(lengths), "<i4")
                for k, items in enumerate(found):
                    numbers[items] = k
                result = {"block": [row.block], "island": [row.island], "elite": [numbers.tobytes()], "bins": [len(found)]}
                yield pd.DataFrame(result)

    spread = state.select("block", "island", "lengths", "elites").repartition("block", "island")
    return spread.mapInPandas(run, "block bigint, island int, elite binary, bins int")


def _placed(best: DataFrame) -> DataFrame:
    """``(row_id, sequence_id, offset)`` of every piece of the chosen packings."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                numbers = np.frombuffer(row.elite, "<i4")
                order = np.argsort(numbers, kind="stable")
                length = np.asarray(row.lengths)[order]
                ends = np.cumsum(length) - length
                first = np.r_[True, np.diff(numbers[order]) != 0]
                offset = ends - ends[first][np.cumsum(first) - 1]
                sequence = row.block * BLOCK_PIECES * 4 + numbers[order].astype(np.int64)
                yield pd.DataFrame({"row_id": np.asarray(row.row_ids)[order], "sequence_id": sequence, "offset": offset})

    return best.select("block", "row_ids", "lengths", "elite").mapInPandas(run, "row_id bigint, sequence_id bigint, offset bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``(row_id, sequence_id, offset)`` for pieces ``(row_id, length)`` of 1 to ``capacity`` tokens.

    Pieces as long as a sequence fill one alone. The others are dealt by a hash
    of ``row_id``, which must be unique, into blocks of about ``BLOCK_PIECES``.
    """
    alone = pieces.where(F.col("length") == capacity)
    alone = alone.select("row_id", (-1 - F.col("row_id")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    short = pieces.where(F.col("length") < capacity).select("row_id", F.col("length").cast("int").alias("length"))
    blocks = -(-short.count() // BLOCK_PIECES) or 1
    items = F.array_sort(F.collect_list(F.struct("row_id", "length")))
    state = short.groupBy(F.pmod(F.xxhash64("row_id"), F.lit(blocks)).alias("block")).agg(items.alias("items"))
    state = stored(state.select("block", F.col("items.row_id").alias("row_ids"), F.col("items.length").alias("lengths")), "blocks")
    islands = state.select("block", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    none = F.array().cast("array<binary>")
    found = stored(_epoch(islands.withColumn("elites", none), 0, capacity), "island-elites")
    for epoch in range(1, EPOCHS):
        # An island goes on from its own best packing and that of the island before it.
        next_island = (F.col("island") + 1) % ISLANDS
        handed = found.unionByName(found.withColumn("island", next_island.cast("int")))
        elites = handed.groupBy("block", "island").agg(F.sort_array(F.collect_list("elite")).alias("elites"))
        found = stored(_epoch(islands.join(elites, ["block", "island"]), epoch, capacity), "island-elites")
    best = found.groupBy("block").agg(F.min_by("elite", F.struct("bins", "island")).alias("elite"))
    return _placed(state.join(best, "block")).unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null and empty texts hold just the end token. Repeated rows are packed as
    often as they come; an empty table gives an empty result; other columns
    are ignored. ``tokenizer`` is the path of the tokenizer file, which every
    executor must find there.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer, capacity), "pieces")
    return pieces.join(pack(pieces, capacity), "row_id").drop("row_id")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; ``tokenizers`` defaults to the folder TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, folder, "documents"), path)
