"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits; similar texts
differ in few bits. Pairs within a few bits are found by mapping each
fingerprint to its bit counts per two-bit segment. One changed bit moves one
count by one, so the Manhattan distance of the counts never exceeds the number
of differing bits, and a join on the grid of counts finds every close pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table, stored, text_bytes
from loanlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number; 0 without words.

    A-Z are lower-cased and words separated by ASCII white space. A bit is set
    if it is set in over half of the shingle hashes, repeats included.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        shingles, n = [b" ".join(parts)], 1
    else:
        shingles, n = map(b" ".join, zip(*(parts[i:] for i in range(words)))), len(parts) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    starts = np.arange(0, n, 255)  # a byte can count that many hashes
    result = 0
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            result |= 1 << (8 * int(byte) + shift)
    return result


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def _segment_counts(half: Column) -> Column:
    """Bit counts of the sixteen two-bit segments of a 32-bit number, two bits each."""
    ones = F.lit(0x55555555)
    return half.bitwiseAND(ones) + F.shiftright(half, 1).bitwiseAND(ones)


def _halves(fingerprint: Column) -> Column:
    low = F.lit(0xFFFFFFFF)
    return F.array(F.shiftrightunsigned(fingerprint, 32), fingerprint.bitwiseAND(low))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` for every two distinct fingerprints of ``prints(fingerprint)`` within ``max_bits`` bits.

    Of two halves, one has at most ``max_bits // 2`` of the differing bits, so
    its segment counts are equal or, up to three bits, one step apart in one
    segment. Each fingerprint looks into its own grid cell and the cells one
    step up; the pair's other order covers the steps down. The exact distance
    is then checked.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid join covers distances of 0 to 3 bits")
    prints = prints.select("fingerprint").where("fingerprint is not null").distinct()
    own = prints.select("fingerprint", F.posexplode(_halves(F.col("fingerprint"))).alias("side", "half"))
    own = own.select("fingerprint", "side", _segment_counts(F.col("half")).alias("cell"))
    # A count of two (binary 10) is a segment's largest and has no step up.
    steps = F.array(*(F.lit(1 << (2 * k)).cast("bigint") for k in range(16)))
    up = F.transform(F.filter(steps, lambda s: F.col("cell").bitwiseAND(s * 2) == 0), lambda s: F.col("cell") + s)
    cells = F.concat(F.array("cell"), up) if max_bits > 1 else F.array("cell")
    looks = own.select(F.col("fingerprint").alias("other"), "side", F.col("cell").alias("home"), F.explode(cells).alias("cell"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    once = (F.col("cell") != F.col("home")) | (F.col("fingerprint") < F.col("other"))
    pairs = own.join(looks, ["side", "cell"]).where(near & once)
    return pairs.select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the smallest id that links reach. Null and empty
    texts and texts of white space have fingerprint 0 and are linked like any
    other. Repeated rows stay repeated, an empty table gives an empty result,
    and other columns of ``docs`` are ignored. Equal fingerprints are collapsed
    before pairs are sought, so copies never multiply.
    """
    prints = stored(with_fingerprint(docs, id_col, text_col, words), "fingerprints")
    groups = connected_components(close_pairs(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    classes = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("class"))
    roots = classes.groupBy("class").agg(F.min("least").alias("component"))
    labels = classes.join(roots, "class").select("fingerprint", "component")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``doc_id``.

    Null ids come last. Groups are told apart by their texts, so different
    texts with one id, or none, all stay. Columns are unchanged.
    """
    digest = F.xxhash64(text_bytes())
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", digest.alias("digest"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key", words=words, max_bits=max_bits)
    keep = groups.select("component.doc_id", "component.digest").distinct()
    keep = keep.withColumnsRenamed({"doc_id": "__id", "digest": "__kept"})
    kept = docs.withColumn("__digest", digest)
    kept = kept.join(keep, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__digest"]).drop("__digest")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
