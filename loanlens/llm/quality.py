"""Quality rules, and an isolation forest over their statistics.

Each text is summed up by counts such as repeated words or symbols. Fixed rules
drop the clear cases. The forest splits the statistics at random: documents
that a few splits set apart are unlike the others. How short a path is too
short is read from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import hashed_share, read_table, stored, text_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES = 100
TREE_SAMPLE = 256
FOREST_SAMPLE = TREES * TREE_SAMPLE  # documents that reach the driver, six numbers each
SCORE_BINS = 1000
#: A clean document lost weighs as much as so many poor ones caught.
COST_OF_LOSS = 10
_SPACES = b" \t\n\x0b\x0c\r"
_UPPER, _LOWER, _DIGITS = (bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58)))
_BEYOND_ASCII = bytes(range(128, 256))
_CONTINUATION = bytes(range(128, 192))  # bytes of a character after its first
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")


def repeated_words(words: list[bytes], width: int = REPEAT_WORDS) -> int:
    """Number of words inside windows of ``width`` words that come twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = (windows ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(31)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    for found in (order[1:][same], order[:-1][same]):
        steps[np.unique(found)] = 1
    starts = np.flatnonzero(steps)
    steps[:] = 0
    steps[starts] += 1
    steps[starts + width] -= 1
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The statistics ``COUNTS`` of a UTF-8 text. Words are separated by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    packed = text.translate(None, _SPACES)
    code_points = len(packed.translate(None, _CONTINUATION))
    upper = len(packed) - len(packed.translate(None, _UPPER))
    marks = len(packed.translate(None, _UPPER + _LOWER + _DIGITS + _BEYOND_ASCII))
    symbols = len(packed) - len(packed.translate(None, SYMBOLS))
    return len(words), code_points, symbols, len(lines) - len(set(lines)), repeated_words(words), upper, marks


def with_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, ...)`` with the statistics of every row's whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)], names=["doc_id", *COUNTS])

    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{c} bigint" for c in COUNTS)])
    return docs.select("doc_id", text_bytes("text").alias("text")).mapInArrow(run, schema)


#: What the forest sees: a count as a share of another. A text counts as if it went on for some more words
#: or characters (the third number) in the corpus's own proportion, so short texts don't look extreme.
#: Repetition is left to its own rule: a clean text with one line twice would look as odd as a poor one.
FEATURES = {
    "symbols": ("n_symbols", "n_words", 50),
    "marks": ("n_marks", "word_chars", 250),
    "upper": ("n_upper", "word_chars", 250),
    "letters": ("word_chars", "n_words", 50),
}


def _with_features(stats: DataFrame) -> DataFrame:
    """``stats`` with the columns ``FEATURES``; the corpus's proportions come from all rows."""
    sums = stats.agg(*(F.sum(c).alias(c) for c in COUNTS)).first()
    usual = {name: (sums[count] or 0) / (sums[base] or 1) for name, (count, base, _) in FEATURES.items()}
    shares = {
        name: (F.col(count) + extra * usual[name]) / (F.col(base) + extra) for name, (count, base, extra) in FEATURES.items()
    }
    return stats.withColumns(shares)


def usual_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` points."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Trees of random splits, each over ``TREE_SAMPLE`` of the given rows."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.size = min(TREE_SAMPLE, len(rows))
        self.deepest = int(np.ceil(np.log2(max(self.size, 2))))
        self.trees = [self._tree(rows[rng.choice(len(rows), self.size, replace=False)], rng) for _ in range(trees)]

    def _tree(self, rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Nodes as rows: feature (or -1), threshold, left, right, path length."""
        nodes: list[list[float]] = []

        def grow(rows: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0, at, at, depth + float(usual_depth(len(rows)))])
            low, high = rows.min(0), rows.max(0)
            varied = np.flatnonzero(high > low)
            if depth < self.deepest and len(varied):
                feature = int(rng.choice(varied))
                cut = rng.uniform(low[feature], high[feature])
                left = rows[:, feature] <= cut
                nodes[at][:2] = [feature, cut]
                nodes[at][2] = grow(rows[left], depth + 1)
                nodes[at][3] = grow(rows[~left], depth + 1)
            return at

        grow(rows, 0)
        return np.array(nodes)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1; about 0.5 for ordinary rows, more the shorter their paths are."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.deepest):
                feature = tree[node, 0].astype(np.int64)
                right = rows[every, feature] > tree[node, 1]
                node = np.where(feature < 0, node, np.where(right, tree[node, 3], tree[node, 2]).astype(np.int64))
            total += tree[node, 4]
        return 2 ** (-total / len(self.trees) / max(float(usual_depth(self.size)), 1e-9))


def _scored(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """``stats`` with the column ``anomaly`` in place of the features."""
    kept = [(name, kind) for name, kind in stats.dtypes if name not in FEATURES]
    names = [name for name, _ in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            columns = [*(batch.column(c) for c in names), pa.array(forest.score(rows))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "anomaly"])

    return stats.mapInArrow(run, ", ".join([*(f"{name} {kind}" for name, kind in kept), "anomaly double"]))


def best_threshold(bins: list[tuple[int, int, int]]) -> float:
    """The anomaly from which documents go, from ``(bin, poor, clean)`` counts of labelled ones; above 1 if none should."""
    best, threshold, gain = 0, 1.1, 0
    for at, poor, clean in sorted(bins, reverse=True):
        gain += poor - COST_OF_LOSS * clean
        if gain > best:
            best, threshold = gain, at / SCORE_BINS
    return threshold


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, n_words, ..., base_failed, anomaly, kept)`` for every row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts with too few words or too many repeated ones;
    ``kept`` is false for them and for those that the forest finds too unlike
    the others. ``labels(doc_id, quality)`` holds 1 for clean and 0 for poor
    documents; without labelled rows only the rules decide. Null texts have no
    words. Repeated rows are judged alike; an empty table gives an empty result.
    """
    stats = stored(with_counts(docs), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = _with_features(stats.withColumn("base_failed", failed))
    passed = stats.where(~failed)
    sample = hashed_share(passed, F.col("doc_id"), FOREST_SAMPLE, passed.count()).select(*FEATURES).toPandas()
    if not len(sample):
        return stats.drop(*FEATURES).withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    rows = sample.sort_values(list(sample.columns)).to_numpy(float)
    scored = _scored(stats, IsolationForest(rows))
    judged = scored.where(~F.col("base_failed")).select("doc_id", F.floor(F.col("anomaly") * SCORE_BINS).alias("bin"))
    judged = judged.join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id")
    poor = F.count_if(F.col("quality") == 0)
    bins = judged.groupBy("bin").agg(poor.alias("poor"), (F.count("*") - poor).alias("clean")).collect()
    threshold = best_threshold([tuple(b) for b in bins])
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    found = quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
