"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifier is trained by non-negative positive-unlabelled learning. Text
without a label is a mixture of clean and toxic documents, so the risk on
clean documents is the risk on unlabelled text less the toxic share of it. On
a finite sample that difference can fall below zero, a sign of overfitting,
and training then steps back from it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loanlens.llm.common import hashed_share, in_hold_out, read_table

# Bounds of the training sample, in documents.
TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 12_000
N_FEATURES = 600
STEM_LETTERS = (4, 5, 6)
THRESHOLD = 0.3
REMEMBERED_WORDS = 700_000
_PUNCTUATION = ".,;:!?\"'()[]{}<>*_-–—…«»„“”‚‘’"


def word_features(word: str) -> list[str]:
    """A lower-case word without outer punctuation, and its stems (marked with ``^``)."""
    word = word.strip(_PUNCTUATION)
    return [word, *("^" + word[:n] for n in STEM_LETTERS if len(word) > n)] if word else []


@dataclass
class ToxicityModel:
    """Weights of the words and stems that tell toxic from other text, and the calibration of their sum."""

    weights: dict[str, float]
    slope: float
    intercept: float

    def score(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.intercept, -50, 50)))


class Spotter:
    """Finds which of the given features a text holds. Words without any are remembered and skipped."""

    def __init__(self, features: set[str]) -> None:
        self.features = features
        self.neutral: set[str] = set()

    def __call__(self, text: str | None) -> set[str]:
        found: set[str] = set()
        for word in set((text or "").lower().split()) - self.neutral:
            hits = self.features.intersection(word_features(word))
            if hits:
                found |= hits
            elif len(word) <= 64:
                if len(self.neutral) >= REMEMBERED_WORDS:
                    self.neutral.clear()
                self.neutral.add(word)
        return found


def _telling_features(sample: DataFrame, toxic: int, unlabelled: int) -> list[str]:
    """The features that more toxic than unlabelled documents hold, most telling first, by standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for is_toxic, text in zip(batch.column(0), batch.column(1), strict=True):
                words = set((text.as_py() or "").lower().split())
                counts[is_toxic.as_py()].update({f for w in words for f in word_features(w)})
            names = list(counts[0].keys() | counts[1].keys())
            sums = [pa.array([c[n] for n in names], pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *sums], names=["feature", "u", "p"])

    counts = sample.select("positive", "text").mapInArrow(count, "feature string, u bigint, p bigint")
    counts = counts.groupBy("feature").agg(F.sum("u").alias("u"), F.sum("p").alias("p"))
    p, u = (F.col("p") + 0.5) / (toxic + 1), (F.col("u") + 0.5) / (unlabelled + 1)
    z = (p - u) / F.sqrt(p * (1 - p) / max(toxic, 1) + u * (1 - u) / max(unlabelled, 1))
    best = counts.where(F.col("p") + F.col("u") >= 5).select("feature", F.round(z, 6).alias("z")).where("z > 0")
    return [r.feature for r in best.orderBy(F.desc("z"), "feature").limit(N_FEATURES).collect()]


def fit_non_negative_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights, with the bias last, of a linear classifier trained with the sigmoid loss.

    ``prior`` is the share of toxic documents in the unlabelled text. Where the
    estimated risk on clean documents is negative, the step undoes it. No
    feature gets a negative weight: a text without any, however short, is clean.
    """
    weights = np.zeros(toxic.shape[1])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        loud_p, loud_u = (1 / (1 + np.exp(-np.clip(x @ weights, -50, 50))) for x in (toxic, unlabelled))
        # sigmoid(g) is the loss of calling a document toxic, 1 - sigmoid(g) that of calling it clean.
        slope_p = toxic.T @ (loud_p * (1 - loud_p)) / len(toxic)
        clean_risk = loud_u.mean() - prior * loud_p.mean()
        clean_slope = unlabelled.T @ (loud_u * (1 - loud_u)) / len(unlabelled) - prior * slope_p
        slope = -clean_slope if clean_risk < 0 else clean_slope - prior * slope_p
        slope = slope + 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def calibrate(total: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that turns sums of weights into the chance of label 1."""
    x = np.c_[total, np.ones_like(total)]
    line = np.zeros(2)
    for _ in range(steps):  # Newton steps with a small ridge
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        pull = x.T @ (toxic - chance) - 1e-2 * line
        line = line + np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2), pull)
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs``, without the hold-out quarter of the documents.

    At most about ``TOXIC_SAMPLE`` toxic and ``UNLABELLED_SAMPLE`` other
    documents are used, picked by a hash of their id. None if no document that
    may be learned from is labelled toxic, or none is labelled clean.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = docs.select("doc_id").where(~in_hold_out(F.col("doc_id"))).join(labels, "doc_id", "left")
    row = ids.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("toxic").alias("labelled")).first()
    if not row.toxic or row.toxic == row.labelled:
        return None
    positive = hashed_share(ids.where("toxic = 1"), F.col("doc_id"), TOXIC_SAMPLE, row.toxic).withColumn("positive", F.lit(1))
    others = hashed_share(ids, F.concat_ws("-", F.lit("u"), "doc_id"), UNLABELLED_SAMPLE, row.n).withColumn("positive", F.lit(0))
    chosen = positive.unionByName(others).dropDuplicates(["doc_id", "positive"])  # bounded, so it can be broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = _telling_features(sample, min(row.toxic, TOXIC_SAMPLE), min(row.n, UNLABELLED_SAMPLE))
    place = {f: i for i, f in enumerate(features)}

    def spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spotter = Spotter(set(place))
        for batch in batches:
            found = [sorted(place[f] for f in spotter(t.as_py())) for t in batch.column("text")]
            columns = [batch.column("positive"), batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["positive", "toxic", "found"])

    rows = sample.select("positive", "toxic", "text").mapInArrow(spot, "positive int, toxic int, found array<int>")
    rows = sorted(rows.collect(), key=lambda r: (r.positive, r.toxic is None, r.toxic or 0, r.found))
    matrix = np.zeros((len(rows), len(features) + 1), np.float32)
    matrix[:, -1] = 1
    for i, r in enumerate(rows):
        matrix[i, r.found] = 1
    is_positive = np.array([r.positive == 1 for r in rows])
    label = np.array([-1 if r.toxic is None else r.toxic for r in rows])
    if is_positive.all() or not is_positive.any():
        return None
    weights = fit_non_negative_pu(matrix[is_positive], matrix[~is_positive], row.toxic / row.labelled)
    judged = ~is_positive & (label >= 0)  # labelled documents in their natural shares
    total = matrix[:, :-1] @ weights[:-1]
    slope, intercept = calibrate(total[judged], label[judged].astype(float))
    return ToxicityModel(dict(zip(features, weights[:-1].tolist(), strict=True)), slope, intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` with a score from 0 to 1; 0 everywhere without a model.

    Null and empty texts get the score of a text without any telling word. A
    column named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spotter = Spotter(set(model.weights))
        for batch in batches:
            total = [sum(map(model.weights.get, sorted(spotter(t.as_py())))) for t in batch.column(at)]
            score = pa.array(model.score(np.array(total, float)))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, score_col])

    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose toxicity score reaches ``threshold``."""
    scored = with_toxicity(docs, train(docs, labels), score_col="__toxicity")
    return scored.where(F.col("__toxicity") < threshold).drop("__toxicity")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    scored = with_toxicity(docs, model, score_col="score")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_hold_out(F.col("doc_id")).alias("held_out"), "score", predicted)
