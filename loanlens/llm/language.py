"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
the forward algorithm. The piece probabilities are learned from labelled
documents by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from loanlens.llm.common import in_hold_out, read_table, stored

VOCABULARY_FILE = "piece_bpe_32k.model"
DOCS_PER_LANGUAGE = 1500  # bound of the training sample
ROUNDS = 3
UNKNOWN = "und"
LONGEST_WORD = 40  # longer runs of letters are scored in parts
REMEMBERED_WORDS = 700_000
PART_CHARS = 4_000_000
WORD_START = "▁"
LETTERS = regex.compile(rf"\p{{L}}{{1,{LONGEST_WORD}}}")
_PRIME = np.uint64(0x100000001B3)


class Pieces:
    """The pieces of a vocabulary file, found by a hash of their characters."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        pieces = sorted({model.id_to_piece(i) for i in plain})
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.count = len(pieces) + 1  # the last one stands for characters outside the vocabulary

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value ^ ord(char)) * int(_PRIME) + 1 & 0xFFFFFFFFFFFFFFFF
        return value

    def arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, rows, pieces)`` for all pieces in words of one length, by start."""
        length = len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)
        for start in range(length):
            value = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                value = (value ^ chars[:, end - 1]) * _PRIME + np.uint64(1)
                place = np.searchsorted(self.hashes, value)
                place[place == len(self.hashes)] = 0
                known = self.hashes[place] == value
                rows = np.flatnonzero(known)
                if end == start + 1:  # every single character can stand
                    yield start, end, np.arange(len(words)), np.where(known, self.order[place], self.count - 1)
                elif len(rows):
                    yield start, end, rows, self.order[place[rows]]


_LOADED: dict[str, Pieces] = {}


def pieces_of(path: str) -> Pieces:
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def by_length(words: list[str]) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    return groups


def word_scores(pieces: Pieces, chances: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language; ``chances`` has a row for each piece."""
    scores = np.empty((len(words), chances.shape[1]))
    for length, rows in by_length(words).items():
        forward = np.zeros((length + 2, len(rows), chances.shape[1]))
        forward[0] = 1
        for start, end, found, piece in pieces.arcs([WORD_START + words[i] for i in rows]):
            forward[end, found] += forward[start, found] * chances[piece]
        scores[rows] = np.log(np.maximum(forward[-1], 1e-300))
    return scores


def expected_counts(pieces: Pieces, chances: np.ndarray, words: list[str], language: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in each language, given words with their language and count."""
    counts = np.zeros_like(chances)
    for length, rows in by_length(words).items():
        arcs = list(pieces.arcs([WORD_START + words[i] for i in rows]))
        own, often = language[rows], times[rows]
        forward, backward = np.zeros((2, length + 2, len(rows)))
        forward[0] = backward[-1] = 1
        for start, end, found, piece in arcs:
            forward[end, found] += forward[start, found] * chances[piece, own[found]]
        for start, end, found, piece in reversed(arcs):
            backward[start, found] += backward[end, found] * chances[piece, own[found]]
        total = np.maximum(forward[-1], 1e-300)
        for start, end, found, piece in arcs:
            share = forward[start, found] * chances[piece, own[found]] * backward[end, found] / total[found]
            np.add.at(counts, (piece, own[found]), share * often[found])
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    chances: np.ndarray
    vocabulary: str


def train(docs: DataFrame, vocabulary: str) -> LanguageModel | None:
    """Learn from ``docs(doc_id, text, lang)`` without the hold-out quarter; None if no row has a language.

    About ``DOCS_PER_LANGUAGE`` documents of each language are used, picked by
    a hash of their id.
    """
    known = docs.where(~in_hold_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    place = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, DOCS_PER_LANGUAGE / n))))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0)))
    counts = sample.select(place[F.col("lang")].alias("language"), words.alias("word")).groupBy("language", "word").count()
    counts = stored(counts, "language-words")
    pieces = pieces_of(vocabulary)
    chances = np.full((pieces.count, len(languages)), 1 / pieces.count)
    for _ in range(ROUNDS):
        chances = _improved(counts, chances, vocabulary)
    total = sum(sizes.values())
    return LanguageModel(languages, np.log([sizes[name] / total for name in languages]), chances, vocabulary)


def _improved(counts: DataFrame, chances: np.ndarray, vocabulary: str) -> np.ndarray:
    """Piece probabilities after one more round; only sums by piece and language reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(chances)
        for batch in batches:
            language, times = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            total += expected_counts(pieces_of(vocabulary), chances, batch.column(1).to_pylist(), language, times)
        piece, language = np.nonzero(total)
        columns = {"piece": piece, "language": language, "n": total[piece, language]}
        yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    sums = counts.mapInArrow(run, "piece bigint, language bigint, n double")
    sums = sums.groupBy("piece", "language").agg(F.round(F.sum("n"), 6).alias("n")).toPandas()
    found = np.full_like(chances, 0.01)
    found[sums["piece"], sums["language"]] += sums["n"]
    return found / found.sum(0)


class WordScorer:
    """Log probabilities of words by language, remembered from text to text."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.place: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def __call__(self, texts: list[list[str]]) -> np.ndarray:
        """Summed log probabilities of each text's words, prior included."""
        new = list(set().union(*texts) - self.place.keys())
        if len(self.place) + len(new) > REMEMBERED_WORDS:
            self.place, self.scores = {}, self.scores[:0]
            new = list(set().union(*texts))
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.scores = np.r_[self.scores, word_scores(pieces_of(self.model.vocabulary), self.model.chances, new)]
        at = (np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)) for words in texts)
        return np.array([self.model.prior + self.scores[i].sum(0) for i in at])


def with_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score``, the model's certainty from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text without a model. The caller's columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    at = docs.columns.index(text_col)

    def predict(scorer: WordScorer, texts: list[list[str]]) -> list[tuple[str, float]]:
        sums = scorer(texts)
        chance = np.exp(sums - sums.max(1, keepdims=True))
        best = sums.argmax(1)
        certainty = chance.max(1) / chance.sum(1)
        return [(model.languages[b], float(c)) if words else (UNKNOWN, 0.0) for words, b, c in zip(texts, best, certainty, strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WordScorer(model)
        for batch in batches:
            found, texts, size = [], [], 0
            for value in batch.column(at):
                text = value.as_py() or ""
                texts.append(LETTERS.findall(text.lower()))
                size += len(text)
                if size >= PART_CHARS:
                    found += predict(scorer, texts)
                    texts, size = [], 0
            if texts:
                found += predict(scorer, texts)
            names, scores = (list(c) for c in zip(*found, strict=True)) if found else ([], [])
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def predicted_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document; ``tokenizers`` is the folder of vocabulary files, by default that in TOKENIZER_DIR."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_hold_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
