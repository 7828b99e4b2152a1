"""Text quality on an ordered scale: a cumulative-link regression over hashed words.

All grades share one weight per feature, and ordered thresholds part the grades.  The
model gives the expected grade of a text and the chance that it reaches a given grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import WordValues
from postlens.llm.labelled import labelled_texts, numbered_words

SAMPLE_PER_GRADE = 1000  # rated documents of each grade that the model learns from
BUCKETS = 1 << 21  # hashed features
LEAST_TEXTS = 5  # texts of the sample that must hold a feature
REPEAT = crc32(b"repeat") % BUCKETS  # feature of a word equal to the one before it
_LETTERS, _MARKS = re.compile(r"[^\W_]+"), re.compile(r"(.)\1+")
RESULT = pa.struct([("expected_grade", pa.float64()), ("tail_probability", pa.float64())])


def features(word: str) -> tuple[int, int]:
    """Buckets of a word's letters and of its shape: case, digits and other signs, with
    repeats taken once."""
    shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    letters = "".join(_LETTERS.findall(word.lower()))
    return crc32(f"w{letters}".encode()) % BUCKETS, crc32(f"s{_MARKS.sub(r'\1', shape)}".encode()) % BUCKETS


def repeats(words: list[str]) -> int:
    return sum(map(eq, words, words[1:]))


def _reach(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The chance of each grade above the lowest or better, one column per threshold."""
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))


class QualityModel:
    """Feature weights and thresholds fitted to ``(grade, text)``; grades count from 0."""

    def __init__(self, sample: list[tuple[int, str]], grades: int, steps: int = 150):
        self.weights: dict[int, float] = {}
        self.thresholds = np.arange(grades - 1, dtype=float) - (grades - 2) / 2
        if len({grade for grade, _ in sample}) > 1:
            self._fit(np.array([grade for grade, _ in sample]), [text for _, text in sample], steps)

    def _fit(self, grades: np.ndarray, texts: list[str], steps: int) -> None:
        vocabulary, numbers, lengths = numbered_words(texts)
        hashed = np.array([features(w) for w in vocabulary], np.int64).reshape(-1, 2)
        of_text = np.repeat(np.arange(len(texts)), lengths)
        again = of_text[1:][(numbers[1:] == numbers[:-1]) & (of_text[1:] == of_text[:-1])]
        pairs, counts = np.unique(
            np.r_[(of_text[:, None] * BUCKETS + hashed[numbers]).ravel(), again * BUCKETS + REPEAT], return_counts=True)
        text, feature = pairs // BUCKETS, pairs % BUCKETS
        kept = np.bincount(feature, minlength=BUCKETS)[feature] >= LEAST_TEXTS
        used, feature = np.unique(feature[kept], return_inverse=True)
        text, value = text[kept], counts[kept] / np.sqrt(np.maximum(lengths, 1))[text[kept]]
        weights = np.zeros(len(used))
        squares = [np.full(len(used), 1e-6), np.full(len(self.thresholds), 1e-6)]
        for _ in range(steps):  # gradient ascent on the likelihood, a step size per weight
            score = np.bincount(text, weights[feature] * value, len(texts))
            reach = np.c_[np.ones(len(texts)), _reach(score, self.thresholds), np.zeros(len(texts))]
            rows = np.arange(len(texts))
            low, high = reach[rows, grades], reach[rows, grades + 1]
            chance = np.maximum(low - high, 1e-9)
            by_text = 1 - low - high
            gradient = np.bincount(feature, by_text[text] * value, len(used)) - 1.0 * weights
            slope = reach * (1 - reach)
            moved = np.array([
                (np.where(grades == n - 1, slope[:, n], 0) / chance - np.where(grades == n, slope[:, n], 0) / chance).sum()
                for n in range(1, len(self.thresholds) + 1)])
            squares = [squares[0] + gradient**2, squares[1] + moved**2]
            weights += 0.1 * gradient / np.sqrt(squares[0])
            self.thresholds = np.maximum.accumulate(self.thresholds + 0.1 * moved / np.sqrt(squares[1]))
        self.weights = dict(zip(used.tolist(), weights.tolist()))

    def word_values(self) -> WordValues:
        return WordValues(lambda word: sum(self.weights.get(f, 0.0) for f in features(word)))

    def judge(self, texts: list[str | None], least_grade: int, values: WordValues) -> list[dict]:
        repeat = self.weights.get(REPEAT, 0.0)
        score = np.array([
            (sum(map(values.__getitem__, w)) + repeat * repeats(w)) / max(1, len(w)) ** 0.5
            for w in (text.split() if text else [] for text in texts)])
        reach = _reach(score, self.thresholds)
        return [{"expected_grade": float(r.sum()), "tail_probability": float(r[least_grade - 1])} for r in reach]


def quality(model: QualityModel, least_grade: int, text: str = "text") -> Column:
    """``(expected_grade, tail_probability)`` of a text column."""

    @F.arrow_udf("struct<expected_grade:double,tail_probability:double>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = model.word_values()
        for texts in batches:
            yield pa.array(model.judge(texts.to_pylist(), least_grade, values), RESULT)

    return of_batches(text)


def grade_documents(documents: DataFrame, ratings: DataFrame, grades: int, least_grade: int = 1,
                    per_grade: int = SAMPLE_PER_GRADE) -> DataFrame:
    """``(doc_id, expected_grade, tail_probability, selected)`` per document, learned from
    ``ratings (doc_id, grade)`` with grades from 0 to ``grades - 1``.

    The tail probability is the chance of ``least_grade`` or better; documents are
    selected from one half.  At most ``per_grade`` rated documents of each grade are
    learned from, never held-out ones.  NULL and empty texts score like a text of unknown
    words; without two different grades all documents get the same chance.
    """
    model = QualityModel(labelled_texts(documents, ratings, F.col("grade"), per_grade), grades)
    judged = documents.select("doc_id", quality(model, least_grade).alias("quality"))
    return judged.select("doc_id", "quality.*", (F.col("quality.tail_probability") >= 0.5).alias("selected"))
