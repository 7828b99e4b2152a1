"""Toxic spans and document toxicity by a linear-chain conditional random field.

The field labels each word as clean or toxic.  Forward-backward marginals give the chance
that a word is toxic; a document's score is a logistic function of the largest marginal
and of their sum, and words above one half are its offending spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import WordValues, in_parts
from postlens.llm.labelled import held_out, labelled_texts, numbered_words
from postlens.session import bound_python_batches

SAMPLE_PER_LABEL = 1000  # labelled documents of each kind that the model learns from
BUCKETS = 1 << 21  # hashed features; three of their numbers fit 63 bits
CHAIN = 64  # words that are worked on side by side
EVIDENCE = 30.0  # likelihood-ratio statistic from which a word's share in toxic texts is no accident
ODDS = 10.0  # how much more frequent a toxic word must be in toxic documents
_WORD = re.compile(r"\S+")
_LETTERS = re.compile(r"[^\W_]+")
RESULT = pa.struct([("score", pa.float64()),
                    ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(word: str) -> tuple[int, int, int]:
    """Buckets of a word's letters and of its first four and five letters."""
    letters = "".join(_LETTERS.findall(word.lower()))
    return tuple(crc32(f"{n}{letters[:n]}".encode()) % BUCKETS for n in (99, 4, 5))


def chains(values: np.ndarray, lengths: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Values of consecutive texts as rows of ``CHAIN`` words, each text from a new row,
    and each value's place in the flattened rows."""
    rows = -(-lengths // CHAIN)
    shift = np.cumsum(rows * CHAIN) - rows * CHAIN - (np.cumsum(lengths) - lengths)
    places = np.arange(len(values)) + np.repeat(shift, lengths)
    table = np.full(int(rows.sum()) * CHAIN, fill)
    table[places] = values
    return table.reshape(-1, CHAIN), places


def marginals(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For fitting: the chance of label 1 for each word of each row, and the expected number of each
    label pair, from log-odds of the words and log weights of neighbouring labels."""
    (a00, a01), (a10, a11) = np.exp(transition)
    odds = np.exp(np.clip(emission, -30, 30)).T
    ahead, behind = np.empty_like(odds), np.ones_like(odds)  # ratios of label 1 to label 0
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        ahead[t] = odds[t] * (a01 + ahead[t - 1] * a11) / (a00 + ahead[t - 1] * a10)
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * behind[t + 1]
        behind[t] = (a10 + after * a11) / (a00 + after * a01)
    both = ahead * behind
    after = odds[1:] * behind[1:]
    pairs = np.array([np.full_like(after, a00), after * a01, ahead[:-1] * a10, ahead[:-1] * after * a11])
    return (both / (1 + both)).T, (pairs / pairs.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


def _ratios(odds: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For every word the weight of label 1 over that of label 0, counting all words of its
    text up to it.

    Texts are cut into rows that advance together.  Each row is first reduced to what it makes
    of any ratio that enters it (a 2x2 matrix); these are passed along the text, so a cut
    changes nothing."""
    (a00, a01), (a10, a11) = weights
    table, places = chains(odds, lengths, 1.0)
    table, counts = table.T, -(-lengths // CHAIN)
    row_in_text = np.arange(table.shape[1]) - np.repeat(np.cumsum(counts) - counts, counts)
    first = row_in_text == 0

    def step(zero, one, t):
        """Weights of both labels one word further on; a text's first word has no neighbour."""
        next_zero, next_one = zero * a00 + one * a10, zero * a01 + one * a11
        if t == 0:
            next_zero, next_one = np.where(first, zero, next_zero), np.where(first, one, next_one)
        return next_zero, next_one * table[t]

    ones, zeros = np.ones(table.shape[1]), np.zeros(table.shape[1])
    of_zero, of_one = (ones, zeros), (zeros, ones)
    for t in range(CHAIN):
        of_zero, of_one = step(*of_zero, t), step(*of_one, t)
        total = sum(of_zero) + sum(of_one)
        of_zero, of_one = [x / total for x in of_zero], [x / total for x in of_one]
    enters, order = ones.copy(), np.argsort(row_in_text, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(row_in_text[order])) + 1)[1:]:
        ratio = enters[rows - 1]
        enters[rows] = ((of_zero[1][rows - 1] + ratio * of_one[1][rows - 1])
                        / (of_zero[0][rows - 1] + ratio * of_one[0][rows - 1]))
    ratios = np.empty_like(table)
    for t in range(CHAIN):
        zero, one = step(ones, enters, t)
        ratios[t] = enters = one / zero
    return ratios.T.ravel()[places]


def word_chances(emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The chance of label 1 for every word of consecutive texts, each one whole chain."""
    if not len(emission):
        return np.empty(0)
    odds, weights = np.exp(np.clip(emission, -30, 30)), np.exp(transition)
    ahead = _ratios(odds, lengths, weights)
    behind = _ratios(odds[::-1], lengths[::-1], weights.T)[::-1]
    both = ahead * behind / odds
    return both / (1 + both)


def toxic_features(words: np.ndarray, lengths: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features mark toxic words: seen in many different surroundings in toxic
    documents and hardly in clean ones.  Copies of a text repeat their surroundings, so
    they count once.  ``words`` has the numbers of each word's features, ``toxic`` a flag
    per text."""
    size = int(words.max(initial=0)) + 1
    inner = np.ones(len(words), bool)  # words with both neighbours in their text
    ends = np.cumsum(lengths)[lengths > 0]
    inner[ends - 1] = inner[(ends - lengths[lengths > 0])] = False
    at, of_toxic = np.flatnonzero(inner), np.repeat(toxic, lengths)
    seen = np.zeros((2, size))
    for label in (0, 1):
        mine = at[of_toxic[at] == label]
        around = words[mine - 1, 0] * size + words[mine + 1, 0]
        for n in range(words.shape[1]):
            seen[label] += np.bincount(np.unique(words[mine, n] * size**2 + around) // size**2, minlength=size)
    sizes = np.array([[(~of_toxic).sum() + 1], [of_toxic.sum() + 1]])
    rate, even = (seen + 0.5) / sizes, (seen.sum(axis=0) + 1) / sizes.sum()
    evidence = 2 * ((seen + 0.5) * np.log(rate / even)).sum(axis=0)  # likelihood-ratio statistic
    return (evidence >= EVIDENCE) & (rate[1] > ODDS * rate[0])


class ToxicityModel:
    """Word weights, label transitions and the document score's three coefficients."""

    def __init__(self, sample: list[tuple[int, str]], steps: int = 30):
        self.weights: dict[int, float] = {}  # by feature; 0 for others
        self.transition = np.zeros((2, 2))
        self.bias = -4.0
        self.score_weights = np.array([-4.0, 0.0, 0.0])
        labels = np.array([label for label, _ in sample], int)
        if 0 < labels.sum() < len(labels):
            self._fit(labels, [text for _, text in sample], steps)

    def _fit(self, labels: np.ndarray, raw: list[str], steps: int) -> None:
        vocabulary, numbers, lengths = numbered_words(raw)
        hashed = np.array([features(w) for w in vocabulary], np.int64).reshape(-1, 3)
        # Numbered anew, so that the arrays below have a place for each known feature only.
        known, hashed = np.unique(hashed, return_inverse=True)
        hashed = hashed.reshape(-1, 3)
        words = hashed[numbers]
        toxic = toxic_features(words, lengths, labels == 1)
        tags = toxic[words].any(axis=1) & np.repeat(labels == 1, lengths)
        tagged, places = chains(tags, lengths, 0)
        table = np.zeros((tagged.size, 3), np.int64)
        table[places] = words
        real = np.zeros(tagged.size, bool)
        real[places] = True
        # Every chain with a toxic word, and as many others spread over the sample.
        with_toxic = tagged.any(axis=1)
        others = np.flatnonzero(~with_toxic)
        chosen = np.sort(np.r_[np.flatnonzero(with_toxic), others[:: max(1, len(others) // max(2000, with_toxic.sum()))]])
        tagged, real = tagged[chosen], real.reshape(-1, CHAIN)[chosen]
        table = table.reshape(-1, CHAIN, 3)[chosen]
        pairs = np.array([[((tagged[:, :-1] == a) & (tagged[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        used, table = np.unique(table, return_inverse=True)
        weights, table = np.zeros(len(used)), table.reshape(len(chosen), CHAIN, 3)
        squares = [np.full(len(used), 1e-6), np.full((2, 2), 1e-6), 1e-6]
        for _ in range(steps):  # gradient ascent on the likelihood, a step size per weight
            emission = np.where(real, weights[table].sum(axis=2) + self.bias, -30)
            chance, expected = marginals(emission, self.transition)
            wrong = np.where(real, tagged - chance, 0)
            by_feature = np.bincount(table.ravel(), np.repeat(wrong.ravel(), 3), len(used)) - 0.01 * weights
            for n, gradient in enumerate((by_feature, pairs - expected - 0.01 * self.transition, wrong.sum())):
                squares[n] = squares[n] + gradient**2
                change = 0.5 * gradient / np.sqrt(squares[n])
                if n == 0:
                    weights += change
                elif n == 1:
                    self.transition += change
                else:
                    self.bias += change
        self.weights = dict(zip(known[used].tolist(), weights.tolist()))
        place = np.searchsorted(used, hashed).clip(max=len(used) - 1)
        values = self.bias + np.where(used[place] == hashed, weights[place], 0).sum(axis=1)
        x = self._summary(values[numbers], lengths)[0]
        self.score_weights = np.zeros(3)
        for _ in range(500):  # a logistic regression; its curvature is at most a quarter of x'x
            step = np.linalg.solve(x.T @ x / 4 + np.eye(3), x.T @ (labels - _logistic(x @ self.score_weights))
                                   - self.score_weights)
            self.score_weights += step

    def word_values(self) -> WordValues:
        return WordValues(lambda word: self.bias + sum(self.weights.get(f, 0.0) for f in features(word)))

    def _summary(self, emission: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text one, its largest marginal and the logarithm of their sum; and the
        marginal of each word."""
        chance = word_chances(emission, lengths, self.transition)
        x = np.tile([1.0, 0.0, 0.0], (len(lengths), 1))
        filled = np.flatnonzero(lengths)
        if len(filled):
            begins = (np.cumsum(lengths) - lengths)[filled]
            x[filled, 1] = np.maximum.reduceat(chance, begins)
            x[filled, 2] = np.log1p(np.add.reduceat(chance, begins))
        return x, chance

    def judge(self, texts: list[str], values: WordValues) -> list[dict]:
        """Score and offending spans (character offsets) of each text."""
        words = [text.split() for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        emission = np.fromiter((v for w in words for v in map(values.__getitem__, w)), float, int(lengths.sum()))
        x, chance = self._summary(emission, lengths)
        scores = _logistic(x @ self.score_weights)
        spans: list[list[dict]] = [[] for _ in texts]
        offending, begins = np.flatnonzero(chance > 0.5), np.cumsum(lengths) - lengths
        for n in np.unique(np.searchsorted(begins + lengths, offending, "right")):
            mine = set((offending[(offending >= begins[n]) & (offending < begins[n] + lengths[n])] - begins[n]).tolist())
            for k, match in enumerate(_WORD.finditer(texts[n])):
                if k in mine:
                    if k - 1 in mine:
                        spans[n][-1]["end"] = match.end()
                    else:
                        spans[n].append({"begin": match.start(), "end": match.end()})
        return [{"score": float(s), "spans": found} for s, found in zip(scores, spans)]


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from at most ``per_label`` toxic and as many clean documents, never held-out
    ones.  Without labels of both kinds every document scores low."""
    return ToxicityModel(labelled_texts(documents, labels, F.col("toxic"), per_label))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """``(score, spans)`` of a text column."""

    @F.arrow_udf("struct<score:double,spans:array<struct<begin:int,end:int>>>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = model.word_values()
        for texts in batches:
            yield pa.array([j for part in in_parts(texts.to_pylist()) for j in model.judge(part, values)], RESULT)

    bound_python_batches(SparkSession.active())
    return of_batches(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, spans)`` per document: predicted is 1 from a
    score of 0.5.  NULL and empty texts get the score of a text without toxic words."""
    judged = documents.select("doc_id", toxicity(fit_toxicity(documents, labels)).alias("toxicity"))
    score = F.col("toxicity.score")
    return judged.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"), "toxicity.spans")
