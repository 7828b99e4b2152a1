"""Benchmark decontamination: passages of test items found in training texts.

Rare word n-grams of the items are the seeds; an item shorter than a seed is looked for word
by word.  A document that holds a seed is aligned
with the seed's item (Smith-Waterman over words), which scores edited copies too.  The
benchmark is small and goes to every task, in blocks if need be; the corpus is never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import stored
from postlens.session import bound_python_batches

SEED_WORDS = 3
CHANCE_RATE = 1e-7  # a seed is rare if chance puts it at fewer than this share of word positions
LEAST_SEEDS = 3  # the rarest ones that an item always keeps
LEAST_SCORE = 0.5  # share of the score of a verbatim copy
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_ITEMS = 20_000
WINDOW = 8  # item lengths that are aligned at once

_SPLIT = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
COPIES = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                             ("first_word", pa.int32()), ("last_word", pa.int32())]))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation only separates them."""
    return text.lower().encode().translate(_SPLIT).split() if text else []


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two word-number arrays: its score and the first and
    last aligned position of ``passage``.  Number 0 matches nothing."""
    slope = GAP * np.arange(len(passage) + 1)
    table = np.zeros((len(item) + 1, len(passage) + 1), np.int64)
    for i, word in enumerate(item, 1):
        above = table[i - 1]
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where((passage == word) & (passage > 0), MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum(row, 0)
        table[i] = np.maximum.accumulate(row - slope) + slope  # gaps along the row
    i, last = np.unravel_index(table.argmax(), table.shape)
    best = np.flatnonzero(table[i] == table[i, last])
    last = best[len(best) // 2]  # the middle of equal copies, so that both sides halve
    score, j = int(table[i, last]), last
    while table[i, j] > 0:
        here = MATCH if passage[j - 1] == item[i - 1] > 0 else MISMATCH
        if table[i, j] == table[i - 1, j - 1] + here:
            i, j = i - 1, j - 1
        elif table[i, j] == table[i - 1, j] + GAP:
            i -= 1
        else:
            j -= 1
    return score, int(j), int(last) - 1


class CopyFinder:
    """Finds copies of benchmark items in texts."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids, self.items, self.vocabulary = [], [], {}
        for item_id, text in items:
            if words := words_of(text):
                self.ids.append(item_id)
                self.items.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]))
        self.keys = self.places = None
        self.short: dict[int, list[tuple[int, int]]] = {}  # items shorter than a seed, by length
        for n, item in enumerate(self.items):
            if len(item) < SEED_WORDS:
                self.short.setdefault(len(item), []).append((int(self._grams(item, len(item))[0][0]), n))

    def numbers(self, text: str | None) -> np.ndarray:
        """The text's words as vocabulary numbers; 0 for words in no item."""
        words = words_of(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def _grams(self, numbers: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Keys and positions of the n-grams made of vocabulary words alone."""
        if len(numbers) < size:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        parts = [numbers[i : len(numbers) - size + 1 + i] for i in range(size)]
        at = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
        key = np.zeros(len(at), np.int64)
        for part in parts:
            key = key * (len(self.vocabulary) + 1) + part[at]
        return key, at

    def choose_seeds(self, word_counts: np.ndarray, total: int) -> None:
        """Keep each item's n-grams that chance makes rare in a corpus with these counts
        by word number."""
        share = np.log((word_counts + 1) / (total + len(word_counts)))
        found = []
        for n, item in enumerate(self.items):
            keys, at = self._grams(item)
            chance = sum(share[item[at + i]] for i in range(SEED_WORDS)) if len(at) else np.empty(0)
            kept = (chance < np.log(CHANCE_RATE)) | (np.argsort(np.argsort(chance)) < LEAST_SEEDS)
            found += [(k, n, p) for k, p in zip(keys[kept], at[kept])]
        found.sort()
        self.keys = np.array([k for k, _, _ in found], np.int64)
        self.places = np.array([(n, p) for _, n, p in found], np.int64).reshape(-1, 2)

    def copies(self, text: str | None) -> list[dict]:
        """Alignments of at least ``LEAST_SCORE``, in item order."""
        numbers = self.numbers(text)
        keys, at = self._grams(numbers)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        starts: dict[int, set[int]] = {}
        for hit in np.flatnonzero(high > low):
            for item, place in self.places[low[hit] : high[hit]]:
                starts.setdefault(int(item), set()).add(int(at[hit] - place))
        found = []
        for item in sorted(starts):
            length, begins = len(self.items[item]), sorted(starts[item])
            groups = np.split(begins, np.flatnonzero(np.diff(begins) > length) + 1)
            for group in groups:
                begin = max(0, int(group[0]) - length // 2)
                found += self._copies_between(item, numbers, begin, int(group[-1]) + length + length // 2)
        return found + self._short_copies(numbers)

    def _short_copies(self, numbers: np.ndarray) -> list[dict]:
        """Verbatim copies of the items that are shorter than a seed."""
        found = []
        for size, items in self.short.items():
            keys, at = self._grams(numbers, size)
            for key, item in items:
                found += [{"item_id": self.ids[item], "score": 1.0, "first_word": first, "last_word": first + size - 1}
                          for first in at[keys == key].tolist()]
        return found

    def _copies_between(self, item: int, numbers: np.ndarray, begin: int, end: int) -> list[dict]:
        """All copies of an item between two words, taken in windows of bounded size.

        A copy spans less than two item lengths (more gaps would cost it half its score), so
        one that begins earlier than that before a window's end lies whole in the window; the
        others are left to the next window."""
        length, found, end = len(self.items[item]), [], min(end, len(numbers))
        while begin < end:
            stop = min(end, begin + WINDOW * length)
            edge = end if stop == end else stop - 2 * length
            here = [c for c in self._copies_within(item, numbers, begin, stop) if c["first_word"] < edge]
            found += here
            begin = max([edge, *(c["last_word"] + 1 for c in here)])
        return found

    def _copies_within(self, item: int, numbers: np.ndarray, begin: int, end: int) -> list[dict]:
        """All copies of an item in a window: the best one, then those beside it."""
        length, found, parts = len(self.items[item]), [], [(begin, min(end, len(numbers)))]
        least = LEAST_SCORE * MATCH * length
        while parts:
            begin, end = parts.pop()
            if (end - begin) * MATCH < least:
                continue
            score, first, last = align(self.items[item], numbers[begin:end])
            if score >= least:
                found.append({"item_id": self.ids[item], "score": score / (MATCH * length),
                              "first_word": begin + first, "last_word": begin + last})
                parts += [(begin, begin + first), (begin + last + 1, end)]
        return sorted(found, key=lambda copy: copy["first_word"])


def _finder(documents: DataFrame, items: list) -> CopyFinder:
    """A finder whose seeds are rare by the word counts of all documents."""
    finder = CopyFinder(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(finder.vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts += np.bincount(finder.numbers(text), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(counts)), pa.int32()), pa.array(counts)], ["word", "n"])

    counts = np.zeros(len(finder.vocabulary) + 1, np.int64)
    rows = documents.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n")).collect()
    for word, n in rows:
        counts[word] = n
    finder.choose_seeds(counts, int(counts.sum()))
    return finder


def _copies(finder: CopyFinder, text: str) -> Column:
    @F.arrow_udf("array<struct<item_id:bigint,score:double,first_word:int,last_word:int>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([finder.copies(t) for t in texts.to_pylist()], COPIES)

    return of_batch(text)


def _finders(documents: DataFrame, benchmark: DataFrame) -> Iterator[CopyFinder]:
    """Finders for ``benchmark (item_id, text)`` in blocks of bounded size."""
    bound_python_batches(documents.sparkSession)
    blocks = max(1, ceil(benchmark.count() / BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for n in range(blocks):
        yield _finder(documents, [tuple(row) for row in benchmark.where(block == n).select("item_id", "text").collect()])


def find_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for every copy of an item found
    in a document; score 1 is verbatim.

    NULL and empty texts hold no copies, and NULL and empty items have none.  Items of one or
    two words are found verbatim only.  Repeated rows give repeated results.
    """
    found = [documents.select("doc_id", F.explode(_copies(finder, "text")).alias("copy")).select("doc_id", "copy.*")
             for finder in _finders(documents, benchmark)]
    return reduce(DataFrame.union, found)


def without_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that copy no benchmark item.  Every further block of items works on what
    the one before has left."""
    left = documents
    for n, finder in enumerate(_finders(documents, benchmark)):
        left = (stored(left, "without-copies") if n else left).where(F.size(_copies(finder, "text")) == 0)
    return left
