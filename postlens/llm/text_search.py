"""Ranked search for a set of queries over an index in strata of equal length.

A document's score depends on its length only through a whole number, its normaliser.
Documents with the same normaliser form a stratum, and within it a term's impact depends on
nothing but how often the document holds it.  So an impact is computed once for each count,
and the greatest count of every term bounds what any document of the stratum can score.
Strata are visited from the greatest bound down, each only for the queries that it can still
change.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored, texts_as_bytes

BLOCK_QUERIES = 500
BLOCK_TERMS = 5_000
MATRIX_CELLS = 6_000_000
_TERM_BYTES = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLD = bytes(b if b in _TERM_BYTES else 32 for b in range(256)).lower()


def terms_of(text: bytes | None, at_once: int = 4_000_000) -> Iterator[list[bytes]]:
    """The terms of a text, a part at a time: runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z in lower case."""
    folded, at = (text or b"").translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + at_once)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[Counter], dict[bytes, int]]]:
    """Queries as ``(ids, terms, term numbers)`` in blocks of bounded size."""
    ids, terms, numbers = [], [], {}
    for row in queries.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        terms.append(Counter(term for part in terms_of((row.text or "").encode()) for term in part))
        for term in terms[-1]:
            numbers.setdefault(term, len(numbers))
        if len(ids) >= BLOCK_QUERIES or len(numbers) >= BLOCK_TERMS:
            yield ids, terms, numbers
            ids, terms, numbers = [], [], {}
    if ids:
        yield ids, terms, numbers


def _term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: the number of all its terms, and which of the queries'
    terms it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, often = [], [], []
            for text in texts_as_bytes(batch["text"]):
                size, counts = 0, Counter()
                for part in terms_of(text):
                    size += len(part)
                    counts.update(filter(numbers.__contains__, part))
                sizes.append(size)
                held.append([numbers[term] for term in counts])
                often.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(often, pa.list_(pa.int32()))], names=["doc_id", "size", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, size bigint, terms array<int>, counts array<int>").where("size > 0")


class _Best:
    """The best documents of every query so far, and the score that a further one needs."""

    def __init__(self, queries: int, k: int):
        self.k, self.needed = k, np.ones(queries)
        self.rows = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]

    def add(self, queries: np.ndarray, documents: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` of documents (rows) for some queries (columns)."""
        if len(documents) >= self.k:
            least = np.partition(scores, -self.k, axis=0)[-self.k]
            self.needed[queries] = np.maximum(self.needed[queries], least)
        rows, columns = np.nonzero(scores >= self.needed[queries])
        new = queries[columns], documents[rows], scores[rows, columns]
        self.rows = [np.concatenate(pair) for pair in zip(self.rows, new)]

    def prune(self, place: np.ndarray) -> None:
        """Keep the best; among equal scores those that come first by ``place``."""
        queries, documents, scores = self.rows
        order = np.lexsort((place[documents], -scores, queries))
        queries = queries[order]
        rank = np.arange(len(order)) - np.searchsorted(queries, queries)
        last = rank == self.k - 1
        self.needed[queries[last]] = scores[order][last]
        self.rows = [column[order][rank < self.k] for column in self.rows]


def _search(index: DataFrame, weights: np.ndarray, asked: np.ndarray, k: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each partition of the index, which
    is sorted by normaliser.  ``asked`` says how often each query (column) holds each term."""
    at_once = max(1, MATRIX_CELLS // len(weights))

    def impacts(norms: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norms))

    def search_part(part: pa.Table, best: _Best) -> None:
        norms, lengths = part["norm"].to_numpy(), part["terms"].combine_chunks().value_lengths().to_numpy()
        terms = part["terms"].combine_chunks().flatten().to_numpy()
        counts = part["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        begins = np.flatnonzero(np.diff(norms, prepend=-1))
        stratum_of_row = np.cumsum(np.diff(norms, prepend=-1) != 0) - 1
        rows = np.repeat(np.arange(len(norms)), lengths)
        most = np.zeros((len(begins), len(weights)), np.int64)
        np.maximum.at(most, (stratum_of_row[rows], terms), counts)
        s, t = np.nonzero(most)
        greatest = np.zeros(most.shape, asked.dtype)
        greatest[s, t] = impacts(norms[begins][s], t, most[s, t])
        bounds = greatest @ asked
        ends, first_posting = np.append(begins[1:], len(norms)), np.append(0, np.cumsum(lengths))
        for stratum in np.argsort(-bounds.max(axis=1)).tolist():
            queries = np.flatnonzero(bounds[stratum] >= best.needed)
            if not len(queries):
                continue
            begin, end = begins[stratum], ends[stratum]
            own = slice(first_posting[begin], first_posting[end])
            width = int(counts[own].max(initial=0)) + 1
            postings, place = np.unique(terms[own].astype(np.int64) * width + counts[own], return_inverse=True)
            matrix = np.zeros((end - begin, len(weights)), asked.dtype)
            matrix[rows[own] - begin, terms[own]] = impacts(norms[begin], postings // width, postings % width)[place]
            best.add(queries, np.arange(begin, end), matrix @ asked[:, queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = np.ones(asked.shape[1])
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = pa.Table.from_batches([batch.slice(at, at_once)])
                best = _Best(asked.shape[1], k)
                best.needed = needed
                search_part(part, best)
                ids = part["doc_id"].combine_chunks()
                place = np.empty(len(ids), np.int64)
                place[pa.compute.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                best.prune(place)
                queries, found, scores = best.rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries, pa.int32()), ids.take(pa.array(found)), pa.array(scores.astype(np.int64))],
                    names=["query", "doc_id", "score"])

    return index.mapInArrow(search, "query int, doc_id bigint, score bigint")


def _best_of_block(documents: DataFrame, ids: list, terms: list[Counter], numbers: dict[bytes, int], k: int) -> DataFrame:
    spark = documents.sparkSession
    counted = stored(_term_counts(documents, numbers), "term-counts")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("terms")).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(numbers))], np.int64)
    longest = max(sum(query.values()) for query in terms)
    exact_as_double = longest * int(weights.max(initial=0)) * 1_000_000 < 1 << 53
    asked = np.zeros((len(numbers), len(ids)), np.float64 if exact_as_double else np.int64)
    for column, query in enumerate(terms):
        for term, count in query.items():
            asked[numbers[term], column] = count
    norm = F.expr(f"75 + (25 * size * {total.documents}L) div {total.terms or 1}L")
    index = counted.where(F.size("terms") > 0).select("doc_id", norm.alias("norm"), "terms", "counts")
    index = index.repartitionByRange("norm", F.xxhash64("doc_id")).sortWithinPartitions("norm")
    names = spark.createDataFrame([Row(query=i, item_id=item) for i, item in enumerate(ids)], "query int, item_id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = _search(index, weights, asked, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return stored(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "found")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for every query
    ``(item_id, text)``, equal scores by ``doc_id``; documents without a common term are not
    listed.

    A term weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` and a document's score sums
    ``weight * (10^9 tf div (1000 tf + 12 norm))`` over the query's terms, repeats included,
    with ``norm = 75 + 25 * length div mean length``; only documents with a term count.

    Queries are answered in blocks, each with one scan of the corpus, so any number may be
    asked.  NULL and empty texts hold no term.  Repeated documents are listed each, repeated
    queries are answered each; a NULL ``doc_id`` comes last among equal scores.  Further
    columns are ignored.
    """
    found = [_best_of_block(documents, *block, k) for block in _query_blocks(queries)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    result = found[0]
    for further in found[1:]:
        result = result.union(further)
    return result
