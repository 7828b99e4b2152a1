"""Removal of passages that a document shares with an earlier one.

A passage is a run of words, wherever its lines or sentences begin.  Every window of
``least_words`` words has a pick: the least hash of the short word runs in it, so equal
windows have equal picks.  Neighbouring windows with the same pick form a span.  Spans whose
pick stands in one document only are dropped at once.  A span that an earlier document
holds goes as a whole; where spans with the same pick differ, their windows are compared
one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.llm.common import in_parts, stored

LEAST_WORDS = 30
_BREAK = re.compile(r"\n+|(?<=[.!?])[ \t]+")
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.array([xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class RunHashes:
    """Hashes of any runs of neighbouring values, each from two prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self.inverses = np.ones((2, len(values) + 1), np.uint64)
        powers[1:], self.inverses[1:] = _FACTOR, _INVERSE
        for row in (powers, self.inverses):
            np.cumprod(row, out=row)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self.sums[1:])

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = (self.sums[ends] - self.sums[begins]) * self.inverses[begins]
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; white space ends the data."""
    inside = np.concatenate([[False], ~_IS_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_runs(texts: list[str]) -> tuple[RunHashes, np.ndarray]:
    """Hashes of the runs of words in all texts in a row, and each text's number of words."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    begins, ends = word_bounds(data)
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    sizes = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    return RunHashes(RunHashes(_BYTE_VALUES[data]).between(begins, ends)), sizes


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def spans_of(texts: list[str], least_words: int) -> tuple[np.ndarray, ...]:
    """Text number, pick, hash, first word and end of every span."""
    runs, sizes = word_runs(texts)
    n_words = int(sizes.sum())
    if n_words < least_words:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32))
    short = max(1, least_words // 3)
    begins = np.arange(n_words - short + 1)
    picks = _least_of_each(runs.between(begins, begins + short), least_words - short + 1)
    text = np.repeat(np.arange(len(texts)), sizes)
    windows = np.flatnonzero(text[: len(picks)] == text[least_words - 1 :])
    picks, text = picks[windows], text[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (picks[1:] != picks[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    begins, ends = windows[first], windows[np.append(first[1:], len(windows))[: len(first)] - 1] + least_words
    text, before = text[first], np.cumsum(sizes) - sizes
    return (text, picks[first].view(np.int64), runs.between(begins, ends).view(np.int64),
            (begins - before[text]).astype(np.int32), (ends - before[text]).astype(np.int32))


def without_ranges(text: str, begins: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """``text`` without these ranges of words and the white space after them, and the
    number of lines and sentences that lost words."""
    data = text.encode()
    starts = np.append(word_bounds(np.frombuffer(data + b"\n", np.uint8))[0], len(data))
    order = np.argsort(begins)
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(begins[1:] > ends[:-1])
    kept, lines, done = [], 0, 0
    for begin, end in zip(starts[begins[np.append(0, apart + 1)]].tolist(), starts[ends[np.append(apart, -1)]].tolist()):
        kept.append(data[done:begin])
        lines += len(_BREAK.findall(data[begin:end].decode().strip())) + 1
        done = end
    return b"".join([*kept, data[done:]]).decode(), lines


def _document():
    """Names a row by its id and text, so that rows sharing one of them stay apart."""
    return F.xxhash64("doc_id", "text").alias("document")


def _place():
    """Orders documents by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document")


def _spans(documents: DataFrame, least_words: int) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in in_parts(batch.column("text").to_pylist()):
                text, *columns = spans_of(part, least_words)
                rows = pa.array(text + done)
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").take(rows), batch.column("doc_id").take(rows), *map(pa.array, columns)],
                    ["document", "doc_id", "pick", "span", "begin", "end"])

    rows = documents.where("text is not null").select(_document(), "doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(
        split, f"document bigint, doc_id {kind}, pick bigint, span bigint, begin int, end int"), "spans")


def _windows(documents: DataFrame, spans: DataFrame, least_words: int) -> DataFrame:
    """``(document, doc_id, window, begin, end)`` for every window of these spans."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in in_parts(batch.column("text").to_pylist()):
                (runs, sizes), ranges = word_runs(part), batch.column("ranges").slice(done, len(part))
                begin, end = (c.to_numpy() for c in ranges.flatten().flatten())
                counts = end - least_words + 1 - begin
                text = np.repeat(np.repeat(np.arange(len(part)), ranges.value_lengths().to_numpy()), counts)
                begin = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                at, rows = begin + (np.cumsum(sizes) - sizes)[text], pa.array(text + done)
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").take(rows), batch.column("doc_id").take(rows),
                     pa.array(runs.between(at, at + least_words).view(np.int64)),
                     pa.array(begin.astype(np.int32)), pa.array((begin + least_words).astype(np.int32))],
                    ["document", "doc_id", "window", "begin", "end"])

    ranges = spans.groupBy("document").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    rows = documents.select(_document(), "doc_id", "text").join(ranges, "document")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(
        split, f"document bigint, doc_id {kind}, window bigint, begin int, end int"), "windows")


def shared_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(document, removed)``: for each document the ranges of words that lie in a run of
    at least ``least_words`` words of an earlier document; ranges may overlap.

    Only the first holder of each span has its windows compared, so the work grows with
    the text, however frequent a passage is.
    """
    spans = _spans(documents, least_words)
    picks = spans.groupBy("pick").agg(F.min("document").alias("a"), F.max("document").alias("b")).where("a <> b")
    shared = stored(spans.join(picks.select("pick"), "pick"), "shared-spans")
    first = shared.groupBy("pick", "span").agg(F.min(_place())["document"].alias("holder"))
    differing = first.groupBy("pick").agg(
        F.min("holder").alias("a"), F.max("holder").alias("b")).where("a <> b").select("pick", F.lit(True).alias("differs"))
    held = stored(
        shared.join(first.join(differing, "pick", "left"), ["pick", "span"])
        .where("document <> holder or differs").select("document", "holder", "begin", "end"), "held-spans")
    windows = _windows(documents, held.where("document = holder"), least_words)
    holders = windows.groupBy("window").agg(
        F.min(_place())["document"].alias("holder"), F.max(_place())["document"].alias("last")).where("holder <> last")
    ranges = held.union(windows.join(holders, "window").select("document", "holder", "begin", "end"))
    return ranges.where("document <> holder").groupBy("document").agg(
        F.collect_set(F.struct("begin", "end")).alias("removed"))


def remove_shared_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, text, removed_lines)`` per document, without the passages of at least
    ``least_words`` words that stand in a document with a smaller doc_id.

    The first document keeps its text whole.  ``removed_lines`` counts the lines and
    sentences that lost words.  NULL and empty texts stay as they are; NULL ids count as
    latest; exact repetitions of a row stay alike.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("removed")
            begins, ends = (c.to_numpy() for c in ranges.flatten().flatten())
            sizes = ranges.value_lengths().fill_null(0).to_numpy()
            rows = [without_ranges(text, begins[end - size : end], ends[end - size : end]) if size else (text, 0)
                    for text, size, end in zip(batch.column("text").to_pylist(), sizes.tolist(), np.cumsum(sizes).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rows], batch.column("text").type),
                 pa.array([r[1] for r in rows], pa.int32())], ["doc_id", "text", "removed_lines"])

    removed = stored(shared_passages(documents, least_words), "shared-passages")
    rows = documents.select("doc_id", "text", _document()).join(removed, "document", "left")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "removed").mapInArrow(cut, f"doc_id {kind}, text string, removed_lines int")
