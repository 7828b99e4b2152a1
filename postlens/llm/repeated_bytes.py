"""Removal of byte strings that stand earlier in the corpus, by induced suffix sorting.

A sample of all suffixes is sorted, and the others are induced from it.  Sampled are the
suffixes that start at the least hashed run of 32 bytes of some window of ``least_bytes``
bytes: equal windows hold the same such run at the same place, so they are found from the
same sampled suffix.  Neighbouring windows with one sampled suffix form a piece.

1. Pieces are dealt to shards by the run that they share.  Of equal pieces only the first is
   sorted; shards with one distinct piece need no sorting.
2. Spark sorts each shard's sampled suffixes (spilling to disk where a shard outgrows memory)
   and hands them on in order.
3. The suffixes one byte further left are induced from that order by their new first byte,
   then those two bytes further left, and so on; the common prefixes of neighbours are
   carried along.  Windows whose suffixes share ``least_bytes`` bytes are equal, and all but
   the earliest are repeats.

A run that very many documents hold would crowd one shard.  Its windows are cut apart and
dealt one by one, each by all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postlens.llm.common import stored, texts_as_bytes

RUN = 32
PART_BYTES = 2_000_000
SORTED_AT_ONCE = 50_000
SAMPLED_DOCUMENTS = 2_000
_PLACE_BITS = np.uint64(24)
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_PIECES = ("doc_id bigint, text_hash bigint, begin int, windows int, before int, shard bigint, content bigint")


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every run of 32 neighbouring bytes."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - RUN + 1
    hashes = np.zeros(count, np.uint64)
    for i, factor in enumerate(_FACTORS):
        hashes += eights[8 * i : 8 * i + count] * np.uint64(factor)
        hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(_FACTORS[1])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(rows: Iterator[tuple], least: int) -> Iterator[list[tuple]]:
    """``(doc_id, text_hash, begin, bytes)`` in parts of bounded size.  Longer texts are cut
    so that every window stands whole in one stretch."""
    part, size = [], 0
    for doc_id, text_hash, text in rows:
        for begin in range(0, max(1, len(text) - least + 1), PART_BYTES):
            part.append((doc_id, text_hash, begin, text[begin : begin + PART_BYTES + least - 1]))
            size += len(part[-1][3])
            if size >= PART_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def _pieces(part: list[tuple], least: int, crowded: np.ndarray) -> pa.RecordBatch:
    """The pieces of some stretches of text.  ``content`` is NULL for pieces that an earlier
    document of the same part holds."""
    joined = b"".join(stretch[3] for stretch in part)
    data, view = np.frombuffer(joined, np.uint8), memoryview(joined)
    ends = np.cumsum([len(stretch[3]) for stretch in part])
    hashes = _run_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    anchors = (_sliding_min(hashes & ~low | places, least - RUN + 1) & low).astype(np.int64)
    for end in ends[:-1].tolist():  # windows across two stretches
        anchors[end - least + 1 : end] = -1
    begins = np.flatnonzero(np.diff(anchors, prepend=-2))
    windows = np.diff(begins, append=len(anchors))
    begins, windows = begins[anchors[begins] >= 0], windows[anchors[begins] >= 0]
    shards = hashes[anchors[begins]]
    if len(crowded):
        apart = np.isin(shards, crowded)
        singles = np.repeat(begins[apart], windows[apart]) + _counters(windows[apart])
        begins = np.concatenate([begins[~apart], singles])
        windows = np.concatenate([windows[~apart], np.ones(len(singles), np.int64)])
        shards = np.concatenate([shards[~apart], np.zeros(len(singles), np.uint64)])
    contents = np.fromiter(
        (xxh3_64_intdigest(view[b:e]) for b, e in zip(begins.tolist(), (begins + windows + least - 1).tolist())),
        np.uint64, len(begins))
    before = anchors[begins] - begins
    if len(crowded):  # a second hash, so that windows in one shard are equal
        shards[len(shards) - len(singles):] = np.fromiter(
            (xxh3_64_intdigest(view[b : b + least], 1) for b in singles.tolist()), np.uint64, len(singles))

    stretch = np.searchsorted(ends, begins, side="right")
    starts = ends - np.array([len(s[3]) for s in part])
    inside = begins - starts[stretch] + np.array([s[2] for s in part])[stretch]
    documents = [(s[0] is None, s[0] or 0, s[1]) for s in part]
    rank = {document: n for n, document in enumerate(sorted(set(documents)))}
    place = np.array([rank[d] for d in documents], np.int64)[stretch] << 32 | inside
    order = np.lexsort((place, shards, contents))
    new = np.r_[True, (np.diff(contents[order]) != 0) | (np.diff(shards[order]) != 0)]
    again = np.empty(len(order), bool)  # unless it is the same piece of an equal row
    again[order] = place[order] != place[order][new][np.cumsum(new) - 1]
    shards = np.where(again, contents + begins.astype(np.uint64), shards)  # known repeats go anywhere
    return pa.RecordBatch.from_arrays([
        pa.array([s[0] for s in part], pa.int64()).take(pa.array(stretch)),
        pa.array([s[1] for s in part], pa.int64()).take(pa.array(stretch)),
        pa.array(inside, pa.int32()), pa.array(windows, pa.int32()), pa.array(before, pa.int32()),
        pa.array(shards.view(np.int64)), pa.array(contents.view(np.int64), mask=again),
    ], names=["doc_id", "text_hash", "begin", "windows", "before", "shard", "content"])


def _counters(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _cut(texts: DataFrame, least: int, crowded: np.ndarray) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches
                for row in zip(b["doc_id"].to_pylist(), b["text_hash"].to_pylist(), texts_as_bytes(b["text"])))
        for part in _stretches(rows, least):
            yield _pieces(part, least, crowded)

    return texts.where(F.octet_length("text") >= least).mapInArrow(cut, _PIECES)


def _crowded_runs(texts: DataFrame, least: int) -> np.ndarray:
    """Runs that at least one in a hundred documents hold, judged from about 2,000 of them.

    This decides only how finely text is dealt to shards, not what is found."""
    every = max(1, texts.count() // SAMPLED_DOCUMENTS)
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(every)) == 0)
    pieces = _cut(sample, least, np.empty(0, np.uint64)).where("content is not null or shard is not null")
    often = pieces.groupBy("shard").agg(F.countDistinct("doc_id", "text_hash").alias("n"))
    found = often.where(F.col("n") >= SAMPLED_DOCUMENTS // 100).select("shard").collect()
    return np.array([row.shard for row in found], np.int64).view(np.uint64)


def _padded(values: pa.Array, width: int, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as the rows of a matrix, filled up with zeros, and their lengths."""
    texts = values.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    columns, matrix = np.arange(width), np.zeros((len(texts), width), np.uint8)
    matrix[columns >= width - lengths[:, None] if at_end else columns < lengths[:, None]] = np.frombuffer(
        b"".join(texts), np.uint8)
    return matrix, lengths


def repeated_windows(left: np.ndarray, right: np.ndarray, before: np.ndarray, windows: np.ndarray,
                     place: np.ndarray, least: int) -> np.ndarray:
    """Which windows of each piece stand earlier in another piece.

    ``right`` holds the sampled suffixes in sorted order, ``left`` the bytes before them,
    ``before`` how many of these belong to the piece and ``place`` the pieces' order in the
    corpus.
    """
    repeated = np.zeros((len(right), least - RUN + 1), bool)
    unlike = right[1:] != right[:-1]
    common = np.zeros(len(right), np.int64)
    common[1:] = np.where(unlike.any(axis=1), unlike.argmax(axis=1), right.shape[1])
    order, same_left = np.arange(len(right)), np.zeros(len(right), np.int64)
    for step in range(int(before.max(initial=-1)) + 1):
        if step:  # one byte further left: by the new first byte, else in the order so far
            longer = before[order] >= step
            order, same_left = order[longer], same_left[longer]
            first = left[order, left.shape[1] - step]
            by_first = np.argsort(first, kind="stable")
            order, first, same_left = order[by_first], first[by_first], same_left[by_first]
            differs = np.ones(len(order), np.int64)
            differs[1:] = (first[1:] != first[:-1]) | (same_left[1:] != same_left[:-1])
            same_left = np.cumsum(differs)
        begun = before[order] - windows[order] < step
        rows, lefts = order[begun], same_left[begun]
        if not len(rows):
            continue
        rights = np.cumsum(common < least - step)[rows]
        starts = np.flatnonzero(np.r_[True, (lefts[1:] != lefts[:-1]) | (rights[1:] != rights[:-1])])
        earliest = np.repeat(np.minimum.reduceat(place[rows], starts), np.diff(starts, append=len(rows)))
        later = rows[place[rows] != earliest]
        repeated[later, before[later] - step] = True
    return repeated


def _induce(pieces: pa.Table, least: int) -> pa.RecordBatch:
    """The repeated windows of whole shards, as runs of windows."""
    pieces = pieces.combine_chunks()
    column = lambda name: pieces[name].to_numpy()
    right, _ = _padded(pieces["right"], least, at_end=False)
    left, before = _padded(pieces["left"], least, at_end=True)
    begin, windows = column("begin").astype(np.int64), column("windows").astype(np.int64)
    doc_id = pieces["doc_id"].fill_null(0).to_numpy()
    keys = np.array([begin + before, column("text_hash"), doc_id, pieces["doc_id"].is_null().to_numpy(zero_copy_only=False)])
    order, place = np.lexsort(keys), np.empty(len(begin), np.int64)
    place[order] = np.cumsum(np.r_[False, (np.diff(keys[:, order]) != 0).any(axis=0)])
    edges = np.diff(np.pad(repeated_windows(left, right, before, windows, place, least), ((0, 0), (1, 1))).astype(np.int8))
    (rows, starts), (_, ends) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    rows_taken = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [pieces["doc_id"].take(rows_taken).combine_chunks(), pieces["text_hash"].take(rows_taken).combine_chunks(),
         pa.array(begin[rows] + starts, pa.int32()), pa.array(ends - starts, pa.int32())],
        names=["doc_id", "text_hash", "begin", "windows"])


def _sorted_out(pieces: DataFrame, least: int) -> DataFrame:
    """Repeated windows among distinct pieces ``(shard, left, right, ...)``."""
    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows < SORTED_AT_ONCE:
                continue
            table = pa.Table.from_batches(waiting)
            shards = table["shard"].to_numpy()
            changes = np.flatnonzero(shards[1:] != shards[:-1])
            whole = int(changes[-1]) + 1 if len(changes) else 0
            if whole:
                yield _induce(table[:whole], least)
            waiting, rows = table[whole:].to_batches(), len(table) - whole
        if rows:
            yield _induce(pa.Table.from_batches(waiting), least)

    return pieces.repartition("shard").sortWithinPartitions("right").mapInArrow(
        induce, "doc_id bigint, text_hash bigint, begin int, windows int")


def _per_document(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    return rows.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*columns)).alias(name))


def _joined(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    t, l = texts.alias("t"), lists.alias("l")
    same = (F.col("t.text_hash") == F.col("l.text_hash")) & F.col("t.doc_id").eqNullSafe(F.col("l.doc_id"))
    return t.join(l, same, how).drop(F.col("l.doc_id"), F.col("l.text_hash"))


def _without(least: int):
    @F.arrow_udf("struct<kept: binary, spans: array<struct<begin: int, end: int>>>")
    def without(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts_as_bytes(texts), lists.to_pylist()):
            if runs is None:
                rows.append(None)
                continue
            spans, kept, at = [], [], 0
            for begin, windows in sorted((r["begin"], r["windows"]) for r in runs):
                end = begin + windows + least - 1
                if spans and begin <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"begin": begin, "end": end})
            for span in spans:
                kept.append(text[at : span["begin"]])
                at = span["end"]
            rows.append({"kept": b"".join([*kept, text[at:]]), "spans": spans})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))]))

    return without


def remove_repeated_bytes(documents: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)`` per document: the bytes of its text that are left,
    and the removed spans ``[begin, end)``.

    Removed is every byte covered by a string of ``least_bytes`` bytes (at least 40) that
    starts earlier too: in a document with a smaller ``doc_id``, or further left in the same
    one.  Strings are judged on the texts as given and never cross documents; texts are UTF-8.

    NULL texts are empty.  A NULL ``doc_id`` comes last; different texts with one ``doc_id``
    stand in the order of their hashes, and equal rows are one document, so both get its
    result.  Further columns are ignored.
    """
    if least_bytes < RUN + 8:
        raise ValueError(f"least_bytes must be at least {RUN + 8}")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    pieces = _cut(texts, least_bytes, _crowded_runs(texts, least_bytes))
    earliest = Window.partitionBy("shard", "content").orderBy(F.asc_nulls_last("doc_id"), "text_hash", "begin")
    shard = Window.partitionBy("shard")
    judged = (
        pieces.withColumn("again", F.col("content").isNull() | (F.rank().over(earliest) > 1))
        .withColumn("alone", F.min("content").over(shard) == F.max("content").over(shard))
        .where("again or not alone").drop("content", "alone")
    )
    judged = stored(judged, "repeated-pieces")
    begin = lambda p: p["begin"] + 1
    byte = F.encode("text", "UTF-8")
    unsure = _joined(texts, _per_document(judged.where("not again"), "pieces", "shard", "begin", "windows", "before"), "inner")
    unsure = unsure.select("doc_id", "text_hash", F.explode(F.transform("pieces", lambda p: F.struct(
        p["shard"].alias("shard"), p["begin"].alias("begin"), p["windows"].alias("windows"),
        F.substring(byte, begin(p), p["before"]).alias("left"),
        F.substring(byte, begin(p) + p["before"], p["windows"] + least_bytes - 1 - p["before"]).alias("right"),
    ))).alias("piece")).select("doc_id", "text_hash", "piece.*")
    repeats = judged.where("again").select("doc_id", "text_hash", "begin", "windows").union(
        _sorted_out(unsure, least_bytes))
    marked = _joined(texts, _per_document(repeats, "runs", "begin", "windows"), "left")
    cut = _without(least_bytes)(F.when(F.col("runs").isNotNull(), F.col("text")), "runs")
    return marked.select("doc_id", "text", cut.alias("cut")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce("cut.kept", F.encode("text", "UTF-8"), F.lit(b"")).alias("kept"),
        F.coalesce("cut.spans", F.array().cast("array<struct<begin: int, end: int>>")).alias("spans"))
