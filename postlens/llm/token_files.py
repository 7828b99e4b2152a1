"""Token ids of whole texts in Arrow stream files of equal-length sequences.

The ids of all documents, in ascending doc_id order, form one long row that is cut into
sequences of equal length.  Each file holds record batches of fixed-size lists, ids and
mask, uncompressed: any sequence is found by arithmetic and read without copying.
"""

from __future__ import annotations

import json
import re
import string
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from postlens.llm.common import WordValues, file_system, stored
from postlens.session import bound_python_batches

SEQUENCE = 2048  # ids in a sequence
BATCH = 256  # sequences in a record batch
PART_BYTES = 16_000_000  # bytes of text encoded at a time
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARKS = string.punctuation.replace("'", "")
# The tokenizer settings under which a text's ids are those of its words in a row.
_WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_WORD_SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


def word_encoder(tokenizer_file: str) -> tuple[Callable[[pa.Array], list[bytes]], str]:
    """A function from texts to the packed ids of each, and the ids' NumPy type.

    Where the tokenizer lower-cases, drops white space and splits letters from other
    characters, a text's ids are those of its words in a row: the distinct words of all
    texts are encoded, and Arrow puts their ids in the places of the words.  With any
    other tokenizer every text is encoded whole.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    kind = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    encode = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind).tobytes()
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    if (settings["normalizer"], settings["pre_tokenizer"]) != (_WORD_NORMALIZER, _WORD_SPLITTER):
        return lambda texts: [encode(text or "") for text in texts.to_pylist()], kind
    byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelling = {ord(letter): byte_letters.pre_tokenize_str(letter)[0][0] for letter in map(chr, range(0xDF, 0x100))}
    packed = [number.to_bytes(np.dtype(kind).itemsize, "little") for number in range(tokenizer.get_vocab_size())]
    tokenize = tokenizer.model.tokenize

    def letters(run: str) -> bytes:
        return b"".join([packed[token.id] for token in tokenize(run if run.isascii() else run.translate(spelling))])

    runs, others = WordValues(letters), WordValues(encode)

    def word(text: str) -> bytes:
        run = text.rstrip(_MARKS)
        if not (run.isascii() and run.isalpha() or _LETTERS.fullmatch(run)):
            return others[text]
        return runs[run.lower()] + (others[text[len(run) :]] if len(run) < len(text) else b"")

    def encode_words(texts: pa.Array) -> list[bytes]:
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([word(text) for text in distinct], pa.large_binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()

    return encode_words, kind


def _text_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in parts of bounded size, each with whole texts."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts.slice(first, last - first)


def sequence_schema(kind: str, sequence: int) -> pa.Schema:
    ids = pa.uint16() if kind == "<u2" else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, sequence)), ("mask", pa.list_(pa.bool_(), sequence))])


def _sequences(ids: np.ndarray, schema: pa.Schema, sequence: int) -> pa.RecordBatch:
    """Ids as one record batch; the last sequence is filled up with zeros under a mask."""
    rows = -(-len(ids) // sequence)
    full = np.zeros(rows * sequence, ids.dtype)
    full[: len(ids)] = ids
    mask = np.arange(rows * sequence) < len(ids)
    columns = (pa.FixedSizeListArray.from_arrays(pa.array(x), sequence) for x in (full, mask))
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                      sequence: int = SEQUENCE) -> DataFrame:
    """Write the ids of every text, ``end_id`` after each, into files in the shared
    ``folder`` and return the stored index ``(doc_id, part, file, first, n_tokens)``.

    Parts follow each other in ascending doc_id order, NULL first; ``first`` counts ids
    from the beginning of the file.  Rows that share a doc_id follow each other in the
    order of their texts.  NULL and empty texts are the end id alone; an empty table
    gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = word_encoder(tokenizer_file)
        schema, end = sequence_schema(kind, sequence), np.array([end_id], kind).tobytes()
        width, block = len(end), BATCH * sequence * len(end)
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.arrow"
        out, waiting, at = None, bytearray(), 0
        for batch in batches:
            if out is None:
                sink = system.open_output_stream(f"{path}/{name}", compression=None)
                out = pa.ipc.new_file(sink, schema)
            counts = []
            for ids in chain.from_iterable(map(encode, _text_parts(batch.column("text")))):
                ids += end
                counts.append(len(ids) // width)
                waiting += ids
                while len(waiting) >= block:
                    out.write_batch(_sequences(np.frombuffer(bytes(waiting[:block]), kind), schema, sequence))
                    del waiting[:block]
            firsts = at + np.cumsum([0, *counts])
            at = int(firsts[-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": [part] * len(counts), "file": [name] * len(counts),
                "first": firsts[:-1], "n_tokens": np.array(counts, np.int64)}, schema=index_schema)
        if out:
            if waiting:
                out.write_batch(_sequences(np.frombuffer(bytes(waiting), kind), schema, sequence))
            out.close()
            sink.close()

    index_schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("file", pa.string()),
                              ("first", pa.int64()), ("n_tokens", pa.int64())])
    bound_python_batches(documents.sparkSession)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(
        ordered.mapInArrow(write, "doc_id bigint, part int, file string, first bigint, n_tokens bigint"), "token-index")


class TokenFile:
    """Random access to the sequences and ids of one file."""

    def __init__(self, source: pa.NativeFile):
        self.reader = pa.ipc.open_file(source)
        self.sequence = self.reader.schema.field("ids").type.list_size
        self.batch = (-1, None)

    def _batch(self, number: int) -> pa.RecordBatch:
        if self.batch[0] != number:
            self.batch = number, self.reader.get_batch(number)
        return self.batch[1]

    def row(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, row = self._batch(number // BATCH), number % BATCH
        return (batch.column("ids")[row].values.to_numpy(),
                batch.column("mask")[row].values.to_numpy(zero_copy_only=False))

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from position ``first``, across sequences and batches."""
        size, parts, end = BATCH * self.sequence, [], first + count
        while first < end:
            number, at = divmod(first, size)
            values = self._batch(number).column("ids").flatten().to_numpy()[at : at + end - first]
            parts.append(values)
            first += len(values)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` read back from the files for every index row:
    the number of ids in all documents before it, and its ids as little-endian 32-bit
    numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, tokens = None, None
        for batch in batches:
            ids = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, tokens = file, TokenFile(system.open_input_file(f"{path}/{file}"))
                ids.append(tokens.ids(first, count).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    starts = parts.select("part", before.alias("part_start"))
    places = index.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("first"))
    return places.select("doc_id", "file", "first", "start", "n_tokens").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
