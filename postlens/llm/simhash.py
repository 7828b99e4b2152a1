"""Near-duplicate groups by SimHash fingerprints of word shingles.

Every text gets a 64-bit fingerprint; fingerprints that differ in a few bits are linked
and connected texts form one group.  Links are found with an inverted index over the
fingerprint's bytes by position: ``k`` differing bits touch at most ``k`` of the eight
bytes, so a pair must share at least ``8 - k`` positional bytes.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.llm.common import stored, texts_as_bytes
from postlens.llm.graph import connected_components
from postlens.session import bound_python_batches

HASH_SEED = 42
CROWDED_LIST = 64
_BIT_OF_BYTE = np.arange(8, dtype=np.uint64)
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint_of(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit number: a bit is 1 if more than half of the
    shingles' hashes have it.  A text shorter than a shingle is one shingle; a text
    without words (or NULL) has fingerprint 0."""
    words = text.lower().split() if text else []  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    # Eight bit counts at a time, one in each byte, over runs of 255 so that none overflows.
    bits = (hashes[:, None] >> _BIT_OF_BYTE) & _LOW_BITS
    runs = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
    counts = runs.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)  # [bit of byte, byte]
    majority = np.packbits((2 * counts > len(hashes)).T, axis=1, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text column, computed in Arrow batches."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle_words) for t in texts_as_bytes(texts)], pa.int64())

    bound_python_batches(SparkSession.active())
    return of_batch(text)


def _posting_keys(max_bits: int) -> Column:
    """Keys of the inverted index: which positional bytes, and their values.

    A list for one byte value would hold 1/256 of all texts.  The eight positions are
    taken as four pairs; ``k`` bits spoil at most ``k`` pairs, so every two fingerprints
    to be linked agree on some ``4 - k`` pairs, which together make one selective key.
    """
    keys = []
    for n, pairs in enumerate(combinations(range(4), 4 - max_bits)):
        mask = sum(0xFFFF << (16 * p) for p in pairs)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(n).alias("bytes"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")))
    return F.array(*keys)


def _meeting_points(max_bits: int) -> Column:
    """Values at which fingerprints within ``max_bits`` meet, and no others.

    Two bits apart: both are one flip away from a common value.  One bit apart: both
    become equal when that bit is cleared.
    """
    bits = [(1 << i) - ((i == 63) << 64) for i in range(64)]
    point = lambda i, value: F.struct(F.lit(i).alias("bit"), value.alias("value"))
    if max_bits == 2:
        return F.array(point(-1, F.col("fingerprint")),
                       *(point(-1, F.col("fingerprint").bitwiseXOR(F.lit(b))) for b in bits))
    return F.array(*(point(i, F.col("fingerprint").bitwiseAND(F.lit(~b))) for i, b in enumerate(bits)))


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    differ = a.bitwiseXOR(b)
    return sum((F.shiftright(differ, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def _tallied_pairs(members: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of each posting list that share at least ``8 - max_bits``
    positional bytes; the others never leave their list."""
    enough = lambda a: lambda b: (b < a) & (_shared_bytes(a, b) >= 8 - max_bits)
    pairs = F.transform("all", lambda a: F.struct(a.alias("a"), F.filter("all", enough(a)).alias("partners")))
    lists = members.groupBy("key").agg(F.collect_list("fingerprint").alias("all"))
    return lists.select(F.explode(pairs).alias("pair")).select("pair.a", F.explode("pair.partners").alias("b"))


def _neighbour_pairs(members: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints of crowded lists.  They meet at common values, at most
    65 at one, and each is linked to the smallest of its meeting."""
    meetings = (
        members.select("fingerprint").distinct()
        .select("fingerprint", F.explode(_meeting_points(max_bits)).alias("point"))
        .groupBy("point").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    )
    return meetings.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` (1 or
    2) of each other.

    Within every posting list the shared positional bytes of each pair are counted, and
    pairs that reach the guaranteed number have their bits compared.  A list of more than
    ``CROWDED_LIST`` fingerprints would make too many pairs; its members are linked by way
    of their neighbour values instead, which finds the same groups.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    postings = fingerprints.select("fingerprint", F.explode(_posting_keys(max_bits)).alias("key"))
    lists = postings.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(postings.join(lists, "key"), "posting-lists")
    crowded = F.col("members") > CROWDED_LIST
    pairs = _tallied_pairs(members.where(~crowded), max_bits).union(_neighbour_pairs(members.where(crowded), max_bits))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def _rooted(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, text_hash, fingerprint)`` per document, and for every fingerprint its
    smallest doc_id and the fingerprint that names its group."""
    prints = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                     fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    return prints, rooted


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document: the fingerprint in 16 hex
    digits and the smallest doc_id of the texts connected by links.

    Empty and NULL texts have fingerprint zero and link like any other.  Repeated rows
    give repeated results; a NULL doc_id keeps its row and names a group only when the
    group has no other.  Copies share a fingerprint, so a group of any size is one node.
    """
    prints, rooted = _rooted(documents, shingle_words, max_bits)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest doc_id (NULL counts as
    largest), with all columns of ``documents``."""
    prints, rooted = _rooted(documents, shingle_words, max_bits)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = prints.join(rooted, "fingerprint").groupBy("root").agg(F.min(place).alias("first")).select("first.*")
    d, f = documents.withColumn("_text_hash", F.xxhash64("text")).alias("d"), first.alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._text_hash") == F.col("f.text_hash"))
    return d.join(f, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
