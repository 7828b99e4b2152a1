"""Repeated bytes, spelling variants and ranked search against brute force.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
import subprocess
import sys
from collections import Counter
from itertools import product

import numpy as np
import pytest

from postlens.llm import contamination, repeated_bytes, spelling, text_search, toxicity

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def bytes_left(texts, least):
    """Every text without the bytes in a string of ``least`` bytes that was seen before."""
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - least + 1):
            if data[at : at + least] in seen:
                gone.update(range(at, at + least))
            seen.add(data[at : at + least])
        left.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return left


@pytest.mark.parametrize("sampled, part_bytes", [(2_000, 2_000_000), (100, 700)])  # the second cuts and splits much
def test_repeated_bytes_match_brute_force(spark, monkeypatch, sampled, part_bytes):
    monkeypatch.setattr(repeated_bytes, "SAMPLED_DOCUMENTS", sampled)
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeated_bytes, "SORTED_AT_ONCE", part_bytes // 40)
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices("abé ", k=n))
    pool = [text(400) for _ in range(4)]
    texts = ["".join(text(rng.randint(0, 60)) + p[(a := rng.randrange(300)) : a + rng.randint(20, 300)]
                     for p in rng.choices(pool, k=3)) for _ in range(200)]
    texts += [None, "", "x", "a" * 5000, "a" * 300, "ab" * 200, texts[3], texts[3] + "z", pool[0] * 3]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, begin int, shard string").repartition(5)
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs, 100).collect()}
    assert [bytes(got[i].kept) for i in range(len(texts))] == bytes_left(texts, 100)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert got[i].n_bytes == len(data) == len(got[i].kept) + sum(s.end - s.begin for s in got[i].spans)
        assert all(a.end < b.begin for a, b in zip(got[i].spans, got[i].spans[1:]))


def test_repeated_rows_and_missing_ids_have_results(spark):
    text = "".join(random.Random(2).choices("abcdef ", k=300))
    rows = [(None, text), (4, text), (4, text), (5, text[:150]), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id or 9), r.n_bytes, len(r.kept)) for r in repeated_bytes.remove_repeated_bytes(docs).collect())
    assert got == [(4, 5, 5), (4, 300, 300), (4, 300, 300), (5, 150, 0), (9, 300, 0)]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def spellings(counts, least_length=5, least_count=3):
    words = {w: n for w, n in counts.items() if w and len(w) >= least_length and n >= least_count}
    shorter = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in shorter(b) or b in shorter(a)

    forms, rows = {}, set()
    neighbours = {w: [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)] for w in words}
    for w, found in neighbours.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, words[w], len(neighbours[w]), words.get(forms[w])))
    return rows


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcdé", k=rng.randint(4, 11)))
        for _ in range(12):
            edited, at = list(word), rng.randrange(len(word))
            edited[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            counts["".join(edited)] += rng.randint(1, 40)
    counts |= {"ab" * 5000: 9, "ab" * 5000 + "c": 20, "chain": 3, "chainn": 6, "chainnn": 12, "chainnnn": 30}
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 50, 1), ("", 50, 1), ("twice", 2, 1), ("twice", 2, 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint, length int")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == spellings(counts | {"twice": 4})
    assert ("chain", "chainn", "chainnnn", 3, 1, 6) in set(map(tuple, got))
    none = spark.createDataFrame([], "word string, n bigint")
    assert spelling.spelling_variants(none).count() == 0


def test_spelling_variants_broadcast_nothing(spark, tmp_path, written_plans):
    words = [("there", 9), ("theres", 4), ("thxre", 3)]
    found = spelling.spelling_variants(spark.createDataFrame(words, "word string, n bigint"))
    found.write.parquet(f"{tmp_path}/found")
    assert any("SortMergeJoin" in plan for plan in written_plans)
    assert not [plan for plan in written_plans if "Broadcast" in plan]


def best_by_scan(docs, queries, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(size for *_, size in counted)
    held, rows = Counter(t for _, c, _ in counted for t in c), set()
    for query, text in queries:
        scored = []
        for i, counts, size in counted:
            norm, score = 75 + 25 * size * n // total, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
            if score:
                scored.append((-score, i))
        rows |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("cells, block", [(6_000_000, 500), (3_000, 7)])  # the second searches in many small parts
def test_ranked_search_matches_a_scan(spark, monkeypatch, cells, block):
    monkeypatch.setattr(text_search, "MATRIX_CELLS", cells)
    monkeypatch.setattr(text_search, "BLOCK_QUERIES", block)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "école", "A1", "ÀB"]
    likely = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ,".join(rng.choices(vocabulary, likely, k=rng.choice([1, 5, 30, 30, 200])))) for i in range(500)]
    docs += [(500, None), (501, ""), (502, "--")] + [(600 + i, docs[3][1]) for i in range(40)]
    queries = [(i, "; ".join(rng.choices(vocabulary, likely, k=rng.randint(1, 30))).upper()) for i in range(20)]
    queries += [(50, None), (51, "nothing here")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int")
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    got = list(map(tuple, text_search.best_documents(table, asked).collect()))
    assert len(got) == len(set(got)) and set(got) == best_by_scan(docs, queries, 20)
    assert text_search.best_documents(table, asked.limit(0)).count() == 0
    assert text_search.best_documents(table.limit(0), asked).count() == 0


def test_chances_of_toxic_words_match_all_taggings(monkeypatch):
    monkeypatch.setattr(toxicity, "CHAIN", 3)  # so that short texts cross several cuts
    rng = np.random.default_rng(5)
    lengths = np.array([7, 0, 1, 10, 3, 4])
    emission, transition, at = 2 * rng.normal(size=lengths.sum()), rng.normal(size=(2, 2)), 0
    got = toxicity.word_chances(emission, lengths, transition)
    for length in lengths.tolist():
        weight, toxic = 0, np.zeros(length)
        for tags in product((0, 1), repeat=length):
            own = np.exp(emission[at : at + length] @ np.array(tags, float)
                         + sum(transition[a, b] for a, b in zip(tags, tags[1:])))
            weight, toxic = weight + own, toxic + own * np.array(tags)
        assert np.allclose(got[at : at + length], toxic / weight)
        at += length


def test_short_and_endlessly_repeated_items_are_found(spark):
    rng = random.Random(6)
    item = " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(50))
    benchmark = spark.createDataFrame([(0, item), (1, "Zebra, quagga"), (2, "okapi"), (3, "")], "item_id bigint, text string")
    texts = [(0, "a quagga, a ZEBRA quagga!"), (1, "okapi; zebra"), (2, f"{item} " * 200), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = Counter((r.doc_id, r.item_id, r.score) for r in contamination.find_copies(docs, benchmark).collect())
    assert found == {(0, 1, 1.0): 1, (1, 2, 1.0): 1, (2, 0, 1.0): 200}
    assert [r.doc_id for r in contamination.without_copies(docs, benchmark).collect()] == [3]


def test_executors_need_no_copy_of_the_package(tmp_path):
    script = (
        f"import sys; sys.path.insert(0, {ROOT!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from postlens.llm import simhash\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "docs = spark.createDataFrame([(1, 'a b c d'), (2, 'a b c d')], 'doc_id bigint, text string')\n"
        "print({r.component_id for r in simhash.near_duplicate_groups(docs).collect()})\n"
    )
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.stdout.strip().endswith("{1}"), done.stderr[-2000:]
