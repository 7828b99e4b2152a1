"""Empty tables, repeated rows, very long texts and clashing column names.

All texts, pages and vectors here are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import contamination, labelled, line_dedup, quality, repeated_bytes, simhash, spelling, text_search
from postlens.llm import token_files, toxicity, url_filter, vector_search, warc
from postlens.session import fresh_dir

CLASHING = ["text_hash", "document", "pick", "span", "begin", "end", "key", "fingerprint", "root", "first", "removed",
            "copy", "toxicity", "quality", "label", "place", "part", "digest", "pivot", "order", "vector", "cutoff", "n"]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def with_clashes(df):
    """The same rows with columns named like those that the operators add inside."""
    return df.select("*", *(F.lit("x").alias(name) for name in CLASHING))


def documents(spark, rows):
    return with_clashes(spark.createDataFrame(rows, "doc_id bigint, text string"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)], "doc_id bigint, toxic int, grade int")


@pytest.fixture(scope="module")
def operators(spark, labels):
    """Every operator that gives rows for each document, as functions of the documents."""
    items = spark.createDataFrame([(1, "seven rare words stand here in line")], "item_id bigint, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return {
        "passages": line_dedup.remove_shared_passages,
        "groups": simhash.near_duplicate_groups,
        "tokens": lambda docs: token_files.write_token_files(docs, fresh_dir(spark, "tokens"), vocabulary),
        "toxicity": lambda docs: toxicity.score_documents(docs, labels),
        "copies": lambda docs: contamination.find_copies(docs, items),
        "quality": lambda docs: quality.grade_documents(docs, labels, grades=2),
        "bytes": repeated_bytes.remove_repeated_bytes,
        "search": lambda docs: text_search.best_documents(docs, items),
    }


def test_empty_tables_give_no_rows(spark, operators):
    empty = documents(spark, [])
    assert {name: apply(empty).count() for name, apply in operators.items()} == dict.fromkeys(operators, 0)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert url_filter.judge_urls(pages, [url_filter.UrlRule("allow", "org")]).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_repeated_rows_have_repeated_results(spark, operators):
    rng = random.Random(3)
    item = "Seven rare words stand here in line"
    rows = [(i, words(rng, 50)) for i in range(12)] + [(20, f"{words(rng, 9)} {item}")] * 3 + [(None, None)] * 2
    docs = documents(spark, rows)
    for name, apply in operators.items():
        found = apply(docs).collect()
        ids = Counter(row.doc_id for row in found)
        assert ids[20] == 3, name
        if name not in ("copies", "search"):
            assert ids == Counter(i for i, _ in rows), name
        if name not in ("tokens", "search", "bytes"):  # these give each repetition a place of its own
            assert len({str(row) for row in found if row.doc_id == 20}) == 1, name
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, "http://a.org/x")], "page_id bigint, url string")
    rows = url_filter.judge_urls(with_clashes(pages), [url_filter.UrlRule("block", "org")]).collect()
    assert [(r.host, r.verdict) for r in rows] == [("a.org", "block")] * 2


def test_very_long_texts(spark, operators):
    rng = random.Random(4)
    passage, item = words(rng, 60), "seven rare words stand here in line"
    long = f"{words(rng, 200_000)} {passage} {words(rng, 200_000)} {item}"
    docs = documents(spark, [(1, passage), (2, long), (3, long)])
    left = {row.doc_id: row.text for row in operators["passages"](docs).collect()}
    assert left == {1: passage, 2: long.replace(f"{passage} ", ""), 3: ""}
    copies = operators["copies"](docs).collect()
    assert sorted((r.doc_id, r.last_word, r.score) for r in copies) == [(n, 400_066, 1.0) for n in (2, 3)]
    for name in ("toxicity", "quality", "groups"):
        assert operators[name](docs).count() == 3


def test_columns_with_clashing_names(spark):
    pages = spark.createDataFrame(
        [(i, f"http://a/{i}", "same " * 300) for i in range(4)], "page_id bigint, url string, html string")
    folder = fresh_dir(spark, "archives")
    records = warc.read_archives(warc.write_archives(with_clashes(pages), folder), folder).collect()
    assert sorted((r.page_id, r.refers_to) for r in records if r.record_type == "revisit") == [(0, 3), (1, 3), (2, 3)]
    rng = np.random.default_rng(2)
    vectors = with_clashes(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(30, 4)))], "vec_id bigint, embedding array<double>"))
    assert vector_search.nearest_neighbours(vectors, vectors.where("vec_id = 0"), k=3).count() == 3


def test_learned_texts_are_bounded_in_size(spark):
    docs = documents(spark, [(i, "x" * (1000 if i == 7 else 10)) for i in range(40)] + [(8, "y" * 10)] * 20)
    table = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, toxic int")
    texts = labelled.labelled_texts(docs, table, F.col("toxic"), 100, most_chars=105)
    assert [len(text) for _, text in texts] == [10] * 10
    assert len(labelled.labelled_texts(docs, table, F.col("toxic"), 5)) >= 5


def best_score(item, passage):
    """Smith-Waterman by its recursion."""
    table = Counter()
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            step = contamination.MATCH if a == b > 0 else contamination.MISMATCH
            table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] + contamination.GAP,
                              table[i, j - 1] + contamination.GAP)
    return max(table.values())


def test_alignment_scores_match_the_recursion():
    rng = random.Random(6)
    for _ in range(300):
        item = [rng.randint(1, 4) for _ in range(rng.randint(1, 9))]
        passage = [rng.randint(0, 4) for _ in range(rng.randint(1, 14))]
        score, first, last = contamination.align(np.array(item), np.array(passage))
        assert score == best_score(item, passage)
        assert not score or score == best_score(item, passage[first : last + 1])
