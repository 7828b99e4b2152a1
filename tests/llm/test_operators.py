"""The training-text operators against brute force, exact round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

import os
import random
import re
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh64_intdigest

from postlens.llm import contamination, line_dedup, mixing, quality, simhash, token_files, toxicity, url_filter
from postlens.llm import vector_search, warc
from postlens.session import fresh_dir

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, root string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, sources=("a",)):
    """Rows with two further columns whose names the operators use inside."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = words(rng, 300)
    return [base, base, base + " end", None, "", "  \n", "one", "Two Words", words(rng, 20_000), "ÉCOLE É\u00a0x"]


@pytest.mark.parametrize("crowded", [64, 2])
def test_simhash_groups_match_brute_force(spark, odd_texts, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED_LIST", crowded)
    rng = random.Random(1)
    base = [words(rng, 60).split() for _ in range(12)]
    texts = odd_texts + [" ".join(w if rng.random() > 0.02 else "zz" for w in rng.choice(base)) for _ in range(150)]

    def fingerprint(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and len(kept.columns) == 7


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(2)
    patterns = ["*.org/**", "a?b", "**", "x*/y**", "é/**", "ab" * 50 + "**", "*a*b*/"]
    texts = ["", "a.org/", "a.b.org/x", "a/x.org/", "acb", "a/b", "é/1", "ab" * 60] + [
        "".join(rng.choices("ab/x.y", k=rng.randint(0, 9))) for _ in range(300)]
    raw = [t.encode() for t in texts]
    lengths = np.array([len(r) for r in raw])
    found = url_filter.GlobAutomaton(patterns).matches(
        np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths, lengths)
    as_regex = lambda p: re.sub(r"\\\*\\\*|\\\*|\\\?", lambda m: {4: ".*", 2: "[^/]*"}[len(m[0])] if "*" in m[0] else "[^/]", re.escape(p))
    expected = [[bool(re.fullmatch(as_regex(p), t, re.S)) for p in patterns] for t in texts]
    assert found.tolist() == expected


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "HTTP://A.Org/x?q", "http://org", "http://notorg/", "https://m.example.org/es/1#t",
            "x://example.org/en/12", "http://" + "a" * 50_000 + ".org/"]
    rules = [url_filter.UrlRule("allow", "org"), url_filter.UrlRule("block", "example.org", "/es/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit(1))
    rows = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, "none").collect()}
    assert [rows[i][0] for i in range(9)] == [None, None, None, "org/", None, None, "example.org/es/", "org/", "org/"]
    assert rows[6][1] == "block" and rows[4][1] == "none"


def test_archives_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (3, None, None), (4, "http://a/4", "short"),
             (5, "u", "short"), (None, "u", long), (6, "u", "p\r\n\r\n" * 1000), (7, "u", long), (7, "u", long)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = fresh_dir(spark, "archives")
    index = warc.write_archives(df, folder)
    rows = warc.read_archives(index, folder).collect()
    assert len(rows) == len(pages)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload and r.payload.decode(), r.payload_bytes) for r in rows}
    assert got == {(1, "revisit", 7, None, 1200), (2, "revisit", 7, None, 1200), (3, "response", None, b"" and "", 0),
                   (4, "response", None, "short", 5), (5, "response", None, "short", 5),
                   (None, "response", None, long, 1200), (6, "response", None, "p\r\n\r\n" * 1000, 5000),
                   (7, "response", None, long, 1200)}
    assert warc.read_archives(index.where("page_id = 4"), folder).count() == 1
    assert warc.write_archives(df.limit(0), folder).count() == 0


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, odd_texts, vocabulary):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = odd_texts + ["It's 42% <|endoftext|> don't STOP!!! a\tb\x1cc", "日本語 e\u0301 ΟΔΟΣ İx", "x" * 5000]
    folder = fresh_dir(spark, "tokens")
    index = token_files.write_token_files(documents(spark, texts).repartition(4), folder, vocabulary, sequence=64)
    rows = sorted(token_files.read_token_files(index, folder).collect(), key=lambda r: r.doc_id)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_words_are_spelled_by_letter(odd_texts, monkeypatch):
    """Every text gets the tokenizer's ids, and no accented word is spelled by a call of its own."""
    spelled, byte_level = [], pre_tokenizers.ByteLevel

    class Noted:
        def __init__(self, **options):
            self.inner = byte_level(**options)

        def pre_tokenize_str(self, text):
            spelled.append(text)
            return self.inner.pre_tokenize_str(text)

    monkeypatch.setattr(pre_tokenizers, "ByteLevel", Noted)
    monkeypatch.setattr(token_files, "PART_BYTES", 500)
    rng, vocabulary = random.Random(6), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = "abcdeABCDE" * 3 + "".join(map(chr, range(0xC0, 0x100))) + "µªº'.,-!?)\u00a0\u0301İΣσß9\n"
    texts = odd_texts + [
        " ".join("".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    encode, kind = token_files.word_encoder(vocabulary)
    parts = list(token_files._text_parts(pa.array(texts)))
    tokenizer = Tokenizer.from_file(vocabulary)
    assert [np.frombuffer(ids, kind).tolist() for part in parts for ids in encode(part)] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert len(parts) > 10 and encode(pa.array([], pa.string())) == []
    assert max(map(len, spelled), default=0) <= 1


def test_mix_meets_every_budget(spark, odd_texts):
    rng = random.Random(3)
    texts = odd_texts + [words(rng, rng.randint(1, 80)) for _ in range(300)]
    docs = documents(spark, texts, ("b", None, "a", "b", "b", "c"))
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in ("a", "b", "c", None)}
    weights, targets, free = dict(zip(("a", "b", "c", None), (1, 2, 3, 1))), {}, {"a", "b", "c", None}
    while True:  # share what is left by weight until no source is above its limit
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            break
        targets |= {s: 3 * sizes[s] for s in above}
        free -= above
    targets |= share
    for source, size in sizes.items():
        mine = [r for r in rows if r.source == source]
        assert all(abs(r.target - targets[source]) < 1e-6 and r.source_size == size for r in mine)
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 0.5 and all(r.taken <= 3 * r.size for r in mine)
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_of_benchmark_items(spark, odd_texts):
    rng = random.Random(4)
    items = [words(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[10], edited[25] = "changed", "too"
    texts = odd_texts + [f"{words(rng, 50)} {items[0].upper()}! {words(rng, 50)}", " ".join(edited), words(rng, 400)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "a b")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.find_copies(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(10, 0), (11, 1)}
    assert (found[10, 0].score, found[10, 0].first_word, found[10, 0].last_word) == (1.0, 50, 89)
    assert 0.8 < found[11, 1].score < 1
    assert contamination.without_copies(documents(spark, texts), benchmark).count() == len(texts) - 2
    assert contamination.find_copies(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_every_copy_in_a_row_is_found(spark):
    rng = random.Random(10)
    item = words(rng, 40)
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    texts = [f"{words(rng, 50)} {item} {item} {item} {words(rng, 50)}"]
    found = contamination.find_copies(documents(spark, texts), benchmark).collect()
    assert [(r.score, r.first_word, r.last_word) for r in found] == [(1.0, 50, 89), (1.0, 90, 129), (1.0, 130, 169)]


def test_shared_passages_leave_the_later_document(spark, odd_texts):
    rng = random.Random(6)
    passage, other = f"{words(rng, 30)}.\n{words(rng, 30)}.\n", f"{words(rng, 40)}.\n"
    own = [f"{words(rng, 12)}.\n" for _ in range(8)]
    texts = [own[0] + passage + own[1], own[2] + passage + own[3], own[4] + other + passage, other + own[5] + passage,
             None, "", own[0] + own[6]]
    rows = line_dedup.remove_shared_passages(documents(spark, texts)).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == [
        texts[0], own[2] + own[3], own[4] + other, own[5], None, "", own[0] + own[6]]


def without_windows_of_earlier(texts, least=30):
    """Every text's words but those in a window of ``least`` words that an earlier text holds."""
    seen, kept = set(), []
    for split in map(str.split, texts):
        windows = [tuple(split[i : i + least]) for i in range(len(split) - least + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(least)}
        kept.append([w for i, w in enumerate(split) if i not in gone])
        seen.update(windows)
    return kept


def test_passages_are_found_wherever_sentences_break(spark):
    rng = random.Random(8)
    passage = f"{words(rng, 16)}. {words(rng, 22)}. {words(rng, 15)}"
    texts = [f"{words(rng, 9)} {passage} {words(rng, 9)}.", f"Own {passage} end."]
    pool = [words(rng, 90).split() for _ in range(4)]
    for _ in range(150):  # cuts of all lengths, so that many texts share parts of parts
        parts = [rng.choice(pool)[(a := rng.randrange(60)) : a + rng.randint(10, 60)] for _ in range(3)]
        texts.append(" ".join(chain.from_iterable([*p, *words(rng, rng.randint(0, 3)).split()] for p in parts)))
    rows = sorted(line_dedup.remove_shared_passages(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert rows[1].text == "Own end."
    assert [r.text.split() for r in rows] == without_windows_of_earlier(texts)


def test_passages_held_twice_or_moved_leave_the_later_document(spark):
    rng = random.Random(9)
    passage, heading, notice = (f"{words(rng, n)}.\n" for n in (40, 12, 14))
    own = [f"{words(rng, 12)}.\n" for _ in range(6)]
    twice, moved = f"{words(rng, 20)}.\n{words(rng, 20)}.\n", heading + notice + passage + own[0]
    texts = [twice + own[1] + twice, own[2] + twice + own[3], twice + own[4] + twice,
             moved, passage + heading + own[5] + notice]
    rows = line_dedup.remove_shared_passages(documents(spark, texts)).collect()
    assert [(r.text, r.removed_lines) for r in sorted(rows, key=lambda r: r.doc_id)] == [
        (texts[0], 0), (own[2] + own[3], 2), (own[4], 4), (moved, 0), (heading + own[5] + notice, 1)]


def test_toxicity_and_quality_on_held_out_rows(spark):
    rng = random.Random(7)
    common = words(rng, 300).split()
    bad = ["vilnag", "grumto", "skarf"]
    texts, labels = [], []
    for i in range(900):
        text = rng.choices(common, k=60)
        toxic, poor = i % 3 == 0, i % 5 == 1
        for _ in range(3 * toxic):
            text.insert(rng.randrange(60), rng.choice(bad))
        texts.append(" ".join(w + "!!" if poor else w for w in text))
        labels.append((i, int(toxic), 0 if poor else 1))
    docs = documents(spark, texts + [None, ""])
    table = spark.createDataFrame(labels, "doc_id bigint, toxic int, grade int")
    rows = toxicity.score_documents(docs, table).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(held) > 100 and np.mean([r.predicted == labels[r.doc_id][1] for r in held]) > 0.97
    hit = next(r for r in held if r.predicted)
    assert any(b in texts[hit.doc_id][s.begin : s.end] for s in hit.spans for b in bad)
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 900)
    graded = quality.grade_documents(docs, table, grades=2).collect()
    assert np.mean([r.selected == bool(labels[r.doc_id][2]) for r in graded if r.doc_id < 900]) > 0.97
    assert toxicity.score_documents(docs, table.limit(0)).where("predicted = 1").count() == 0


def test_pivot_orders_are_compared_with_many_queries_at_once():
    rng = np.random.default_rng(4)
    queries, orders = (np.array([rng.permutation(12)[:5] for _ in range(n)], np.int16) for n in (3, 40))
    place = lambda order, pivot: order.index(pivot) if pivot in order else len(order)
    shifts = [[sum(abs(place(q, p) - place(o, p)) for p in range(12)) for o in orders.tolist()] for q in queries.tolist()]
    assert vector_search.footrule(queries, orders, 12).tolist() == shifts


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(8)
    vectors = [v.tolist() for v in rng.normal(size=(1500, 16))]
    vectors[100:140] = [vectors[100]] * 40
    rows = list(enumerate(vectors)) + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    matrix, hits = np.array(vectors), 0
    for query in range(0, 1500, 100):
        apart = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(1500), apart))[:10].tolist()
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in mine] == list(range(1, 11))
        hits += len({v for _, v in mine} & set(best))
        if query == 100:
            assert [v for _, v in mine] == best
    assert hits >= 0.9 * 150
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0
