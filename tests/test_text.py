"""The cleaner, tokenizer and word counts against a plain-Python statement of them."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators import words
from postlens.plans import sketch_jobs, text_jobs
from postlens.sources.tables import read_table
from tests import reference as R

# Hand-worked cleaner cases; the inputs are made up for the test.
VECTORS = [
    ("plain lower text", "plain lower text"),
    ("http://a.fr/voilà" + "tout\\", "urltout"),
    ("RT @ann: New song https://t.co/x1 #Music", "user new song url music"),
    ("PARTY art", "pay art"),
    ("Top 10 of 2024", "top 1 of 2 24"),
    ("Don't stop", "don t stop"),
    ("café niño", "caf nio"),
    ("привет ёж", ""),
    ("bob@example.com wrote", "bobuser wrote"),
    ("see www.a.org, HTTP://B.ORG", "see url http b org"),
    ("http://a.fr/voilàtout", "urltout"),
    ("a_b  c-d", "a b c d"),
    ("@ alone", "alone"),
    ("!!!", ""),
    ("one\\ntwo", "one two"),
    ("caf\\u00e9 \\x41", "caf a"),
    ("hi \\ud83d\\ude00x y", "hi x y"),
    ("broken\\", "broken"),
    (None, None),
]


def test_cleaner_vectors(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(VECTORS)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", T.clean_text(F.col("t")).alias("c")).collect()}
    for i, (_, expected) in enumerate(VECTORS):
        assert got[i] == expected, VECTORS[i]


def test_only_listed_escapes_are_decoded(spark):
    # Texts made up for this test, with the result written out by hand.
    cases = {
        r"a\nb\tc\\d\'e\"f": "a\nb\tc\\d'e\"f",
        r"\101\60x\7\1234\777": "A0x\x07S4\u01ff",
        r"\x41\u00e9\U0001F600\u20AC": "A\u00e9\U0001f600\u20ac",
        r"foo\alpha \b\f\r\v\N{DASH}\q\8": r"foo\alpha \b\f\r\v\N{DASH}\q\8",
        r"\\n \\\n": "\\n \\\n",
        r"\ud83d\ude00": "\ufffd\ufffd",
        "end\\": "end\\",
        r"\n\x4": r"\n\x4",
        r"\t\u12": r"\t\u12",
        r"\t\U00110000": r"\t\U00110000",
        r"\\U00110000": r"\U00110000",
        "é\\n": "\u00c3\u00a9\n",
        "line\\\nbreak": "line\\\nbreak",
        "plain é": "plain \u00c3\u00a9",
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.u for r in df.select("t", T.unescape(F.col("t")).alias("u")).collect()} == cases
    plan = df.select(T.clean_text(F.col("t")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert df.where(F.col("t").startswith("foo")).select(T.clean_text(F.col("t"))).first()[0].startswith("foo alpha")


def test_escaped_surrogates_become_replacement_characters(spark):
    df = spark.createDataFrame([("x\\ud83dy",)], "t string")
    assert df.select(T.unescape(F.col("t"))).first()[0] == "x�y"


def test_clean_and_audit_match_reference(spark, tables):
    posts = read_table(spark, tables, "tweets").select("id_str", "tweet").collect()
    audit = text_jobs.text_clean_audit(spark, tables).collect()
    assert len(audit) == len(posts)
    for row in audit:
        expected = R.clean_steps(row.tweet)
        got = [row[s] for s in R.STEPS]
        assert got == expected, row.tweet
    cleaned = text_jobs.text_clean(spark, tables)
    assert sorted((r.id_str, r.clean_text or "") for r in cleaned.collect()) == sorted(
        (r.id_str, R.clean(r.tweet) or "") for r in posts
    )


def test_audit_laws(spark, tables):
    rows = text_jobs.text_clean_audit(spark, tables).collect()
    for r in rows:
        if r.s8_clean is not None:
            assert all(c in "abcdefghijklmnopqrstuvwxyz123456789 " for c in r.s8_clean)
            assert "  " not in r.s8_clean and r.s8_clean == r.s8_clean.strip()
            assert all(ord(c) < 128 for c in r.s3_ascii)


def _stop(spark, tables):
    return {r.word for r in read_table(spark, tables, "stop_words").collect()}


def test_word_count_matches_reference(spark, tables):
    texts = [r.tweet for r in read_table(spark, tables, "tweets").select("tweet").collect()]
    expected = R.word_counts(texts, _stop(spark, tables))
    got = {r.word: r.number for r in text_jobs.word_count(spark, tables).collect()}
    assert got == dict(expected)


def test_word_count_by_lang_sums_to_word_count(spark, tables):
    by_lang = text_jobs.word_count_by_lang(spark, tables)
    summed = {r.word: r.n for r in by_lang.groupBy("word").agg(F.sum("number").alias("n")).collect()}
    total = {r.word: r.number for r in text_jobs.word_count(spark, tables).collect()}
    assert summed == total


def test_top_words_per_lang(spark, tables):
    rows = read_table(spark, tables, "tweets").select("lang", "tweet").collect()
    stop = _stop(spark, tables)
    per_lang = {}
    for r in rows:
        per_lang.setdefault(r.lang, []).append(r.tweet)
    expected = set()
    for lang, texts in per_lang.items():
        ranked = sorted(R.word_counts(texts, stop).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected |= {(lang, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {(r.lang, r.rank, r.word, r.number) for r in text_jobs.top_words_per_lang(spark, tables).collect()}
    assert got == expected


def test_bigrams(spark, tables):
    texts = [r.tweet for r in read_table(spark, tables, "tweets").select("tweet").collect()]
    expected = {}
    for t in texts:
        c = R.clean(t)
        ws = c.split(" ") if c else []
        ws = [w for w in ws if w]
        for a, b in zip(ws, ws[1:]):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r.first, r.second): r.number for r in text_jobs.bigram_count(spark, tables).collect()}
    assert got == expected


def test_bigrams_clean_each_text_once(spark, tmp_path, written_plans):
    texts = ["to be or not to be", "to be or not to be", "To  be!", "alone", "", "!!!", None, "a\\nb"]
    posts = spark.createDataFrame([(t,) for t in texts], "tweet string")
    words.count_bigrams(posts, "tweet").write.parquet(f"{tmp_path}/pairs")
    got = {(r.first, r.second): r.number for r in spark.read.parquet(f"{tmp_path}/pairs").collect()}
    assert got == {("to", "be"): 5, ("be", "or"): 2, ("or", "not"): 2, ("not", "to"): 2, ("a", "b"): 1}
    assert written_plans[0].count(T.SEPARATOR_PATTERN) == 1


def test_document_frequency(spark, tables):
    stop, number, posts = _stop(spark, tables), Counter(), defaultdict(set)
    for r in read_table(spark, tables, "tweets").select("id_str", "tweet").collect():
        for word in R.words(r.tweet, stop):
            number[word] += 1
            posts[word].add(r.id_str)
    got = {r.word: (r.posts, r.number) for r in text_jobs.document_frequency(spark, tables).collect()}
    assert got == {word: (len(posts[word]), n) for word, n in number.items()}


def test_clean_stats(spark, tables):
    stop, expected = _stop(spark, tables), defaultdict(lambda: [0] * 5)
    for r in read_table(spark, tables, "tweets").select("lang", "tweet").collect():
        cleaned = R.clean(r.tweet)
        figures = (1, r.tweet is None, cleaned == "", len((cleaned or "").split()), len(R.words(r.tweet, stop)))
        expected[r.lang] = [a + b for a, b in zip(expected[r.lang], figures)]
    got = {r.lang: [r.posts, r.null_text, r.empty_clean, r.tokens, r.kept_words]
           for r in text_jobs.text_clean_stats(spark, tables).collect()}
    assert got == expected


def test_user_top_words(spark, tables):
    rows = read_table(spark, tables, "tweets").select("username", "tweet").collect()
    stop = _stop(spark, tables)
    per_user = {}
    for r in rows:
        if r.username is not None:
            per_user.setdefault(r.username, []).append(r.tweet)
    expected = set()
    for u, texts in per_user.items():
        ranked = sorted(R.word_counts(texts, stop).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        expected |= {(u, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {(r.username, r.rank, r.word, r.number) for r in text_jobs.user_top_words(spark, tables).collect()}
    assert got == expected


def test_whole_word_keyword(spark):
    # Made-up post texts for the keyword matcher.
    rows = [("Music!",), ("#music",), ("musical",), ("música",), ("MUSIC_",), ("x music y",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(T.contains_whole_word(F.col("t"), "music")).collect()]
    assert got == [True, True, False, False, False, True, False]


def test_sketch_estimates_within_bounds(spark, tables):
    by_lang = text_jobs.word_count_by_lang(spark, tables).collect()
    exact = {}
    for r in by_lang:
        exact[r.lang] = exact.get(r.lang, 0) + 1
    est = {r.lang: r.distinct_words for r in sketch_jobs.approx_distinct_words_per_lang(spark, tables).collect()}
    assert set(est) == set(exact)
    for lang, n in exact.items():
        assert abs(est[lang] - n) <= 0.05 * n
    wc = {r.word: r.number for r in text_jobs.word_count(spark, tables).collect()}
    total = sum(wc.values())
    top = sketch_jobs.approx_top_words(spark, tables).collect()
    assert len({r.word for r in top}) == len(top) == min(100, len(wc))
    for r in top:
        assert abs(r.number - wc[r.word]) <= 0.001 * total
    hundredth = sorted(wc.values(), reverse=True)[min(100, len(wc)) - 1]
    listed = {r.word for r in top}
    assert all(w in listed for w, n in wc.items() if n > hundredth + 0.002 * total)


def test_follower_quantiles_within_rank_error(spark, tables):
    rows = read_table(spark, tables, "tweets").select("lang", "followers_count").collect()
    groups = {}
    for r in rows:
        if r.followers_count is not None:
            groups.setdefault(r.lang, []).append(r.followers_count)
    est = {r.lang: r for r in sketch_jobs.approx_follower_quantiles(spark, tables).collect()}
    assert set(est) == set(groups)
    for lang, values in groups.items():
        values.sort()
        n = len(values)
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = est[lang][name]
            ranks = [i for i, x in enumerate(values) if x == v]
            # Within 1% of the group size in rank, or the nearest rank when 1% is below
            # half a position (no stored value can be closer than that).
            assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= max(0.01 * n, 0.5) + 1e-9
