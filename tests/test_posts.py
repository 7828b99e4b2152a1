"""Post, status, revenue and table-basics jobs against plain-Python references."""

import glob
import json
import math
import re
from collections import Counter

from postlens.plans import post_jobs as P
from postlens.plans import revenue_jobs, table_jobs
from postlens.session import checkpoint_root
from postlens.sources.tables import read_table
from postlens.sources.topic import read_topic
from tests import reference as R


def _rows(spark, tables, name):
    return read_table(spark, tables, name).collect()


def test_dedup_posts_picks_most_advanced(spark, tables):
    rows = _rows(spark, tables, "tweets")
    groups = {}
    for r in rows:
        groups.setdefault(r.id_str, []).append(r.asDict())
    got = P.dedup_posts(spark, tables).collect()
    assert len(got) == len(groups)

    def rank(d):
        return (d["retweet_count"] is not None, d["retweet_count"] or 0,
                d["favorite_count"] is not None, d["favorite_count"] or 0)

    for g in got:
        d = g.asDict()
        versions = groups[g.id_str]
        assert d["versions"] == len(versions)
        best = max(rank(v) for v in versions)
        whole = {k: d[k] for k in R.KEYS}
        assert whole in [{k: v[k] for k in R.KEYS} for v in versions if rank(v) == best]


def test_user_activity_law_and_retweets(spark, tables):
    rows = [r for r in _rows(spark, tables, "tweets") if r.username is not None]
    got = {r.username: r for r in P.user_activity(spark, tables).collect()}
    per = {}
    for r in rows:
        per.setdefault(r.username, []).append(r)
    assert set(got) == set(per)
    for u, rs in per.items():
        best = {}
        for r in rs:
            if r.retweet_count is not None:
                best[r.id_str] = max(best.get(r.id_str, r.retweet_count), r.retweet_count)
        g = got[u]
        assert (g.rows, g.posts, g.langs, g.retweets) == (
            len(rs), len({r.id_str for r in rs}), len({r.lang for r in rs if r.lang is not None}), sum(best.values()))


def test_mentions(spark, tables):
    pat = re.compile(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_.]+)")
    expected = Counter()
    for r in _rows(spark, tables, "tweets"):
        for h in pat.findall(r.tweet or ""):
            h = h.rstrip(".").lower()
            if h:
                expected[h] += 1
    assert {r.handle: r.mentions for r in P.mention_counts(spark, tables).collect()} == dict(expected)


def test_user_mention_graph(spark, tables):
    pat = re.compile(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_.]+)")
    mentions, posts = Counter(), {}
    for r in _rows(spark, tables, "tweets"):
        if r.username is None:
            continue
        for h in pat.findall(r.tweet or ""):
            h = h.rstrip(".").lower()
            if h:
                mentions[(r.username, h)] += 1
                posts.setdefault((r.username, h), set()).add(r.id_str)
    got = {(r.username, r.handle): (r.mentions, r.posts) for r in P.user_mention_graph(spark, tables).collect()}
    assert got == {k: (n, len(posts[k])) for k, n in mentions.items()}


def _coords(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if isinstance(v, dict):
        v = v.get("coordinates")
    if isinstance(v, list) and len(v) == 2 and all(
        isinstance(x, (int, float)) and not isinstance(x, bool) for x in v
    ):
        return float(v[0]), float(v[1])
    return None


def test_post_coordinates(spark, tables):
    expected = Counter()
    for r in _rows(spark, tables, "tweets"):
        c = _coords(r.coordinates)
        if c is not None:
            expected[(r.id_str, c)] += 1
    got = Counter((r.id_str, (r.lon, r.lat)) for r in P.post_coordinates(spark, tables).collect())
    assert got == expected


def test_encode_round_trip_and_hashtags(spark, tables):
    rows = {}
    for r in _rows(spark, tables, "tweets"):
        rows.setdefault(r.id_str, []).append({k: r[k] for k in R.KEYS})
    for r in P.encode_posts_json(spark, tables).collect():
        assert json.loads(r.doc) in rows[r.id_str]
    statuses = _rows(spark, tables, "raw_statuses")
    got = [r.hashtags for r in P.status_hashtags(spark, tables).collect()]
    exp = [None if s.entities is None or s.entities.hashtags is None else [h.text if h else None for h in s.entities.hashtags] for s in statuses]
    assert sorted(map(repr, got)) == sorted(map(repr, exp))


def test_sample_is_repeatable_and_bounded(spark, tables):
    a = P.sample_posts(spark, tables).collect()
    b = P.sample_posts(spark, tables).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    all_rows = Counter(tuple(r) for r in read_table(spark, tables, "tweets").select(*R.KEYS).collect())
    n = sum(all_rows.values())
    assert abs(len(a) - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5
    picked = Counter(tuple(r) for r in a)
    assert all(picked[k] <= all_rows[k] for k in picked)


def test_publish_api_statuses(spark, tables):
    word = re.compile(r"(?<![^\W_])music(?![^\W_])", re.IGNORECASE)
    matches, statuses = {}, _rows(spark, tables, "raw_statuses")
    for s in statuses:
        if s.lang == "en" and s.full_text and word.search(s.full_text):
            matches[s.id_str] = s
    top = sorted(matches, key=lambda i: -int(i))[:100]
    earlier = set(glob.glob(f"{checkpoint_root(spark)}/api_posts_topic-*".removeprefix("file:")))
    got = P.publish_api_statuses(spark, tables).collect()
    assert [r.id_str for r in sorted(got, key=lambda r: r.position)] == top
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(1, len(top) + 1))
    (topic,) = set(glob.glob(f"{checkpoint_root(spark)}/api_posts_topic-*".removeprefix("file:"))) - earlier
    messages = read_topic(spark, topic).collect()
    assert all(m.key is None and m.topic == "posts_raw" for m in messages)
    published = sorted((json.loads(m.value.decode()) for m in messages), key=lambda post: -int(post["id_str"]))
    returned = [r.asDict() for r in sorted(got, key=lambda r: r.position)]
    assert published == [{k: v for k, v in row.items() if k != "position"} for row in returned]
    for post in published:
        versions = [s for s in statuses if s.id_str == post["id_str"]]
        assert any(
            (post["tweet"], post["retweet_count"], post["favorite_count"], post["lang"], post["username"],
             post["location"], post["followers_count"])
            == (s.full_text, s.retweet_count, s.favorite_count, s.lang, *(s.user or (None, None, None)))
            for s in versions)


def test_revenue_vectorized_map_and_top(spark, tables):
    rows = _rows(spark, tables, "revenue_entries")
    got = Counter(tuple(r) for r in revenue_jobs.revenue_vectorized_map(spark, tables).collect())
    assert got == Counter((r.name, None if r.revenue is None else r.revenue * 10) for r in rows)


def test_sequences_and_declared_tables(spark, tables):
    n = read_table(spark, tables, "ticks").count()
    ids = sorted(r.id for r in table_jobs.sequence_insert(spark, tables).collect())
    assert ids == list(range(2, n + 2))
    again = {r.id: r.data for r in table_jobs.sequence_insert(spark, tables).collect()}
    first = {r.id: r.data for r in table_jobs.sequence_insert(spark, tables).collect()}
    assert again == first and all(v is not None for v in first.values())
    shape = table_jobs.tweet_table_shape(spark, tables).collect()
    assert [r.column_name for r in sorted(shape, key=lambda r: r.position)] == list(R.KEYS)
    assert {r.row_count for r in shape} == {read_table(spark, tables, "tweets").count()}
    assert {r.data_type for r in shape} == {"string", "bigint"}


def test_table_declared_from_a_descriptor_reads_back(spark, tables):
    from postlens.sources.tables import declare_table_from_descriptor, table_path

    declared = declare_table_from_descriptor(
        spark, "ticks_from_descriptor", "parquet",
        "tick_id BIGINT, id BIGINT, data TINYINT, emitted_at TIMESTAMP",
        {"path": table_path(tables, "ticks")},
    )
    assert spark.table("ticks_from_descriptor").count() == declared.count()
    assert sorted(declared.collect()) == sorted(read_table(spark, tables, "ticks").collect())


def test_post_metrics_describe_matches_pandas(spark, tables):
    import math

    import pandas as pd

    pdf = read_table(spark, tables, "tweets").select(
        "retweet_count", "favorite_count", "followers_count").toPandas()
    got = {r.column: r for r in P.post_metrics_describe(spark, tables).collect()}
    assert set(got) == {"retweet_count", "favorite_count", "followers_count"}

    def close(a, b):
        if b is None:
            return a is None
        return a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

    for c, r in got.items():
        s = pdf[c].dropna().astype(float)
        assert r["count"] == len(s)
        expected = {
            "mean": s.mean(), "std": s.std(ddof=1) if len(s) >= 2 else None, "min": s.min(), "max": s.max(),
            "p25": s.quantile(0.25), "p50": s.quantile(0.5), "p75": s.quantile(0.75),
        }
        for name, value in expected.items():
            value = None if value is None or pd.isna(value) else float(value)
            assert close(r[name], value), (c, name, r[name], value)


def test_describe_of_an_empty_column(spark):
    from postlens.operators.profile import describe

    df = spark.createDataFrame([(None, 1), (None, 4)], "a bigint, b bigint")
    got = {r.column: r for r in describe(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 0
    assert all(got["a"][k] is None for k in ("mean", "std", "min", "p25", "p50", "p75", "max"))
    assert (got["b"]["count"], got["b"]["p50"], got["b"]["std"]) == (2, 2.5, math.sqrt(4.5))
