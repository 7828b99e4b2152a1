"""Jobs over several post sources, trends, influence and sessions, against plain Python."""

import datetime as dt
import json
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.plans import consolidation_jobs, trend_jobs
from postlens.sources.tables import read_table
from tests import reference as R

COMPARED = ("username", "tweet", "location", "created_at", "retweet_count", "favorite_count", "followers_count", "lang")


def _topic(spark, tables):
    posts = [(r, R.decode_post(r.value and bytes(r.value))) for r in read_table(spark, tables, "topic_messages").collect()]
    return [(r, p) for r, p in posts if p is not None]


def _known_time(text):
    for form in ("%Y-%m-%d %H:%M:%S", "%a %b %d %H:%M:%S +0000 %Y"):
        try:
            return dt.datetime.strptime(text or "", form)
        except ValueError:
            pass
    return None


def test_reconciled_posts(spark, tables):
    sides = defaultdict(lambda: ([], []))
    for row in read_table(spark, tables, "tweets").collect():
        sides[row.id_str][0].append(row.asDict())
    for _, post in _topic(spark, tables):
        if post["id_str"] is not None:
            sides[post["id_str"]][1].append(post)
    expected = {}
    for post_id, (table, topic) in sides.items():
        differs = sorted(f for f in COMPARED if not {r[f] for r in table} & {r[f] for r in topic})
        expected[post_id] = (len(table), len(topic), differs if table and topic else None)
    got = consolidation_jobs.reconcile_topic_posts(spark, tables).collect()
    assert len(got) == len(expected)
    assert {r.id_str: (r.table_rows, r.topic_records, r.differs) for r in got} == expected


def test_compared_posts_keep_odd_rows_and_move_values_once(spark, tmp_path, written_plans):
    # Posts made up for the test: repeats, NULL ids and fields, versions and a broken record.
    fields = ("id_str", *COMPARED)
    post = lambda post_id, tweet="hi", likes=1, lang="en": (post_id, "ann", tweet, None, "2026-03-20 16:24:02", 5, likes, 7, lang)
    schema = ", ".join(f"{f} {'bigint' if f in R.COUNTS else 'string'}" for f in fields)
    in_table = [post("1"), post("1"), post("2", None, 3), post("2", "b", 4), post("3"), post(None), post("5", "", lang=None)]
    in_topic = [post("1"), post("2", "c", 4), post("2", None, 9, "es"), post("4"), post("4"), post(None), post("5", None, lang="")]
    records = [(json.dumps(dict(zip(fields, p))).encode(),) for p in in_topic] + [(b"{broken",), (None,)]
    table, topic = spark.createDataFrame(in_table, schema), spark.createDataFrame(records, "value binary")
    consolidation_jobs.compare_posts(table, topic).write.parquet(f"{tmp_path}/compared")
    got = {tuple(r[:3]): r.differs for r in spark.read.parquet(f"{tmp_path}/compared").collect()}
    assert got == {("1", 2, 1): [], ("2", 2, 2): [], ("3", 1, 0): None, ("4", 0, 2): None, ("5", 1, 1): ["lang", "tweet"]}
    # Field values are dealt out once; after that only figures per post.
    assert written_plans[0].count("Exchange hashpartitioning") == 2


def test_consolidated_posts(spark, tables):
    records = defaultdict(list)
    for row in read_table(spark, tables, "tweets").collect():
        records[row.id_str].append(("table", row.asDict()))
    for _, post in _topic(spark, tables):
        records[post["id_str"]].append(("topic", post))
    for row in read_table(spark, tables, "archive_lines").collect():
        post = R.decode_post(row.line.encode())
        if post is not None:
            records[post["id_str"]].append(("archive", post))
    for s in read_table(spark, tables, "raw_statuses").collect():
        user = s.user.asDict() if s.user else {}
        records[s.id_str].append(("api", {
            "id_str": s.id_str, "username": user.get("name"), "tweet": s.full_text, "location": user.get("location"),
            "lang": s.lang, "coordinates": None, "created_at": None, "retweet_count": s.retweet_count,
            "favorite_count": s.favorite_count, "followers_count": user.get("followers_count")}))
    records.pop(None, None)
    got = consolidation_jobs.consolidate_posts(spark, tables).collect()
    assert len(got) == len(records)
    for row in got:
        mine = records[row.id_str]
        assert (row.records, row.sources) == (len(mine), sorted({source for source, _ in mine}))
        for count in R.COUNTS:
            assert row[count] == max((p[count] for _, p in mine if p[count] is not None), default=None)
        assert row.created_at == min(filter(None, (_known_time(p["created_at"]) for _, p in mine)), default=None)
        most = max(-1 if p["retweet_count"] is None else p["retweet_count"] for _, p in mine)
        texts = ("username", "tweet", "location", "lang")
        best = [tuple(p[t] for t in texts) for _, p in mine if (-1 if p["retweet_count"] is None else p["retweet_count"]) == most]
        assert tuple(row[t] for t in texts) in best


def test_trending_words(spark, tables):
    stop = {r.word for r in read_table(spark, tables, "stop_words").collect()}
    stamp = read_table(spark, tables, "topic_messages").select("partition", "offset", F.unix_seconds("ts").alias("s"))
    days = {(r.partition, r.offset): r.s // 86400 for r in stamp.collect()}
    daily, first = defaultdict(Counter), None
    for record, post in _topic(spark, tables):
        day = days[record.partition, record.offset]
        first = day if first is None else min(first, day)
        daily[day].update(R.words(post["tweet"], stop))
    expected = []
    for day in [d for d in daily if d >= first + 7]:
        before = Counter()
        for d in range(day - 7, day):
            before.update(daily.get(d, {}))
        rising = sorted((before[w] - 7 * n, w, n) for w, n in daily[day].items() if 7 * n > before[w])
        expected += [(dt.date(1970, 1, 1) + dt.timedelta(day), k, w, n, before[w])
                     for k, (_, w, n) in enumerate(rising[:10], 1)]
    assert sorted(map(tuple, trend_jobs.trending_words(spark, tables).collect())) == sorted(expected)


def test_account_influence_solves_the_equations(spark, small_tables):
    posts, accounts = defaultdict(set), set()
    for row in read_table(spark, small_tables, "tweets").where("username is not null").collect():
        author = row.username.lower()
        accounts.add(author)
        for handle in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_.]+)", row.tweet or ""):
            if handle := handle.rstrip(".").lower():
                accounts.add(handle)
                if handle != author:
                    posts[author, handle].add(row.id_str)
    place = {a: n for n, a in enumerate(sorted(accounts))}
    weights = np.zeros((len(place), len(place)))
    for (author, handle), ids in posts.items():
        weights[place[handle], place[author]] = len(ids)
    out = weights.sum(axis=0)
    flow = np.where(out > 0, weights / np.maximum(out, 1), 1 / len(place))
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * flow, np.full(len(place), 0.15 / len(place)))
    got = trend_jobs.account_influence(spark, small_tables).collect()
    assert {r.account for r in got} == accounts
    assert sum(r.score for r in got) == pytest.approx(1)
    for row in got:
        assert row.score == pytest.approx(exact[place[row.account]], rel=1e-4)
        assert row.mentioned_by == (weights[place[row.account]] > 0).sum()


def test_influence_broadcasts_nothing(spark, tmp_path, written_plans):
    links = [("ann", "bob", 1), ("bob", "cid", 2), ("bob", "ann", 1)]
    spark.createDataFrame(links, "source string, target string, weight bigint").write.parquet(f"{tmp_path}/links")
    accounts = spark.createDataFrame([("ann",), ("bob",), ("cid",)], "account string")
    scores = trend_jobs.influence(accounts, spark.read.parquet(f"{tmp_path}/links"))
    scores.write.parquet(f"{tmp_path}/scores")
    assert any("SortMergeJoin" in plan for plan in written_plans)
    assert not [plan for plan in written_plans if "Broadcast" in plan]



def _sessions(rows):
    """Sessions of (username, seconds, id_str) rows."""
    by_user = defaultdict(list)
    for user, at, post in rows:
        by_user[user].append((at, post))
    found = []
    for user, records in by_user.items():
        run = []
        for at, post in sorted(records, key=lambda r: r[0]):
            if run and at - run[-1][0] > 3_600_000_000:
                found.append((user, run))
                run = []
            run.append((at, post))
        found.append((user, run))
    return sorted((u, r[0][0], r[-1][0], len(r), len({p for _, p in r if p is not None})) for u, r in found)


def _stored(sessions):
    micros = [F.unix_micros(c) for c in ("session_start", "session_end")]
    return sorted(map(tuple, sessions.select("username", *micros, "records", "posts").collect()))
