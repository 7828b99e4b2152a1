"""Dashboard, profile history and hashtag topics against plain Python over the stored tables."""

from collections import Counter, defaultdict
from itertools import groupby

from postlens.plans import activity_jobs
from postlens.sources.tables import read_table
from tests import reference as R


def decoded(spark, tables):
    for r in read_table(spark, tables, "topic_messages").collect():
        post = R.decode_post(None if r.value is None else bytes(r.value))
        if post is not None:
            yield r, post


def test_dashboard_counts_every_post_and_account_once_per_group(spark, tables):
    groups = defaultdict(lambda: [0, set(), set()])
    for r, post in decoded(spark, tables):
        day, lang = r.ts.date(), post["lang"]
        for key in (("day_lang", day, lang), ("day", day, None), ("lang", None, lang), ("all", None, None)):
            groups[key][0] += 1
            groups[key][1].add(post["id_str"])
            groups[key][2].add(post["username"])
    expected = {(*key, n, len(posts - {None}), len(accounts - {None})) for key, (n, posts, accounts) in groups.items()}
    got = activity_jobs.activity_dashboard(spark, tables).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_profile_history_has_a_version_for_every_change(spark, tables):
    by_account = defaultdict(list)
    for r, post in decoded(spark, tables):
        if post["username"] is not None:
            by_account[post["username"]].append(
                ((r.ts, r.topic, r.partition, r.offset), (post["location"], post["followers_count"])))
    expected = set()
    for name, rows in by_account.items():
        rows.sort(key=lambda row: row[0])
        runs = [(profile, list(run)) for profile, run in groupby(rows, key=lambda row: row[1])]
        starts = [run[0][0][0] for _, run in runs] + [None]
        for n, (profile, run) in enumerate(runs):
            expected.add((name, n + 1, *profile, len(run), starts[n], starts[n + 1]))
    got = activity_jobs.account_profile_history(spark, tables).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_hashtag_topics_rank_words_beyond_chance(spark, tables):
    stop = {r.word for r in read_table(spark, tables, "stop_words").collect()}
    words, tags = defaultdict(set), defaultdict(set)
    for r in read_table(spark, tables, "raw_statuses").collect():
        words[r.id_str] |= set(R.words(r.full_text, stop))
        for tag in (r.entities and r.entities.hashtags) or []:
            if tag and tag.text:
                tags[r.id_str].add(tag.text.lower())
    with_word = Counter(w for found in words.values() for w in found)
    with_tag = Counter(t for found in tags.values() for t in found)
    together = Counter((t, w) for status, found in tags.items() for t in found for w in words[status])
    scored = defaultdict(list)
    for (tag, word), n in together.items():
        excess = len(words) * n - with_tag[tag] * with_word[word]
        if excess > 0 and word not in R.words(tag, stop):
            scored[tag].append((-excess, word, n))
    expected = {(tag, rank, word, n, -order) for tag, found in scored.items()
                for rank, (order, word, n) in enumerate(sorted(found)[:10], 1)}
    got = activity_jobs.hashtag_topics(spark, tables).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
