"""Batch jobs over the landed posts (``tweets``) and the fetched API statuses.

Post ids repeat (re-fetched and re-sent posts), and one account can write a large share
of all rows; every per-post and per-account result is therefore built from partial
aggregates that Spark combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import API_FIELDS, POST_FIELDS, encode_json, parse_coordinates
from postlens.functions.text import NON_SPACE, contains_whole_word, mentioned_handles
from postlens.operators.profile import describe
from postlens.operators.ranking import head_rows, top_k_per_group
from postlens.operators.rows import select_where
from postlens.session import fresh_dir, spread_for_row_work
from postlens.sources.tables import read_table
from postlens.sources.topic import to_messages, write_messages

USER_POST_LANGS_SQL = """
SELECT username, lang, COUNT(DISTINCT id_str) AS posts
FROM tweets WHERE username IS NOT NULL GROUP BY username, lang
"""

URL_SHARE_BY_LANG_SQL = """
SELECT lang, COUNT(*) AS posts, COUNT(*) FILTER (WHERE has_url) AS with_url,
       COUNT(*) FILTER (WHERE has_url) / COUNT(*) AS share
FROM (SELECT lang, regexp_matches(tweet, '(www\\.|https?://)[^ \\t\\n\\x0b\\f\\r\\x1c-\\x1f\\x85\\xa0]') AS has_url
      FROM tweets)
GROUP BY lang
"""

USER_ACTIVITY_SQL = """
WITH p AS (
  SELECT username, id_str, COUNT(*) AS n, MAX(retweet_count) AS rt, MAX(followers_count) AS mf
  FROM tweets WHERE username IS NOT NULL GROUP BY username, id_str),
l AS (SELECT username, COUNT(DISTINCT lang) AS langs FROM tweets WHERE username IS NOT NULL GROUP BY username)
SELECT p.username, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS posts, l.langs, MAX(mf) AS max_followers,
       CAST(COALESCE(SUM(rt), 0) AS BIGINT) AS retweets
FROM p JOIN l USING (username) GROUP BY p.username, l.langs
"""

HASHTAG_COUNTS_SQL = """
SELECT lower(h.text) AS tag, COUNT(DISTINCT id_str) AS statuses
FROM (SELECT id_str, unnest(entities.hashtags) AS h FROM raw_statuses)
WHERE h.text IS NOT NULL AND h.text <> '' GROUP BY lower(h.text)
"""

SEARCH_POSTS_SQL = """
SELECT id_str, CAST(row_number() OVER (ORDER BY CAST(id_str AS DECIMAL(38,0)) DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT id_str FROM tweets
      WHERE lang = 'en' AND regexp_matches(tweet, '(?i)(^|[^\\pL\\pN_])music([^\\pL\\pN_]|$)'))
ORDER BY CAST(id_str AS DECIMAL(38,0)) DESC LIMIT 100
"""

FLATTEN_STATUSES_SQL = """
SELECT id_str, "user".name AS username, full_text AS tweet, "user".location AS location,
       retweet_count, favorite_count, "user".followers_count AS followers_count, lang
FROM raw_statuses
"""

RETWEET_LEADERS_SQL = """
SELECT lang, CAST(rank AS INTEGER) AS rank, id_str, retweet_count FROM (
  SELECT lang, id_str, retweet_count,
         row_number() OVER (PARTITION BY lang
                            ORDER BY retweet_count DESC, CAST(id_str AS DECIMAL(38,0)) DESC) AS rank
  FROM (SELECT lang, id_str, MAX(retweet_count) AS retweet_count FROM tweets
        GROUP BY lang, id_str HAVING MAX(retweet_count) IS NOT NULL) p
) r WHERE rank <= 10
"""


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def _posts_for_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Jobs that run regular expressions or JSON parsing over every post spread the rows
    # over all cores when the scan yields fewer splits than that.
    return spread_for_row_work(_posts(spark, tables_dir))


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_statuses")


def post_number(id_str: Column) -> Column:
    """A post id read as a number, for newest-first ordering."""
    return id_str.cast("decimal(38,0)")


def most_advanced(posts: DataFrame, key: str = "id_str") -> DataFrame:
    """One row per ``key``: its row count (``versions``) and the whole row with the
    greatest retweet_count, then favorite_count (NULL below every number)."""
    rank = F.struct(
        F.col("retweet_count").isNotNull(),
        F.col("retweet_count"),
        F.col("favorite_count").isNotNull(),
        F.col("favorite_count"),
    )
    others = [c for c in posts.columns if c != key]
    best = posts.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.max_by(F.struct(*others), rank).alias("_row")
    )
    return best.select(key, "versions", "_row.*")


def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its most advanced version and how many rows it had."""
    return most_advanced(_posts(spark, tables_dir).select(*POST_FIELDS)).select("id_str", "versions", *POST_FIELDS[1:])


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: rows, distinct posts, languages, top follower count and retweets
    (each post's largest retweet_count, summed over its distinct posts)."""
    posts = _posts(spark, tables_dir).where(F.col("username").isNotNull())
    per_post = posts.groupBy("username", "id_str").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("retweet_count").alias("rt"),
        F.max("followers_count").alias("mf"),
    )
    per_user = per_post.groupBy("username").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        F.max("mf").alias("max_followers"),
        F.coalesce(F.sum("rt"), F.lit(0)).cast("bigint").alias("retweets"),
    )
    langs = (
        posts.where(F.col("lang").isNotNull())
        .select("username", "lang")
        .distinct()
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("langs"))
    )
    return per_user.join(langs, "username", "left").select(
        "username", "rows", "posts", F.coalesce("langs", F.lit(0)).alias("langs"), "max_followers", "retweets"
    )


def retweet_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted posts of each language (newest first on ties)."""
    posts = _posts(spark, tables_dir)
    per_post = (
        posts.groupBy("lang", "id_str")
        .agg(F.max("retweet_count").alias("retweet_count"))
        .where(F.col("retweet_count").isNotNull())
    )
    ranked = top_k_per_group(
        per_post, ["lang"], [F.desc("retweet_count"), post_number(F.col("id_str")).desc()], k
    )
    return ranked.select("lang", F.col("rank").cast("int"), "id_str", "retweet_count")


def post_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of every post whose coordinates text parses."""
    parsed = _posts_for_text(spark, tables_dir).select("id_str", parse_coordinates(F.col("coordinates")).alias("c"))
    return select_where(parsed, F.col("c").isNotNull(), ["id_str", "c.lon", "c.lat"])


def post_metrics_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the posts' count columns."""
    return describe(_posts(spark, tables_dir), ["retweet_count", "favorite_count", "followers_count"])


def sample_posts(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of post rows: each row, repeats included, is kept
    independently with probability ``fraction``.  The draw is a hash of the seed and the
    row's place in its file, so it does not depend on how the scan is split."""
    posts = read_table(spark, tables_dir, "tweets")
    place = F.xxhash64(F.lit(seed), F.element_at(F.split("_metadata.file_path", "/"), -1), "_metadata.row_index")
    return posts.where(F.pmod(place, F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))).select(*POST_FIELDS)


def user_post_langs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per account and language (NULL language is one group)."""
    posts = _posts(spark, tables_dir).where(F.col("username").isNotNull())
    pairs = posts.select("username", "lang", "id_str").distinct()
    return pairs.groupBy("username", "lang").agg(F.count(F.lit(1)).alias("posts"))


def url_share_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: rows, rows carrying a link and their share."""
    has_url = F.coalesce(F.col("tweet").rlike(r"(?:www\.|https?://)" + NON_SPACE), F.lit(False))
    counted = _posts_for_text(spark, tables_dir).groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(has_url).alias("with_url")
    )
    return counted.withColumn("share", F.col("with_url") / F.col("posts"))


# A mention: '@' not preceded by an ASCII letter, digit or underscore, then a handle.
def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each mentioned handle (trailing dots removed, lower-cased)."""
    handles = _posts_for_text(spark, tables_dir).select(F.explode(mentioned_handles(F.col("tweet"))).alias("handle"))
    return handles.groupBy("handle").agg(F.count(F.lit(1)).alias("mentions"))


def mention_graph(posts: DataFrame) -> DataFrame:
    """Who mentions whom: per (author, mentioned handle), the mentions and the distinct
    posts holding them.  Rows without an author are left out.

    Occurrences are reduced per (author, handle, post) before the distinct-post count,
    so a very active author's pairs are pre-aggregated on every task.
    """
    pairs = posts.where(F.col("username").isNotNull()).select(
        "username", "id_str", F.explode(mentioned_handles(F.col("tweet"))).alias("handle")
    )
    per_post = pairs.groupBy("username", "handle", "id_str").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("username", "handle").agg(
        F.sum("n").cast("bigint").alias("mentions"), F.count("id_str").alias("posts")
    )


def user_mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (author, mentioned handle) pairs over the posts table."""
    return mention_graph(_posts_for_text(spark, tables_dir))


def search_posts(
    spark: SparkSession, tables_dir: str, keyword: str = "music", lang: str = "en", n: int = 100
) -> DataFrame:
    """The newest ``n`` post ids with ``keyword`` as a whole word in language ``lang``."""
    posts = _posts(spark, tables_dir)
    ids = posts.where((F.col("lang") == F.lit(lang)) & contains_whole_word(F.col("tweet"), keyword)).select("id_str").distinct()
    top = head_rows(ids, [post_number(F.col("id_str")).desc()], n, "position")
    return top.select("id_str", (F.col("position") + 1).cast("int").alias("position"))


def encode_posts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post row as a JSON document of its ten fields (NULL written as null)."""
    return _posts(spark, tables_dir).select("id_str", encode_json(*POST_FIELDS).alias("doc"))


def flatten_status(statuses: DataFrame) -> DataFrame:
    """Nested API statuses as flat eight-field posts."""
    return statuses.select(
        "id_str",
        F.col("user.name").alias("username"),
        F.col("full_text").alias("tweet"),
        F.col("user.location").alias("location"),
        "retweet_count",
        "favorite_count",
        F.col("user.followers_count").alias("followers_count"),
        "lang",
    )


def flatten_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched status flattened to the flat post shape."""
    return flatten_status(_statuses(spark, tables_dir))


# DuckDB SQL stating the hashtag lists of the statuses, used by the tests.
STATUS_HASHTAGS_SQL = """
SELECT id_str, list_transform(entities.hashtags, lambda h: h.text) AS hashtags FROM raw_statuses
"""


def status_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag texts of each status, in order, as a list."""
    return _statuses(spark, tables_dir).select(
        "id_str", F.transform(F.col("entities.hashtags"), lambda h: h["text"]).alias("hashtags")
    )


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statuses per lower-cased hashtag."""
    tags = _statuses(spark, tables_dir).select(
        "id_str", F.explode(F.col("entities.hashtags.text")).alias("t")
    )
    pairs = tags.select(F.lower("t").alias("tag"), "id_str").where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct()
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("statuses"))


def newest_matching_statuses(
    statuses: DataFrame, keyword: str, lang: str, n: int
) -> DataFrame:
    """The newest ``n`` distinct statuses in ``lang`` whose text holds ``keyword`` as a
    whole word, flattened, with position 1..n."""
    matches = statuses.where((F.col("lang") == F.lit(lang)) & contains_whole_word(F.col("full_text"), keyword))
    flat = most_advanced(flatten_status(matches)).drop("versions")
    top = head_rows(flat, [post_number(F.col("id_str")).desc()], n, "position")
    return top.select((F.col("position") + 1).cast("int").alias("position"), *API_FIELDS)


def publish_api_statuses(
    spark: SparkSession, tables_dir: str, keyword: str = "music", lang: str = "en", n: int = 100
) -> DataFrame:
    """Search fetched statuses, flatten the newest ``n`` and publish them to the topic as
    keyless JSON messages of eight fields; returns the published posts with their
    position, newest first."""
    picked = newest_matching_statuses(_statuses(spark, tables_dir), keyword, lang, n)
    topic = fresh_dir(spark, "api_posts_topic")
    write_messages(to_messages(picked, encode_json(*API_FIELDS), "posts_raw"), topic)
    return picked.select("position", *API_FIELDS)
