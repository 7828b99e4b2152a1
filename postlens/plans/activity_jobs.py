"""Jobs that show who posts when and about what: a posting dashboard, dated account profiles
and the topics of hashtags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.posts import utc_day
from postlens.operators.ranking import top_k_per_group
from postlens.operators.words import text_words
from postlens.session import spread_for_row_work
from postlens.sources.tables import read_table
from postlens.sources.topic import valid_posts


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_row_work(read_table(spark, tables_dir, "topic_messages"))


def activity_by_day_and_language(records: DataFrame) -> DataFrame:
    """``(level, day, lang, records, posts, accounts)``: exact counts of records, distinct
    posts and distinct accounts per day and language, with subtotals and a grand total.

    Every post id and account is first reduced to one row per day and language, then to one
    per group it counts in, so a large group is counted by many tasks.
    """
    posts = valid_posts(records, ["id_str", "username", "lang"]).withColumn("day", utc_day(F.col("ts")))
    counted = lambda kind, key: F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"))
    cells = posts.select("day", "lang", F.inline(F.array(
        counted("record", F.lit(None)), counted("post", F.col("id_str")), counted("account", F.col("username")))))
    cells = cells.where("kind = 'record' or key is not null").groupBy("day", "lang", "kind", "key").agg(
        F.count(F.lit(1)).alias("n"))

    def group(level: str, day: bool, lang: bool) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            (F.col("day") if day else F.lit(None).cast("date")).alias("of_day"),
            (F.col("lang") if lang else F.lit(None).cast("string")).alias("of_lang"))

    groups = F.array(group("day_lang", True, True), group("day", True, False), group("lang", False, True),
                     group("all", False, False))
    once = cells.select("kind", "key", "n", F.inline(groups)).groupBy("level", "of_day", "of_lang", "kind", "key").agg(
        F.sum("n").alias("n"))
    return once.groupBy("level", F.col("of_day").alias("day"), F.col("of_lang").alias("lang")).agg(
        F.sum(F.when(F.col("kind") == "record", F.col("n"))).alias("records"),
        F.count_if(F.col("kind") == "post").alias("posts"),
        F.count_if(F.col("kind") == "account").alias("accounts"))


def activity_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's activity per day and language with subtotals, for a posting dashboard."""
    return activity_by_day_and_language(_topic(spark, tables_dir))


def profile_versions(records: DataFrame) -> DataFrame:
    """``(username, version, location, followers_count, records, valid_from, valid_to)``: every
    account's profile as a history of versions, each valid until the next begins.

    A version is a run of successive records (by time, topic, partition and offset) with one
    location and follower count.  Accounts are split by day: a day's first record is compared
    with the last of the account's day before, taken from a table with one row per account and
    day, so an account that writes a large share of all records spreads over tasks.
    """
    posts = valid_posts(records, ["username", "location", "followers_count"]).where(F.col("username").isNotNull())
    rows = posts.select(
        "username", utc_day(F.col("ts")).alias("day"), F.struct("ts", "topic", "partition", "offset").alias("place"),
        F.struct("location", "followers_count").alias("profile"))
    in_day = Window.partitionBy("username", "day").orderBy("place")
    over_days = Window.partitionBy("username").orderBy("day")

    ends = rows.groupBy("username", "day").agg(F.max_by("profile", "place").alias("last"))
    before = ends.select("username", "day", F.lag("last").over(over_days).alias("before"))
    compared = rows.withColumn("previous", F.lag("profile").over(in_day)).join(before, ["username", "day"])
    changed = ~F.coalesce("previous", "before").eqNullSafe(F.col("profile"))
    marked = compared.select("username", "day", "place", "profile", changed.cast("int").alias("new"))

    earlier = over_days.rowsBetween(Window.unboundedPreceding, -1)
    begun = marked.groupBy("username", "day").agg(F.sum("new").alias("n")).select(
        "username", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begun"))
    numbered = marked.withColumn("in_day", F.sum("new").over(in_day)).join(begun, ["username", "day"])
    versions = numbered.groupBy("username", (F.col("begun") + F.col("in_day")).alias("version")).agg(
        F.first("profile").alias("profile"), F.count(F.lit(1)).alias("records"), F.min("place.ts").alias("valid_from"))
    following = versions.select(
        "username", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["username", "version"], "left").select(
        "username", "version", "profile.*", "records", "valid_from", "valid_to")


def account_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location and follower count that each account showed at any past moment."""
    return profile_versions(_topic(spark, tables_dir))


def words_beside_hashtags(statuses: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """``(tag, rank, word, together, excess)``: the ``k`` words that stand with each hashtag
    most beyond chance.

    With ``together`` statuses that hold both, ``excess`` is the number of statuses times
    ``together``, less the product of the statuses with either.  A status counts once however
    often it was fetched, and words that the hashtag itself spells are left out.
    """
    tags = statuses.select("id_str", F.explode("entities.hashtags.text").alias("tag")).select(
        "id_str", F.lower("tag").alias("tag")).where("tag <> ''").distinct()
    words = text_words(statuses, "full_text", stop_words, keep=["id_str"]).select("id_str", "word").distinct()
    with_tag = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("with_tag"))
    with_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    own = text_words(with_tag.select("tag"), "tag", stop_words, keep=["tag"]).select("tag", "word").distinct()
    pairs = tags.join(words, "id_str").groupBy("tag", "word").agg(F.count(F.lit(1)).alias("together"))
    total = statuses.select(F.count_distinct("id_str")).scalar()
    excess = total * F.col("together") - F.col("with_tag") * F.col("with_word")
    scored = pairs.join(own, ["tag", "word"], "left_anti").join(with_tag, "tag").join(with_word, "word").select(
        "tag", "word", "together", excess.alias("excess")).where("excess > 0")
    return top_k_per_group(scored, ["tag"], [F.desc("excess"), F.asc("word")], k).select(
        "tag", "rank", "word", "together", "excess")


def hashtag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hashtag of the fetched statuses is about."""
    return words_beside_hashtags(
        read_table(spark, tables_dir, "raw_statuses"), read_table(spark, tables_dir, "stop_words"))
