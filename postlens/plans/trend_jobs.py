"""Jobs that rank what stands out: words on the rise and influential accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.posts import utc_day
from postlens.functions.text import mentioned_handles
from postlens.operators.ranking import top_k_per_group
from postlens.operators.words import count_words, text_words
from postlens.session import fresh_dir, spread_for_row_work
from postlens.sources.tables import read_table
from postlens.sources.topic import valid_posts


def rising_words(posts: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, word, number, previous)``: for each day of ``posts (day, tweet)`` the
    ``k`` words that rose most above their daily level of the seven days before.

    The first seven days have no full week before them and give no rows.  A word has one
    row per day, so the window over its days stays small however frequent it is.
    """
    daily = count_words(text_words(posts, "tweet", stop_words, keep=["day"]), by=["day"])
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    levels = daily.withColumn("previous", F.coalesce(F.sum("number").over(week), F.lit(0)))
    first_day = posts.select(F.min("day")).scalar()
    rise = 7 * F.col("number") - F.col("previous")
    rising = levels.where((F.col("day") >= F.date_add(first_day, 7)) & (rise > 0))
    ranked = top_k_per_group(rising, ["day"], [rise.desc(), F.asc("word")], k)
    return ranked.select("day", F.col("rank").cast("int"), "word", "number", "previous")


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's ten trending words of each day, by append time.

    The posts are decoded once into the work folder: both the counts and the first day
    read them there.
    """
    records = spread_for_row_work(read_table(spark, tables_dir, "topic_messages"))
    path = fresh_dir(spark, "posts-by-day")
    valid_posts(records, ["tweet"]).select(utc_day(F.col("ts")).alias("day"), "tweet").write.parquet(path)
    posts = spread_for_row_work(spark.read.schema("day DATE, tweet STRING").parquet(path))
    return rising_words(posts, read_table(spark, tables_dir, "stop_words"))


def mention_links(posts: DataFrame) -> DataFrame:
    """``(source, target, weight)``: the distinct posts in which one account mentions
    another.  Names are lower-cased; mentions of oneself are left out."""
    mentions = posts.where(F.col("username").isNotNull()).select(
        F.lower("username").alias("source"), "id_str", F.explode(mentioned_handles(F.col("tweet"))).alias("target"))
    return mentions.where("source <> target").distinct().groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def influence(accounts: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """``(account, mentioned_by, score)``: PageRank scores of ``accounts (account)`` over
    weighted ``links (source, target, weight)``, as near to the exact solution as
    ``tolerance`` asks, relative to each score.  Scores add up to 1.

    A score is one unit for the account itself plus what flows in through 1, 2, 3 ...
    links; accounts without links of their own pass on the same to everybody, which only
    scales all scores.  Each round stores the flow over one more link, until the largest
    is below the tolerance: all that would follow is then a smaller share of every score.
    The joins merge sorted rows: a broadcast would pass the flow through the driver each round.
    """
    spark = links.sparkSession
    work = fresh_dir(spark, "influence")
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    links.join(total.hint("merge"), "source").select(
        "source", "target", (F.lit(damping) * F.col("weight") / F.col("total")).alias("share")
    ).write.parquet(f"{work}/links")
    shares = spark.read.parquet(f"{work}/links")
    accounts.select("account", F.lit(1.0).alias("flow")).write.parquet(f"{work}/flows/step=0")
    step, largest = 0, 1.0
    while largest > tolerance:
        flow = spark.read.schema("account STRING, flow DOUBLE").parquet(f"{work}/flows/step={step}")
        onward = shares.join(flow.hint("merge"), F.col("source") == F.col("account")).groupBy(F.col("target").alias("account")).agg(
            F.sum(F.col("share") * F.col("flow")).alias("flow"))
        seen, step = Observation(), step + 1
        onward.observe(seen, F.max("flow").alias("largest")).write.parquet(f"{work}/flows/step={step}")
        largest = seen.get["largest"] or 0.0
    flows = spark.read.schema("account STRING, flow DOUBLE, step INT").parquet(f"{work}/flows")
    everything = flows.select(F.sum("flow")).scalar()
    mentioned = links.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    scores = flows.groupBy("account").agg((F.sum("flow") / everything).alias("score"))
    return scores.join(mentioned.hint("merge"), "account", "left").select(
        "account", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"), "score")


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential each account is by who mentions it in the landed posts."""
    posts = spread_for_row_work(read_table(spark, tables_dir, "tweets").select("username", "id_str", "tweet"))
    path = fresh_dir(spark, "mentions")
    mention_links(posts).write.parquet(path)
    links = spark.read.parquet(path)
    named = posts.where(F.col("username").isNotNull())
    handles = named.select(F.explode(mentioned_handles(F.col("tweet"))).alias("account"))
    accounts = named.select(F.lower("username").alias("account")).union(handles).distinct()
    return influence(accounts, links)
