"""Publishing to a topic that the library reads back, and archives that arrive over time.

All posts here are made up for the tests.
"""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.functions.posts import POST_FIELDS
from postlens.sources.topic import read_topic, to_messages, write_messages
from postlens.streaming.runner import run_to_end


def post(number, text="fine music today"):
    return json.dumps(dict.fromkeys(POST_FIELDS) | {"id_str": str(number), "tweet": text})


def publish(spark, topic, numbers, **options):
    rows = spark.createDataFrame([(n, post(n)) for n in numbers], "n bigint, value string")
    write_messages(to_messages(rows, F.col("value"), "posts", headers=["n"]), topic, order=["n"], **options)


def run(queries):
    for query in queries if isinstance(queries, list) else [queries]:
        run_to_end(query)


def test_a_named_publication_is_published_once(spark):
    topic = tempfile.mkdtemp(prefix="topic-named-")
    for _ in range(2):
        publish(spark, topic, range(6), publication="first", partitions=2)
    publish(spark, topic, range(6, 9), publication="second")
    rows = read_topic(spark, topic).groupBy("partition").agg(F.count("*"), F.max("offset")).collect()
    assert sorted(map(tuple, rows)) == [(0, 5, 4), (1, 4, 3)]
