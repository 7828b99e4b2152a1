"""The Python extension points agree with their native twins."""

import math

from pyspark.sql import functions as F

from postlens.functions import udfs as U
from postlens.plans import measurement_jobs, text_jobs


def test_split_words_and_word_filter(spark):
    # Made-up texts and stop list for the test.
    df = spark.createDataFrame([(1, "a bb  the c"), (2, None), (3, ""), (4, "the")], "id int, t string")
    words = U.split_words_lateral(df, "t").where(U.word_filter_udf({"the"})(F.col("word")))
    assert sorted((r.id, r.word) for r in words.collect()) == [(1, "a"), (1, "bb"), (1, "c")]
    punct = spark.createDataFrame([("it's",), ("!?",), (None,)], "w string")
    assert [r[0] for r in punct.select(U.strip_punctuation_udf("w")).collect()] == ["its", "", None]


def test_udf_word_count_equals_native(spark, tables):
    native = {r.word: r.number for r in text_jobs.word_count(spark, tables).collect()}
    via_udfs = {r.word: r.number for r in text_jobs.udf_word_count(spark, tables).collect()}
    assert via_udfs == native


def test_series_negation_equals_native(spark, tables):
    native = {r.sample_id: r.neg_ancho_sepalo for r in measurement_jobs.negate_column(spark, tables).collect()}
    via_udf = {r.sample_id: r.neg_ancho_sepalo for r in measurement_jobs.udf_negate_column(spark, tables).collect()}
    assert set(native) == set(via_udf)
    for k, v in native.items():
        assert (v is None and via_udf[k] is None) or math.isclose(v, via_udf[k])
    nan = spark.createDataFrame([(float("nan"),), (None,), (2.5,)], "v double")
    assert [r[0] for r in nan.select(U.negate_column(F.col("v"))).collect()] == [None, None, -2.5]
