"""Whole-text JSON parsing agrees with Python's json module."""

import json

import pytest
from pyspark.sql import functions as F

from postlens.functions.posts import json_object, parse_json_text

# Made-up JSON texts, well formed and broken, for the test.
TEXTS = [
    '{"a":1}', '{"a":1}}', '{"a":1} {"b":2}', ' {"a": "x}"} ', "[1,2]", "[1,2]x", "[1] [2]", "12", "12 34",
    '"s"', '"s" x', "true", "nul", '{"a":"\\"}"}', '{"a":1} "}', "", "   ", None, '{"a":[1,{"b":"]"}]}',
    "-0.5e3", "01", '{"a":1}x', '{"a":1,}', "{}", "[]", '\t{"k": [ ]}\n', '{"a":1}\\}', '{"a":"\\\\"}',
    '["\\u00e9\\"]"]', '{"t": "' + "\\u0436" * 5000 + '"}',
]


def _python(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = df.select(
        "i",
        F.to_json(parse_json_text(F.col("t"))).alias("value"),
        json_object(F.col("t")).isNotNull().alias("is_object"),
    ).collect()
    return {r.i: r for r in rows}


def test_only_whole_json_texts_parse(parsed):
    for i, text in enumerate(TEXTS):
        expected = _python(text)
        got = parsed[i].value
        assert (got is None) == (expected is None and text not in ("null",)), text
        if got is not None:
            assert json.loads(got) == expected, text


def test_objects(parsed):
    for i, text in enumerate(TEXTS):
        assert parsed[i].is_object == isinstance(_python(text), dict), text
