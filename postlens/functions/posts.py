"""Post records as JSON: decode topic messages, encode documents, parse embedded fields.

Decoding goes through Spark's VARIANT type (``try_parse_json``), which keeps the JSON
type of every value: a count must be a JSON integer, while text fields take a string's
decoded value or, for any other JSON value, its JSON text.  All of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Post fields read as text and as 64-bit counts, in the order of the flat post shape.
TEXT_FIELDS = ("id_str", "username", "tweet", "location", "created_at", "lang", "coordinates")
COUNT_FIELDS = ("retweet_count", "favorite_count", "followers_count")
POST_FIELDS = (
    "id_str",
    "username",
    "tweet",
    "location",
    "created_at",
    "retweet_count",
    "favorite_count",
    "followers_count",
    "lang",
    "coordinates",
)
# The nine fields the topic consumers read (favorite_count is not among them).
CONSUMER_FIELDS = tuple(f for f in POST_FIELDS if f != "favorite_count")
# Flat shape of a status fetched from the search API.
API_FIELDS = (
    "id_str",
    "username",
    "tweet",
    "location",
    "retweet_count",
    "favorite_count",
    "followers_count",
    "lang",
)

POST_SCHEMA_DDL = (
    "id_str STRING, username STRING, tweet STRING, location STRING, created_at STRING, "
    "retweet_count BIGINT, favorite_count BIGINT, followers_count BIGINT, lang STRING, "
    "coordinates STRING"
)

def utf8_text(value: Column) -> Column:
    """Binary message value as text; NULL unless it is valid UTF-8."""
    return F.when(F.call_function("is_valid_utf8", value), value.cast("string"))


# White space JSON allows around a value.
_JSON_SPACE = " \t\n\r"
# An escape pair; a JSON string literal (once escapes are removed) or any character but
# a bracket; a whole JSON scalar once strings are blanked to "".  No pattern repeats an
# alternation, so long texts never make the regex engine recurse per character.
_JSON_ESCAPE = r"(?s)\\."
_STRING_OR_NON_BRACKET = r'[^\[\]{}"]+|"[^"]*"|"'
_JSON_STRING = r'"[^"]*"'
_JSON_SCALAR = r'^(?:""|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)$'


def _balanced(brackets: Column) -> Column:
    """True when a string of brackets never closes more than it opened and ends level."""

    def step(acc, ch):
        depth = acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)
        return F.struct(depth.alias("depth"), F.least(acc["low"], depth).alias("low"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low"))
    end = F.aggregate(F.split(brackets, ""), start, step)
    return (end["depth"] == 0) & (end["low"] >= 0)


def _root_closes_at_end(core: Column) -> Column:
    """True when the brackets of ``core`` outside strings close the first one only at
    the very end, so nothing bracketed follows the first value.  A flat object or
    array leaves just its own pair and needs no further walk."""
    brackets = F.regexp_replace(F.regexp_replace(core, _JSON_ESCAPE, ""), _STRING_OR_NON_BRACKET, "")
    inner = F.substring(brackets, 2, F.greatest(F.length(brackets) - 2, F.lit(0)))
    # Flat texts (nothing between the outer pair) skip the walk.
    return (F.length(brackets) >= 2) & F.when(inner == "", F.lit(True)).otherwise(_balanced(inner))


def parse_json_text(text: Column) -> Column:
    """The text parsed as a VARIANT when, apart from white space at both ends, it is
    exactly one JSON value; NULL otherwise.

    ``try_parse_json`` stops after the first complete value, so ``{"a":1}}`` or two
    objects in a row would parse.  The text is accepted only when its first value ends
    at its last character: an object or array must end with its unescaped closing
    bracket, with its brackets outside strings first balancing there; a scalar must be
    the whole text.
    """
    # An object may repeat a key; its last value counts.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    core = F.btrim(text, F.lit(_JSON_SPACE))
    first = F.substring(core, 1, 1)
    last = F.substring(core, -1, 1)
    closes_root = ((first == "{") & (last == "}")) | ((first == "[") & (last == "]"))
    # The last character must not be an escaped bracket (a backslash never precedes the
    # end of a JSON object or array).
    unescaped = F.substring(core, -2, 1) != "\\"
    container = closes_root & unescaped & _root_closes_at_end(core)
    scalar = ~first.isin("{", "[") & F.regexp_replace(
        F.regexp_replace(core, _JSON_ESCAPE, ""), _JSON_STRING, '""'
    ).rlike(_JSON_SCALAR)
    return F.when(F.coalesce(container | scalar, F.lit(False)), F.try_parse_json(core))


def json_object(text: Column) -> Column:
    """The text parsed as a VARIANT when it is exactly one JSON object, else NULL."""
    v = parse_json_text(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def _json_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def counts_are_integers(v: Column) -> Column:
    """True when every count field is absent, JSON null or a JSON integer in 64 bits."""
    ok = F.lit(True)
    for f in COUNT_FIELDS:
        t = _json_type(v, f)
        ok = ok & (t.isNull() | t.isin("VOID", "BIGINT"))
    return ok


def text_field(v: Column, field: str) -> Column:
    """A field as text: a string's value, the JSON text of any other value, NULL when
    absent or null."""
    return F.variant_get(v, f"$.{field}", "string")


def count_field(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "bigint")


def post_variant(value: Column) -> Column:
    """A binary message value parsed as a VARIANT when it is UTF-8 text holding one JSON
    object, else NULL.  Parse it once per record and derive everything else from it."""
    return json_object(utf8_text(value))


def post_is_valid(v: Column) -> Column:
    """True when the parsed value is an object whose counts are absent, null or JSON
    integers; never NULL."""
    return F.coalesce(v.isNotNull() & counts_are_integers(v), F.lit(False))


def post_fields(v: Column) -> list[Column]:
    """The ten post fields of a parsed value: text fields as text, counts as BIGINT.
    Absent keys and JSON null give NULL; other keys are ignored."""
    return [
        (count_field(v, f) if f in COUNT_FIELDS else text_field(v, f)).alias(f) for f in POST_FIELDS
    ]


# Timestamps in JSON documents keep microseconds and an explicit UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_json(*cols: str) -> Column:
    """A JSON object of the named columns; NULL values are written as ``null``."""
    return F.to_json(
        F.struct(*cols), {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    )


# Post creation times: ISO-like text or the API's "Www Mmm DD HH:MM:SS +0000 YYYY" form.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_API_TIME = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"


def parse_created_at(c: Column) -> Column:
    """``created_at`` as a timestamp, read as UTC in either known form; else NULL."""
    iso = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    api = F.try_to_timestamp(F.substring(c, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(_ISO_TIME), iso).when(c.rlike(_API_TIME), api)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _is_json_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def parse_coordinates(c: Column) -> Column:
    """Struct ``(lon, lat)`` from ``[lon, lat]`` or ``{"coordinates": [lon, lat]}``
    written as JSON text; NULL for anything else."""
    v = parse_json_text(c)
    shape = F.schema_of_variant(v)
    arr = F.when(shape.startswith("ARRAY"), v).when(
        shape.startswith("OBJECT"), F.variant_get(v, "$.coordinates", "variant")
    )
    items = F.try_variant_get(arr, "$", "array<variant>")
    lon = F.get(items, 0)
    lat = F.get(items, 1)
    ok = (F.size(items) == 2) & _is_json_number(lon) & _is_json_number(lat)
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(
            F.variant_get(lon, "$", "double").alias("lon"),
            F.variant_get(lat, "$", "double").alias("lat"),
        ),
    )
