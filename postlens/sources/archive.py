"""JSON-lines post archives: validate lines and turn valid ones into topic messages.

A line is publishable when it is one JSON object holding all ten post keys (values
may be null or of any JSON type).  Rejected lines carry the first reason that applies:
``blank``, ``not_json``, ``not_object`` or ``missing_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.posts import POST_FIELDS, parse_json_text
from postlens.operators.rows import select_where


def parsed_line(line: Column) -> Column:
    """The line parsed as a VARIANT when it holds exactly one JSON value, else NULL."""
    return parse_json_text(line)


def reject_reason(line: Column, v: Column | None = None) -> Column:
    """Why a line cannot be published, or NULL when it can.  ``v`` is the line already
    parsed with ``parsed_line``, when at hand."""
    if v is None:
        v = parsed_line(line)
    shape = F.schema_of_variant(v)
    missing = F.lit(False)
    for k in POST_FIELDS:
        missing = missing | F.variant_get(v, f"$.{k}", "variant").isNull()
    return (
        F.when(line.rlike(r"^(?U)\s*$"), F.lit("blank"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~shape.startswith("OBJECT"), F.lit("not_object"))
        .when(missing, F.lit("missing_key"))
    )


def post_message(v: Column) -> Column:
    """The ten post keys of a parsed valid line as a JSON object, values unchanged."""
    members = [
        F.concat(F.lit(f'"{k}":'), F.to_json(F.variant_get(v, f"$.{k}", "variant"))) for k in POST_FIELDS
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _staged(lines: DataFrame, line_col: str) -> DataFrame:
    # Each line is parsed once, in its own projection; later steps read ``_v``.
    return lines.withColumn("_v", parsed_line(F.col(line_col)))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with ``reason`` (NULL for publishable ones)."""
    return _staged(lines, line_col).select(
        *lines.columns, reject_reason(F.col(line_col), F.col("_v")).alias("reason")
    )


def classified(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """Every line as ``keys``, ``reason`` (NULL when publishable) and, for publishable
    lines, the message ``value``; each line is parsed once."""
    v = F.col("_v")
    reason = reject_reason(F.col(line_col), v)
    return _staged(lines, line_col).select(
        *keys, reason.alias("reason"), F.when(reason.isNull(), post_message(v)).alias("value")
    )


def publishable(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """Valid lines as ``keys`` plus the message ``value``."""
    reason = reject_reason(F.col(line_col), F.col("_v"))
    return select_where(
        _staged(lines, line_col), reason.isNull(), [*keys, post_message(F.col("_v")).alias("value")]
    )


def rejected(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """Rejected lines as ``keys`` plus ``reason``."""
    reason = reject_reason(F.col(line_col), F.col("_v"))
    return select_where(_staged(lines, line_col), reason.isNotNull(), [*keys, reason.alias("reason")])


def _text_lines(reader, root: str, pattern: str) -> DataFrame:
    return (
        reader.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root)
        .select(
            # A URI: decoded, with a plain "+" kept, it is the path as it was written.
            F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )


def stream_line_files(spark: SparkSession, root: str, pattern: str = "*", max_files_per_trigger: int = 200) -> DataFrame:
    """The lines of text files below ``root`` as a stream that takes every new file once.
    ``number_lines`` gives the lines of a micro-batch, which holds whole files, their numbers."""
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _text_lines(reader, root, pattern)


def number_lines(lines: DataFrame, root: str) -> DataFrame:
    """``(file_name, line_no, line)`` of lines as they were read from files below ``root``.

    Large files are read in several splits.  Each split keeps its lines in order, so a
    line's number is its place in the split plus the lines of the file's earlier splits;
    those come from a table with one row per split, never from gathering a file.
    """
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    # Lines of one split sit together in one task, numbered consecutively.
    splits = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # The path below ``root``; just the file's name when the root is not found in it.
    at = F.instr(F.col("_path"), base)
    relative = F.when(at > 0, F.substring(F.col("_path"), at + len(base) + 1, 1 << 30)).otherwise(
        F.substring_index(F.col("_path"), "/", -1)
    )
    return lines.join(offsets, ["_path", "_block"]).select(
        relative.alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_line_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every line of the text files below ``root`` (matching ``pattern``) as
    ``(file_name, line_no, line)``: the path relative to ``root`` and the 1-based line
    number within the file."""
    return number_lines(_text_lines(spark.read, root, pattern), root)
