"""Topic decoding, topic streams and archive publishing against plain-Python references."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postlens.plans import topic_jobs
from postlens.sources.tables import read_table
from postlens.streaming.runner import run_to_end
from postlens.sinks.search_index import read_current_fields
from tests import reference as R


def _records(spark, tables):
    return read_table(spark, tables, "topic_messages").collect()


def _decoded(spark, tables):
    out = []
    for r in _records(spark, tables):
        post = R.decode_post(bytes(r.value) if r.value is not None else None)
        if post is not None:
            out.append((r, post))
    return out


def _norm_json_text(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def _stop(spark, tables):
    return {r.word for r in read_table(spark, tables, "stop_words").collect()}


def _split_topic(tables, parts):
    """Copy the stored topic into ``parts`` files of consecutive offsets (fresh folder)."""
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(os.path.join(tables, "topic_messages.parquet")).sort_by([("offset", "ascending")])
    n = table.num_rows
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{folder}/part-{i}.parquet")
    return folder


def test_bucket_sum_stream_over_several_files(spark, tables):
    from postlens.streaming import tick_streams

    folder = tempfile.mkdtemp(prefix="ticks-")
    t = pq.read_table(os.path.join(tables, "ticks.parquet"))
    n = t.num_rows
    for i in range(3):
        pq.write_table(t.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), f"{folder}/p{i}.parquet")
    work = tempfile.mkdtemp(prefix="bucket-")
    run_to_end(tick_streams.bucket_sum_stream(spark, folder, f"{work}/t", f"{work}/c", max_files_per_trigger=1))
    got = {r.id_res: r.data_sum for r in read_current_fields(spark, f"{work}/t", "id_res BIGINT, data_sum BIGINT").collect()}
    expected = {}
    for r in read_table(spark, tables, "ticks").collect():
        b = r.id // 2
        if b > 1:
            cur = expected.get(b)
            expected[b] = cur if r.data is None else (cur or 0) + r.data
    assert got == expected


def test_topic_partition_audit(spark, tables):
    recs = _records(spark, tables)
    per = {}
    for r in recs:
        per.setdefault((r.topic, r.partition), []).append(r)
    got = {(r.topic, r.partition): r for r in topic_jobs.topic_partition_audit(spark, tables).collect()}
    assert set(got) == set(per)
    for key, rows in per.items():
        g = got[key]
        offsets = [r.offset for r in rows]
        bad = [r for r in rows if R.decode_post(bytes(r.value) if r.value is not None else None) is None]
        seen, resent = set(), 0
        for r in sorted(rows, key=lambda r: r.offset):
            if R.decode_post(bytes(r.value) if r.value is not None else None) is None:
                continue
            v = bytes(r.value)
            resent += v in seen
            seen.add(v)
        assert (g.records, g.min_offset, g.max_offset, g.bad, g.resent) == (
            len(rows), min(offsets), max(offsets), len(bad), resent)
        assert g.gaps == max(offsets) - min(offsets) + 1 - len(rows)


def _created(s):
    if s is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%a %b %d %H:%M:%S +0000 %Y"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None


def test_late_posts_report(spark, tables):
    expected = {}
    for r, p in _decoded(spark, tables):
        day = r.ts.date()
        e = expected.setdefault(day, [0, 0, 0, None])
        e[0] += 1
        c = _created(p["created_at"])
        if c is not None:
            lateness = int((r.ts - c).total_seconds() // 1)
            e[1] += 1
            e[2] += lateness > 3600
            e[3] = lateness if e[3] is None else max(e[3], lateness)
    got = {r.day: [r.records, r.timed, r.late, r.max_lateness] for r in topic_jobs.late_posts_report(spark, tables).collect()}
    assert got == expected


def test_upsert_posts_from_topic(spark, tables):
    latest = {}
    for r, p in _decoded(spark, tables):
        if p["id_str"] is None:
            continue
        order = (r.ts, r.partition, r.offset)
        if p["id_str"] not in latest or order > latest[p["id_str"]][0]:
            latest[p["id_str"]] = (order, p)
    table_rows = {}
    for r in read_table(spark, tables, "tweets").collect():
        table_rows.setdefault(r.id_str, []).append(r.asDict())
    merged = topic_jobs.upsert_posts_from_topic(spark, tables).collect()
    assert len(merged) == len(set(latest) | set(table_rows))
    for row in merged:
        d = row.asDict()
        if row.id_str in latest:
            assert d["source"] == "topic"
            p = latest[row.id_str][1]
            assert all(d[k] == p[k] or _norm_json_text(d[k]) == _norm_json_text(p[k]) for k in R.KEYS)
        else:
            assert d["source"] == "table"
            assert {k: d[k] for k in R.KEYS} in [{k: t[k] for k in R.KEYS} for t in table_rows[row.id_str]]


def test_archive_publish_and_rejects_cover_every_line(spark, tables):
    lines = read_table(spark, tables, "archive_lines").collect()
    expected = {(r.file_name, r.line_no): R.archive_reason(r.line) for r in lines}
    rejects = {(r.file_name, r.line_no): r.reason for r in topic_jobs.archive_rejects(spark, tables).collect()}
    published = topic_jobs.publish_archive_posts(spark, tables).collect()
    assert rejects == {k: v for k, v in expected.items() if v is not None}
    assert {(r.file_name, r.line_no) for r in published} == {k for k, v in expected.items() if v is None}
    by_key = {(r.file_name, r.line_no): r.line for r in lines}
    for r in published:
        src = json.loads(by_key[(r.file_name, r.line_no)])
        assert json.loads(r.value) == {k: src[k] for k in R.KEYS}


def test_index_current_counts_laws(spark, tables):
    rows = topic_jobs.index_current_counts(spark, tables).collect()
    assert all(r.current <= r.max_number and r.docs >= 1 for r in rows)


def test_a_hot_bucket_spreads_and_sums_continue_after_a_restart(spark):
    from postlens.streaming import tick_streams

    work = tempfile.mkdtemp(prefix="hot-bucket-")
    start = dt.datetime(2026, 4, 1)
    rows = [(i, 14 if i % 10 else 40, i % 7, start + dt.timedelta(seconds=5 * i)) for i in range(3000)]
    for n in range(3):  # one file and one start of the job each
        spark.createDataFrame(rows[n * 1000 : n * 1000 + 1000], tick_streams.TICK_SCHEMA_DDL).coalesce(1).write.mode(
            "append").parquet(f"{work}/ticks")
        run_to_end(tick_streams.changelog_stream(spark, f"{work}/ticks", f"{work}/sink", f"{work}/ckpt"))
    sums, expected = {}, []
    for tick, ident, data, _ in rows:
        bucket, old = ident // 2, sums.get(ident // 2)
        sums[bucket] = (old or 0) + data
        expected += [(tick, "+I", bucket, data)] if old is None else [
            (tick, "-U", bucket, old), (tick, "+U", bucket, sums[bucket])]
    got = spark.read.parquet(f"{work}/sink").select("tick_id", "op", "id_res", "data_sum").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_archive_files_read_back_with_exact_line_numbers(spark, tables):
    from postlens.sources.archive import read_line_files

    stored = read_table(spark, tables, "archive_lines").collect()
    root = tempfile.mkdtemp(prefix="archive-files-")
    by_file = {}
    for r in stored:
        by_file.setdefault(r.file_name, []).append(r)
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(r.line + "\n" for r in sorted(rows, key=lambda r: r.line_no)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits per file
    try:
        got = read_line_files(spark, root, "*.json").collect()
        published = topic_jobs.publish_archive_files(
            spark, root, f"{root}-topic", f"{root}-quarantine").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(
        (r.file_name, r.line_no, r.line) for r in stored)
    assert published == topic_jobs.publish_archive_posts(spark, tables).count()


def test_stream_inserted_into_a_declared_table_by_position(spark, tables):
    import uuid

    from postlens.plans.table_jobs import declare_sink
    from postlens.streaming import tick_streams
    from postlens.streaming.runner import insert_stream_by_position

    work = tempfile.mkdtemp(prefix="insert-")
    name = f"readings_{uuid.uuid4().hex[:8]}"
    declare_sink(spark, name, "reading BIGINT, bucket BIGINT, value INT", f"{work}/table")
    ticks = tick_streams.read_ticks_stream(spark, tables, "ticks.parquet")
    source = ticks.select("tick_id", "id", F.col("data").cast("int"))
    run_to_end(insert_stream_by_position(source, name, f"{work}/ckpt"))
    got = sorted(tuple(r) for r in spark.table(name).collect())
    expected = sorted((r.tick_id, r.id, r.data) for r in read_table(spark, tables, "ticks").collect())
    assert spark.table(name).columns == ["reading", "bucket", "value"]
    assert got == expected


def test_archive_file_names_keep_special_characters(spark):
    from postlens.sources.archive import read_line_files

    # File names made up for this test.
    names = ["a b.json", "c+d%20e.json", "ñ/é.json"]
    root = tempfile.mkdtemp(prefix="archive-names-")
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("first\r\nsecond\rthird\n")
    got = read_line_files(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted(
        (name, n, line) for name in names for n, line in enumerate(["first", "second", "third"], 1))
