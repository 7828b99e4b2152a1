"""Measurement jobs against pandas over the same rows (NULL and NaN as missing)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from postlens.plans import measurement_jobs as M
from postlens.sources.tables import read_table

MEASURES = list(M.MEASURES)


def _pdf(spark, tables):
    return read_table(spark, tables, "measurements").toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_describe_numeric_matches_pandas(spark, tables):
    pdf = _pdf(spark, tables)
    got = {r.column: r for r in M.describe_numeric(spark, tables).collect()}
    for c in MEASURES:
        s = pdf[c].dropna()
        r = got[c]
        assert r["count"] == len(s)
        for name, value in [("mean", s.mean()), ("std", s.std(ddof=1) if len(s) >= 2 else None),
                            ("min", s.min()), ("max", s.max()),
                            ("p25", s.quantile(0.25)), ("p50", s.quantile(0.5)), ("p75", s.quantile(0.75))]:
            assert _close(r[name], None if value is None or pd.isna(value) else float(value)), (c, name)


def test_quartiles_interpolate(spark):
    from postlens.operators.profile import exact_quantiles

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    assert (row.q0, row.q1, row.q2) == (1.75, 2.5, 4.75)


def test_mean_median_group_means(spark, tables):
    pdf = _pdf(spark, tables)
    assert _close(M.column_mean(spark, tables).first()["mean"], float(pdf["long_petalo"].mean()))
    assert _close(M.column_median(spark, tables).first()["median"], float(pdf["long_petalo"].median()))
    expected = pdf.dropna(subset=["clase"]).groupby("clase")["ancho_petalo"].mean()
    got = {r.clase: r.media_ancho_petalo for r in M.group_mean(spark, tables).collect()}
    assert set(got) == set(expected.index)
    for k, v in expected.items():
        assert _close(got[k], None if pd.isna(v) else float(v))
    joined = M.join_group_mean(spark, tables).collect()
    assert len(joined) == pdf["clase"].notna().sum()
    assert all(_close(r.media_ancho_petalo, got[r.clase]) for r in joined)


def test_class_profile(spark, tables):
    pdf = _pdf(spark, tables).dropna(subset=["clase"])
    got = {(r.clase, r.column): r for r in M.class_profile(spark, tables).collect()}
    for (clase, g) in pdf.groupby("clase"):
        for c in MEASURES:
            s = g[c].dropna()
            r = got[(clase, c)]
            assert r["count"] == len(s)
            assert _close(r["mean"], float(s.mean()) if len(s) else None)
            assert _close(r["std"], float(s.std(ddof=1)) if len(s) >= 2 else None)
            assert _close(r["min"], float(s.min()) if len(s) else None)


def test_transpose_round_trips(spark, tables):
    pdf = _pdf(spark, tables).set_index("sample_id")
    rows = M.transpose(spark, tables).collect()
    assert len(rows) == 5 * len(pdf)
    for r in rows:
        v = pdf.at[r.sample_id, r.column]
        if r.column == "clase":
            assert r.value == (None if v is None else v)
        elif pd.isna(v):
            assert r.value is None
        else:
            assert float(r.value) == v


def test_kmeans_is_converged(spark, tables):
    rows = M.measurement_kmeans(spark, tables).collect()
    pdf = _pdf(spark, tables).set_index("sample_id")
    complete = pdf.dropna(subset=MEASURES)
    assert len(rows) == len(complete)
    cent = {}
    members = {}
    for r in rows:
        cent[r.cluster] = np.array([r["c_" + c] for c in MEASURES])
        members.setdefault(r.cluster, []).append(r.sample_id)
    assert sorted(cent) == [0, 1, 2]
    for k, ids in members.items():
        mean = complete.loc[ids, MEASURES].to_numpy().mean(axis=0)
        assert np.allclose(cent[k], mean, rtol=1e-6)
    for r in rows:
        x = complete.loc[r.sample_id, MEASURES].to_numpy(dtype=float)
        own = ((x - cent[r.cluster]) ** 2).sum()
        assert all(own <= ((x - c) ** 2).sum() + 1e-9 for c in cent.values())


def test_classifier_quality(spark, tables):
    rows = M.species_classifier(spark, tables).collect()
    pdf = _pdf(spark, tables).set_index("sample_id")
    labels = pdf["clase"].str.strip().str.lower()
    held = [r for r in rows if r.held_out]
    labelled = sum(1 for r in rows if labels.get(r.sample_id) is not None)
    assert 0.15 <= len(held) / labelled <= 0.25
    assert sum(r.predicted == labels[r.sample_id] for r in held) >= 0.9 * len(held)
    assert all(not r.held_out for r in rows if labels.get(r.sample_id) is None)


def test_positions(spark, tables):
    pdf = _pdf(spark, tables).sort_values("sample_id").reset_index(drop=True)
    idx = {r.sample_id: r.row_idx for r in M.row_index(spark, tables).collect()}
    assert idx == {sid: i for i, sid in enumerate(pdf["sample_id"])}
    head = M.head_rows(spark, tables).collect()
    assert [r.sample_id for r in head] == list(pdf["sample_id"][:5])
    tail = sorted(M.tail_rows(spark, tables).collect(), key=lambda r: r.row_idx)
    assert [(r.row_idx, r.sample_id) for r in tail] == [(i, pdf["sample_id"][i]) for i in range(len(pdf) - 3, len(pdf))]
    width = pdf["ancho_sepalo"].where(pdf["ancho_sepalo"].notna())
    order = pdf.assign(w=width).sort_values(["w", "sample_id"], ascending=[False, True], na_position="last")
    pos = {r.sample_id: r.position for r in M.sort_rows(spark, tables).collect()}
    assert pos == {sid: i for i, sid in enumerate(order["sample_id"])}


def test_csv_scan_reads_quoted_text_and_blank_line(spark, tmp_path):
    # Made-up measurement lines, with a quoted label, NaN, empty fields and a blank line.
    path = tmp_path / "m.csv"
    path.write_text('1,5.1,3.5,1.4,0.2,Iris-a\n2,,NaN,1.5,0.3," b, ""c"" "\n3,4.9,3.0,1.4,0.2,\n\n')
    rows = M.read_measurements_csv(spark, str(path)).orderBy("sample_id").collect()
    assert len(rows) == 3
    assert rows[1].long_sepalo is None and math.isnan(rows[1].ancho_sepalo)
    assert rows[1].clase == ' b, "c" '
    assert rows[2].clase is None
    assert str(M.read_measurements_csv(spark, str(path)).schema["sample_id"].dataType) == "LongType()"


def test_exact_selection_equals_sorting(spark):
    from postlens.operators.profile import column_quantiles
    from postlens.operators.ranking import rows_at

    rng = np.random.default_rng(4)
    # Values made up for this test: many ties, few values, none, infinities and a wide range.
    columns = {
        "ties": rng.integers(0, 5, 20_000).astype(float), "wide": rng.lognormal(0, 20, 20_000),
        "whole": np.arange(20_000.0), "sparse": np.where(np.arange(20_000) % 9_999 == 1, 3.5, np.nan),
        "none": np.full(20_000, np.nan), "endless": np.where(np.arange(20_000) % 3 == 0, np.inf, 1.0),
    }
    rows = [(i, *map(float, values)) for i, values in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, "id bigint, " + ", ".join(f"{c} double" for c in columns)).repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.50001, 0.999, 1.0]
    got = {r["column"]: r for r in column_quantiles(df, list(columns), probs).collect()}
    for name, values in columns.items():
        present = np.sort(values[~np.isnan(values)])
        for i, p in enumerate(probs):
            if not len(present):
                assert got[name][f"q{i}"] is None
                continue
            at = (len(present) - 1) * p
            low, high = present[int(np.floor(at))], present[int(np.ceil(at))]
            expected = low if low == high else low + (high - low) * (at - np.floor(at))
            assert got[name][f"q{i}"] == expected or np.isclose(got[name][f"q{i}"], expected, rtol=1e-12)
    spread = df.select((F.col("id") * F.col("id") * 1_000_000_007 - 5_000_000_000).alias("key"), "id")
    positions = [0, 7, 8, 9_999, 19_999, 20_000, 7]
    found = rows_at(spread, "key", positions).collect()
    assert sorted((r.row_idx, r.id) for r in found) == [(p, p) for p in (0, 7, 8, 9_999, 19_999)]
    assert rows_at(spread.limit(0), "key", [0]).count() == 0
