"""Custom-logic entry points against plain Python results on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from eventkiln.operators.udfs import map_partitions, mergeable_aggregate, scalar_udf, window_apply


def test_scalar_udf_with_setup(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "x long")
    plus = scalar_udf(lambda s, r: s + r, "long", setup=lambda: 100)
    assert sorted(r[0] for r in df.select(plus("x")).collect()) == list(range(100, 110))
    double = scalar_udf(lambda s: s * 2, "long")
    assert sorted(r[0] for r in df.select(double("x")).collect()) == list(range(0, 20, 2))


def test_map_partitions_counts_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "x long").repartition(3)
    out = map_partitions(df, lambda it: (pd.DataFrame({"n": [len(b)]}) for b in it), "n long")
    assert sum(r.n for r in out.collect()) == 50


def test_window_apply_sees_bounds_and_rows(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("a", base + dt.timedelta(seconds=s), s) for s in (0, 1, 4, 6, 6)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long")

    def fn(key, pdf):
        return pd.DataFrame({"k": [key[0]], "n": [len(pdf)], "total": [int(pdf["v"].sum())]})

    out = window_apply(df, ["k"], "ts", 5_000_000, fn, "k string, n long, total long")
    assert sorted((r.n, r.total) for r in out.collect()) == [(2, 12), (3, 5)]


def test_mergeable_average(spark):
    data = [(k, float(v)) for k in (1, 2) for v in range(k * 5)] + [(1, 3.0)] * 40
    df = spark.createDataFrame(data, "k int, v double").repartition(4)
    out = mergeable_aggregate(
        df, ["k"], "v",
        create=lambda: (0, 0.0),
        add=lambda a, v: (a[0] + 1, a[1] + v),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda a: a[1] / a[0],
        result_type="double",
    )
    want = {k: sum(v for kk, v in data if kk == k) / sum(1 for kk, _ in data if kk == k) for k in (1, 2)}
    got = {r.k: r.result for r in out.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
