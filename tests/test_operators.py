"""Operator semantics on small inputs built here, checked against plain Python models.

Bucket sizes are forced tiny so that the split-key scans really split keys
across buckets; results must not change.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventkiln.functions.hashing import bitmap_offset
from eventkiln.functions.text import split_fields
from eventkiln.functions.time import micros
from eventkiln.operators.sequences import keyed_prefix_scan, match_sequence, order_buckets, pair_once
from eventkiln.operators.watermark import bounded_watermark, is_late, lane_watermark, prefix_scan
from eventkiln.operators.windows import sliding_count, tumbling_window

UTC = dt.timezone.utc
BASE = 1461756000


def ts(sec: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(BASE + sec, UTC)


def test_split_like_java(spark):
    rows = [("a,b,,",), ("",), (",,,",), (",a",), ("a,,b",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(split_fields(F.col("s"), ",").alias("f"))
    got = [r.f for r in df.collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["a", "", "b"], None]


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(1,), (12,), (543462,)], "id bigint")
    got = [r.o for r in df.select(bitmap_offset(F.col("id")).alias("o")).collect()]
    assert got == [49, 3872, 82289086]
    small = [r.o for r in df.select(bitmap_offset(F.col("id"), bits=6).alias("o")).collect()]
    assert small == [49 % 64, 3872 % 64, 82289086 % 64]


def _seven_ones(spark):
    return spark.createDataFrame([(1, i, 1.0) for i in range(1, 8)], "k int, seq bigint, v double")


@pytest.mark.parametrize("per_bucket", [1, 2, 100])
def test_keyed_prefix_scan_splits_keys(spark, per_bucket):
    random.seed(per_bucket)
    data = [(random.choice([1, 1, 1, 2, 3]), i, random.randint(-5, 9)) for i in range(200)]
    df = spark.createDataFrame(data, "k int, seq bigint, v bigint")
    bucket = order_buckets(df, F.col("seq"), rows_per_bucket=per_bucket)
    out = keyed_prefix_scan(df, ["k"], [F.col("seq")], {"run": ("sum", F.col("v")), "top": ("max", F.col("v"))}, bucket)
    got = {r.seq: (r.run, r.top) for r in out.collect()}
    want, acc = {}, {}
    for k, s, v in data:
        run, top = acc.get(k, (0, None))
        run, top = run + v, v if top is None else max(top, v)
        acc[k] = (run, top)
        want[s] = (run, top)
    assert got == want


def test_count_windows_on_seven_ones(spark):
    df = _seven_ones(spark)
    bucket = order_buckets(df, F.col("seq"), rows_per_bucket=2)
    scanned = keyed_prefix_scan(df, ["k"], [F.col("seq")], {"rn": ("sum", F.lit(1).cast("long")), "tot": ("sum", F.col("v"))}, bucket)
    every3 = [r.tot for r in scanned.where(F.col("rn") % 3 == 0).orderBy("seq").collect()]
    assert every3 == [3.0, 6.0]
    groups = scanned.groupBy(((F.col("rn") - 1) / 3).cast("int").alias("g")).agg(F.count("*").alias("c"), F.sum("v").alias("s"))
    assert sorted(r.s for r in groups.where("c = 3").collect()) == [3.0, 3.0]


@pytest.mark.parametrize("per_bucket", [1, 3, 1000])
def test_watermark_prefix_max(spark, per_bucket):
    secs = [862, 866, 872, 873, 874, 876, 877, 870, 883, 870]
    df = spark.createDataFrame([(i, ts(s)) for i, s in enumerate(secs)], "seq bigint, ts timestamp")
    got = {r.seq: r.watermark for r in bounded_watermark(df, "ts", "seq", 10_000_000, rows_per_bucket=per_bucket).collect()}
    for i in range(len(secs)):
        want = None if i == 0 else ts(max(secs[:i]) - 10)
        assert (got[i].astimezone(UTC) if got[i] else None) == want


def test_lateness_fixture(spark):
    # Times 870, 883, 870, 871, 872 with 3 s windows and a 10 s delay: the last three are late.
    secs = [870, 883, 870, 871, 872]
    df = spark.createDataFrame([(i, "k", ts(s)) for i, s in enumerate(secs)], "seq bigint, key string, ts timestamp")
    wm = tumbling_window(bounded_watermark(df, "ts", "seq", 10_000_000), "ts", 3_000_000)
    late = [r.seq for r in wm.where(is_late(F.col("window_end"), F.col("watermark"))).orderBy("seq").collect()]
    assert late == [2, 3, 4]


def test_lane_watermark_fixture(spark):
    # 870 on lane A, 883 on lane B, 888 on A: window [870, 873) closes only with the third row.
    rows = [(0, 0, ts(870), ts(870)), (1, 1, ts(883), ts(883)), (2, 0, ts(888), ts(884))]
    df = spark.createDataFrame(rows, "seq bigint, lane int, ts timestamp, arrival_ts timestamp")
    out = {r.seq: r.watermark for r in lane_watermark(df, "lane", "ts", "arrival_ts", "seq", 10_000_000, 60_000_000).collect()}
    assert out[0] is None
    assert out[1].astimezone(UTC) == ts(860)
    assert out[2].astimezone(UTC) == ts(860)
    # Idle lanes drop out: with a 0.5 s idle limit lane B (last row 1 s earlier) is not active at seq 2.
    out = {r.seq: r.watermark for r in lane_watermark(df, "lane", "ts", "arrival_ts", "seq", 10_000_000, 500_000).collect()}
    assert out[2] is None


def test_sliding_count_policies(spark):
    # Events at 13, 16, 13 s arriving at 13, 16, 19 s; 10 s windows sliding by 5 s.
    rows = [(0, ts(13), ts(13)), (1, ts(16), ts(16)), (2, ts(13), ts(19))]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, arrival_ts timestamp")
    def counts(frame, t, cut=None):
        c = sliding_count(frame, [], t, 10_000_000, 5_000_000, end_after=cut)
        return {int(r.window_start.astimezone(UTC).timestamp()) - BASE: r.n for r in c.collect()}
    assert counts(df, "arrival_ts") == {5: 1, 10: 3, 15: 2}
    assert counts(df, "ts", micros("arrival_ts") + F.lit(1000)) == {5: 1, 10: 3, 15: 1}
    assert counts(df, "ts", micros("arrival_ts") - F.lit(5_000_000) + F.lit(1000)) == {5: 2, 10: 3, 15: 1}


@pytest.mark.parametrize("panes", [True, False])
def test_sliding_count_matches_brute_force(spark, panes):
    random.seed(7)
    rows = [(i, random.choice("abc"), ts(random.randint(0, 400)), random.choice([None, random.randint(0, 400)])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, k string, ts timestamp, cut bigint")
    cut = (F.col("cut") * F.lit(1_000_000) + F.lit(BASE * 1_000_000))
    got = {(r.k, int(r.window_start.astimezone(UTC).timestamp()) - BASE): r.n
           for r in sliding_count(df, ["k"], "ts", 30_000_000, 4_000_000, end_after=cut, panes=panes).collect()}
    want = {}
    for _, k, t, c in rows:
        sec = int(t.timestamp()) - BASE
        for s in range(-40, 420, 4):
            if s <= sec < s + 30 and (c is None or s + 30 > c):
                want[(k, s)] = want.get((k, s), 0) + 1
    assert got == want


@pytest.mark.parametrize("per_bucket", [1, 2, 1000])
def test_login_failures_fixture(spark, per_bucket):
    # Made-up login attempts: user_1 fails at 2, 3, 5 s; user_2 fails at 4, 7, 9 s but succeeds at 6 s (arriving last).
    rows = [(0, "user_1", "fail", ts(2)), (1, "user_1", "fail", ts(3)), (2, "user_2", "fail", ts(4)),
            (3, "user_1", "fail", ts(5)), (4, "user_2", "fail", ts(7)), (5, "user_2", "fail", ts(9)),
            (6, "user_2", "success", ts(6))]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, event_type string, ts timestamp")
    fail = F.col("event_type") == "fail"
    bucket = order_buckets(df, micros("ts"), rows_per_bucket=per_bucket)
    m = match_sequence(df, ["user_id"], ["ts", "seq"], [fail] * 3, bucket, ["user_id", "seq"])
    assert [tuple(r) for r in m.collect()] == [("user_1", 0, "user_1", 1, "user_1", 3)]


@pytest.mark.parametrize("per_bucket", [1, 3, 1000])
def test_overlapping_matches_across_buckets(spark, per_bucket):
    random.seed(per_bucket)
    rows = [(i, random.choice(["u", "u", "v"]), random.random() < 0.7, ts(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, bad boolean, ts timestamp")
    bucket = order_buckets(df, micros("ts"), rows_per_bucket=per_bucket)
    m = match_sequence(df, ["user_id"], ["ts", "seq"], [F.col("bad")] * 3, bucket, ["seq"])
    got = sorted(r.step2_seq for r in m.collect())
    want = []
    for u in ("u", "v"):
        seq = [r for r in rows if r[1] == u]
        want += [seq[i][0] for i in range(2, len(seq)) if seq[i][2] and seq[i - 1][2] and seq[i - 2][2]]
    assert got == sorted(want)


def _pair_model(events):
    waiting, out = {}, []
    for key, side, seq in events:
        w = waiting.get(key)
        if w is not None and w[0] != side:
            out.append((key, w[1], seq) if side == 1 else (key, seq, w[1]))
            waiting[key] = None
        else:
            waiting[key] = (side, seq)
    return sorted(out)


@pytest.mark.parametrize("per_bucket", [1, 4, 1000])
def test_pair_once_fixture_and_model(spark, per_bucket):
    # L1, L2, R1, R2, L3 under one key gives (L2, R1) and (L3, R2).
    ev = [(1, 0, 1), (1, 0, 2), (1, 1, 3), (1, 1, 4), (1, 0, 5)]
    random.seed(3)
    ev += [(random.randint(2, 9), random.randint(0, 1), 10 + i) for i in range(300)]
    df = spark.createDataFrame(ev, "k int, side int, seq bigint")
    pairs = pair_once(df, ["k"], ["seq"], "side", order_buckets(df, F.col("seq"), rows_per_bucket=per_bucket))
    got = sorted(
        (r.k, r._partner.seq, r.seq) if r.side == 1 else (r.k, r.seq, r._partner.seq) for r in pairs.collect()
    )
    assert got == _pair_model(ev)
    assert (1, 2, 3) in got and (1, 5, 4) in got


def test_order_buckets_stay_even_with_an_outlier(spark):
    df = spark.range(20_000).selectExpr("CASE WHEN id = 0 THEN 0 ELSE 1700000000 + id END AS t")
    sizes = [r["count"] for r in df.groupBy(order_buckets(df, F.col("t"), rows_per_bucket=500).alias("b")).count().collect()]
    assert max(sizes) <= 1000


def test_money_is_rounded_once_and_large_amounts_do_not_fail(spark):
    from eventkiln.plans.orders import cents, exact_mean

    df = spark.createDataFrame([(1, 1.0049996), (2, 1e17), (3, 1e30), (4, 0.005)], "k int, amount double")
    rows = {r.k: (r.c, r.m) for r in df.groupBy("k").agg(F.sum(cents("amount")).alias("c"), exact_mean("amount").alias("m")).collect()}
    assert [str(rows[k][0]) for k in (1, 2, 4)] == ["1.00", "100000000000000000.00", "0.01"]
    assert [rows[k][1] for k in (1, 2, 3, 4)] == [1.0049996, 1e17, 1e30, 0.005]


def test_a_total_with_an_oversized_amount_is_null(spark):
    from eventkiln.plans.orders import cents

    df = spark.createDataFrame([(1, 1e27), (1, 5.0), (2, -1e30), (2, 1e27), (2, 5.0), (3, 5.0), (3, None)], "k int, amount double")
    totals = df.groupBy("k").agg(F.sum(cents("amount")).try_cast("decimal(18,2)").alias("c"))
    assert {r.k: r.c and str(r.c) for r in totals.collect()} == {1: None, 2: None, 3: "5.00"}


@pytest.mark.parametrize("broadcast", [0, 500_000])
def test_bloom_filter_keeps_its_error_rate(spark, broadcast):
    from eventkiln.operators.sketches import bloom_blocks, bloom_build, bloom_probe

    blocks = bloom_blocks(50_000, 0.001)
    built = bloom_build(spark.range(50_000), "id", blocks)
    probed = bloom_probe(spark.range(450_000), "id", built, blocks, max_broadcast_blocks=broadcast)
    hits = {r.known: r.n for r in probed.where("might_contain").groupBy((F.col("id") < 50_000).alias("known")).agg(F.count("*").alias("n")).collect()}
    assert hits[True] == 50_000
    assert 0.0005 < hits[False] / 400_000 < 0.0013


def test_split_keeps_a_final_newline(spark):
    from eventkiln.functions.text import split_fields

    df = spark.createDataFrame([("a b \n",), ("a b  ",)], "t string")
    assert [r[0] for r in df.select(split_fields("t", " ")).collect()] == [["a", "b", "\n"], ["a", "b"]]


def test_grid_keeps_areas_whose_countries_count_elsewhere(spark):
    from eventkiln.sources.dimension import latest_areas

    rows = [(1, "2026-01-01 00:00:00", "old", "X"), (2, "2026-01-02 00:00:00", "A", "DE"), (2, "2026-01-02 00:00:00", "B", "DE,FR"), (3, "2026-01-03 00:00:00", None, None)]
    df = spark.createDataFrame(rows, "snapshot_id long, loaded_ts string, area string, countries string").withColumn("loaded_ts", F.to_timestamp("loaded_ts"))
    assert {r.area for r in latest_areas(df).collect()} == {"A", "B"}
