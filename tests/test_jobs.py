"""Job-level laws over the test tables: coverage of ingest, partition laws, sketch bounds, streams."""

from __future__ import annotations

import time
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventkiln.plans import access, behavior, feeds, fulfilment, orders, words
from eventkiln.sources.tables import read_table

SF = os.environ.get("TEST_SF", "sf0.01")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, SF)


@pytest.mark.parametrize("table", sorted(feeds.FEEDS))
def test_every_line_is_typed_or_rejected_once(spark, sf, table):
    parsed = feeds.FEEDS[table](read_table(spark, sf, table))
    valid = [r.seq for r in parsed.valid.select("seq").collect()]
    rejects = parsed.rejects.collect()
    assert all(r.reason for r in rejects)
    seqs = valid + [r.seq for r in rejects]
    assert len(seqs) == len(set(seqs)) == read_table(spark, sf, table).count()


def test_ingest_counters_add_up(spark, sf):
    got = {r.table_name: (r.accepted, r.rejected) for r in feeds.ingest_counters(spark, sf).collect()}
    for table, ingest in feeds.FEEDS.items():
        assert sum(got[table]) == read_table(spark, sf, table).count()
        assert got[table][0] == ingest(read_table(spark, sf, table)).valid.count()


def test_hash_partition_keeps_urls_together(spark, sf):
    rows = access.access_hash_partition(spark, sf, 8).collect()
    by_url = {}
    for r in rows:
        by_url.setdefault(r.url, set()).add(r.partition)
        assert 0 <= r.partition < 8
    assert all(len(p) == 1 for p in by_url.values())
    assert len(rows) == access.access_log_ingest(spark, sf).count()


def test_range_partition_is_monotone(spark, sf):
    rows = orders.order_range_partition(spark, sf, 4).collect()
    assert len(rows) == orders.order_log_ingest(spark, sf).count()
    ranked = sorted((r.amount, r.partition) for r in rows)
    assert all(0 <= p < 4 for _, p in ranked)
    assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:]))


def test_bloom_has_no_false_negatives(spark, sf):
    rows = behavior.bloom_user_membership(spark, sf).collect()
    assert all(r.might_contain for r in rows if r.in_build)
    negatives = [r for r in rows if not r.in_build]
    fp = sum(r.might_contain for r in negatives)
    assert fp <= (0.0005 * len(negatives) if len(negatives) >= 20000 else 3)


def test_approximate_uv_is_within_bounds(spark, sf):
    exact = {r.window_end: r.uv for r in behavior.hourly_uv(spark, sf).collect()}
    approx = {r.window_end: r.uv for r in behavior.hourly_uv_approx(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    errs = []
    for w, e in exact.items():
        assert abs(approx[w] - e) <= max(2, 0.05 * e)
        errs.append(abs(approx[w] - e) / e)
    assert sum(errs) / len(errs) <= 0.02


def test_bitmap_loses_visitors_only_to_collisions(spark, sf):
    rows = behavior.uv_bitmap_error(spark, sf, bits=6).collect()
    assert all(r.lost >= 0 and r.uv_bitmap <= 64 for r in rows)
    assert any(r.lost > 0 for r in rows)
    assert all(r.lost == 0 for r in behavior.uv_bitmap_error(spark, sf).collect())


def test_pairing_matches_model(spark, sf):
    items = fulfilment.order_item_ingest(spark, sf).select("seq", "arrival_ts", "order_id").collect()
    dels = fulfilment.order_delivery_ingest(spark, sf).select("seq", "arrival_ts", "order_id").collect()
    events = sorted([(r.arrival_ts, 0, r.seq, r.order_id) for r in items] + [(r.arrival_ts, 1, r.seq, r.order_id) for r in dels])
    waiting, want = {}, []
    for _, side, seq, key in events:
        w = waiting.get(key)
        if w is not None and w[0] != side:
            want.append((w[1], seq) if side == 1 else (seq, w[1]))
            waiting[key] = None
        else:
            waiting[key] = (side, seq)
    got = [(r.item_seq, r.delivery_seq) for r in fulfilment.order_item_delivery_pairing(spark, sf).collect()]
    assert sorted(got) == sorted(want) and got


def test_pairing_stream_equals_batch_over_several_runs(spark, sf, scratch):
    """Rows land in four pieces that are not in step; a much later line per feed (made up) lets the last rows through."""
    from eventkiln.streaming.pairing import settled_rows, start_pairing

    src, out, ck = (os.path.join(scratch, p) for p in ("pair-lines", "pairs", "pairs-ck"))
    for k in range(5):
        for table, pieces in (("order_item_lines", 4), ("order_delivery_lines", 3)):
            rows = read_table(spark, sf, table)
            least, most = (r.timestamp() for r in rows.agg(F.min("arrival_ts"), F.max("arrival_ts")).first())
            piece = F.least(F.floor((F.unix_timestamp("arrival_ts") - int(least)) * pieces / (int(most) - int(least) + 1)), F.lit(pieces - 1))
            part = rows.where(piece == k) if k < 4 else rows.limit(1).select("seq", F.expr("timestamp'2100-01-01'").alias("arrival_ts"), F.lit("").alias("line"))
            part.write.mode("append").parquet(os.path.join(src, f"{table}.parquet"))
        start_pairing(spark, src, out, ck, wait=None).awaitTermination()
    paired = settled_rows(spark, out).where("status = 'paired'")
    got = Counter(tuple(r) for r in paired.select("item_seq", "delivery_seq").collect())
    want = Counter(tuple(r) for r in fulfilment.order_item_delivery_pairing(spark, sf).select("item_seq", "delivery_seq").collect())
    assert got == want


def test_word_count_stream_survives_restart(spark, sf, scratch):
    from eventkiln.streaming.word_count import final_word_counts, start_word_count_stream

    src, out, ck = (os.path.join(scratch, p) for p in ("docs", "wc-out", "wc-ck"))
    docs = read_table(spark, sf, "documents")
    parts = docs.withColumn("_p", F.pmod(F.col("doc_id"), F.lit(4)))
    for i in range(2):
        parts.where(F.col("_p") == i).drop("_p").write.parquet(os.path.join(src, "documents", f"part{i}"))
    start_word_count_stream(spark, src, out, ck).awaitTermination()
    for i in range(2, 4):
        parts.where(F.col("_p") == i).drop("_p").write.parquet(os.path.join(src, "documents", f"part{i}"))
    start_word_count_stream(spark, src, out, ck).awaitTermination()
    got = {r.word: r.n for r in final_word_counts(spark, out).collect()}
    want = {r.word: r.n for r in words.word_count(spark, sf).collect()}
    assert got == want


def test_word_count_text_output(spark, sf, scratch):
    path = os.path.join(scratch, "wc-text")
    words.write_counts_as_text(words.word_count(spark, sf), path)
    assert spark.read.text(path).count() == words.word_count(spark, sf).count()


def test_hash_partitioned_write_keeps_each_url_in_one_file(spark, sf, scratch):
    path = os.path.join(scratch, "by-url")
    req = access.access_log_ingest(spark, sf).select("seq", "url")
    access.write_hash_partitioned(req, path, 8, "url")
    files = spark.read.parquet(path).select("url", F.input_file_name().alias("f")).distinct().collect()
    owner = {}
    for r in files:
        assert owner.setdefault(r.url, r.f) == r.f
    assert spark.read.parquet(path).count() == req.count()
    assert len(set(owner.values())) <= 8


def test_word_stream_reads_a_folder_of_files(spark, data_root, scratch):
    from eventkiln.plans.words import word_count
    from eventkiln.sources.tables import read_table
    from eventkiln.streaming.word_count import word_count_stream

    folder = os.path.join(scratch, "many-files")
    read_table(spark, os.path.join(data_root, "sf0.001"), "documents").repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    got = {tuple(r) for r in word_count_stream(spark, folder).collect()}
    assert got == {tuple(r) for r in word_count(spark, folder).collect()}
