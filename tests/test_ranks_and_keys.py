"""Leaders per sliding window equal plain counting, and keyed streams keep few states however many keys they have."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from eventkiln.functions.time import micros
from eventkiln.operators.window_ranks import top_per_window
from eventkiln.operators.windows import sliding_count, window_panes
from eventkiln.sources.tables import SCHEMAS
from eventkiln.streaming.hot_pages import start_hot_pages_stream
from eventkiln.streaming.page_panes import ranked_pages

START = datetime(2026, 3, 2, tzinfo=UTC)


@pytest.mark.parametrize("size, slide", [(60, 5), (30, 4)])
def test_leaders_equal_ranked_counts(spark, size, slide):
    """Batches of five rows, so that values and blocks go on over several batches."""
    rng = random.Random(3)
    rows = [(START + timedelta(seconds=rng.randrange(900)), f"/{'é' * rng.randrange(2)}{rng.randrange(12)}") for _ in range(1500)]
    df = spark.createDataFrame(rows, "ts TIMESTAMP, url STRING")
    args = df, ["url"], "ts", size * 1_000_000, slide * 1_000_000
    counts = defaultdict(list)
    for r in sliding_count(*args, end_after=micros("ts") + 9_000_000).collect():
        counts[r.window_end].append((-r.n, r.url.encode(), r.url))
    want = {(end, k + 1, url, -n) for end, found in counts.items() for k, (n, _, url) in enumerate(sorted(found)[:3])}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        panes = window_panes(*args, end_after=micros("ts") + 9_000_000)
        got = [tuple(r) for r in top_per_window(panes, "url", size * 1_000_000, slide * 1_000_000, 3).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(want) and set(got) == want


def test_hot_pages_stream_keeps_no_count_per_window(spark, scratch):
    times = [START + timedelta(seconds=7 * k) for k in range(200)]
    lines = [(k, 0, t, f"192.0.2.1 - - {t:%d/%m/%Y:%H:%M:%S} +0000 GET /{k % 5} 200 1") for k, t in enumerate(times)]
    folder = f"{scratch}/pages"
    spark.createDataFrame(lines, SCHEMAS["access_lines"]).coalesce(1).write.parquet(f"{folder}/access_lines.parquet")
    query = start_hot_pages_stream(spark, folder, f"{scratch}/ranks", f"{scratch}/ranks-checkpoint")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    want = set()
    for k in range(1, (199 * 7 - 10) // 5 + 1):
        end = START + timedelta(seconds=5 * k)
        views = Counter(f"/{i % 5}" for i, t in enumerate(times) if end - timedelta(minutes=10) <= t < end)
        want |= {(end.replace(tzinfo=None), rank, url, n) for rank, (url, n) in enumerate(sorted(views.items(), key=lambda v: (-v[1], v[0]))[:3], 1)}
    assert {(r.window_end.replace(tzinfo=None), r["rank"], r.url, r.views) for r in ranked_pages(spark, f"{scratch}/ranks").collect()} == want
