"""Navigation, common views and linked accounts against plain Python models, with busy keys split into many parts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventkiln.operators.graph import connected_components
from eventkiln.plans.access import page_moves
from eventkiln.plans.behavior import viewed_together
from eventkiln.plans.logins import linked_accounts

START = dt.datetime(2026, 3, 2)


def test_moves_of_a_busy_visitor_split_by_time(spark):
    rng = random.Random(1)
    rows = [("1.1.1.1", rng.choice(["-", "-", "ann"]), START + dt.timedelta(minutes=rng.randrange(4000)), seq, rng.choice("abc")) for seq in range(300)]
    rows += [("2.2.2.2", "-", START, 900, "a"), ("2.2.2.2", "-", START + dt.timedelta(minutes=30), 901, "b"),
             ("2.2.2.2", "-", START + dt.timedelta(minutes=60, seconds=1), 902, "c")]
    want, last = Counter(), {}
    for ip, user, ts, _, url in sorted(rows, key=lambda r: (r[2], r[3])):
        before = last.get((ip, user))
        if before and ts - before[0] <= dt.timedelta(minutes=30):
            want[before[1], url] += 1
        else:
            want[None, url] += 1
            if before:
                want[before[1], None] += 1
        last[ip, user] = ts, url
    want.update((url, None) for _, url in last.values())
    df = spark.createDataFrame(rows, "ip STRING, user_id STRING, ts TIMESTAMP, seq BIGINT, url STRING")
    got = {(r.from_url, r.to_url): r.moves for r in page_moves(df, rows_per_bucket=20).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("block", [3, 256])
def test_common_views_of_long_sessions(spark, block):
    rng = random.Random(2)
    views = [(1, "long", p) for p in range(40)] + [(rng.randrange(9), rng.choice(["", "x"]), rng.randrange(40)) for _ in range(300)]
    baskets = defaultdict(set)
    for user, session, product in views:
        baskets[user, session].add(product)
    sessions = Counter(p for b in baskets.values() for p in b)
    common = Counter(pair for b in baskets.values() for p, q in combinations(b, 2) for pair in ((p, q), (q, p)))
    want = []
    for product in sessions:
        others = sorted((-n, sessions[q], q) for (p, q), n in common.items() if p == product)[:10]
        want += [(product, i, q, -n, -n / sessions[product]) for i, (n, _, q) in enumerate(others, 1)]
    df = spark.createDataFrame(views, "user_id BIGINT, session_id STRING, product_id BIGINT")
    assert sorted(map(tuple, viewed_together(df, block=block).collect())) == sorted(want)


def test_accounts_linked_through_a_long_chain(spark):
    day = dt.timedelta(days=1)
    rows = [(f"u{i:02}", f"10.0.0.{i + k}", START) for i in range(20) for k in (0, 1)]
    rows += [("x", "9.9.9.9", START), ("y", "9.9.9.9", START + day), ("z", None, START), ("z", "9.9.9.9", None), ("X ", "9.9.9.9", START + day)]
    got = linked_accounts(spark.createDataFrame(rows, "user_id STRING, ip STRING, ts TIMESTAMP")).collect()
    want = [(f"u{i:02}", "u00", 20) for i in range(20)] + [("X ", "X ", 2), ("y", "X ", 2)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_components_of_no_edges_are_empty(spark):
    assert connected_components(spark.createDataFrame([("a", "a")], "a STRING, b STRING")).count() == 0
