"""Sources, sinks and routing on small inputs built here."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from eventkiln.operators.relational import route, sorted_limit, top_n_per_group
from eventkiln.sources.sinks import push_to_list_store, text_sink
from eventkiln.sources.text import collection_source, text_scan


def test_list_store_gets_newest_first(spark, scratch):
    folder = os.path.join(scratch, "lists")
    os.makedirs(folder)

    class FileListClient:
        """A stand-in for an external list store: appends each push to a file (made up for the test)."""

        def __init__(self, folder: str):
            import uuid

            self.path = os.path.join(folder, uuid.uuid4().hex)
            self.f = open(self.path, "w")

        def lpush(self, key, *values):
            for v in values:
                self.f.write(f"{key}\t{v}\n")

        def close(self):
            self.f.close()

    rows = [(f"u{i % 3}", f"v{i}", i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, v string, seq long").repartition(4)
    push_to_list_store(df, "k", "v", "seq", lambda: FileListClient(folder), batch_size=4)
    lists: dict[str, list[str]] = {}
    for path in glob.glob(os.path.join(folder, "*")):
        for line in open(path):
            k, v = line.rstrip("\n").split("\t")
            lists.setdefault(k, []).insert(0, v)
    for k in ("u0", "u1", "u2"):
        want = [v for kk, v, _ in sorted(rows, key=lambda r: -r[2]) if kk == k]
        assert lists[k] == want


def test_route_sends_each_row_to_one_output(spark):
    df = spark.range(10).withColumn("x", F.when(F.col("id") == 3, None).otherwise(F.col("id")))
    r = route(df, {"even": F.col("x") % 2 == 0, "big": F.col("x") > 6})
    got = {row.id: row.output for row in r.collect()}
    assert got[3] == "main" and got[4] == "even" and got[7] == "big" and got[8] == "even" and got[1] == "main"


def test_first_n_fixture(spark):
    rows = [(2, "zs"), (4, "ls"), (3, "ww"), (1, "xw"), (1, "aw"), (1, "mw")]
    df = collection_source(spark, [(i, *r) for i, r in enumerate(rows)], "seq long, k long, name string")
    assert [r.name for r in sorted_limit(df, [F.col("seq")], 3).orderBy("pos").collect()] == ["zs", "ls", "ww"]
    by_arrival = top_n_per_group(df.where("k = 1"), ["k"], [F.col("seq")], 2).orderBy("rank")
    assert [r.name for r in by_arrival.collect()] == ["xw", "aw"]
    by_name = top_n_per_group(df.where("k = 1"), ["k"], [F.col("name")], 2).orderBy("rank")
    assert [r.name for r in by_name.collect()] == ["aw", "mw"]
    mixed = sorted_limit(df, [F.col("k").asc(), F.col("name").desc()], 3).orderBy("pos")
    assert [r.name for r in mixed.collect()] == ["xw", "mw", "aw"]


def test_text_round_trip(spark, scratch):
    path = os.path.join(scratch, "text")
    df = collection_source(spark, [("you", 1), ("jump", 2)], "w string, n long")
    text_sink(df, path, sep=",")
    assert sorted(r.value for r in text_scan(spark, path).collect()) == ["jump,2", "you,1"]
