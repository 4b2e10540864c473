"""Jobs over the order item and delivery feeds: joins, tagged union, one-slot pairing, running lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.functions.time import micros
from eventkiln.operators.ingest import Parsed, ingest_order_deliveries, ingest_order_items
from eventkiln.operators.relational import tagged_union
from eventkiln.operators.sequences import order_buckets, pair_once
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.tables import read_table

JOIN_COLUMNS = ["order_id", "item_seq", "product_name", "price", "delivery_seq", "order_date", "address"]


def parse_items(spark: SparkSession, base_dir: str) -> Parsed:
    return ingest_order_items(read_table(spark, base_dir, "order_item_lines"))


def parse_deliveries(spark: SparkSession, base_dir: str) -> Parsed:
    return ingest_order_deliveries(read_table(spark, base_dir, "order_delivery_lines"))


def order_item_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order items (rejects: ``parse_items(...).rejects``)."""
    return parse_items(spark, base_dir).valid


def order_delivery_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed deliveries (rejects: ``parse_deliveries(...).rejects``)."""
    return parse_deliveries(spark, base_dir).valid


def join_items_deliveries(items: DataFrame, deliveries: DataFrame, how: str) -> DataFrame:
    """Equi-join items and deliveries on ``order_id``; unmatched sides get real nulls.

    For a full join the key is taken from whichever side exists.  Equal keys
    on both sides multiply, as in any relational join; adaptive execution
    splits a skewed key's partition.
    """
    i = items.select("order_id", F.col("seq").alias("item_seq"), "product_name", "price")
    d = deliveries.select("order_id", F.col("seq").alias("delivery_seq"), "order_date", "address")
    return i.join(d, "order_id", how).select(*JOIN_COLUMNS)


def _joined(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    return join_items_deliveries(order_item_ingest(spark, base_dir), order_delivery_ingest(spark, base_dir), how)


def items_deliveries_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched (item, delivery) pairs of the same order."""
    return _joined(spark, base_dir, "inner")


def items_deliveries_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """All items, with their deliveries or nulls."""
    return _joined(spark, base_dir, "left")


def items_deliveries_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """All deliveries, with their items or nulls."""
    return _joined(spark, base_dir, "right")


def items_deliveries_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched pairs plus unmatched items and unmatched deliveries."""
    return _joined(spark, base_dir, "full")


def order_feed_tagged_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and deliveries in one frame, each row tagged with its side."""
    u = tagged_union({"item": order_item_ingest(spark, base_dir), "delivery": order_delivery_ingest(spark, base_dir)})
    return u.select("side", "seq", "arrival_ts", "order_id", "product_name", "price", "order_date", "address")


def arrival_merged(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Both feeds merged in arrival order (arrival_ts, items first, seq), with ``side`` 0 for items."""
    u = tagged_union({"item": items, "delivery": deliveries}, tag="kind")
    return u.withColumn("side", F.when(F.col("kind") == "item", 0).otherwise(1))


def pair_items_deliveries(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One-slot pairing of items and deliveries per order, in arrival order."""
    merged = arrival_merged(
        items.select("seq", "arrival_ts", "order_id", "product_name", "price"),
        deliveries.select("seq", "arrival_ts", "order_id", "order_date", "address"),
    )
    order = ["arrival_ts", "side", "seq"]
    closing = pair_once(merged, ["order_id"], order, "side", order_buckets(merged, micros("arrival_ts")))
    p = F.col("_partner")
    is_item = F.col("side") == 0
    return closing.select(
        "order_id",
        F.when(is_item, F.col("product_name")).otherwise(p.product_name).alias("product_name"),
        F.when(is_item, F.col("price")).otherwise(p.price).alias("price"),
        F.when(is_item, p.order_date).otherwise(F.col("order_date")).alias("order_date"),
        F.when(is_item, p.address).otherwise(F.col("address")).alias("address"),
        F.when(is_item, F.col("seq")).otherwise(p.seq).alias("item_seq"),
        F.when(is_item, p.seq).otherwise(F.col("seq")).alias("delivery_seq"),
    )


def order_item_delivery_pairing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item paired with at most one delivery of its order as they arrive; each waiting row used once."""
    return pair_items_deliveries(order_item_ingest(spark, base_dir), order_delivery_ingest(spark, base_dir))


CONTAINS_PREFIX = "Contains："  # "Contains" and a full-width colon (U+FF1A)


def running_list(df: DataFrame, keys: list[str], order: str, value: str, prefix: str = CONTAINS_PREFIX,
                 sep: str = " and ", name: str = "contains") -> DataFrame:
    """For every row, ``prefix`` and all values of its key so far (in ``order``) joined by ``sep``.

    The output grows quadratically with a key's row count; it is meant for
    keys with a handful of rows, such as the items of one order.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.concat(F.lit(prefix), F.array_join(F.collect_list(value).over(w), sep)))


def order_item_running_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every item, the names of its order's items so far."""
    items = order_item_ingest(spark, base_dir).select("order_id", "seq", "product_name")
    return running_list(items, ["order_id"], "seq", "product_name").select("order_id", "seq", "contains")


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

ORDER_ITEM_INGEST_SQL = sq.with_ctes(sq.ITEMS) + " SELECT * FROM items"

ORDER_DELIVERY_INGEST_SQL = sq.with_ctes(sq.DELIVERIES) + " SELECT * FROM deliveries"

ORDER_FEED_TAGGED_UNION_SQL = sq.with_ctes(sq.ITEMS, sq.DELIVERIES) + """
        SELECT 'item' AS side, seq, arrival_ts, order_id, product_name, price, NULL::VARCHAR AS order_date, NULL::VARCHAR AS address FROM items
        UNION ALL
        SELECT 'delivery', seq, arrival_ts, order_id, NULL, NULL, order_date, address FROM deliveries"""

ORDER_ITEM_RUNNING_LIST_SQL = sq.with_ctes(sq.ITEMS) + """
        SELECT order_id, seq, 'Contains：' || string_agg(product_name, ' and ') OVER (PARTITION BY order_id ORDER BY seq
               ROWS UNBOUNDED PRECEDING) AS contains FROM items"""

ITEMS_DELIVERIES_INNER_JOIN_SQL = sq.with_ctes(sq.ITEMS, sq.DELIVERIES) + """
        SELECT i.order_id AS order_id, i.seq AS item_seq, i.product_name, i.price, d.seq AS delivery_seq, d.order_date, d.address
        FROM items i INNER JOIN deliveries d ON i.order_id = d.order_id"""

ITEMS_DELIVERIES_LEFT_JOIN_SQL = sq.with_ctes(sq.ITEMS, sq.DELIVERIES) + """
        SELECT i.order_id AS order_id, i.seq AS item_seq, i.product_name, i.price, d.seq AS delivery_seq, d.order_date, d.address
        FROM items i LEFT JOIN deliveries d ON i.order_id = d.order_id"""

ITEMS_DELIVERIES_RIGHT_JOIN_SQL = sq.with_ctes(sq.ITEMS, sq.DELIVERIES) + """
        SELECT d.order_id AS order_id, i.seq AS item_seq, i.product_name, i.price, d.seq AS delivery_seq, d.order_date, d.address
        FROM items i RIGHT JOIN deliveries d ON i.order_id = d.order_id"""

ITEMS_DELIVERIES_FULL_JOIN_SQL = sq.with_ctes(sq.ITEMS, sq.DELIVERIES) + """
        SELECT coalesce(i.order_id, d.order_id) AS order_id, i.seq AS item_seq, i.product_name, i.price, d.seq AS delivery_seq, d.order_date, d.address
        FROM items i FULL JOIN deliveries d ON i.order_id = d.order_id"""
