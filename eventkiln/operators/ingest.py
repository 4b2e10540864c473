"""Positional ingest: raw delimited lines to a typed table plus a rejects table.

One operator serves every line feed.  A feed is described by its separator,
minimum field count, which fields are trimmed, the validity rules in the order
they are checked (the first failing rule names the reject reason) and the typed
output columns.  Everything runs as built-in column expressions inside whole
stage code generation; there is no per-row Python.

The result carries a single tagged frame, so the typed rows and the rejects can
be written by one job (one scan of the input), and counted as they pass with
``DataFrame.observe``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventkiln.functions.parse import try_cast

from eventkiln.functions.parse import is_decimal_text, parse_epoch, parse_long, parse_wall_time
from eventkiln.functions.text import field, split_fields
from eventkiln.functions.time import offset_date, zone_id, zone_offset_us

REASON = "reject_reason"


def fence(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Stop filters on derived columns from being pushed below their derivation.

    Catalyst pushes a filter on ``reject_reason`` through the projections that
    compute it, inlining the whole parse (split, regexes, time parsing) into
    the filter, so each row is parsed several times.  Passing the derived
    columns through a generator keeps the filter above:
    ``inline(array(struct(...)))`` emits the same single row and costs one
    struct copy.  Input columns listed in ``keep`` stay outside the generator,
    so scans still read only the columns a query uses.
    """
    derived = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))


@dataclass
class Parsed:
    """A parsed feed: ``tagged`` holds every input row with ``reject_reason`` (null when valid)."""

    tagged: DataFrame
    columns: list[str]
    raw_columns: list[str] = dc_field(default_factory=lambda: ["seq", "line"])

    @property
    def valid(self) -> DataFrame:
        return self.tagged.where(F.col(REASON).isNull()).select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        return self.tagged.where(F.col(REASON).isNotNull()).select(*self.raw_columns, F.col(REASON).alias("reason"))

    def observed(self, name: str) -> tuple[Parsed, Observation]:
        """Attach exact accepted/rejected counters, filled by the next action on the frame."""
        obs = Observation(name)
        tagged = self.tagged.observe(
            obs,
            F.count_if(F.col(REASON).isNull()).alias("accepted"),
            F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
        )
        return Parsed(tagged, self.columns, self.raw_columns), obs


Rule = tuple[str, Callable[[dict[str, Column]], Column]]


def positional_ingest(
    lines: DataFrame,
    *,
    sep: str,
    min_fields: int,
    trimmed: list[int],
    raw: list[int],
    parse: Callable[[dict[str, Column]], dict[str, Column]],
    rules: list[Rule],
    outputs: list[str],
    keep: list[str],
    line_col: str = "line",
) -> Parsed:
    """Split ``line_col`` on ``sep`` and type it.

    ``trimmed`` and ``raw`` list the field positions used, trimmed of
    U+0000..U+0020 or exactly as written.  ``parse`` maps those fields
    (``f<i>`` and ``r<i>``) to typed values; ``rules`` are checked in order
    after the field count.  ``outputs`` are the typed columns kept next to
    ``keep`` (copied input columns).
    """
    parts = split_fields(F.col(line_col), sep)
    staged = lines.select(*keep, F.col(line_col).alias("line") if line_col != "line" else "line",
                          parts.alias("_fields"))
    fields = {f"f{i}": field(F.col("_fields"), i) for i in trimmed}
    fields.update({f"r{i}": field(F.col("_fields"), i, trim=False) for i in raw})
    staged = staged.select(*keep, "line", F.size("_fields").alias("_n"),
                           *[c.alias(k) for k, c in fields.items()])
    refs = {k: F.col(k) for k in fields}
    typed = parse(refs)
    staged = staged.select("*", *[c.alias(k) for k, c in typed.items()])
    refs.update({k: F.col(k) for k in typed})
    reason: Column = F.when(F.col("line").isNull(), F.lit("null_line")).when(
        F.col("_n") < min_fields, F.lit("too_few_fields")
    )
    for name, rule in rules:
        reason = reason.when(~F.coalesce(rule(refs), F.lit(False)), F.lit(name))
    tagged = fence(staged.select(*keep, "line", *outputs, reason.alias(REASON)), keep=[*keep, "line"])
    return Parsed(tagged, [*keep, *outputs], ["seq", "line"])


def ingest_access_log(lines: DataFrame, tz: str = "UTC") -> Parsed:
    """Web access log: space-separated ip, user, -, time, zone, method, url, status, bytes."""
    return positional_ingest(
        lines,
        sep=" ",
        min_fields=7,
        trimmed=[0, 1, 3, 5, 6],
        raw=[],
        parse=lambda f: {
            "ip": f["f0"],
            "user_id": f["f1"],
            "ts": parse_wall_time(f["f3"], "dd/MM/yyyy:HH:mm:ss", zone_id(tz)),
            "method": f["f5"],
            "url": f["f6"],
        },
        rules=[
            ("empty_ip", lambda f: f["ip"] != ""),
            ("bad_time", lambda f: f["ts"].isNotNull()),
            ("empty_method", lambda f: f["method"] != ""),
            ("empty_url", lambda f: f["url"] != ""),
        ],
        outputs=["ip", "user_id", "ts", "method", "url"],
        keep=["seq", "lane", "arrival_ts"],
    )


def ingest_ad_clicks(lines: DataFrame) -> Parsed:
    """Ad clicks: ``user_id,ad_id,province,city,epoch_seconds``."""
    return positional_ingest(
        lines,
        sep=",",
        min_fields=5,
        trimmed=[0, 1, 2, 3, 4],
        raw=[],
        parse=lambda f: {
            "user_id": parse_long(f["f0"]),
            "ad_id": parse_long(f["f1"]),
            "province": f["f2"],
            "city": f["f3"],
            "ts": parse_epoch(f["f4"], "seconds"),
        },
        rules=[
            ("bad_user_id", lambda f: f["user_id"].isNotNull()),
            ("bad_ad_id", lambda f: f["ad_id"].isNotNull()),
            ("bad_time", lambda f: f["ts"].isNotNull()),
        ],
        outputs=["user_id", "ad_id", "province", "city", "ts"],
        keep=["seq", "arrival_ts"],
    )


def ingest_user_behavior(lines: DataFrame) -> Parsed:
    """Shop behaviour: ``user_id,product_id,category_id,behavior,epoch_seconds,session_id``."""
    return positional_ingest(
        lines,
        sep=",",
        min_fields=6,
        trimmed=[0, 1, 2, 3, 4, 5],
        raw=[],
        parse=lambda f: {
            "user_id": parse_long(f["f0"]),
            "product_id": parse_long(f["f1"]),
            "category_id": parse_long(f["f2"]),
            "behavior": f["f3"],
            "ts": parse_epoch(f["f4"], "seconds"),
            "session_id": f["f5"],
        },
        rules=[
            ("bad_user_id", lambda f: f["user_id"].isNotNull()),
            ("bad_product_id", lambda f: f["product_id"].isNotNull()),
            ("bad_category_id", lambda f: f["category_id"].isNotNull()),
            ("bad_time", lambda f: f["ts"].isNotNull()),
        ],
        outputs=["user_id", "product_id", "category_id", "behavior", "ts", "session_id"],
        keep=["seq", "arrival_ts"],
    )


def ingest_orders(lines: DataFrame, tz: str = "UTC+08:00") -> Parsed:
    """Order log, tab-separated: amount at 1, user at 2, local wall time at 6 in zone ``tz``.

    ``tz`` is a fixed offset such as ``'UTC+08:00'``; ``day`` is the local date.
    """
    off = zone_offset_us(tz)
    return positional_ingest(
        lines,
        sep="\t",
        min_fields=7,
        trimmed=[0, 1, 2, 6],
        raw=[],
        parse=lambda f: {
            "order_id": parse_long(f["f0"]),
            "user_id": parse_long(f["f2"]),
            "amount": F.when(is_decimal_text(f["f1"]), try_cast(f["f1"], "double")),
            "ts": parse_wall_time(f["f6"], "yyyy-MM-dd HH:mm:ss", zone_id(tz)),
            "day": offset_date(parse_wall_time(f["f6"], "yyyy-MM-dd HH:mm:ss", zone_id(tz)), off),
        },
        rules=[
            ("bad_amount", lambda f: f["amount"].isNotNull()),
            ("bad_time", lambda f: f["ts"].isNotNull()),
        ],
        outputs=["order_id", "user_id", "amount", "ts", "day"],
        keep=["seq", "arrival_ts"],
    )


def ingest_order_items(lines: DataFrame) -> Parsed:
    """Order items: ``order_id,product_name,price``; the name is kept exactly as written."""
    return positional_ingest(
        lines,
        sep=",",
        min_fields=3,
        trimmed=[0, 2],
        raw=[1],
        parse=lambda f: {
            "order_id": parse_long(f["f0"]),
            "product_name": f["r1"],
            "price": F.when(is_decimal_text(f["f2"]), try_cast(f["f2"], "double")),
        },
        rules=[
            ("bad_order_id", lambda f: f["order_id"].isNotNull()),
            ("bad_price", lambda f: f["price"].isNotNull()),
        ],
        outputs=["order_id", "product_name", "price"],
        keep=["seq", "arrival_ts"],
    )


def ingest_order_deliveries(lines: DataFrame) -> Parsed:
    """Deliveries: ``order_id,order_date,address``; date and address kept exactly as written."""
    return positional_ingest(
        lines,
        sep=",",
        min_fields=3,
        trimmed=[0],
        raw=[1, 2],
        parse=lambda f: {
            "order_id": parse_long(f["f0"]),
            "order_date": f["r1"],
            "address": f["r2"],
        },
        rules=[("bad_order_id", lambda f: f["order_id"].isNotNull())],
        outputs=["order_id", "order_date", "address"],
        keep=["seq", "arrival_ts"],
    )


def ingest_keyed_times(lines: DataFrame) -> Parsed:
    """Keyed readings: ``key,epoch_millis``."""
    return positional_ingest(
        lines,
        sep=",",
        min_fields=2,
        trimmed=[0, 1],
        raw=[],
        parse=lambda f: {"key": f["f0"], "ts": parse_epoch(f["f1"], "millis")},
        rules=[
            ("empty_key", lambda f: f["key"] != ""),
            ("bad_time", lambda f: f["ts"].isNotNull()),
        ],
        outputs=["key", "ts"],
        keep=["seq", "lane", "arrival_ts"],
    )
