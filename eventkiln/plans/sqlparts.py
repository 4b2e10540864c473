"""Building blocks of the expected-result SQL (DuckDB dialect) kept beside each job.

Each job module holds ``<JOB>_SQL`` constants: complete queries over the raw
tables (registered as views under their table names), written independently of
the Spark plans with single-node window functions; the tests compare the two
results.  Parsing rules are shared here as SQL fragments: split on a separator with trailing empty
fields dropped, trim characters up to U+0020, strict integer, decimal and time
parsing.
"""

from __future__ import annotations

CONTROL_CHARS = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def trim(x: str) -> str:
    return f"regexp_replace({x}, {CONTROL_CHARS}, '', 'g')"


def split(col: str, sep: str) -> str:
    rx = {" ": " ", ",": ",", "\t": r"\t"}[sep]
    lit = {" ": "' '", ",": "','", "\t": "chr(9)"}[sep]
    stripped = f"regexp_replace({col}, '({rx})+$', '')"
    return (f"CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, {lit}) END")


def to_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def to_decimal(x: str) -> str:
    rx = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return (f"CASE WHEN regexp_full_match({x}, {rx}) AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def wall_time(x: str, fmt: str) -> str:
    if fmt == "dmy":
        rx = "'[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'"
        pat = "'%d/%m/%Y:%H:%M:%S'"
    else:
        rx = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
        pat = "'%Y-%m-%d %H:%M:%S'"
    return (f"CASE WHEN regexp_full_match({x}, {rx}) AND substr({x}, 18, 2) <= '59' "
            f"AND substr({x}, 12, 2) <= '23' AND substr({x}, 15, 2) <= '59' THEN try_strptime({x}, {pat}) END")


def epoch_us(x: str) -> str:
    return f"epoch_us({x})"


def from_epoch_us(us: str) -> str:
    return f"make_timestamp(CAST({us} AS BIGINT))"


ACCESS = f"""
access_f AS (SELECT seq, lane, arrival_ts, {split('line', ' ')} AS f FROM access_lines),
access_t AS (SELECT seq, lane, arrival_ts, len(f) AS nf, {trim('f[1]')} AS ip, {trim('f[2]')} AS user_id,
             {trim('f[4]')} AS t3, {trim('f[6]')} AS method, {trim('f[7]')} AS url FROM access_f),
access_valid AS (SELECT seq, lane, arrival_ts, ip, user_id, {wall_time('t3', 'dmy')} AS ts, method, url FROM access_t
                 WHERE nf >= 7 AND ip <> '' AND method <> '' AND url <> '' AND {wall_time('t3', 'dmy')} IS NOT NULL)"""

CLICKS = f"""
click_f AS (SELECT seq, arrival_ts, {split('line', ',')} AS f FROM ad_click_lines),
click_t AS (SELECT seq, arrival_ts, len(f) AS nf, {trim('f[1]')} AS a0, {trim('f[2]')} AS a1,
            {trim('f[3]')} AS province, {trim('f[4]')} AS city, {trim('f[5]')} AS a4 FROM click_f),
clicks AS (SELECT seq, arrival_ts, {to_long('a0')} AS user_id, {to_long('a1')} AS ad_id, province, city,
           {from_epoch_us(to_long('a4') + ' * 1000000')} AS ts FROM click_t
           WHERE nf >= 5 AND {to_long('a0')} IS NOT NULL AND {to_long('a1')} IS NOT NULL
             AND {to_long('a4')} BETWEEN 0 AND 253402300799)"""

CAPPED = """
capped AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY seq) AS rn,
           CAST(ts AS DATE) AS day FROM clicks)"""

BEHAVIOR = f"""
beh_f AS (SELECT seq, arrival_ts, {split('line', ',')} AS f FROM behavior_lines),
beh_t AS (SELECT seq, arrival_ts, len(f) AS nf, {trim('f[1]')} AS b0, {trim('f[2]')} AS b1, {trim('f[3]')} AS b2,
          {trim('f[4]')} AS behavior, {trim('f[5]')} AS b4, {trim('f[6]')} AS session_id FROM beh_f),
behavior AS (SELECT seq, arrival_ts, {to_long('b0')} AS user_id, {to_long('b1')} AS product_id, {to_long('b2')} AS category_id,
             behavior, {from_epoch_us(to_long('b4') + ' * 1000000')} AS ts, session_id FROM beh_t
             WHERE nf >= 6 AND {to_long('b0')} IS NOT NULL AND {to_long('b1')} IS NOT NULL AND {to_long('b2')} IS NOT NULL
               AND {to_long('b4')} BETWEEN 0 AND 253402300799)"""

VIEWS = """
beh_wm AS (SELECT *, epoch_us(ts) AS t,
           max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm
           FROM behavior),
views AS (SELECT seq, user_id, t, t - (t % 3600000000) + 3600000000 AS e FROM beh_wm
          WHERE upper(behavior) = 'P' AND (wm IS NULL OR t - (t % 3600000000) + 3600000000 - 1000 > wm))"""

ORDERS = f"""
ord_f AS (SELECT seq, arrival_ts, string_split(regexp_replace(line, '(\\t)+$', ''), chr(9)) AS f0, line FROM order_lines),
ord_g AS (SELECT seq, arrival_ts, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '(\\t)+$', '') = ''
          THEN []::VARCHAR[] ELSE f0 END AS f FROM ord_f),
ord_t AS (SELECT seq, arrival_ts, len(f) AS nf, {trim('f[1]')} AS o0, {trim('f[2]')} AS o1, {trim('f[3]')} AS o2,
          {trim('f[7]')} AS o6 FROM ord_g),
orders_v AS (SELECT seq, arrival_ts, {to_long('o0')} AS order_id, {to_long('o2')} AS user_id, {to_decimal('o1')} AS amount,
             {wall_time('o6', 'ymd')} AS wall FROM ord_t
             WHERE nf >= 7 AND {to_decimal('o1')} IS NOT NULL AND {wall_time('o6', 'ymd')} IS NOT NULL),
orders AS (SELECT seq, arrival_ts, order_id, user_id, amount, wall - INTERVAL 8 HOUR AS ts, CAST(wall AS DATE) AS day
           FROM orders_v)"""

ITEMS = f"""
item_f AS (SELECT seq, arrival_ts, {split('line', ',')} AS f FROM order_item_lines),
items AS (SELECT seq, arrival_ts, {to_long(trim('f[1]'))} AS order_id, f[2] AS product_name, {to_decimal(trim('f[3]'))} AS price
          FROM item_f WHERE len(f) >= 3 AND {to_long(trim('f[1]'))} IS NOT NULL AND {to_decimal(trim('f[3]'))} IS NOT NULL)"""

DELIVERIES = f"""
del_f AS (SELECT seq, arrival_ts, {split('line', ',')} AS f FROM order_delivery_lines),
deliveries AS (SELECT seq, arrival_ts, {to_long(trim('f[1]'))} AS order_id, f[2] AS order_date, f[3] AS address
               FROM del_f WHERE len(f) >= 3 AND {to_long(trim('f[1]'))} IS NOT NULL)"""

READINGS = f"""
kt_f AS (SELECT seq, lane, arrival_ts, {split('line', ',')} AS f FROM key_time_lines),
kt_t AS (SELECT seq, lane, arrival_ts, len(f) AS nf, {trim('f[1]')} AS k, {trim('f[2]')} AS k1 FROM kt_f),
readings AS (SELECT seq, lane, arrival_ts, k AS key, {from_epoch_us(to_long('k1') + ' * 1000')} AS ts FROM kt_t
             WHERE nf >= 2 AND k <> '' AND {to_long('k1')} BETWEEN 0 AND 253402300799999)"""

AUDIT = """
kt_wm AS (SELECT seq, key, ts, epoch_us(ts) AS t,
          max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm
          FROM readings),
audit AS (SELECT *, t - (t % 3000000) + 3000000 AS e,
          wm IS NOT NULL AND t - (t % 3000000) + 3000000 - 1000 <= wm AS late FROM kt_wm)"""

AREAS = """
snap AS (SELECT snapshot_id, min(loaded_ts) AS valid_from FROM area_snapshots WHERE area IS NOT NULL GROUP BY 1),
snapv AS (SELECT snapshot_id, valid_from, lead(valid_from) OVER (ORDER BY valid_from, snapshot_id) AS valid_to FROM snap),
pieces AS (SELECT snapshot_id, area, unnest(string_split(countries, ',')) AS c FROM area_snapshots WHERE area IS NOT NULL),
amap AS (SELECT snapshot_id, regexp_replace(c, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS country, max(area) AS area
         FROM pieces WHERE regexp_replace(c, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> '' GROUP BY 1, 2),
versions AS (SELECT m.snapshot_id, valid_from, valid_to, country, area FROM amap m JOIN snapv USING (snapshot_id))"""

MESSAGES = """
msg AS (SELECT seq, arrival_ts, value FROM metric_messages
        WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'),
msg_area AS (SELECT m.seq, m.arrival_ts, m.value, json_extract_string(m.value, '$.dt') AS dt,
             json_extract_string(m.value, '$.countryCode') AS country, v.area
             FROM msg m LEFT JOIN versions v ON v.country = json_extract_string(m.value, '$.countryCode')
               AND m.arrival_ts >= v.valid_from AND (v.valid_to IS NULL OR m.arrival_ts < v.valid_to)),
elems AS (SELECT seq, dt, country, area, i AS pos, json_extract(value, '$.data[' || i || ']') AS el
          FROM (SELECT *, unnest(range(CAST(json_array_length(value, '$.data') AS BIGINT))) AS i FROM msg_area)),
enriched AS (SELECT seq, CAST(pos AS INTEGER) AS pos,
             CASE WHEN json_type(el, '$.type') = 'VARCHAR' THEN json_extract_string(el, '$.type') END AS type,
             CASE WHEN json_type(el, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  THEN CAST(json_extract(el, '$.score') AS DOUBLE) END AS score,
             CASE WHEN json_type(el, '$.level') = 'VARCHAR' THEN json_extract_string(el, '$.level') END AS level,
             dt, country, area FROM elems WHERE json_type(el) = 'OBJECT')"""

CHANGES = """
env AS (SELECT seq, value, json_extract_string(value, '$.op') AS op FROM change_envelopes
        WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
env_ok AS (SELECT *, CASE WHEN op = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END AS img
           FROM env WHERE op IN ('r', 'c', 'u', 'd')
             AND json_extract_string(value, '$.source.db') IS NOT NULL
             AND json_extract_string(value, '$.source.table') IS NOT NULL
             AND regexp_full_match(json_extract_string(value, '$.source.db'), 'shopdb')
             AND regexp_full_match(json_extract_string(value, '$.source.table'), 'order_header')),
decoded_at AS (SELECT seq, op, TRY_CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
            TRY_CAST(json_extract(value, '$.source.pos') AS BIGINT) AS source_pos,
            json_extract_string(value, '$.source.db') AS db, json_extract_string(value, '$.source.table') AS table_name,
            TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) AS id,
            TRY_CAST(json_extract_string(img, '$.user_id') AS BIGINT) AS user_id,
            TRY_CAST(json_extract_string(img, '$.amount') AS DECIMAL(18,2)) AS amount,
            json_extract_string(img, '$.status') AS status,
            make_timestamp(TRY_CAST(json_extract_string(img, '$.updated_at') AS BIGINT) * 1000) AS updated_at,
            json_extract_string(value, '$.source.file') AS source_file,
            make_timestamp(TRY_CAST(json_extract(value, '$.source.ts_ms') AS BIGINT) * 1000) AS source_ts
            FROM env_ok),
decoded AS (SELECT * EXCLUDE (source_file, source_ts) FROM decoded_at),
state AS (SELECT id, user_id, amount, status, updated_at FROM decoded_at WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC NULLS LAST, source_pos DESC NULLS LAST, seq DESC) = 1
              AND op <> 'd')"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def sliding_starts(src: str, keys: str, t: str, size: int, slide: int, cut: str | None) -> str:
    """Rows (keys, s) for every window start covering t; ``cut``: only windows with end > cut."""
    cond = f"WHERE {cut} IS NULL OR s + {size} > {cut}" if cut else ""
    k = f"{keys}, " if keys else ""
    lo = f"({t} - {size}) - (({t} - {size}) % {slide}) + {slide}"
    return (f"(SELECT * FROM (SELECT {k}{cut + ' AS _cut, ' if cut else ''}unnest(generate_series({lo}, "
            f"{t} - ({t} % {slide}), {slide})) AS s FROM {src}) {cond.replace(cut, '_cut') if cut else ''})")
