"""Plain-Python statements of the feed and topic rules, applied row by row to small inputs.

They are slow and single-process on purpose: they spell out what the Spark jobs must
return, so the jobs can be checked against them.
"""

import datetime as dt
import decimal
import json

import duckdb

FEED_KEYS = ("s", "p", "t", "v", "c")
FIELDS = ("symbol", "last_price", "timestamp", "volume", "trade_conditions")
EPOCH = dt.datetime(1970, 1, 1)


def rows(data_dir, table, columns="*", where=""):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sql = f"SELECT {columns} FROM read_parquet('{data_dir}/{table}.parquet') {where}"
    return con.execute(sql).fetchall()


def subscribed(data_dir):
    return {r[0] for r in rows(data_dir, "instruments", "symbol", "WHERE subscribed")}


def parse_frame(text):
    """-> ('invalid_json'|'not_object', None) or (None, frame dict)."""
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def frame_trades(text):
    """-> (frame_reason, [(index, reason, trade)])."""
    reason, obj = parse_frame(text)
    if reason:
        return reason, []
    data = obj.get("data")
    if not isinstance(data, list):
        return None, []
    out = []
    for i, t in enumerate(data):
        ok = isinstance(t, dict) and all(k in t for k in FEED_KEYS)
        out.append((i, None if ok else "missing_key", t))
    return None, out


def record_strings(t):
    return tuple(str(t[k]) for k in FEED_KEYS)


def to_decimal(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = decimal.Decimal(str(v)).quantize(decimal.Decimal("0.00000001"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return d if abs(d) < decimal.Decimal(10) ** 12 else None


def to_time(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return EPOCH + dt.timedelta(milliseconds=v)
    return None


def parse_record(value):
    """Topic record value -> (reason, fields)."""
    if value is None:
        return "null_value", None
    if len(value) == 0:
        return "empty_value", None
    text = bytes(value).decode("utf-8")
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not all(k in obj for k in FIELDS):
        return "missing_key", None
    return None, obj


def distinct_topic(data_dir, topic="price"):
    seen = {}
    for r in rows(data_dir, "price_topic", '"partition", "offset", key, value, "timestamp", topic', f"WHERE topic = '{topic}'"):
        seen.setdefault((r[0], r[1]), r)
    return list(seen.values())


def accepted_records(data_dir):
    """[(partition, offset, append_time, fields)] for accepted price records."""
    out = []
    for p, o, _k, v, ts, _t in distinct_topic(data_dir):
        reason, obj = parse_record(v)
        if reason is None:
            out.append((p, o, ts, obj))
    return out


def millis_time(text):
    if isinstance(text, str) and text.lstrip("-").isdigit() and len(text.lstrip("-")) <= 16:
        return EPOCH + dt.timedelta(milliseconds=int(text))
    return None
