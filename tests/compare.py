"""Order-insensitive comparison of Spark results with reference results."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("trade_records", "instruments", "feed_frames", "price_topic", "consumer_commits")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, norm(x)) for k, x in v.items())))
    return ("v", v)


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _exact_part(row):
    return tuple(("f", None) if x[0] == "f" and x[1] != "nan" else x for x in row)


def _floats(row):
    return [x[1] for x in row if x[0] == "f" and x[1] != "nan"]


def _close(a, b, rel=1e-9, abs_=1e-12):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_) for x, y in zip(a, b))


def tolerant_diff(a: Counter, e: Counter, rel=1e-9):
    """Rows left unmatched after matching exact parts exactly and floats within rel."""
    groups = {}
    for row, n in e.items():
        groups.setdefault(_exact_part(row), []).extend([_floats(row)] * n)
    extra = []
    for row, n in a.items():
        pool = groups.get(_exact_part(row), [])
        for _ in range(n):
            f = _floats(row)
            hit = next((i for i, g in enumerate(pool) if _close(f, g, rel)), None)
            if hit is None:
                extra.append(row)
            else:
                pool.pop(hit)
    missing = [(k, v) for k, vs in groups.items() for v in vs]
    return missing, extra


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(actual_rows, expected_rows, label=""):
    a, e = bag(actual_rows), bag(expected_rows)
    if a == e:
        return
    missing, extra = tolerant_diff(a - e, e - a)
    if not missing and not extra:
        return
    missing, extra = missing[:5], extra[:5]
    raise AssertionError(
        f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
        f"missing (expected, not produced): {missing}\nextra (produced, not expected): {extra}"
    )
