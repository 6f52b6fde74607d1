"""Reports on late trades, on trades by source and from the live streams, against plain Python."""

import datetime as dt
from collections import Counter

from tests import plain_rules as ref
from tests.compare import assert_same_bag, spark_rows
from tradewire.plans.registry import JOBS

HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


def floor(t, minutes):
    return t.replace(minute=t.minute // minutes * minutes, second=0, microsecond=0)


def test_late_bar_corrections(spark, odd_dir):
    bars = {}
    for _p, _o, appended, obj in ref.accepted_records(odd_dir):
        t, price, volume = ref.millis_time(obj["timestamp"]), ref.to_decimal(obj["last_price"]), ref.to_decimal(obj["volume"])
        if obj["symbol"] is None or t is None or price is None:
            continue
        start = floor(t, 60)
        late = appended.replace(tzinfo=None) > start + HOUR + MINUTE
        bars.setdefault((obj["symbol"], start), []).append((t, price, volume, late))

    want = []
    for (symbol, start), trades in bars.items():
        key = sorted(trades, key=lambda x: x[:2])
        early = [x for x in key if not x[3]]
        if len(early) < len(key):
            volumes = [[x[2] for x in part if x[2] is not None] for part in (early, key)]
            sums = [sum(v) if v else None for v in volumes]
            want.append((symbol, start, len(key) - len(early), early[-1][1] if early else None, key[-1][1], *sums))
    assert want
    assert_same_bag(spark_rows(JOBS["late_bar_corrections"](spark, odd_dir)), want, "late_bar_corrections")


def test_trade_counts_by_source(spark, odd_dir):
    counts = [Counter(), Counter(), Counter()]
    for (text,) in ref.rows(odd_dir, "feed_frames", "frame"):
        for _, reason, t in ref.frame_trades(text)[1]:
            if reason is None and ref.to_time(t["t"]):
                counts[0][t["s"], ref.to_time(t["t"]).date()] += 1
    stored = ref.rows(odd_dir, "trade_records", 'symbol, "timestamp"')
    sent = [(obj["symbol"], obj["timestamp"]) for *_, obj in ref.accepted_records(odd_dir)]
    for count, rows in ((counts[1], sent), (counts[2], stored)):
        for symbol, text in rows:
            if ref.millis_time(text):
                count[symbol, ref.millis_time(text).date()] += 1
    keys = {k for c in counts for k in c if k[0] is not None}
    want = [(*k, *(c[k] for c in counts)) for k in keys]
    assert_same_bag(spark_rows(JOBS["symbol_trade_counts_by_source"](spark, odd_dir)), want, "counts by source")


def test_streaming_quarantine_counts(spark, odd_dir):
    reasons = Counter(r for r in (ref.parse_record(v)[0] for _p, _o, _k, v, *_ in ref.distinct_topic(odd_dir)) if r)
    got = {r["reason"]: r[1] for r in JOBS["streaming_quarantine_counts"](spark, odd_dir).collect()}
    assert got == dict(reasons)
