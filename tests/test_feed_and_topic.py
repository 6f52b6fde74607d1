"""Frame and topic jobs against the plain-Python statement of their rules."""

import json
import os
from collections import Counter

import pytest

from tests import plain_rules as ref
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_root
from tradewire.plans.registry import JOBS

FOLDERS = ["sf0.001", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


def expected_frame_records(d):
    subs = ref.subscribed(d)
    out = []
    for fid, text in ref.rows(d, "feed_frames", "frame_id, frame"):
        _, trades = ref.frame_trades(text)
        for i, reason, t in trades:
            if reason is None and str(t["s"]) in subs:
                out.append((fid, i, t))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_frames_to_topic(spark, folder):
    d = _dir(folder)
    got = {(r.frame_id, r.trade_index): (bytes(r.key), bytes(r.value)) for r in JOBS["frames_to_topic"](spark, d).collect()}
    want = expected_frame_records(d)
    assert len(got) == len(want)
    for fid, i, t in want:
        key, value = got[(fid, i)]
        assert json.loads(key) == t["s"]
        assert json.loads(value) == dict(zip(ref.FIELDS, ref.record_strings(t)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_frame_trades(spark, folder):
    d = _dir(folder)
    want = []
    for fid, text in ref.rows(d, "feed_frames", "frame_id, frame"):
        for i, reason, t in ref.frame_trades(text)[1]:
            if reason is None:
                c = t["c"]
                want.append((fid, i, t["s"], ref.to_decimal(t["p"]), ref.to_time(t["t"]), ref.to_decimal(t["v"]),
                             None if c is None else [str(x) for x in c]))
    assert_same_bag(spark_rows(JOBS["frame_trades"](spark, d)), want, "frame_trades")


@pytest.mark.parametrize("folder", FOLDERS)
def test_frame_quarantine_report(spark, folder):
    d = _dir(folder)
    want = []
    for fid, text in ref.rows(d, "feed_frames", "frame_id, frame"):
        reason, trades = ref.frame_trades(text)
        if reason:
            want.append((fid, None, reason))
        want += [(fid, i, r) for i, r, _ in trades if r]
    assert want, "the data holds rejected frames"
    assert_same_bag(spark_rows(JOBS["frame_quarantine_report"](spark, d)), want, "frame_quarantine_report")


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_quarantine_report(spark, folder):
    d = _dir(folder)
    want = []
    for p, o, _k, v, _ts, _t in ref.distinct_topic(d):
        reason, _ = ref.parse_record(v)
        if reason:
            want.append((p, o, reason, None if v is None else bytes(v).decode("utf-8")))
    assert {w[2] for w in want} >= {"null_value", "empty_value", "invalid_json", "not_object", "missing_key"}
    assert_same_bag(spark_rows(JOBS["topic_quarantine_report"](spark, d)), want, "topic_quarantine_report")


def expected_table_rows(d, extra=()):
    return [tuple(obj.get(f) for f in ref.FIELDS + extra) for _, _, _, obj in ref.accepted_records(d)]


@pytest.mark.parametrize("job", ["topic_to_trade_table", "micro_batch_trigger"])
def test_topic_to_trade_table(spark, job):
    d = _dir("odd")
    assert_same_bag(spark_rows(JOBS[job](spark, d)), expected_table_rows(d), job)


def test_schema_evolution_adds_exchange(spark):
    d = _dir("sf0.001")
    got = JOBS["trade_table_schema_evolution"](spark, d)
    assert got.columns[-1] == "exchange"
    assert_same_bag(spark_rows(got), expected_table_rows(d, ("exchange",)), "schema evolution")


@pytest.mark.parametrize("job", ["frames_to_trade_table", "streaming_frames_to_table"])
def test_frames_reach_the_table(spark, job):
    d = _dir("odd")
    want = [ref.record_strings(t) for _, _, t in expected_frame_records(d)]
    assert_same_bag(spark_rows(JOBS[job](spark, d)), want, job)


def test_ingestion_lag_and_late_records(spark):
    d = _dir("odd")
    acc = [(p, o, ts.replace(tzinfo=None), obj["symbol"], ref.millis_time(obj["timestamp"])) for p, o, ts, obj in ref.accepted_records(d)]
    acc = [a for a in acc if a[4] is not None]
    groups = {}
    for p, o, ts, _s, t in acc:
        lag = (ts - t) // ref.dt.timedelta(milliseconds=1)
        groups.setdefault((p, ts.replace(minute=0, second=0, microsecond=0)), []).append(lag)
    want = [(p, h, len(v), min(v), max(v), sum(v) / len(v), sum(1 for x in v if x > 60000)) for (p, h), v in groups.items()]
    assert_same_bag(spark_rows(JOBS["ingestion_lag_stats"](spark, d)), want, "ingestion_lag_stats")

    late = []
    by_part = {}
    for a in sorted(acc, key=lambda a: (a[0], a[1])):
        by_part.setdefault(a[0], []).append(a)
    for p, recs in by_part.items():
        hw = None
        for _p, o, _ts, s, t in recs:
            if hw is not None and t < hw - ref.dt.timedelta(minutes=1):
                late.append((p, o, s, t, hw, (hw - t) // ref.dt.timedelta(milliseconds=1)))
            hw = t if hw is None else max(hw, t)
    assert late
    assert_same_bag(spark_rows(JOBS["topic_late_records"](spark, d)), late, "topic_late_records")


def test_reconciliation_and_set_differences(spark):
    d = _dir("odd")
    topic = Counter(obj["symbol"] for _, _, _, obj in ref.accepted_records(d))
    table = Counter(r[0] for r in ref.rows(d, "trade_records", "symbol"))
    want = [(s, topic[s], table[s], table[s] - topic[s]) for s in set(topic) | set(table) if s is not None]
    assert_same_bag(spark_rows(JOBS["topic_table_reconciliation"](spark, d)), want, "reconciliation")

    frames = set()
    for _fid, text in ref.rows(d, "feed_frames", "frame_id, frame"):
        frames |= {t["s"] for _, r, t in ref.frame_trades(text)[1] if r is None and t["s"] is not None}
    tset = {s for s in topic if s is not None}
    sset = set(table)
    want = [(s, s in frames, s in tset, s in sset) for s in frames | tset | sset]
    assert_same_bag(spark_rows(JOBS["symbol_set_differences"](spark, d)), want, "set differences")


def test_frame_capture_stats(spark):
    d = _dir("odd")
    hours = {}
    for received, text in ref.rows(d, "feed_frames", "received_at, frame"):
        received = received.replace(tzinfo=None)
        h = hours.setdefault(received.replace(minute=0, second=0, microsecond=0), {"f": 0, "t": 0, "c": 0, "i": 0, "n": 0, "max": None, "delay": None})
        h["f"] += 1
        reason, obj = ref.parse_frame(text)
        if reason:
            h["i"] += 1
        elif isinstance(obj.get("data"), list):
            h["t"] += 1
            n = len(obj["data"])
            h["n"] += n
            h["max"] = n if h["max"] is None else max(h["max"], n)
            ts = [x["t"] for x in obj["data"] if isinstance(x, dict) and isinstance(x.get("t"), int)]
            if ts:
                delay = (received - ref.EPOCH) // ref.dt.timedelta(milliseconds=1) - max(ts)
                h["delay"] = delay if h["delay"] is None else max(h["delay"], delay)
        else:
            h["c"] += 1
    want = [(k, v["f"], v["t"], v["c"], v["i"], v["n"], v["max"], v["delay"]) for k, v in hours.items()]
    assert_same_bag(spark_rows(JOBS["frame_capture_stats"](spark, d)), want, "frame_capture_stats")


def test_frames_from_text_capture(spark, workdir):
    from tradewire.operators.feed import frames_to_topic
    from tradewire.sources.frames import read_frame_lines

    path = os.path.join(workdir, "capture.txt")
    with open(path, "w") as f:
        f.write('{"data":[{"s":"AAPL","p":189.50,"t":1704067207179,"v":100,"c":["1","12"]}],"type":"trade"}\n')
        f.write('{"type":"ping"}\n')
        f.write('{"data":[{"s":"AAPL","p":1.5,"t":1704067207180,"v":1e-05,"c":null},{"s":"MSFT","p":1,"t":1,"v":1,"c":[]}]}\n')
    frames = read_frame_lines(spark, path)
    assert frames.where("received_at IS NOT NULL").count() == 3
    values = sorted(json.loads(bytes(r.value))["last_price"] for r in frames_to_topic(frames, ["AAPL"]).collect())
    assert values == ["1.5", "189.5"]
