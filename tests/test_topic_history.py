"""States at each record, records read again, and watches over live streams, against plain versions."""

import datetime as dt
import json
from collections import Counter, defaultdict


from tests import plain_rules as plain
from tradewire.operators.topic_history import producer_state_at_trade, records_read_again
from tradewire.plans.registry import JOBS
from tradewire.schemas import ENVELOPE_SCHEMA
from tradewire.sources.topic import folder_topic_stream
from tradewire.streaming.watches import silent_symbols, undelivered_trades
from tradewire.streaming.writer import AVAILABLE_NOW, read_table, run_to_end, start_append, table_checkpoint

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 13, tzinfo=UTC)
TRADE = {"symbol": "A", "last_price": "1", "timestamp": "1", "volume": "1", "trade_conditions": "[]"}


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def record(value, minutes, offset, partition=0, topic="price"):
    text = value if value is None or isinstance(value, bytes) else json.dumps(value).encode()
    return (b'"k"', text, topic, partition, offset, at(minutes), 0)


def status(producer, state, minutes, offset, partition=0):
    return record({"producer": producer, "state": state}, minutes, offset, partition, "producer_status")


def states_by_search(data_dir):
    reports = []
    for p, o, _, v, ts, _ in plain.distinct_topic(data_dir, "producer_status"):
        try:
            value = json.loads(bytes(v or b""))
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("producer"), str) and isinstance(value.get("state"), str):
            reports.append((ts, p, o, value["producer"], value["state"]))
    reports.sort()
    for p, o, ts, fields in plain.accepted_records(data_dir):
        latest = {who: state for when, _, _, who, state in reports if when <= ts}
        yield p, o, fields["symbol"], ts, len(latest), tuple(sorted(w for w, s in latest.items() if s != "alive"))


def test_producer_states_equal_a_search_for_each_record(spark, odd_dir):
    got = Counter((*r[:3], r[3].astimezone(UTC), r[4], tuple(r[5])) for r in JOBS["producer_state_at_trade"](spark, odd_dir).collect())
    want = Counter((p, o, s, ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC), k, n) for p, o, s, ts, k, n in states_by_search(odd_dir))
    assert got == want


def test_states_change_at_their_report_and_hold_for_days(spark):
    day = 24 * 60
    rows = [
        status("b", "down", 10, 1), status("b", "down", 10, 1), status("a", "alive", 10, 2), status("a", "lost", 10, 1, partition=1),
        status("b", "alive", 3 * day, 3), status("c", "alive", 3 * day, 4), status("a", "down", 3 * day + 1, 5), record({"producer": "x"}, 0, 6, topic="producer_status"),
        *(record(TRADE, m, i) for i, m in enumerate((9, 10, 2 * day, 3 * day, 9 * day))), record(TRADE, 9, 0),
    ]
    got = producer_state_at_trade(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).orderBy("offset").collect()
    assert [(r.known, r.not_alive) for r in got] == [(0, []), (2, ["a", "b"]), (2, ["a", "b"]), (3, ["a"]), (3, ["a"])]
    no_status = spark.createDataFrame([record(TRADE, 1, 1)], ENVELOPE_SCHEMA)
    assert [(r.known, r.not_alive) for r in producer_state_at_trade(no_status).collect()] == [(0, [])]


def test_records_read_again_equal_a_search_for_each_rewind(spark, odd_dir):
    rewinds = [r for r in JOBS["commit_rewind_report"](spark, odd_dir).collect() if r.topic == "price"]
    want = Counter()
    for p, o, _, value, *_ in plain.distinct_topic(odd_dir):
        reason, fields = plain.parse_record(value)
        for group in {r.group_id for r in rewinds}:
            n = sum(r.group_id == group and r.partition == p and r.committed_offset <= o < r.prev_offset for r in rewinds)
            if n:
                want[group, p, o, None if reason else fields["symbol"], n] += 1
    assert Counter(tuple(r) for r in JOBS["records_read_again"](spark, odd_dir).collect()) == want


def test_overlapping_rewinds_are_counted_per_group(spark):
    commits = [("g", "price", 0, o, at(m), None) for m, o in enumerate((100_000, 5, 90_000, 10, 200_000))]
    commits += [("h", "price", 0, o, at(m), None) for m, o in enumerate((12, 11))] + [("g", "other", 0, o, at(m), None) for m, o in enumerate((9, 0))]
    schema = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, client_id string"
    rows = [record(b"x" if o == 7 else TRADE, 0, o) for o in (4, 5, 7, 10, 11, 11, 89_999, 90_000, 99_999, 100_000)] + [record(TRADE, 0, 7, partition=1)]
    got = records_read_again(spark.createDataFrame(commits, schema), spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert sorted((r.group_id, r.offset, r.symbol, r.rewinds) for r in got.collect()) == [
        ("g", 5, "A", 1), ("g", 7, None, 1), ("g", 10, "A", 2), ("g", 11, "A", 2), ("g", 89_999, "A", 2), ("g", 90_000, "A", 1), ("g", 99_999, "A", 1),
        ("h", 11, "A", 1),
    ]


def alerts(times, limit, last):
    """(last seen, alert) of each silence longer than the limit that `last` shows to be over."""
    times = sorted(set(times))
    for seen, later in zip(times, [*times[1:], None]):
        if seen + limit < last and (later is None or later > seen + limit):
            yield seen, seen + limit


def test_silences_equal_a_search_for_each_symbol(spark, odd_dir):
    seen, limit = defaultdict(list), dt.timedelta(hours=1)
    for _, _, ts, fields in plain.accepted_records(odd_dir):
        seen[fields["symbol"]].append(ts.replace(tzinfo=None))
    last = max(r[4] for r in plain.distinct_topic(odd_dir)).replace(tzinfo=None)
    want = Counter((s, *pair) for s, times in seen.items() if s is not None for pair in alerts(times, limit, last))
    got = JOBS["silent_symbol_alerts"](spark, odd_dir)
    assert Counter((r.symbol, *(t.astimezone(UTC).replace(tzinfo=None) for t in r[1:])) for r in got.collect()) == want


def test_an_alert_comes_during_the_silence_and_once(spark, workdir):
    topic, out = f"{workdir}/topic", f"{workdir}/alerts"

    def append(*rows):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        run_to_end(start_append(silent_symbols(folder_topic_stream(spark, topic), "1 hour"), out, table_checkpoint(out), AVAILABLE_NOW))
        return sorted((r.symbol, (r.last_seen.astimezone(UTC) - T0).seconds // 60) for r in read_table(spark, out).collect())

    b = {**TRADE, "symbol": "B"}
    assert append(record(TRADE, 0, 1), record(b, 0, 2), record(TRADE, 60, 3)) == []  # seen again just at the limit
    assert append(record(b"rejected", 61, 4)) == [("B", 0)]
    assert append(record(b, 62, 5), record({**TRADE, "symbol": None}, 63, 6)) == [("B", 0)]
    assert append(record(TRADE, 500, 7)) == [("A", 60), ("B", 0), ("B", 62)]


def test_undelivered_trades_are_reported_after_the_limit_and_once(spark, workdir):
    frames, topic, out = f"{workdir}/frames", f"{workdir}/topic", f"{workdir}/undelivered"
    trade = lambda price: {"s": "A", "p": price, "t": 1, "v": 1, "c": None}
    value = lambda price: json.dumps({"symbol": "A", "last_price": str(price), "timestamp": "1", "volume": "1", "trade_conditions": "None"}).encode()

    def step(frame_rows, records):
        rows = [(i, at(m), json.dumps({"data": data, "type": "trade"})) for i, m, data in frame_rows]
        spark.createDataFrame(rows, "frame_id long, received_at timestamp, frame string").coalesce(1).write.mode("append").parquet(frames)
        spark.createDataFrame([record(v, m, i) for i, (m, v) in enumerate(records)], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        stream = spark.readStream.schema("frame_id long, received_at timestamp, frame string").parquet(frames)
        late = undelivered_trades(stream, ["A"], folder_topic_stream(spark, topic), "10 minutes", lateness="1 minute")
        run_to_end(start_append(late, out, table_checkpoint(out), AVAILABLE_NOW))
        return sorted((r.frame_id, r.trade_index) for r in read_table(spark, out).collect())

    first = [(1, 0, [trade(1), trade(2), trade(3)]), (2, 1, [trade(1), {**trade(9), "s": "B"}])]
    assert step(first, [(2, value(1)), (10, value(2))]) == []  # one record answers for both equal trades
    assert step([(3, 12, [trade(4)])], [(11, value(3)), (12, b"other")]) == [(1, 2)]  # its record came a minute too late
    assert step([(4, 40, [])], [(40, b"other")]) == [(1, 2), (3, 0)]
    assert step([(5, 90, [])], [(90, value(4))]) == [(1, 2), (3, 0)]


def test_lag_monitor_counts_each_minute(spark, odd_dir):
    want = defaultdict(list)
    for _, _, ts, fields in plain.accepted_records(odd_dir):
        if traded := plain.millis_time(fields["timestamp"]):
            ts = ts.replace(tzinfo=None)
            want[ts.replace(second=0, microsecond=0)].append((ts - traded) // dt.timedelta(milliseconds=1))
    got = {r.minute.astimezone(UTC).replace(tzinfo=None): tuple(r)[1:] for r in JOBS["streaming_ingest_lag_monitor"](spark, odd_dir).collect()}
    assert got == {m: (len(lags), max(lags), sum(lag > 60_000 for lag in lags)) for m, lags in want.items()}


def test_values_of_records_read_again_stay_where_they_are_read(spark, capsys):
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, committed_at timestamp, committed_offset long")
    records_read_again(commits, spark.createDataFrame([], ENVELOPE_SCHEMA)).explain("formatted")
    moved = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange\nInput" in part]
    assert moved and not any("value#" in part for part in moved)
