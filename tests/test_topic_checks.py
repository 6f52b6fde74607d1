"""Topic checks on small hand-made records."""

import datetime as dt

from tradewire.operators.topic_ops import console_tail_lines, consumer_lag, key_partition_conflicts
from tradewire.schemas import ENVELOPE_SCHEMA
from tradewire.sources.topic import folder_topic_stream

T0 = dt.datetime(2024, 5, 13, tzinfo=dt.timezone.utc)


def _rec(key, partition, offset, value=b"{}"):
    return (key, value, "price", partition, offset, T0, 0)


def test_key_on_two_partitions_is_reported(spark):
    recs = spark.createDataFrame(
        [_rec(b'"A"', 0, 1), _rec(b'"A"', 0, 1), _rec(b'"A"', 3, 7), _rec(b'"B"', 1, 2), _rec(None, 2, 5), _rec(None, 4, 6)],
        ENVELOPE_SCHEMA,
    )
    rows = [tuple(r) for r in key_partition_conflicts(recs).collect()]
    assert rows == [('"A"', 2, [0, 3], 2)]


def test_console_tail_streams_lines_from_the_committed_position(spark, workdir):
    topic = f"{workdir}/topic"
    spark.createDataFrame(
        [_rec(b'"A"', 0, 4, b'{"x": 1}'), _rec(b'"A"', 0, 5, b'{"x": 2}'), _rec(None, 1, 9, None), _rec(b'"B"', 2, 1)],
        ENVELOPE_SCHEMA,
    ).write.parquet(topic)
    commits = spark.createDataFrame(
        [("console-tail", "price", 0, 5, T0, "c1"), ("console-tail", "price", 0, 3, T0, "c1"),
         ("console-tail", "price", 1, 0, T0, None), ("trade-writer", "price", 2, 0, T0, "w")],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, client_id string",
    )
    lines = console_tail_lines(folder_topic_stream(spark, topic), commits)
    q = lines.writeStream.format("memory").queryName("tail_case").outputMode("append").start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = sorted(tuple(r) for r in spark.table("tail_case").collect())
    assert got == [(0, 5, 'price:0:5: key="A" value={"x": 2}'), (1, 9, "price:1:9: key=None value=None")]


def test_reference_list_join_is_broadcast_after_size_check(spark, sf_small):
    from tradewire.plans.registry import JOBS

    plan = JOBS["symbol_filter"](spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_consumer_lag_counts_across_offset_chunks(spark):
    recs = spark.createDataFrame([_rec(b'"A"', 0, o) for o in (0, 1, 5, 9, 10, 11, 20, 20)], ENVELOPE_SCHEMA)
    commits = spark.createDataFrame(
        [("g", "price", 0, 9, T0, "c"), ("h", "price", 0, 25, T0, "c"), ("k", "price", 3, 0, T0, "c")],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, client_id string",
    )
    got = {r.group_id: (r.end_offset, r.lag_offsets, r.lag_records) for r in consumer_lag(commits, recs, chunk=4).collect()}
    assert got == {"g": (21, 12, 4), "h": (21, 0, 0), "k": (None, None, 0)}
