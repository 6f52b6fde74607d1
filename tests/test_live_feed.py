"""The producer across restarts, and producer and table writer running together."""

import json
import os

import pytest

from tests.test_feed_and_topic import expected_frame_records
from tradewire.__main__ import main
from tradewire.operators.feed import subscribed_symbols
from tradewire.sources.frames import stream_frame_lines
from tradewire.sources.tables import read_table, stream_folder
from tradewire.sources.topic import read_topic_folder
from tradewire.streaming.pipelines import ingest_topic, publish_frames
from tradewire.streaming.writer import AVAILABLE_NOW, CheckpointMismatch, run_to_end, start_append, table_checkpoint

FRAMES = "frame_id bigint, received_at timestamp, frame string"


def frame(symbol, *prices):
    return json.dumps({"data": [{"s": symbol, "p": p, "t": 1, "v": 1, "c": None} for p in prices], "type": "trade"})


def test_a_restarted_producer_goes_on_where_it_stopped(spark, odd_dir, workdir):
    frames, subs = read_table(spark, odd_dir, "feed_frames"), subscribed_symbols(read_table(spark, odd_dir, "instruments"))
    landing, topic = f"{workdir}/landing", f"{workdir}/topic"
    for part in ("received_at < '2024-05-22'", "received_at >= '2024-05-22' OR received_at IS NULL", "false"):
        frames.where(part).write.mode("append").parquet(landing)
        run_to_end(*publish_frames(stream_folder(spark, landing, FRAMES, 1), subs, topic, AVAILABLE_NOW,
                                   on_bad="quarantine", quarantine_path=f"{workdir}/rejects"))
    rows = read_topic_folder(spark, topic).collect()
    assert sorted(json.loads(r["key"]) for r in rows) == sorted(t["s"] for _, _, t in expected_frame_records(odd_dir))
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
    by_key = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        by_key.setdefault(bytes(r["key"]), []).append(r)
    for records in by_key.values():
        assert len({r["partition"] for r in records}) == 1
        times = [r["timestamp"] for r in records if r["timestamp"]]
        assert times == sorted(times)


def test_text_lines_keep_their_order(spark, workdir):
    landing, topic = f"{workdir}/lines", f"{workdir}/topic"
    os.mkdir(landing)
    for name, first in (("a.txt", 0), ("b.txt", 60)):
        with open(f"{landing}/{name}", "w") as f:
            f.writelines(frame("A", i, i + 1) + "\n" for i in range(first, first + 60, 2))
        run_to_end(*publish_frames(stream_frame_lines(spark, landing), ["A"], topic, AVAILABLE_NOW))
    rows = read_topic_folder(spark, topic).orderBy("offset").collect()
    assert [r["offset"] for r in rows] == list(range(120))
    assert [json.loads(r["value"])["last_price"] for r in rows] == [str(i) for i in range(120)]


def test_a_batch_is_published_once(spark, workdir):
    from tradewire.streaming.topic_folder import append_records

    records = spark.createDataFrame([(1, 0, None, b"k", b"v")], "frame_id long, trade_index int, received_at timestamp, key binary, value binary")
    for batch in (0, 0, 1, 1):
        append_records(records, batch, f"{workdir}/topic")
    assert sorted(r["offset"] for r in read_topic_folder(spark, f"{workdir}/topic").collect()) == [0, 1]
    with pytest.raises(CheckpointMismatch):
        start_append(stream_folder(spark, workdir, FRAMES), f"{workdir}/topic", table_checkpoint(f"{workdir}/topic", "other"))


def test_quarantine_needs_a_path(spark, workdir):
    frames = stream_folder(spark, workdir, FRAMES)
    with pytest.raises(ValueError):
        publish_frames(frames, ["A"], f"{workdir}/topic", on_bad="quarantine")
    with pytest.raises(ValueError):
        ingest_topic(frames, f"{workdir}/table", on_bad="quarantine")


def test_publish_and_tail_commands(spark, workdir):
    landing, topic = f"{workdir}/lines", f"{workdir}/topic"
    os.mkdir(landing)
    with open(f"{landing}/a.txt", "w") as f:
        f.write(frame("A", 1.5) + "\n")
    main(["publish", "--frames-dir", landing, "--lines", "--symbols", "A", "--topic-dir", topic, "--once"])
    record = read_topic_folder(spark, topic).first()
    assert json.loads(record["key"]) == "A" and json.loads(record["value"])["last_price"] == "1.5"
    spark.sql(f"SELECT 'console-tail' AS group_id, 'price' AS topic, {record['partition']} AS `partition`, 0L AS committed_offset, "
              "TIMESTAMP'2024-05-20' AS committed_at").write.parquet(f"{workdir}/commits")
    main(["tail", "--topic-dir", topic, "--commits", f"{workdir}/commits", "--once"])
