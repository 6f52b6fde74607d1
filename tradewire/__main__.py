"""Command line: run a named job over a data folder, or the ingestion streams.

  python -m tradewire run JOB --data DIR [--out PATH]
  python -m tradewire ingest --topic-dir DIR --table PATH [--checkpoint PATH]
                            [--quarantine PATH] [--interval "10 seconds" | --once] [--kafka SERVERS]
                            [--by-day] [--dedupe-horizon "2 hours"]
  python -m tradewire publish --frames-dir DIR (--topic-dir DIR | --kafka SERVERS --checkpoint PATH)
                             (--symbols A,B,... | --instruments PATH) [--lines] [--quarantine PATH]
                             [--interval ... | --once]
  python -m tradewire feed --frames-dir DIR --run-dir DIR (--symbols A,B,... | --instruments PATH)
                          [--lines] [--interval ...]
  python -m tradewire tail (--topic-dir DIR | --kafka SERVERS) --commits PATH [--interval ... | --once]

`publish` turns captured frames into topic records, `feed` runs publisher and table writer
together until stopped, and `tail` prints new topic records.
"""

import argparse

from tradewire.operators.feed import subscribed_symbols
from tradewire.schemas import PRICE_TOPIC
from tradewire.session import build_session
from tradewire.sources.frames import stream_frame_lines
from tradewire.sources.tables import stream_folder
from tradewire.sources.topic import folder_topic_stream, kafka_topic_stream
from tradewire.streaming.pipelines import console_tail, frames_to_table, ingest_topic, publish_frames
from tradewire.streaming.writer import Trigger, run_to_end


def _trigger(args) -> Trigger:
    return Trigger(once=True) if args.once else Trigger(args.interval)


def _topic(spark, args):
    if args.kafka:
        return kafka_topic_stream(spark, args.kafka, args.topic)
    return folder_topic_stream(spark, args.topic_dir, topic=None)


def _frames(spark, args):
    if args.lines:
        return stream_frame_lines(spark, args.frames_dir)
    return stream_folder(spark, args.frames_dir, "frame_id bigint, received_at timestamp, frame string")


def _subscribed(spark, args):
    if args.symbols:
        return [s for s in args.symbols.split(",") if s]
    return subscribed_symbols(spark.read.parquet(args.instruments))


def main(argv=None):
    p = argparse.ArgumentParser(prog="tradewire")
    sub = p.add_subparsers(dest="cmd", required=True)

    r = sub.add_parser("run", help="run a named job and write or show its result")
    r.add_argument("job")
    r.add_argument("--data", required=True)
    r.add_argument("--out")

    i = sub.add_parser("ingest", help="stream the price topic into the trade table")
    i.add_argument("--topic-dir")
    i.add_argument("--kafka", help="comma-separated bootstrap servers (needs the Kafka connector)")
    i.add_argument("--topic", default=PRICE_TOPIC)
    i.add_argument("--table", required=True)
    i.add_argument("--checkpoint")
    i.add_argument("--quarantine")
    i.add_argument("--format", default="parquet")
    i.add_argument("--by-day", action="store_true", help="store rows by UTC day of ingestion, as compaction needs")
    i.add_argument("--dedupe-horizon", help="forget delivered records after this long, e.g. '2 hours'")
    i.add_argument("--interval", default="10 seconds")
    i.add_argument("--once", action="store_true")

    b = sub.add_parser("publish", help="turn captured frames into topic records")
    f = sub.add_parser("feed", help="run publisher and table writer together until stopped")
    for command in (b, f):
        command.add_argument("--frames-dir", required=True)
        command.add_argument("--lines", action="store_true", help="frames are text files, one frame per line")
        symbols = command.add_mutually_exclusive_group(required=True)
        symbols.add_argument("--symbols", help="comma-separated subscription list")
        symbols.add_argument("--instruments", help="instrument table; its subscribed rows are the list")
        command.add_argument("--interval", default="10 seconds")
    target = b.add_mutually_exclusive_group(required=True)
    target.add_argument("--topic-dir")
    target.add_argument("--kafka", help="comma-separated bootstrap servers (needs the Kafka connector)")
    b.add_argument("--topic", default=PRICE_TOPIC)
    b.add_argument("--checkpoint", help="where a Kafka publisher keeps its progress")
    b.add_argument("--quarantine")
    b.add_argument("--partitions", type=int, default=12)
    b.add_argument("--once", action="store_true")
    f.add_argument("--run-dir", required=True, help="folder for the topic, the table and the rejects")

    t = sub.add_parser("tail", help="print topic records from the console group's position on")
    source = t.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic-dir")
    source.add_argument("--kafka")
    t.add_argument("--topic", default=PRICE_TOPIC)
    t.add_argument("--commits", required=True, help="table of committed positions")
    t.add_argument("--interval", default="10 seconds")
    t.add_argument("--once", action="store_true")

    args = p.parse_args(argv)
    spark = build_session(f"tradewire-{args.cmd}")

    if args.cmd == "run":
        from tradewire.plans.registry import JOBS

        df = JOBS[args.job](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
    elif args.cmd == "ingest":
        quarantine = "quarantine" if args.quarantine else "fail"
        # A Kafka source yields each offset once per query; only captured folders hold copies.
        run_to_end(*ingest_topic(_topic(spark, args), args.table, args.checkpoint, _trigger(args), quarantine, args.quarantine,
                                 fmt=args.format, dedupe=not args.kafka, dedupe_horizon=args.dedupe_horizon,
                                 by_day=args.by_day))
    elif args.cmd == "publish":
        quarantine = "quarantine" if args.quarantine else "fail"
        run_to_end(*publish_frames(_frames(spark, args), _subscribed(spark, args), args.topic_dir, _trigger(args),
                                   args.partitions, quarantine, args.quarantine, args.kafka, args.topic, args.checkpoint))
    elif args.cmd == "feed":
        producer, writer = frames_to_table(_frames(spark, args), _subscribed(spark, args), args.run_dir, Trigger(args.interval))
        run_to_end(*producer, *writer)
    elif args.cmd == "tail":
        run_to_end(console_tail(_topic(spark, args), spark.read.parquet(args.commits), _trigger(args)))


if __name__ == "__main__":
    main()
