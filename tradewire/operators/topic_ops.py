"""Operational reports over the topic, its consumers and the capture folders: positions and
lag, rewinds, offset gaps, late and slow records, partition load, producer state, and
cross-checks between frames, topic and table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.records import STRICT_JSON, format_record_line
from tradewire.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    bucket_start,
    duration_micros,
    millis_between,
    utc_day,
)
from tradewire.operators.feed import (
    CONTROL_FRAME,
    INVALID_FRAME,
    TRADE_FRAME,
    flatten_frames,
    frame_kind,
    parse_frames,
    typed_frame_trades,
)
from tradewire.operators.ordered import with_previous, with_running_max_before
from tradewire.operators.records import accepted_with_time, checked_records
from tradewire.operators.typed import timed
from tradewire.schemas import PRICE_TOPIC
from tradewire.sources.topic import distinct_records, tail_after_marks

CONSOLE_GROUP = "console-tail"
STATUS_TOPIC = "producer_status"
# Offsets per chunk when walking a partition in offset order.
OFFSET_CHUNK = 1 << 16


def latest_commits(commits: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Current position per (group_id, partition): the latest commit by committed_at, the
    larger offset among commits at the same time. Two hash aggregations: the largest offset
    per commit time, then the offset of the latest time."""
    per_time = (
        commits.where(F.col("topic") == topic)
        .groupBy("group_id", "partition", "committed_at")
        .agg(F.max("committed_offset").alias("o"))
    )
    return per_time.groupBy("group_id", "partition").agg(
        F.max_by("o", "committed_at").alias("committed_offset"), F.max("committed_at").alias("committed_at")
    )


def consumer_lag(commits: DataFrame, records: DataFrame, topic: str = PRICE_TOPIC, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per group and partition: current position, topic end, and how far the position trails.

    Distinct offsets at or above a position are counted without pairing every offset with
    every position: offsets are counted per chunk of the offset range; chunks wholly above a
    position contribute their counts, and only the chunk holding the position is matched
    row by row, on an equality key (partition, chunk).
    """
    cur = latest_commits(commits, topic).withColumn("_mchunk", F.floor(F.col("committed_offset") / chunk))
    offsets = (
        records.where(F.col("topic") == topic)
        .select("partition", "offset")
        .distinct()
        .withColumn("_chunk", F.floor(F.col("offset") / chunk))
    )
    per_chunk = offsets.groupBy("partition", "_chunk").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("hi"))
    ends = per_chunk.groupBy("partition").agg((F.max("hi") + 1).alias("end_offset"))
    marks = cur.select("group_id", "partition", "committed_offset", "_mchunk")
    above = (
        marks.join(per_chunk, "partition")
        .where(F.col("_chunk") > F.col("_mchunk"))
        .groupBy("group_id", "partition")
        .agg(F.sum("n").alias("a"))
    )
    within = (
        offsets.join(marks, (offsets["partition"] == marks["partition"]) & (offsets["_chunk"] == marks["_mchunk"]))
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", marks["partition"].alias("partition"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return (
        cur.join(ends, "partition", "left")
        .join(above, ["group_id", "partition"], "left")
        .join(within, ["group_id", "partition"], "left")
        .select(
            "group_id", "partition", "committed_offset", "committed_at", "end_offset",
            F.when(
                F.col("end_offset").isNotNull(), F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
            ).alias("lag_offsets"),
            (F.coalesce(F.col("a"), F.lit(0)) + F.coalesce(F.col("w"), F.lit(0))).cast("long").alias("lag_records"),
        )
    )


def commit_rewind_report(commits: DataFrame) -> DataFrame:
    keys = ["group_id", "topic", "partition"]
    c = commits.select(*keys, "committed_at", "committed_offset").distinct().withColumn(
        "_day", F.floor(F.unix_micros("committed_at") / F.lit(MICROS_PER_DAY))
    )
    p = with_previous(c, keys, ["committed_at", "committed_offset"], "_day", [])
    return p.where(F.col("committed_offset") < F.col("_prev.committed_offset")).select(
        *keys, "committed_at", "committed_offset",
        F.col("_prev.committed_offset").alias("prev_offset"),
        (F.col("_prev.committed_offset") - F.col("committed_offset")).alias("rewind"),
    )


def offset_gap_report(records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    keys = ["topic", "partition"]
    o = records.select(*keys, "offset").distinct().withColumn("_chunk", F.floor(F.col("offset") / chunk))
    p = with_previous(o, keys, ["offset"], "_chunk", [])
    prev = F.col("_prev.offset")
    return p.where(F.col("offset") > prev + 1).select(
        *keys,
        (prev + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - prev - 1).alias("missing"),
    )


def topic_late_records(records: DataFrame, lateness="1 minute", chunk: int = OFFSET_CHUNK) -> DataFrame:
    late_us = duration_micros(lateness)
    acc = accepted_with_time(records).withColumn("_chunk", F.floor(F.col("offset") / chunk)).withColumn(
        "_t", F.unix_micros("trade_time")
    )
    hw = with_running_max_before(acc, ["partition"], "offset", "_chunk", "_t", "_hw")
    return hw.where(F.col("_t") < F.col("_hw") - late_us).select(
        "partition", "offset", "symbol", "trade_time",
        F.timestamp_micros("_hw").alias("high_water"),
        ((F.col("_hw") - F.col("_t")) / 1000).cast("long").alias("late_ms"),
    )


def ingestion_lag_stats(records: DataFrame, late_ms: int = 60_000) -> DataFrame:
    acc = accepted_with_time(records).withColumn("_lag", millis_between(F.col("timestamp"), F.col("trade_time")))
    return (
        acc.withColumn("hour", bucket_start(F.col("timestamp"), MICROS_PER_HOUR))
        .groupBy("partition", "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("_lag").alias("min_lag_ms"),
            F.max("_lag").alias("max_lag_ms"),
            F.avg("_lag").alias("avg_lag_ms"),
            F.count(F.when(F.col("_lag") > late_ms, 1)).alias("late_records"),
        )
    )


def partition_skew_report(records: DataFrame) -> DataFrame:
    # Copies of a record are dropped by its position, key and size: no value is shuffled.
    sizes = records.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key_text"), F.length("value").alias("size")
    ).distinct()
    agg = sizes.groupBy("topic", "partition", "key_text").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes")
    )
    # The share window runs over the aggregated rows: one per key of a partition.
    total = F.sum("records").over(Window.partitionBy("topic", "partition"))
    return agg.withColumn("share", F.col("records") / total)


def _string_field(text: Column, name: str) -> Column:
    """A field of a JSON object if it is a string, else NULL."""
    field = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def status_reports(records: DataFrame, topic: str = STATUS_TOPIC) -> DataFrame:
    """States that producers reported: producer, state, and the record's partition, offset and
    timestamp. Copies of a record count once."""
    recs = distinct_records(records.where(F.col("topic") == topic))
    parsed = recs.select(
        "partition", "offset", "timestamp",
        *[_string_field(F.col("value").cast("string"), name).alias(name) for name in ("producer", "state")],
    )
    return parsed.where(F.col("producer").isNotNull() & F.col("state").isNotNull())


def producer_status_latest(records: DataFrame, topic: str = STATUS_TOPIC) -> DataFrame:
    reports = status_reports(records, topic)
    # The latest report per producer: a top-1 that each task applies before the shuffle.
    newest = Window.partitionBy("producer").orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc())
    latest = reports.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
    counts = reports.groupBy("producer").agg(F.count(F.lit(1)).alias("reports"))
    return latest.join(counts, "producer").select("producer", "state", F.col("timestamp").alias("reported_at"), "reports")


def topic_console_tail(records: DataFrame, commits: DataFrame, group: str = CONSOLE_GROUP, topic: str = PRICE_TOPIC) -> DataFrame:
    """Records at or after the group's committed position, one formatted line each."""
    return console_tail_lines(records, commits, group, topic)


def console_tail_lines(records: DataFrame, commits: DataFrame, group: str = CONSOLE_GROUP, topic: str = PRICE_TOPIC) -> DataFrame:
    """Formatted lines of records at or after the group's position, for a batch or a stream
    of records (the commits are read as a static table)."""
    marks = latest_commits(commits.where(F.col("group_id") == group), topic).select(
        "partition", F.col("committed_offset").alias("mark")
    )
    tail = distinct_records(tail_after_marks(records.where(F.col("topic") == topic), marks))
    return tail.select(
        "partition", "offset",
        format_record_line(F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value")).alias("line"),
    )


def key_partition_conflicts(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Record keys found on more than one partition of the topic, with their partitions.

    A keyed producer sends every record of a key to one partition; a key spread over
    several breaks per-symbol ordering for consumers. Per (key, partition) counts combine
    map-side, so the result is built from one row per key and partition.
    """
    per_part = (
        records.where((F.col("topic") == topic) & F.col("key").isNotNull())
        .select("partition", "offset", F.col("key").cast("string").alias("key_text"))
        .distinct()
        .groupBy("key_text", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_part.groupBy("key_text")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.sort_array(F.collect_list("partition")).alias("partition_list"),
            F.sum("n").alias("records"),
        )
        .where(F.col("partitions") > 1)
    )


def _accepted_topic_symbols(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    recs = distinct_records(records.where(F.col("topic") == topic))
    return checked_records(recs).where(F.col("reason").isNull()).select(F.col("_rec.symbol").alias("symbol"))


def topic_table_reconciliation(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Accepted topic records vs stored rows per symbol; one shuffle over pre-counted rows."""
    topic = _accepted_topic_symbols(records).groupBy("symbol").agg(F.count(F.lit(1)).alias("t"))
    table = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("s"))
    both = topic.select("symbol", "t", F.lit(0).cast("long").alias("s")).unionByName(
        table.select("symbol", F.lit(0).cast("long").alias("t"), "s")
    ).where(F.col("symbol").isNotNull())
    return both.groupBy("symbol").agg(
        F.sum("t").alias("topic_rows"), F.sum("s").alias("table_rows")
    ).withColumn("difference", F.col("table_rows") - F.col("topic_rows"))


def symbol_set_differences(frames: DataFrame, records: DataFrame, raw: DataFrame) -> DataFrame:
    fs = typed_frame_trades(flatten_frames(parse_frames(frames))).select("symbol").distinct()
    ts = _accepted_topic_symbols(records).distinct()
    ss = raw.select("symbol").distinct()
    flags = (
        fs.select("symbol", F.lit(1).alias("f"), F.lit(0).alias("t"), F.lit(0).alias("s"))
        .unionByName(ts.select("symbol", F.lit(0).alias("f"), F.lit(1).alias("t"), F.lit(0).alias("s")))
        .unionByName(ss.select("symbol", F.lit(0).alias("f"), F.lit(0).alias("t"), F.lit(1).alias("s")))
        .where(F.col("symbol").isNotNull())
    )
    return flags.groupBy("symbol").agg(
        (F.max("f") == 1).alias("in_frames"), (F.max("t") == 1).alias("in_topic"), (F.max("s") == 1).alias("in_table")
    )


def symbol_trade_counts_by_source(frames: DataFrame, records: DataFrame, typed: DataFrame) -> DataFrame:
    ft = typed_frame_trades(flatten_frames(parse_frames(frames))).where(F.col("event_time").isNotNull())
    f = ft.groupBy("symbol", utc_day(F.col("event_time")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    acc = accepted_with_time(records)
    t = acc.groupBy("symbol", utc_day(F.col("trade_time")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    s = timed(typed).groupBy("symbol", utc_day(F.col("event_time")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    both = (
        f.select("symbol", "day", F.col("n").alias("a"), zero.alias("b"), zero.alias("c"))
        .unionByName(t.select("symbol", "day", zero.alias("a"), F.col("n").alias("b"), zero.alias("c")))
        .unionByName(s.select("symbol", "day", zero.alias("a"), zero.alias("b"), F.col("n").alias("c")))
        .where(F.col("symbol").isNotNull())
    )
    return both.groupBy("symbol", "day").agg(
        F.sum("a").alias("frame_trades"), F.sum("b").alias("topic_trades"), F.sum("c").alias("table_trades")
    )


def frame_capture_stats(frames: DataFrame) -> DataFrame:
    p = parse_frames(frames)
    kind = frame_kind(p)
    data = F.col("_frame.data")
    # As a variant, a number in quotes stays text.
    ts = F.transform(data, lambda e: F.try_variant_get(F.try_parse_json(e), "$.t", "variant"))
    max_t = F.array_max(F.transform(F.filter(ts, lambda t: F.schema_of_variant(t) == "BIGINT"), lambda t: t.cast("long")))
    per_frame = p.select(
        F.col("received_at"),
        kind.alias("kind"),
        F.when(kind == TRADE_FRAME, F.size(data)).alias("n"),
        F.when(kind == TRADE_FRAME, F.unix_millis("received_at") - max_t).alias("delay"),
    )
    return (
        per_frame.groupBy(bucket_start(F.col("received_at"), MICROS_PER_HOUR).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count(F.when(F.col("kind") == TRADE_FRAME, 1)).alias("trade_frames"),
            F.count(F.when(F.col("kind") == CONTROL_FRAME, 1)).alias("control_frames"),
            F.count(F.when(F.col("kind") == INVALID_FRAME, 1)).alias("invalid_frames"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("trades"),
            F.max("n").cast("int").alias("max_trades"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def resent_frame_report(frames: DataFrame) -> DataFrame:
    """Frame texts captured at least twice.

    A first pass groups 64-bit hashes of the texts, which shuffles eight bytes per frame;
    only frames whose hash repeats are then grouped by their exact text.
    """
    h = frames.select("frame_id", "received_at", "frame", F.xxhash64("frame").alias("_h"))
    repeated = h.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (
        h.join(repeated, "_h", "left_semi")
        .groupBy("frame")
        .agg(
            F.min("frame_id").alias("first_frame_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
        .drop("frame")
    )
