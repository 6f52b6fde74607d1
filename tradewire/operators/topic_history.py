"""What was true of the topic at a given record: the producers' states when it was appended, and
how often a consumer group read it again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from tradewire.operators.intervals import in_ranges
from tradewire.operators.ordered import with_previous
from tradewire.operators.records import appended_records, checked_records
from tradewire.operators.topic_ops import OFFSET_CHUNK, commit_rewind_report, status_reports
from tradewire.schemas import PRICE_TOPIC

ALIVE = "alive"


def state_changes(reports: DataFrame) -> DataFrame:
    """Status reports (producer, state, timestamp, partition, offset) at which a producer is first
    seen, or starts or stops being alive: producer, at (microseconds) and alive. Reports that
    repeat a state, by far most of them, are dropped before anything else."""
    latest = reports.groupBy("producer", F.unix_micros("timestamp").alias("at")).agg(
        F.max_by(F.col("state") == ALIVE, F.struct("partition", "offset")).alias("alive")
    )
    days = latest.withColumn("day", F.floor(F.col("at") / F.lit(MICROS_PER_DAY)))
    steps = with_previous(days, ["producer"], ["at"], "day", ["alive"])
    return steps.where(F.col("_prev").isNull() | (F.col("_prev.alive") != F.col("alive"))).select("producer", "at", "alive")


def producer_timeline(changes: DataFrame, end: DataFrame) -> DataFrame:
    """Ranges of time (microseconds) over which no producer changes, up to `end` (one row, at), with
    the number of producers known and the sorted list of those not alive."""
    times = changes.select("at").unionByName(end).distinct().withColumn("day", F.floor(F.col("at") / F.lit(MICROS_PER_DAY)))
    steps = with_previous(times, [], ["at"], "day", []).where("_prev IS NOT NULL")
    segments = steps.select(F.col("_prev.at").alias("at"), F.col("at").alias("until"))
    following = F.lead("at").over(Window.partitionBy("producer").orderBy("at"))
    spans = changes.crossJoin(end.withColumnRenamed("at", "end")).select(  # `end` is one row
        "producer", "alive", F.col("at").alias("range_start"), F.coalesce(following, F.col("end")).alias("range_end")
    )
    return in_ranges(segments, spans, "at", MICROS_PER_DAY).groupBy("at", "until").agg(
        F.count(F.lit(1)).alias("known"), F.sort_array(F.collect_list(F.when(~F.col("alive"), F.col("producer")))).alias("not_alive")
    ).withColumnsRenamed({"at": "range_start", "until": "range_end"})


def producer_state_at_trade(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """For each accepted record of the price topic: how many producers had reported a state when it
    was appended, and which of them were last reported as not alive.

    The producers' changes cut time into ranges; each record then finds its range by hour.
    Records are neither sorted nor brought together.
    """
    end = records.where(F.col("topic") == topic).agg((F.unix_micros(F.max("timestamp")) + 1).alias("at")).where("at IS NOT NULL")
    timeline = producer_timeline(state_changes(status_reports(records)), end)
    trades = appended_records(records, topic).withColumn("at", F.unix_micros("appended_at"))
    return in_ranges(trades, timeline, "at", MICROS_PER_HOUR, how="left").select(
        "partition", "offset", "symbol", "appended_at", F.coalesce("known", F.lit(0)).cast("long").alias("known"),
        F.coalesce("not_alive", F.array().cast("array<string>")).alias("not_alive"),
    )


def records_read_again(commits: DataFrame, records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Records of the price topic that a consumer group read again after moving back, with the
    number of its rewinds that cover them.

    Overlapping rewinds are first cut into ranges without overlap that carry their number, so a
    record meets one range for each group, however often the group went back.
    """
    rewinds = commit_rewind_report(commits).where(F.col("topic") == topic)
    edges = rewinds.select(
        "group_id", "partition",
        F.explode(F.array(
            F.struct(F.col("committed_offset").alias("at"), F.lit(1).alias("step")),
            F.struct(F.col("prev_offset").alias("at"), F.lit(-1).alias("step")),
        )).alias("e"),
    ).groupBy("group_id", "partition", "e.at").agg(F.sum("e.step").alias("step"))
    order = Window.partitionBy("group_id", "partition").orderBy("at")
    ranges = edges.select(
        "group_id", "partition", F.col("at").alias("range_start"), F.lead("at").over(order).alias("range_end"),
        F.sum("step").over(order).alias("rewinds"),
    ).where("rewinds > 0")
    # Values are parsed where they are read, so that only symbols move between tasks.
    symbol = F.when(F.col("reason").isNull(), F.col("_rec.symbol"))
    symbols = checked_records(records.where(F.col("topic") == topic)).select("partition", "offset", symbol.alias("symbol"))
    # Both sides are divided by stretches of offsets; the topic's symbols look small enough to be
    # sent to every task when they are not.
    found = in_ranges(symbols.hint("merge"), ranges, "offset", OFFSET_CHUNK, ["partition"])
    return found.select("group_id", "partition", "offset", "symbol", "rewinds").distinct()
