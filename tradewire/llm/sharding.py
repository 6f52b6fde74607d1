"""Shards of nearly equal size from indivisible groups, by best-fit-decreasing packing."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import saved


class BinTree:
    """Bins ordered by remaining capacity in a perfectly balanced tree of slots.

    The leaves hold the capacities in ascending order; a search walks down from the root to the
    smallest one that still fits. The number of bins is fixed and small, so a changed capacity
    is moved to its new leaf by shifting the leaves between.
    """

    def __init__(self, room: list[float]):
        order = sorted(range(len(room)), key=lambda b: (room[b], b))
        self.leaves = [(room[b], b) for b in order]

    def _leaf(self, key: tuple[float, int]) -> int:
        low, high = 0, len(self.leaves)
        while low < high:
            middle = (low + high) // 2
            if self.leaves[middle] < key:
                low = middle + 1
            else:
                high = middle
        return low

    def put(self, size: float) -> int:
        """Place an item in the tightest bin that holds it, or in the emptiest if none does."""
        room, chosen = self.leaves.pop(min(self._leaf((size, -1)), len(self.leaves) - 1))
        left = (room - size, chosen)
        self.leaves.insert(self._leaf(left), left)
        return chosen


def fair_level(sizes: list[int], rest: int, bins: int) -> float:
    """The capacity that `bins` equal bins need when items larger than it, taken from `sizes`
    (descending), each fill a bin of their own."""
    total = sum(sizes) + rest
    for k, size in enumerate(sizes):
        if k == bins - 1 or size <= total / (bins - k):
            return total / (bins - k)
        total -= size
    return total / max(1, bins - len(sizes))


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16, large_share: int = 200) -> DataFrame:
    """Place all documents (doc_id, text) into `shards` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus `overhead`; a null text counts as empty.
    Documents with equal texts form a group that is never divided, so a group above the fair
    share makes its shard that large and the others share the rest. Groups holding more than
    1/(shards * large_share) of all bytes or rows are packed first, in one place: there are at
    most 2 * shards * large_share of them. All others are packed in parallel cells, each of
    which fills its own part of every shard's remaining room, largest group first.

    Returns doc_id, size, text_crc32, shard and slot, the document's position in its shard.
    """
    text = F.coalesce("text", F.lit(""))
    spark = docs.sparkSession
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
    ), "shard_rows")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    limit = shards * large_share
    is_large = (F.col("bytes") * limit > total["bytes"]) | (F.col("rows") * limit > total["rows"])
    large = groups.where(is_large).orderBy(F.desc("bytes"), "text_key").collect()
    small_bytes = total["bytes"] - sum(g["bytes"] for g in large)
    level = fair_level([g["bytes"] for g in large], small_bytes, shards)
    bins, room = BinTree([level] * shards), [level] * shards
    placed = []
    for g in large:
        shard = bins.put(g["bytes"])
        room[shard] -= g["bytes"]
        placed.append((bytes(g["text_key"]), shard))
    room = [max(0.0, r) for r in room]
    large_shards = spark.createDataFrame(placed, "text_key binary, shard int")

    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cell = F.pmod(F.xxhash64("text_key"), F.lit(cells)).cast("int")
    small = saved(groups.where(~is_large).select("text_key", "bytes", cell.alias("cell")), "shard_groups")
    cell_bytes = F.broadcast(small.groupBy("cell").agg(F.sum("bytes").alias("cell_bytes")))  # one row per cell

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree = None, None
        for batch in batches:
            out = []
            for c, size, of_cell in zip(*(batch.column(x).to_pylist() for x in ("cell", "bytes", "cell_bytes"))):
                if c != current:
                    current, share = c, of_cell / max(1, sum(room))
                    # Each cell hands its last, partly filled room to another shard.
                    turned = [room[(s + c) % shards] * share for s in range(shards)]
                    tree = BinTree(turned)
                out.append((tree.put(size) + c) % shards)
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(out, pa.int32())], ["text_key", "shard"])

    small_shards = (
        small.join(cell_bytes, "cell").repartition(cells, "cell")
        .sortWithinPartitions("cell", F.desc("bytes"), "text_key")
        .mapInArrow(fill, "text_key binary, shard int")
    )
    known = F.broadcast(large_shards.withColumnRenamed("shard", "large_shard"))
    marked = rows.join(known, "text_key", "left")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    sharded = saved(
        marked.where("large_shard IS NOT NULL").withColumnRenamed("large_shard", "shard").select(columns)
        .unionAll(marked.where("large_shard IS NULL").join(small_shards, "text_key").select(columns)),
        "shard_members",
    )
    return number_slots(sharded, cells)


def number_slots(sharded: DataFrame, chunks: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps. Shards are cut into chunks by a hash
    of doc_id, and each chunk starts where the shard's earlier chunks end."""
    chunked = sharded.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = chunked.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")
    return (
        chunked.withColumn("row", F.row_number().over(within)).join(bases, ["shard", "chunk"])
        .withColumn("slot", F.col("base") + F.col("row") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )
