"""Row-to-previous-row steps over long ordered sequences, without one task per sequence.

A sequence (a topic partition, a consumer's commits) can hold a large share of all rows,
so it is cut into chunks of its ordering key. Inside a chunk an ordinary window sees the
previous row; the first row of a chunk takes the last row of the previous non-empty chunk,
found by a window over one summary row per chunk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys, order, chunk: str, carry) -> DataFrame:
    """Add `_prev`, a struct of (order..., carry...) of the row before each row in `order`
    within `keys` (NULL for the first row). `chunk` must not decrease along `order`.

    One window over (keys, chunk) gives each row its predecessor inside the chunk and marks
    the chunk's last row; those last rows, one per chunk, are passed to the next chunk.
    """
    row = F.struct(*[F.col(c) for c in [*order, *carry]])
    inner = Window.partitionBy(*keys, chunk).orderBy(*order)
    rows = _placed(df, keys, chunk).withColumn("_prev", F.lag(row).over(inner))
    rows = rows.withColumn("_ends", F.lead(F.lit(1)).over(inner).isNull())
    carried = F.struct(*[F.col(f"_before.{c}") for c in [*order, *carry]])
    entry = _rows_before_chunks(rows, keys, chunk).select(
        *keys, chunk, F.when(F.col("_before").isNotNull(), carried).alias("_prev_chunk")
    )
    return (
        rows.join(entry, [*keys, chunk])
        .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_prev_chunk")))
        .drop("_prev_chunk", "_ends")
    )


def _placed(df: DataFrame, keys, chunk: str) -> DataFrame:
    """Rows that belong to a sequence and a chunk. Said here, since the join with the chunk
    borders would otherwise add this filter to one of the two uses of the scan only."""
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, chunk]))


def _rows_before_chunks(rows: DataFrame, keys, chunk: str) -> DataFrame:
    """For each chunk, `_before`: the row that ends the chunk before it (NULL for the first).

    The whole row is kept, so this reads the same columns as `rows` and Spark scans and
    shuffles them once for both.
    """
    ends = rows.where(F.col("_ends")).select(*keys, chunk, F.struct(*[F.col(c) for c in rows.columns]).alias("_end"))
    return ends.select(*keys, chunk, F.lag("_end").over(Window.partitionBy(*keys).orderBy(chunk)).alias("_before"))


def with_running_max_before(df: DataFrame, keys, order: str, chunk: str, value: str, out: str) -> DataFrame:
    """Add `out`: the greatest `value` over earlier rows (by `order`) of the same keys."""
    inner = Window.partitionBy(*keys, chunk).orderBy(order)
    earlier = inner.rowsBetween(Window.unboundedPreceding, -1)
    rows = _placed(df, keys, chunk).withColumn("_in_chunk", F.max(value).over(earlier))
    rows = rows.withColumn("_ends", F.lead(F.lit(1)).over(inner).isNull())
    so_far = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, 0)
    end_max = F.greatest(F.col("_before._in_chunk"), F.col(f"_before.{value}"))
    entry = _rows_before_chunks(rows, keys, chunk).select(*keys, chunk, F.max(end_max).over(so_far).alias("_before_chunk"))
    return (
        rows.join(entry, [*keys, chunk])
        .withColumn(out, F.greatest(F.col("_in_chunk"), F.col("_before_chunk")))
        .drop("_in_chunk", "_before_chunk", "_ends")
    )
