"""Joins of points with the ranges that hold them, by an equality on bins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_ranges(points: DataFrame, ranges: DataFrame, at: str, width: int, keys=(), how: str = "inner") -> DataFrame:
    """Join each point with the ranges [`range_start`, `range_end`) of its keys that hold `at`.

    Each range is listed under all bins of `width` that it touches, and a point looks only into
    its own bin. Points aren't sorted or grouped, so a busy bin can be split among tasks, and short
    lists of ranges are broadcast by the optimizer. With how="left", points in no range are kept.
    """
    first, last = (F.floor(c / F.lit(width)) for c in (F.col("range_start"), F.col("range_end") - 1))
    listed = ranges.where("range_start < range_end").withColumn("_bin", F.explode(F.sequence(first, last)))
    binned = points.withColumn("_bin", F.floor(F.col(at) / F.lit(width)))
    same = [binned[k] == listed[k] for k in [*keys, "_bin"]]
    held = (binned[at] >= listed["range_start"]) & (binned[at] < listed["range_end"])
    joined = binned.join(listed, [*same, held], how)
    for k in [*keys, "_bin"]:
        joined = joined.drop(listed[k])
    return joined.drop("_bin", "range_start", "range_end")
