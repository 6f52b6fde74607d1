"""Captured feed frames: one JSON text per row, with a capture id and capture time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.sources.tables import read_table, stream_table

FRAMES_TABLE = "feed_frames"


def read_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FRAMES_TABLE)


def stream_frames(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames as a stream; new capture files are picked up as they arrive."""
    return stream_table(spark, base_dir, FRAMES_TABLE, max_files_per_trigger)


def read_frame_lines(spark: SparkSession, path: str) -> DataFrame:
    """Frames captured as text files, one frame per line, with the frame table's columns."""
    return _frame_lines(spark.read.text(path))


def stream_frame_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream: new text files in the folder are picked up as they arrive."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _frame_lines(reader.text(path))


def _frame_lines(lines: DataFrame) -> DataFrame:
    """`frame_id` is a hash of the file's path and the line, the same at every read; equal lines
    of one file share it. `received_at` is the capture file's modification time."""
    return lines.select(
        F.xxhash64("_metadata.file_path", "value").alias("frame_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("frame"),
    )
