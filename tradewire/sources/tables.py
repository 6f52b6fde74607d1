"""Named Parquet tables in a folder: `<dir>/<name>.parquet`, a file or a folder of files, read in
batch or as a stream."""

from pyspark.sql import DataFrame, SparkSession

from tradewire import storage


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Stream the files of one named table from a folder that may hold other tables too.

    A table that is a folder is streamed itself. A file stream needs a directory, so for a single
    file the folder around it is streamed with a glob that keeps only this file.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema or read_table(spark, base_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in a folder (a capture or landing folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
