"""Where jobs keep their tables, checkpoints and scratch output.

The root is the cluster's shared checkpoint folder (`spark.checkpoint.dir`, or the
context's checkpoint directory). Only where neither is set (a local session) is one set,
under the SQL warehouse folder. Every job run takes a fresh sub-folder of the root.
"""

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders of published micro-batches start with this.
BATCH_PREFIX = "batch-"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: <root>/<job>/<random id>."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority added), for comparisons."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if absent, so that a stream can watch it before its first file."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Give a finished folder its final name in one step."""
    fs, source = _fs(spark, staged)
    if not fs.rename(source, _fs(spark, target)[1]):
        raise OSError(f"cannot rename {staged} to {target}")


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file; none if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    io, stream = spark.sparkContext._jvm.java.io, fs.open(p)
    try:
        reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        return list(iter(reader.readLine, None))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None if it is absent."""
    return next(iter(read_lines(spark, path)), None)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
