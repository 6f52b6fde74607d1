"""Session settings for running the jobs on a cluster.

Nothing here runs on import; callers build their session with `build_session` or merge
`cluster_settings()` into their own configuration.
"""

from pyspark.sql import SparkSession


def cluster_settings(shuffle_partitions: int | None = None) -> dict:
    """Adaptive execution with skew splitting, and a disk-backed streaming state store."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Deduplication state of the topic stream grows with the offsets seen; RocksDB keeps
        # it on local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def s3a_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True, ssl: bool = True) -> dict:
    """Hadoop S3A settings for an S3-compatible store; credentials come from the caller."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def build_session(app_name: str = "tradewire", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**cluster_settings(), **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
