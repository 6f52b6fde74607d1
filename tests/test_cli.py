"""The command line runs named jobs and the ingestion stream."""

import os

from tradewire.__main__ import main
from tradewire.plans.registry import JOBS


def test_run_writes_a_job_result(spark, sf_small, workdir):
    out = os.path.join(workdir, "summary")
    main(["run", "symbol_summary", "--data", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == JOBS["symbol_summary"](spark, sf_small).count()


def test_ingest_once_from_a_topic_folder(spark, odd_dir, workdir):
    topic = os.path.join(workdir, "topic")
    spark.read.parquet(os.path.join(odd_dir, "price_topic.parquet")).write.parquet(topic)
    table = os.path.join(workdir, "table")
    main(["ingest", "--topic-dir", topic, "--table", table, "--quarantine", os.path.join(workdir, "rejects"), "--once"])
    assert spark.read.parquet(table).count() == JOBS["topic_to_trade_table"](spark, odd_dir).count()
    assert spark.read.parquet(os.path.join(workdir, "rejects")).count() > 0
