"""Measure a workload's shuffle writes using a Spark event log that records only while the workload runs."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_rows(
    spark: SparkSession, log_dir: Path, workload: Callable[[], object]
) -> int:
    """Run `workload` and return the total shuffle records written by its jobs. `log_dir` must not exist yet."""
    return _sum_shuffle_write_metric(
        spark, log_dir, workload, "Shuffle Records Written"
    )


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, workload: Callable[[], object]
) -> int:
    """Run `workload` and return the total shuffle bytes written by its jobs. `log_dir` must not exist yet."""
    return _sum_shuffle_write_metric(spark, log_dir, workload, "Shuffle Bytes Written")


def _sum_shuffle_write_metric(
    spark: SparkSession, log_dir: Path, workload: Callable[[], object], metric: str
) -> int:
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        workload()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as log_file:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, log_file)
            if "Task Metrics" in event
        ]
    return sum(task["Shuffle Write Metrics"][metric] for task in task_metrics)
