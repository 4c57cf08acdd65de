"""Collect Spark task metrics from an event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ReadMetrics:
    """Total rows read from files, and per-task shuffle read row counts grouped by stage."""

    file_rows: int = 0
    shuffled_rows: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ReadMetrics]:
    """Collect read metrics for all jobs run inside the block. They are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    read_metrics = ReadMetrics()
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield read_metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            read_metrics.file_rows += task_metrics["Input Metrics"]["Records Read"]
            if row_count := task_metrics["Shuffle Read Metrics"]["Total Records Read"]:
                read_metrics.shuffled_rows[event["Stage ID"]].append(row_count)
