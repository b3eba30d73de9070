"""Collect Spark task input and shuffle metrics for a block of code, using a temporary event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

# Approximate upper bound on the metadata overhead in each task result, regardless of the rows returned.
_TASK_REPORT_BYTES = 32 * 1024


@dataclass
class JobMetrics:
    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    bytes_to_driver: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics`` whose totals are populated when the ``with`` block exits."""
    metrics = JobMetrics()
    with TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield metrics
        events = map(
            json.loads, Path(folder, "events").read_text(encoding="utf-8").splitlines()
        )
    for task_metrics in (
        event["Task Metrics"] for event in events if event.get("Task Metrics")
    ):
        metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
        metrics.bytes_read += task_metrics["Input Metrics"]["Bytes Read"]
        metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics.bytes_to_driver += max(
            task_metrics["Result Size"] - _TASK_REPORT_BYTES, 0
        )


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
