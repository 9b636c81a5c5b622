"""Collect read, write and shuffle metrics for a block of code from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class JobMetrics:
    """Rows read per file scan location, rows written to files, and shuffle metrics."""

    read: Counter = field(default_factory=Counter)
    written: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    most_dealt_to_a_task: int = 0

    def rows_read(self, name=""):
        return sum(
            row_count for location, row_count in self.read.items() if name in location
        )


def _find_scan_nodes(node):
    if "Location" in node["metadata"]:
        row_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from (
            (metric["accumulatorId"], node["metadata"]["Location"])
            for metric in row_metrics
        )
    for child in node["children"]:
        yield from _find_scan_nodes(child)


@contextmanager
def logged_work(spark, folder):
    """Log Spark events to a new directory and yield a `JobMetrics` that is populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = JobMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = [json.loads(line) for line in (folder / "events").read_text().splitlines()]
    locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _find_scan_nodes(event["sparkPlanInfo"])
    )
    for task in (event for event in events if "Task Metrics" in event):
        metrics.shuffled += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.shuffled_bytes += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        shuffle_records_read = task["Task Metrics"]["Shuffle Read Metrics"][
            "Total Records Read"
        ]
        metrics.most_dealt_to_a_task = max(
            metrics.most_dealt_to_a_task, shuffle_records_read
        )
        metrics.written += task["Task Metrics"]["Output Metrics"]["Records Written"]
        for accumulator in task["Task Info"]["Accumulables"]:
            if accumulator["ID"] in locations:
                metrics.read[locations[accumulator["ID"]]] += int(accumulator["Update"])
