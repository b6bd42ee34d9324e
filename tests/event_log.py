"""Capture and inspect the Spark events logged while a block of code runs."""

import json
from collections import Counter
from contextlib import contextmanager


class CapturedEvents:
    """Events from all jobs and queries run within a block."""

    def __init__(self):
        self.events = []

    def plan_nodes(self):
        """Yield the description of each node in every executed plan."""
        stack = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        while stack:
            node = stack.pop()
            stack += node["children"]
            yield node["simpleString"]

    def records(self, direction):
        """Return the number of records ``Read`` from or ``Written`` to files."""
        return self.total(
            {"Read": "input.recordsRead", "Written": "output.recordsWritten"}[direction]
        )

    def total(self, metric_name):
        """Sum a Spark task metric across all tasks."""
        totals = Counter()
        for event in self.events:
            for metric in event.get("Stage Info", {}).get("Accumulables", []):
                if metric["Name"].startswith("internal.metrics."):
                    totals[metric["Name"].removeprefix("internal.metrics.")] += metric[
                        "Value"
                    ]
        return totals[metric_name]


@contextmanager
def recorded_work(spark, event_dir):
    """Yield a :class:`CapturedEvents` that is populated when the block exits."""
    (log_path,) = event_dir.glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    captured = CapturedEvents()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield captured
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        captured.events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ]
