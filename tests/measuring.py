"""Collect per-task metrics from the Spark event log.

Event logging must be enabled at session startup, so measured workloads run in a separate process.
"""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from isotick.session import session_builder

Workload = Callable[[SparkSession, Path], object]

_WORKLOAD_PROPERTY = "measured.work"


class Task(NamedTuple):
    file_rows: int
    shuffled_rows: int
    failed: bool
    peak_bytes: int


class Measured(NamedTuple):
    result: object
    tasks: list[Task]


def measure_workloads(
    folder: Path, works: list[Workload], settings: dict[str, str]
) -> dict[Workload, Measured]:
    """Call each workload with the session and its own subdirectory; return results and metrics."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results = pool.submit(_run, folder, works, settings).result()
    tasks = list(_read_tasks(folder))
    return {
        workload: Measured(
            result, [task for name, task in tasks if name == workload.__name__]
        )
        for workload, result in zip(works, results)
    }


def _run(folder: Path, works: list[Workload], settings: dict[str, str]) -> list:
    defaults = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    results = []
    with session_builder().config(map=defaults | settings).getOrCreate() as spark:
        for workload in works:
            (folder / workload.__name__).mkdir()
            spark.sparkContext.setLocalProperty(_WORKLOAD_PROPERTY, workload.__name__)
            results.append(workload(spark, folder / workload.__name__))
    return results


def _read_tasks(folder: Path) -> Iterator[tuple[str, Task]]:
    (event_log,) = folder.glob("local-*")
    workload_by_stage = {}
    with event_log.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                workload_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ][_WORKLOAD_PROPERTY]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                task = Task(
                    event["Task Metrics"]["Input Metrics"]["Records Read"],
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"],
                    event["Task Info"]["Failed"],
                    event["Task Metrics"]["Peak Execution Memory"],
                )
                yield workload_by_stage[event["Stage ID"]], task
