"""Run jobs in a separate Spark application and collect per-job metrics from its event log."""

import json
import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import BASE_SPARK_CONF
from tests.rows import FileStreamSource, create_df, make_request
from zonepulse.operators.answers import answer_requests
from zonepulse.parallel.hot_groups import HOT_ROWS_SETTING
from zonepulse.plans import catalog
from zonepulse.session import build_session, session_settings
from zonepulse.sources.tables import TABLES, read_table, create_zone_table
from zonepulse.streaming.consumer import RequestConsumer
from zonepulse.workspace import materialize

QUERIES = (
    "run_stats_report",
    "backlog_sampling_job",
    "answer_service_job",
    "window_metrics_backfill",
)
SKEWED_QUERIES = ("run_stats_report", "backlog_sampling_job")
NUM_BUILDINGS = 50_000


@dataclass
class JobMetrics:
    """Execution metrics for a job. ``rows_read`` is per input table; ``operators`` covers every executed plan."""

    jobs: int = 0
    rows_shuffled: int = 0
    rows_scanned: int = 0
    rows_read: Counter = field(default_factory=Counter)
    operators: set[str] = field(default_factory=set)


def trace_jobs(data_dir: str, folder: Path) -> dict[str, JobMetrics]:
    """Run the traced jobs and return their metrics by name. Call this in a process with no existing Spark session."""
    event_log_conf = {
        "enabled": "true",
        "dir": str(folder),
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark_conf = BASE_SPARK_CONF | {
        f"spark.eventLog.{name}": value for name, value in event_log_conf.items()
    }
    spark = build_session("zonepulse-traced", "local[2]", spark_conf)
    spans = {}
    spark.sparkContext.setLogLevel("OFF")

    @contextmanager
    def record_span(name: str) -> Iterator[None]:
        start_time = time.time()
        yield
        spans[name] = (1000 * start_time, 1000 * time.time())

    for name in QUERIES:
        with record_span(name):
            catalog()[name](spark, data_dir).toArrow()
    for name in SKEWED_QUERIES:
        with record_span(f"hot {name}"), session_settings(
            spark, {HOT_ROWS_SETTING: 200}
        ):
            catalog()[name](spark, data_dir).toArrow()
    with record_span("wasteful"):
        zones_df = read_table(spark, data_dir, "zones")
        materialize(
            zones_df.select("zone_id").crossJoin(zones_df.select("area_km2")), "pairs"
        ).toArrow()

    constant_columns = {
        "latitude": F.lit(-33.425),
        "longitude": F.lit(-70.61),
        "area_in_meters": F.lit(1.0),
    }
    scored_df = spark.range(NUM_BUILDINGS).withColumns(
        constant_columns | {"confidence": F.col("id") / NUM_BUILDINGS}
    )
    buildings_df = materialize(scored_df.drop("id"), "scored")
    with record_span("distinct confidences"):
        answer_requests(
            create_df(spark, "requests", [make_request(1, query_type="Q5")]),
            buildings_df,
            create_zone_table(spark),
        ).toArrow()
    consumer = RequestConsumer(buildings_df, create_zone_table(spark), f"{folder}/job")
    source = FileStreamSource(spark, folder, "requests")
    thresholds = {"first batch": 0.0, "batch of hits": 0.0, "batch of misses": 0.5}
    for index, (name, threshold) in enumerate(thresholds.items()):
        with record_span(name):
            consumer.start(
                source.deliver([make_request(index, index, confidence_min=threshold)])
            ).awaitTermination()

    log_path = folder / spark.sparkContext.applicationId
    spark.stop()
    events = [json.loads(line) for line in log_path.read_text().splitlines()]
    return {name: _collect_job_metrics(events, *span) for name, span in spans.items()}


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)


def _collect_job_metrics(
    events: list[dict], start_ms: float, end_ms: float
) -> JobMetrics:
    metrics = JobMetrics()
    execution_ids = set()
    table_by_accumulator = {}
    for event in events:
        event_ms = (
            event.get("Submission Time")
            or event.get("Task Info", {}).get("Launch Time")
            or event.get("time", 0)
        )
        if "sparkPlanInfo" in event and (
            start_ms <= event_ms <= end_ms or event["executionId"] in execution_ids
        ):
            execution_ids.add(event["executionId"])
            for node in _iter_plan_nodes(event["sparkPlanInfo"]):
                metrics.operators.add(node["nodeName"])
                accumulator_ids = [
                    metric["accumulatorId"]
                    for metric in node["metrics"]
                    if "output rows" in metric["name"]
                ]
                location = node["metadata"].get("Location", "")
                table_by_accumulator |= {
                    acc_id: name
                    for acc_id in accumulator_ids
                    for name in TABLES
                    if f"/{name}.parquet" in location
                }
        elif (
            start_ms <= event_ms <= end_ms and event["Event"] == "SparkListenerJobStart"
        ):
            metrics.jobs += 1
        elif start_ms <= event_ms <= end_ms and "Task Metrics" in event:
            metrics.rows_shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_scanned += event["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in table_by_accumulator:
                    metrics.rows_read[table_by_accumulator[accumulator["ID"]]] += int(
                        accumulator["Update"]
                    )
    return metrics
