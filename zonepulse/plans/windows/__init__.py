"""Queries that record metric events, aggregate them into sliding windows and audit those windows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.requests import METRICS_TOPIC
from zonepulse.jobs.metrics import DecodedMessages, backfill_windows
from zonepulse.operators import messages, window_audits, windows
from zonepulse.sources.tables import read_table, read_tables, stream_table
from zonepulse.streaming.dedup import ATTEMPT_DEDUP_KEY, EventDeduplicator
from zonepulse.streaming.recording import MetricRecorder
from zonepulse.streaming.replay import replay_metrics
from zonepulse.streaming.windows import MetricsStream, WindowStore
from zonepulse.workspace import new_scratch_path

# Fixed fallback for events without a timestamp, so recording the same log twice produces identical messages.
RECORDING_CLOCK = datetime(2025, 3, 4, 6, tzinfo=UTC)


def metric_recording_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the event stream in the log, publish it as keyed JSON, and return the decoded messages."""
    recorder = MetricRecorder(
        spark, new_scratch_path(spark, "recorder"), clock=RECORDING_CLOCK
    )
    recorder.start(stream_table(spark, data_dir, "metric_events")).awaitTermination()
    published = messages.decode_metric_events(recorder.topics.read(METRICS_TOPIC))
    event_cols = [
        F.col(schemas.api_name(name)).alias(name) for name in schemas.EVENT_FIELDS.names
    ]
    return published.select(
        F.col("msg_id").alias("seq"), "run_id", "msg_key", *event_cols, "event_time"
    )


def decode_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw metrics topic into typed events, quarantining invalid messages."""
    decoded = DecodedMessages(spark, new_scratch_path(spark, "decoded"))
    decoded.load(read_table(spark, data_dir, "metric_messages"))
    return decoded.read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the stream to avoid double-counting attempts."""
    deduplicator = EventDeduplicator(spark, new_scratch_path(spark, "dedup"))
    for query in deduplicator.start(stream_table(spark, data_dir, "metric_events")):
        query.awaitTermination()
    return deduplicator.clean.read().select(*ATTEMPT_DEDUP_KEY, "seq")


def metrics_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw metrics topic and upsert throughput, latency and rates per sliding window."""
    stream = MetricsStream(spark, new_scratch_path(spark, "metrics"))
    stream.start(stream_table(spark, data_dir, "metric_messages")).awaitTermination()
    return stream.read().select(
        "run_id", *schemas.WINDOW_BOUNDS.names, "doc_id", *schemas.WINDOW_METRICS.names
    )


def stream_late_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay metrics into sliding windows in three-hour batches; late events update only open windows."""
    stream = replay_metrics(
        read_table(spark, data_dir, "metric_messages"),
        new_scratch_path(spark, "replay"),
    )
    count_cols = ("total_events", "ok_events", "retry_events", "dlq_count")
    return stream.read().select("run_id", "window_start", *count_cols)


def live_visibility_latency(
    spark: SparkSession, data_dir: str, trigger: str = "1 second"
) -> DataFrame:
    """Measure wall-clock latency from event arrival to window visibility on a running stream."""
    metric_messages = read_table(spark, data_dir, "metric_messages")
    return replay_metrics(
        metric_messages, new_scratch_path(spark, "replay"), trigger=trigger
    ).visibility()


def window_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of window updates into a table that holds the latest version of each window."""
    store = WindowStore(spark, new_scratch_path(spark, "store"))
    store.start(stream_table(spark, data_dir, "window_updates")).awaitTermination()
    return store.read()


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each run's sliding windows from the event log, with all late events and exact percentiles."""
    return backfill_windows(
        read_table(spark, data_dir, "metric_events"), new_scratch_path(spark, "windows")
    )


def zone_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, latency, hit rate and retry rate per zone in five-minute windows across all runs."""
    return windows.zone_window_metrics(
        *read_tables(spark, data_dir, "metric_events", "zones")
    )


def window_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges of each run that are missing from the window index."""
    return window_audits.window_gaps(read_table(spark, data_dir, "window_updates"))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window's throughput, p95 latency and retry rate against its run's baseline."""
    return window_audits.anomaly_scores(
        windows.current_windows(read_table(spark, data_dir, "window_updates"))
    )


def lateness_allowance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each allowed-lateness setting would drop from their windows."""
    return window_audits.lateness_allowance_audit(
        read_table(spark, data_dir, "metric_events")
    )
