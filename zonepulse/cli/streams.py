"""CLI commands for streaming jobs. They run until stopped or, with ``--once``, until all available data is processed."""

import time
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from zonepulse.cli.inputs import Inputs
from zonepulse.cli.options import (
    BUILDING_OPTIONS,
    EVENT_OPTIONS,
    STREAM_OPTIONS,
    TOPIC_OPTIONS,
    Command,
)
from zonepulse.functions.requests import MAIN_TOPIC, RETRY_TOPIC, on_topic
from zonepulse.operators.request_flow import ConsumerSettings, logged_service_errors
from zonepulse.streaming.alerts import BacklogAlerts
from zonepulse.streaming.completion import CompletionTracker
from zonepulse.streaming.consumer import RequestConsumer
from zonepulse.streaming.dedup import EventDeduplicator
from zonepulse.streaming.intake import RequestIntake
from zonepulse.streaming.live_system import LiveSystem
from zonepulse.streaming.recording import MetricRecorder
from zonepulse.streaming.run_counters import RunCounters
from zonepulse.streaming.topic_consumers import TopicConsumers
from zonepulse.streaming.windows import MetricsStream, WindowStore
from zonepulse.streaming.zones import LiveTopZones, LiveZoneTotals

# Idle timeout after which pending retries are flushed without waiting for event time to reach their due time.
_IDLE_S = 30


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.trigger


def _await_termination(
    *queries: StreamingQuery, flush: Callable[[bool], None] | None = None
) -> None:
    """Block until all queries terminate. On the first failure, stop the other queries and raise the error.

    ``flush`` is called periodically with a flag indicating whether all queries have been idle since the last call.
    """
    try:
        active_queries, last_flush_time, is_idle = queries, time.monotonic(), True
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            is_idle = is_idle and not any(
                query.status["isDataAvailable"] for query in active_queries
            )
            if flush and time.monotonic() - last_flush_time >= _IDLE_S:
                flush(is_idle)
                last_flush_time, is_idle = time.monotonic(), True
    finally:
        for query in queries:
            query.stop()


def _ingest_requests(inputs: Inputs, args: Namespace) -> None:
    """Decode messages from the main and retry topics and split them into accepted and rejected."""
    messages_df = inputs.topics().subscribe(MAIN_TOPIC, RETRY_TOPIC)
    _await_termination(
        RequestIntake(inputs.zones(), args.target).start(
            messages_df, _get_trigger_interval(args)
        )
    )


def _build_consumer_settings(args: Namespace) -> ConsumerSettings:
    return ConsumerSettings(
        ttl_s=args.ttl_s,
        max_attempts=args.max_attempts,
        backoff_ms=args.backoff_ms,
        consumer_id=args.consumer_id,
        strict_keys=args.strict_keys,
    )


def _consume(inputs: Inputs, args: Namespace) -> None:
    """Consume the request topics: serve cached or computed answers, retry failures and log an event per attempt."""
    sources = inputs.buildings(), inputs.zones(), inputs.topics()
    consumers = TopicConsumers(
        *sources,
        args.target,
        args.mode,
        args.answer_store,
        _build_consumer_settings(args),
    )
    if args.once:
        consumers.drain()
    else:
        _await_termination(*consumers.start(args.trigger), flush=consumers.flush)


def _replay_failures(inputs: Inputs, args: Namespace) -> None:
    """Replay logged main-topic requests and service failures with different consumer settings."""
    settings = _build_consumer_settings(args)
    errors = logged_service_errors(inputs.table("requests"), settings.max_attempts)
    consumer = RequestConsumer(
        inputs.buildings(), inputs.zones(), args.target, settings, service_errors=errors
    )
    consumer.drain(inputs.stream("requests").filter(on_topic(MAIN_TOPIC)))


def _run_live_pipeline(inputs: Inputs, args: Namespace) -> None:
    """Run the consumer, recorder and metrics stream as one pipeline, from the main topic to the window index."""
    sources = (inputs.buildings(), inputs.zones(), inputs.topics())
    settings = _build_consumer_settings(args)
    pipeline = LiveSystem(
        *sources, args.target, settings, inputs.search_index(), args.lateness
    )
    if args.once:
        pipeline.drain()
    else:
        _await_termination(*pipeline.start(args.trigger), flush=pipeline.consumer.flush)


def _record(inputs: Inputs, args: Namespace) -> None:
    """Write metric events to a log and publish them to the metrics topic."""
    recorder = MetricRecorder(inputs.spark, args.target, inputs.topics(), args.clock)
    _await_termination(
        recorder.start(inputs.event_stream(), _get_trigger_interval(args))
    )


def _run_metrics_stream(inputs: Inputs, args: Namespace) -> None:
    """Compute and upsert sliding-window throughput, latency, hit rate and retry rate from the metrics topic."""
    on_change = index.upsert if (index := inputs.search_index()) else None
    job = MetricsStream(
        inputs.spark,
        args.target,
        args.checkpoint,
        args.window,
        args.slide,
        args.lateness,
        on_change,
    )
    _await_termination(
        job.subscribe(inputs.topics(), args.starting, _get_trigger_interval(args))
    )


def _upsert_windows(inputs: Inputs, args: Namespace) -> None:
    """Upsert window updates into a table, keeping the latest version of each window."""
    _await_termination(
        WindowStore(inputs.spark, args.target).start(
            inputs.stream("window_updates"), _get_trigger_interval(args)
        )
    )


def _deduplicate_events(inputs: Inputs, args: Namespace) -> None:
    """Write metric events to a deduplicated log, dropping redeliveries."""
    _await_termination(
        *EventDeduplicator(inputs.spark, args.target).start(
            inputs.event_stream(), _get_trigger_interval(args)
        )
    )


def _update_run_counts(inputs: Inputs, args: Namespace) -> None:
    """Incrementally update each run's request, dead-letter and recovery counts."""
    _await_termination(
        RunCounters(inputs.spark, args.target).start(
            inputs.event_stream(), _get_trigger_interval(args)
        )
    )


def _track_completion(inputs: Inputs, args: Namespace) -> None:
    """Match requests to their events and flag requests not completed within one minute."""
    tracker = CompletionTracker(inputs.spark, args.target)
    _await_termination(
        tracker.start(
            inputs.stream("requests"),
            inputs.event_stream(),
            _get_trigger_interval(args),
        )
    )


def _alert_on_backlog(inputs: Inputs, args: Namespace) -> None:
    """Raise and clear alerts on each run's main-topic backlog."""
    _await_termination(
        BacklogAlerts(inputs.spark, args.target).start(
            inputs.stream("backlog_samples"), _get_trigger_interval(args)
        )
    )


def _update_zone_totals(inputs: Inputs, args: Namespace) -> None:
    """Incrementally update each zone's count, area and density from the buildings stream."""
    _await_termination(
        LiveZoneTotals(inputs.zones(), args.target).start(
            inputs.stream("buildings"), _get_trigger_interval(args)
        )
    )


def _update_top_zones(inputs: Inputs, args: Namespace) -> None:
    """Track the five most requested zones per five-minute window."""
    _await_termination(
        LiveTopZones(inputs.zones(), args.target).start(
            inputs.stream("requests"), _get_trigger_interval(args)
        )
    )


_CONSUMER_OPTIONS = (
    "--ttl-s",
    "--max-attempts",
    "--backoff-ms",
    "--consumer-id",
    "--strict-keys",
)
_INDEX_OPTIONS = ("--lateness", "--search-nodes", "--search-option")
_WINDOW_OPTIONS = ("--starting", "--checkpoint", "--window", "--slide", *_INDEX_OPTIONS)

COMMANDS = (
    Command("intake", _ingest_requests, (*TOPIC_OPTIONS, "--data", *STREAM_OPTIONS)),
    Command(
        "consume",
        _consume,
        (
            *TOPIC_OPTIONS,
            *BUILDING_OPTIONS,
            *STREAM_OPTIONS,
            *_CONSUMER_OPTIONS,
            "--mode",
            "--answer-store",
        ),
    ),
    Command(
        "replay-failures",
        _replay_failures,
        (*BUILDING_OPTIONS, "--target", *_CONSUMER_OPTIONS),
    ),
    Command(
        "live",
        _run_live_pipeline,
        (
            *TOPIC_OPTIONS,
            *BUILDING_OPTIONS,
            *STREAM_OPTIONS,
            *_CONSUMER_OPTIONS,
            *_INDEX_OPTIONS,
        ),
    ),
    Command(
        "record", _record, (*EVENT_OPTIONS, *TOPIC_OPTIONS, *STREAM_OPTIONS, "--clock")
    ),
    Command(
        "metrics-stream",
        _run_metrics_stream,
        (*TOPIC_OPTIONS, *STREAM_OPTIONS, *_WINDOW_OPTIONS),
    ),
    Command("store-windows", _upsert_windows, ("--data", *STREAM_OPTIONS)),
    Command("dedup", _deduplicate_events, (*EVENT_OPTIONS, *STREAM_OPTIONS)),
    Command("count-runs", _update_run_counts, (*EVENT_OPTIONS, *STREAM_OPTIONS)),
    Command("track-completion", _track_completion, (*EVENT_OPTIONS, *STREAM_OPTIONS)),
    Command("alert", _alert_on_backlog, ("--data", *STREAM_OPTIONS)),
    Command("zone-totals", _update_zone_totals, ("--data", *STREAM_OPTIONS)),
    Command("top-zones", _update_top_zones, ("--data", *STREAM_OPTIONS)),
)
