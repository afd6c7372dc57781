"""Queries on the request lifecycle, from publishing to an answer or a dead letter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.events import is_failure
from zonepulse.functions.requests import MAIN_TOPIC, RETRY_TOPIC, on_topic
from zonepulse.jobs.requests import publish_requests, replay_dead_letters, write_answers
from zonepulse.operators import dead_letters, request_flow
from zonepulse.operators import requests as checks
from zonepulse.operators.answers import ANSWER
from zonepulse.operators.messages import decode_requests
from zonepulse.sources.tables import read_table, read_tables, stream_table
from zonepulse.sources.topics import FileTopics
from zonepulse.streaming.completion import CompletionTracker
from zonepulse.streaming.consumer import RequestConsumer
from zonepulse.streaming.intake import RequestIntake
from zonepulse.streaming.live_system import LiveSystem
from zonepulse.streaming.topic_consumers import TopicConsumers
from zonepulse.workspace import new_scratch_path

_OUTPUT_PARAMETERS = (
    "query_type",
    "zone_id",
    "zone_id_b",
    "confidence_min",
    "bins",
    "retry_count",
)


def request_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish requests, retries and dead letters as keyed JSON, and return the decoded messages."""
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    publish_requests(
        read_table(spark, data_dir, "requests"), topics, delivery="requests"
    )
    return decode_requests(topics.read()).select(
        "msg_id",
        "run_id",
        "topic",
        "msg_key",
        "payload",
        F.array_join(F.sort_array(F.json_object_keys("payload")), ",").alias(
            "field_names"
        ),
        "query_type",
        "zone_id",
        "confidence_min",
        "created_at",
        "last_error.status_code",
    )


def request_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw main and retry streams, apply defaults and validate each message by the service's rules."""
    intake = RequestIntake(
        read_table(spark, data_dir, "zones"), new_scratch_path(spark, "intake")
    )
    intake.start(stream_table(spark, data_dir, "request_messages")).awaitTermination()
    return intake.read().select(
        "msg_id", "run_id", "topic", "verdict", "status", "id", *_OUTPUT_PARAMETERS
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request with defaults applied, its validation result and the service's status code."""
    requests, zones = read_tables(spark, data_dir, "requests", "zones")
    validated = checks.validate_requests(checks.normalize_requests(requests), zones)
    return validated.select("msg_id", *_OUTPUT_PARAMETERS, "verdict", "status")


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejection reasons and default value usage per run and topic."""
    return checks.rejection_summary(*read_tables(spark, data_dir, "requests", "zones"))


def answer_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer to each main and retry message from its query type and parameters."""
    inputs = read_tables(spark, data_dir, "requests", "buildings", "zones")
    answers = write_answers(*inputs, new_scratch_path(spark, "answers"))
    return answers.withColumn("histogram", F.col("histogram.count")).select(
        "msg_id", "status", *ANSWER.names
    )


def request_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main topic through the consumer and return all attempts, including retries."""
    consumer = RequestConsumer(
        *read_tables(spark, data_dir, "buildings", "zones"),
        new_scratch_path(spark, "consumer")
    )
    consumer.drain(
        stream_table(spark, data_dir, "requests").filter(on_topic(MAIN_TOPIC))
    )
    return consumer.attempts().select(
        "msg_id",
        "attempt",
        "run_id",
        "id",
        "attempted_at",
        "outcome",
        "retry_count",
        "retried",
    )


def retry_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume logged retry messages after their backoff, sharing the answer cache with the main topic."""
    inputs = read_tables(spark, data_dir, "buildings", "zones")
    output_dir = new_scratch_path(spark, "consumer")
    consumer = RequestConsumer(
        *inputs, output_dir, follow_retries=False, reported=[RETRY_TOPIC]
    )
    requests = stream_table(spark, data_dir, "requests")
    consumer.drain(
        checks.merge_requests(
            requests.filter(on_topic(MAIN_TOPIC)),
            requests.filter(on_topic(RETRY_TOPIC)),
        )
    )
    retries = (
        consumer.attempts()
        .filter(on_topic(RETRY_TOPIC))
        .withColumnRenamed("attempted_at", "handled_at")
    )
    return retries.select(
        "msg_id", "run_id", "id", "handled_at", "outcome", "retry_count", "next_topic"
    )


def topic_consumers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run separate main and retry consumers on raw main-topic messages, and return each final outcome."""
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    topics.publish(
        read_table(spark, data_dir, "request_messages").filter(on_topic(MAIN_TOPIC)),
        delivery="captured",
    )
    buildings, zones = read_tables(spark, data_dir, "buildings", "zones")
    consumers = TopicConsumers(
        buildings, zones, topics, new_scratch_path(spark, "consumers")
    )
    consumers.drain()
    return consumers.outcomes()


def route_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main topic with logged service errors injected, and return each attempt with its answer."""
    requests, buildings, zones = read_tables(
        spark, data_dir, "requests", "buildings", "zones"
    )
    errors = request_flow.logged_service_errors(requests)
    consumer = RequestConsumer(
        buildings, zones, new_scratch_path(spark, "consumer"), service_errors=errors
    )
    consumer.drain(
        stream_table(spark, data_dir, "requests").filter(on_topic(MAIN_TOPIC))
    )
    return _select_attempts_and_answers(
        request_flow.with_served_answers(consumer.attempts(), consumer.answers.read())
    )


def process_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process requests with logged service errors injected in a single batch, without streams or topics."""
    requests, buildings, zones = read_tables(
        spark, data_dir, "requests", "buildings", "zones"
    )
    main_requests = requests.filter(on_topic(MAIN_TOPIC))
    errors = request_flow.logged_service_errors(requests)
    return _select_attempts_and_answers(
        request_flow.process_requests(
            main_requests, buildings, zones, service_errors=errors
        )
    )


def _select_attempts_and_answers(attempts: DataFrame) -> DataFrame:
    attempt_cols = (
        "msg_id",
        "attempt",
        "run_id",
        "attempted_at",
        "service_down",
        "outcome",
        "retry_count",
        "retried",
    )
    return attempts.withColumn("histogram", F.col("histogram.count")).select(
        *attempt_cols, "source_msg_id", *ANSWER.names
    )


def requests_to_windows_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish main-topic requests, run the full streaming pipeline on them, and read its window index."""
    requests, buildings, zones = read_tables(
        spark, data_dir, "requests", "buildings", "zones"
    )
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    publish_requests(requests.filter(on_topic(MAIN_TOPIC)), topics, delivery="requests")
    system = LiveSystem(buildings, zones, topics, new_scratch_path(spark, "system"))
    system.drain()
    count_cols = (
        "total_events",
        "hit_events",
        "miss_ok_events",
        "retry_events",
        "dlq_count",
    )
    rate_cols = ("throughput_per_min", "hit_rate", "retry_rate")
    return system.windows.read().select(
        "run_id", "window_start", "window_end", *count_cols, *rate_cols
    )


def route_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged requests and service errors, showing which errors cache hits mask and how the rest are routed."""
    requests, zones = read_tables(spark, data_dir, "requests", "zones")
    attempts = request_flow.attempt_once(
        request_flow.with_logged_errors(requests), zones
    )
    cause = F.when(is_failure(), dead_letters.failure_cause()).alias("cause")
    return attempts.select(
        "msg_id", "run_id", "topic", "outcome", "retry_count", "next_topic", cause
    )


def stream_request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request stream with the event stream and flag requests not completed within one minute."""
    tracker = CompletionTracker(spark, new_scratch_path(spark, "completion"))
    requests, events = (
        stream_table(spark, data_dir, name) for name in ("requests", "metric_events")
    )
    tracker.start(requests, events).awaitTermination()
    return tracker.read()


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters per run and cause, including how many would succeed on replay."""
    return dead_letters.triage_dead_letters(
        *read_tables(spark, data_dir, "requests", "zones")
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid, unanswered dead letters to the main topic, and return the replayed messages."""
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    inputs = read_tables(spark, data_dir, "requests", "metric_events", "zones")
    replay_dead_letters(*inputs, topics, new_scratch_path(spark, "ledger"))
    replayed = decode_requests(topics.read(MAIN_TOPIC)).withColumnRenamed(
        "msg_id", "source_msg_id"
    )
    return replayed.select(
        "run_id", "id", "source_msg_id", *_OUTPUT_PARAMETERS, "created_at"
    )
