"""Jobs that publish requests, answer them in batch and replay dead letters."""

import uuid

from pyspark.sql import DataFrame

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.functions.requests import (
    MAIN_TOPIC,
    QUERY_PARAMETERS,
    RETRY_TOPIC,
    on_topic,
)
from zonepulse.operators.answers import ANSWER, answer_requests
from zonepulse.operators.dead_letters import replayable_requests
from zonepulse.operators.messages import encode_requests
from zonepulse.sources.batch_tables import BatchLog
from zonepulse.sources.topics import Topics
from zonepulse.sources.versioned_tables import ReplaceableTable

ANSWERED_REQUEST = schemas.build_schema(
    schemas.select_fields(schemas.REQUEST, "msg_id", "run_id", *QUERY_PARAMETERS),
    schemas.build_schema(status=schemas.INT, error=schemas.STRING),
    ANSWER,
)


def publish_requests(requests: DataFrame, topics: Topics, delivery: str) -> None:
    """Publish each request to its topic as JSON keyed by its id, without validating or modifying it."""
    topics.publish(encode_requests(requests), delivery)


def write_answers(
    requests: DataFrame, buildings: DataFrame, zones: DataFrame, target_path: str
) -> DataFrame:
    """Write answers to main and retry requests to a typed table. Invalid requests get a status and error message."""
    table = ReplaceableTable(requests.sparkSession, target_path, ANSWERED_REQUEST)
    table.replace(
        answer_requests(
            requests.filter(on_topic(MAIN_TOPIC, RETRY_TOPIC)), buildings, zones
        )
    )
    return table.read()


def replay_dead_letters(
    requests: DataFrame,
    events: DataFrame,
    zones: DataFrame,
    topics: Topics,
    log_path: str,
) -> None:
    """Republish valid, unanswered dead letters to the main topic, replaying each request at most once.

    Requests are appended to a write-ahead log before publishing, and each batch gets a marker once it is sent. A
    later run skips requests already in the log and publishes any batch left pending by an interrupted run.
    """
    spark = requests.sparkSession
    replay_log = BatchLog(spark, log_path, schemas.REQUEST)
    pending = replayable_requests(requests, events, zones).join(
        replay_log.read(), ["run_id", "id"], "left_anti"
    )
    replay_log.append(pending, replay_log.next_batch_id())

    sent_batch_ids = set(
        map(int, Folder(spark, f"{log_path}/_sent").partition_values("batch"))
    )
    producer_id = uuid.uuid5(uuid.NAMESPACE_URL, log_path).hex
    for batch_id in sorted(set(replay_log.batch_ids()) - sent_batch_ids):
        publish_requests(
            replay_log.read([batch_id]), topics, f"replay-{producer_id}-{batch_id}"
        )
        Folder(spark, f"{log_path}/_sent/batch={batch_id}").create()
