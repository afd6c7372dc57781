"""Request consumers that process a request stream end to end into answers, retries and metric events."""

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.frames import conform_to_schema, create_empty_df
from zonepulse.functions.events import MISS_OK, is_failure, outcome_is
from zonepulse.functions.requests import MAIN_TOPIC, RETRY_TOPIC, on_topic
from zonepulse.functions.times import to_micros
from zonepulse.operators.answers import materialize_profile
from zonepulse.operators.messages import encode_requests, interpret_requests
from zonepulse.operators.request_flow import (
    ATTEMPT,
    SCHEDULED,
    ConsumerSettings,
    build_cache_entries,
    resolve_attempts,
    follow_up_requests,
    schedule_attempts,
    to_metric_events,
    with_service_errors,
)
from zonepulse.operators.requests import UNREADABLE
from zonepulse.parallel.hot_groups import get_hot_group_threshold
from zonepulse.sources.answer_store import AnswerStore
from zonepulse.sources.batch_tables import BatchLog
from zonepulse.sources.event_log import EventLog
from zonepulse.sources.topics import FileTopics, Topics
from zonepulse.streaming.runner import start_foreach_batch
from zonepulse.workspace import materialize, scratch_scope

_ARRIVAL = schemas.build_schema(SCHEDULED, schemas.MESSAGE, is_readable=schemas.BOOLEAN)

# Number of low-order bits of seq reserved for numbering the events within a step.
_SEQ_BITS = 34


def read_request_stream(topics: Topics, *topic_names: str) -> DataFrame:
    """Stream the given topics from the earliest offset, parsing messages as the answer service does."""
    return interpret_requests(topics.subscribe(*topic_names))


class RequestConsumer:
    """Processes main and retry messages against a shared cache. Messages must be delivered in arrival order.

    An attempt is deferred until the stream reaches its scheduled time, so results do not depend on
    micro-batch boundaries. Call ``flush`` to run the deferred attempts when no more messages are expected.
    With ``follow_retries``, the consumer runs retries itself in schedule order and publishes them only as
    an audit trail. Otherwise they are left to the consumer of the retry topic.

    Each step's attempts are first resolved and written to a write-ahead log (the ledger). The stored ``answers``,
    the retries and dead letters on ``topics`` and the metric ``events`` all derive from it, so an interrupted step
    resumes without duplicates. Messages that are not JSON objects are quarantined in ``unreadable``. Failures are
    published and events written only for the ``reported`` topics; other messages only read and populate the cache.
    """

    # Prevents seq collisions when the events of two consumers are combined in one report.
    _LANE = 0

    def __init__(
        self,
        buildings: DataFrame,
        zones: DataFrame,
        target: str,
        settings: ConsumerSettings = ConsumerSettings(),
        topics: Topics | None = None,
        answers: AnswerStore | None = None,
        service_errors: DataFrame | None = None,
        follow_retries: bool = True,
        reported: Sequence[str] = (MAIN_TOPIC, RETRY_TOPIC),
    ):
        self._spark = zones.sparkSession
        self._buildings = buildings
        self._zones = zones
        self._target = target
        self._settings = settings
        self._service_errors = service_errors
        self._follow_retries = follow_retries
        self._reported = reported
        self._name = uuid.uuid5(uuid.NAMESPACE_URL, target).hex
        self._ledger = BatchLog(self._spark, f"{target}/attempts", ATTEMPT)
        self._profile: DataFrame | None = None
        self._stepping = threading.Lock()
        self.topics = topics or FileTopics(self._spark, f"{target}/topics")
        self.answers = answers or AnswerStore(self._spark, f"{target}/answers")
        self.events = EventLog(self._spark, f"{target}/log")
        self.unreadable = BatchLog(self._spark, f"{target}/unreadable", schemas.MESSAGE)

    def start(self, requests: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start processing a stream's main and retry messages against a snapshot of the buildings."""
        self._profile_buildings()
        scheduled = schedule_attempts(
            requests.filter(on_topic(MAIN_TOPIC, RETRY_TOPIC)),
            self._zones,
            self._settings,
        )
        arrivals = conform_to_schema(
            scheduled.withColumn("is_readable", F.col("verdict") != UNREADABLE),
            _ARRIVAL,
        )
        return start_foreach_batch(
            arrivals, self._handle, self._ledger, f"{self._target}/checkpoint", trigger
        )

    def flush(self, force: bool = True) -> None:
        """Run the deferred attempts. Without ``force``, run them only if all are now due."""
        self._profile_buildings()
        with self._stepping, scratch_scope(self._spark):
            for last_step in self._ledger.batch_ids()[-1:]:
                self._complete(last_step, time.monotonic())
                if (
                    self._waiting([last_step])
                    .agg(F.bool_and(self._due(None) | force))
                    .first()[0]
                ):
                    self._step(
                        last_step + 1,
                        create_empty_df(self._spark, _ARRIVAL),
                        flushing=True,
                    )

    def drain(self, requests: DataFrame) -> None:
        """Process all available messages, then flush the deferred attempts."""
        self.start(requests).awaitTermination()
        self.flush()

    def attempts(self) -> DataFrame:
        """Return all attempts resolved so far."""
        return self._ledger.read().dropna(subset="outcome").select(ATTEMPT.names)

    def _profile_buildings(self) -> None:
        if self._profile is None:
            self._profile = materialize_profile(self._buildings, self._zones)

    def _handle(self, arrivals: DataFrame, batch_id: int) -> None:
        # Micro-batches use even step numbers, reserving the odd ones for a flush after each batch.
        with self._stepping:
            self._step(2 * batch_id, arrivals)

    def _step(self, step: int, arrivals: DataFrame, flushing: bool = False) -> None:
        start_time = time.monotonic()
        logged_steps = self._ledger.batch_ids()
        previous_steps = [
            logged_step for logged_step in logged_steps if logged_step < step
        ][-1:]
        for previous_step in previous_steps:
            self._complete(previous_step, start_time)
        if step in logged_steps or self._decide(
            step, arrivals, self._waiting(previous_steps), flushing
        ):
            self._complete(step, start_time)

    def _waiting(self, steps: Sequence[int]) -> DataFrame:
        return (
            self._ledger.read(steps)
            .filter(F.col("outcome").isNull())
            .withColumn("is_readable", F.lit(True))
        )

    def _due(self, watermark: Row | None) -> Column:
        """Return a predicate that is true when no future message can be ordered before the attempt."""
        if watermark is None:
            return F.lit(False)
        attempt_us = F.unix_micros("attempted_at")
        return (attempt_us < watermark.at) | (
            (attempt_us == watermark.at) & (F.col("msg_id") <= watermark.msg_id)
        )

    def _decide(
        self, step: int, arrivals: DataFrame, deferred: DataFrame, flushing: bool
    ) -> bool:
        """Resolve due attempts and write them to the ledger with the deferred ones. Return False if there are none."""
        is_readable = F.col("is_readable")
        arrivals = arrivals.withColumn(
            "payload", F.when(~is_readable, F.col("payload"))
        )
        pending = materialize(
            arrivals.unionByName(conform_to_schema(deferred, _ARRIVAL)), "pending"
        )
        batch_stats = pending.agg(
            F.count_if(is_readable).alias("readable"),
            F.count_if(~is_readable).alias("unreadable"),
            F.min(F.unix_micros("attempted_at")).alias("first_us"),
            F.max(F.struct(F.unix_micros("arrived_at").alias("at"), "msg_id")).alias(
                "reached"
            ),
        ).first()
        if batch_stats.unreadable:
            self.unreadable.append(pending.filter(~is_readable), step)
        if not batch_stats.readable:
            return False
        attempts = resolve_attempts(
            with_service_errors(pending.filter(is_readable), self._service_errors),
            self._settings,
            self._follow_retries,
            self._answers_for(pending, batch_stats),
            due=flushing or self._due(batch_stats.reached),
            most_messages=batch_stats.readable,
        )
        return self._ledger.append(attempts, step)

    def _answers_for(self, pending: DataFrame, batch_stats: Row) -> DataFrame:
        """Return the stored answers that may serve a batch, filtered to its cache keys if the batch is small."""
        stored_answers = self.answers.read(batch_stats.first_us)
        join_key = F.xxhash64("run_id", "cache_key")
        if batch_stats.readable + batch_stats.unreadable > get_hot_group_threshold(
            self._spark
        ):
            return stored_answers
        return stored_answers.join(
            F.broadcast(pending.select(join_key.alias("asked"))),
            join_key == F.col("asked"),
            "left_semi",
        )

    def _complete(self, step: int, start_time: float) -> None:
        """Write all outputs derived from a ledger step, unless the step is already marked complete."""
        completion_marker = Folder(
            self._spark, f"{self._ledger.path}/_completed/batch={step}"
        )
        if completion_marker.exists():
            return
        attempts = self._ledger.read([step]).dropna(subset="outcome")
        is_reported = on_topic(*self._reported)
        step_stats = attempts.agg(
            F.count_if(is_reported).alias("reported"),
            F.count_if(is_reported & is_failure()).alias("failures"),
            F.max(F.when(outcome_is(MISS_OK), F.unix_micros("attempted_at"))).alias(
                "last_miss_us"
            ),
            F.max(F.when(on_topic(MAIN_TOPIC), F.unix_micros("attempted_at"))).alias(
                "last_main_us"
            ),
        ).first()
        if step_stats.last_miss_us is not None:
            answers = build_cache_entries(attempts, self._profile, self._settings)
            self.answers.add(
                answers,
                self._name,
                step,
                step_stats.last_miss_us + to_micros(self._settings.ttl_s),
            )
        if step_stats.last_main_us is not None and not self._follow_retries:
            self.answers.mark_complete(step_stats.last_main_us)
        reported_attempts = attempts.filter(is_reported)
        if step_stats.failures:
            self.topics.publish(
                encode_requests(follow_up_requests(reported_attempts)),
                f"{self._name}-{step}",
            )
        if step_stats.reported:
            # A step's requests are processed together, so each one's latency is the step's elapsed time.
            latency_ms = F.lit((time.monotonic() - start_time) * 1000)
            seq_offset = (2 * step + self._LANE) << _SEQ_BITS
            self.events.append(
                to_metric_events(
                    reported_attempts,
                    self._settings,
                    latency_ms,
                    seq_offset,
                    step_stats.reported,
                ),
                step,
            )
        completion_marker.create()


class RetryConsumer(RequestConsumer):
    """Consumes only the retry topic, alongside a main consumer that writes to the same answer store.

    A retry is deferred until the main consumer has passed its scheduled time. Further retries go through the topic.
    """

    _LANE = 1
    _draining = False

    def drain(self, requests: DataFrame) -> None:
        """Process retries and their follow-up retries until none remain, without waiting for the main consumer."""
        self._draining = True
        try:
            self.flush()
            query = self.start(requests, trigger="0 seconds")
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        finally:
            self._draining = False

    def _due(self, watermark: Row | None) -> Column:
        is_before_main_watermark = F.unix_micros("attempted_at") < F.lit(
            self.answers.complete_before()
        )
        return F.lit(self._draining) | is_before_main_watermark.eqNullSafe(True)
