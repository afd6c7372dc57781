"""Separate consumers of the raw main and retry topics, which share one answer store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.requests import MAIN_TOPIC, RETRY_TOPIC
from zonepulse.operators.request_flow import ConsumerSettings, final_outcomes
from zonepulse.operators.requests import UNREADABLE
from zonepulse.sources.answer_store import AnswerStore
from zonepulse.sources.topics import Topics
from zonepulse.streaming.consumer import (
    RequestConsumer,
    RetryConsumer,
    read_request_stream,
)

# The topics that each mode consumes.
MODES = {
    "main": (MAIN_TOPIC,),
    "retry": (RETRY_TOPIC,),
    "both": (MAIN_TOPIC, RETRY_TOPIC),
}


class TopicConsumers:
    """Runs the consumers for a mode, each with its own checkpoint and outputs in ``target/main`` or ``target/retry``.

    They share only the topics and the ``answer_store``, so they can run in separate applications.
    The main consumer never waits for the retry consumer, so it sees a retry's answer only once it has been stored.
    """

    def __init__(
        self,
        buildings: DataFrame,
        zones: DataFrame,
        topics: Topics,
        target: str,
        mode: str = "both",
        answer_store: str | None = None,
        settings: ConsumerSettings = ConsumerSettings(),
    ):
        answers = AnswerStore(zones.sparkSession, answer_store or f"{target}/answers")
        self.main, self.retry = (
            consumer_cls(
                buildings,
                zones,
                f"{target}/{name}",
                settings,
                topics,
                answers,
                follow_retries=False,
            )
            for name, consumer_cls in (
                ("main", RequestConsumer),
                ("retry", RetryConsumer),
            )
        )
        self._topics = topics
        self._active = {
            topic: self.main if topic == MAIN_TOPIC else self.retry
            for topic in MODES[mode]
        }

    def start(self, trigger: str | None = None) -> list[StreamingQuery]:
        """Start each active consumer from its checkpoint."""
        streams = {
            topic: read_request_stream(self._topics, topic) for topic in self._active
        }
        return [
            consumer.start(streams[topic], trigger)
            for topic, consumer in self._active.items()
        ]

    def flush(self, force: bool = True) -> None:
        """Run the deferred attempts. Without ``force``, run them only if the main topic has advanced past them."""
        for consumer in self._active.values():
            consumer.flush(force)

    def drain(self) -> None:
        """Consume the active topics, starting with the main topic, until no messages remain."""
        for topic, consumer in self._active.items():
            consumer.drain(read_request_stream(self._topics, topic))

    def events(self) -> DataFrame:
        """Return the metric events of both consumers."""
        return self.main.events.read().unionByName(self.retry.events.read())

    def outcomes(self) -> DataFrame:
        """Return the ``final_outcomes`` so far. Unreadable messages have outcome ``UNREADABLE`` and zero attempts."""
        processed_outcomes = final_outcomes(
            self.main.attempts().unionByName(self.retry.attempts())
        )
        quarantined = (
            self.main.unreadable.read()
            .unionByName(self.retry.unreadable.read())
            .select("msg_id", "run_id")
        )
        unreadable_outcomes = quarantined.withColumns(
            {"outcome": F.lit(UNREADABLE), "attempts": F.lit(0)}
        )
        return processed_outcomes.unionByName(
            unreadable_outcomes, allowMissingColumns=True
        )
