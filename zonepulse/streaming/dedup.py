"""Deduplicate redelivered metric events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.events import has_id
from zonepulse.sources.event_log import EventLog
from zonepulse.streaming.runner import (
    first_batch_timestamp,
    use_large_state_store,
    last_batch_timestamp,
    with_batch_timestamp,
    start_foreach_batch,
)

# Events that match on these columns describe the same attempt.
ATTEMPT_DEDUP_KEY = ("run_id", "id", "outcome", "retry_count", "ts")


class EventDeduplicator:
    """Appends one event per attempt to the ``clean`` log, no matter how late duplicates arrive.

    Events without an id cannot be deduplicated and go to the ``anonymous`` log. There is no watermark, so
    the state store keeps one row per attempt indefinitely.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self.clean = EventLog(spark, f"{target}/clean")
        self.anonymous = EventLog(spark, f"{target}/anonymous")

    def start(
        self, events: DataFrame, trigger: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query for each of the two logs."""
        # dropDuplicates would send all duplicates of a key to one task. An aggregate combines them before the shuffle.
        details = F.struct(*events.drop(*ATTEMPT_DEDUP_KEY).columns)
        attempts = (
            with_batch_timestamp(events.filter(has_id()))
            .groupBy(*ATTEMPT_DEDUP_KEY)
            .agg(
                F.min_by(details, "seq").alias("details"),
                (first_batch_timestamp() == last_batch_timestamp()).alias("is_new"),
            )
        )
        outputs = {
            "clean": (
                attempts.filter("is_new").select(*ATTEMPT_DEDUP_KEY, "details.*"),
                self.clean,
            ),
            "anonymous": (events.filter(~has_id()), self.anonymous),
        }
        with use_large_state_store(events.sparkSession):
            return [
                start_foreach_batch(
                    stream,
                    log.append,
                    log.batches,
                    f"{self._target}/checkpoint/{name}",
                    trigger,
                )
                for name, (stream, log) in outputs.items()
            ]
