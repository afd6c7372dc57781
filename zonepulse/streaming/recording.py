"""Log and publish metric events as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse.operators.messages import encode_metric_events, with_event_time
from zonepulse.sources.event_log import EventLog
from zonepulse.sources.topics import FileTopics, Topics
from zonepulse.streaming.runner import delivery_name, start_foreach_batch


class MetricRecorder:
    """Appends each non-empty event to the ``log`` and publishes it to the metrics topic of ``topics``.

    An event without ``ts`` is published with ``clock`` as its event time, which defaults to the micro-batch timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        topics: Topics | None = None,
        clock: datetime | None = None,
    ):
        self._checkpoint = f"{target}/checkpoint"
        self._clock = clock
        self.log = EventLog(spark, f"{target}/log")
        self.topics = topics or FileTopics(spark, f"{target}/topics")

    def start(self, events: DataFrame, trigger: str | None = None) -> StreamingQuery:
        timestamped_events = with_event_time(events, self._clock)
        return start_foreach_batch(
            timestamped_events,
            self._record,
            self.log.batches,
            self._checkpoint,
            trigger,
        )

    def _record(self, events: DataFrame, batch_id: int) -> None:
        if self.log.append(events, batch_id):
            self.topics.publish(
                encode_metric_events(events), delivery_name(events, batch_id)
            )
