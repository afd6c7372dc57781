"""Run the live pipeline end to end as one job, from the main topic to the window index."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.requests import MAIN_TOPIC
from zonepulse.operators.request_flow import ConsumerSettings
from zonepulse.operators.windows import LATENESS
from zonepulse.sources.search_index import SearchIndex
from zonepulse.sources.topics import EARLIEST, Topics
from zonepulse.streaming.consumer import RequestConsumer, read_request_stream
from zonepulse.streaming.recording import MetricRecorder
from zonepulse.streaming.runner import TRIGGER
from zonepulse.streaming.windows import MetricsStream


class LiveSystem:
    """Chains a request ``consumer``, its event ``recorder`` and the aggregation of the metrics topic into ``windows``.

    The stages are linked by the event log and the topics, and each resumes from its own checkpoint. Connector
    options and the per-trigger message limit are configured on ``topics`` and the optional search ``index``.
    """

    def __init__(
        self,
        buildings: DataFrame,
        zones: DataFrame,
        topics: Topics,
        target: str,
        settings: ConsumerSettings = ConsumerSettings(),
        index: SearchIndex | None = None,
        lateness: str = LATENESS,
    ):
        spark, self._topics = zones.sparkSession, topics
        self.consumer = RequestConsumer(
            buildings, zones, f"{target}/consumer", settings, topics
        )
        self.recorder = MetricRecorder(spark, f"{target}/recorder", topics)
        self.windows = MetricsStream(
            spark,
            f"{target}/metrics",
            lateness=lateness,
            on_change=index and index.upsert,
        )

    def start(self, trigger: str = TRIGGER) -> list[StreamingQuery]:
        """Start the three stages as concurrent streaming queries."""
        return [
            start_stage(trigger)
            for start_stage in (self._consume, self._record, self._aggregate)
        ]

    def drain(self, flush: bool = True) -> None:
        """Run the main topic's backlog through all stages. Without ``flush``, retries wait for later messages."""
        self._consume().awaitTermination()
        if flush:
            self.consumer.flush()
        self._record().awaitTermination()
        self._aggregate().awaitTermination()

    def _consume(self, trigger: str | None = None) -> StreamingQuery:
        return self.consumer.start(
            read_request_stream(self._topics, MAIN_TOPIC), trigger
        )

    def _record(self, trigger: str | None = None) -> StreamingQuery:
        return self.recorder.start(self.consumer.events.stream(), trigger)

    def _aggregate(self, trigger: str | None = None) -> StreamingQuery:
        return self.windows.subscribe(self._topics, EARLIEST, trigger)
