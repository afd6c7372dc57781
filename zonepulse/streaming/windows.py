"""Streaming upserts into window tables, from raw metric messages or from window updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.functions.requests import METRICS_TOPIC
from zonepulse.functions.times import seconds_between
from zonepulse.operators.messages import decode_metric_events
from zonepulse.operators.requests import is_valid
from zonepulse.operators.windows import (
    LATENESS,
    SLIDE,
    WINDOW,
    with_window_doc_id,
    window_metrics,
)
from zonepulse.parallel.ordering import latest_per_key
from zonepulse.session import session_settings
from zonepulse.sources.batch_tables import KeyedTable
from zonepulse.sources.topics import LATEST, Topics
from zonepulse.streaming.runner import TRIGGER, start_foreach_batch

# To support chained aggregations, Spark filters late events using the previous micro-batch's watermark. This
# stream has a single aggregation, so it can use the current watermark, computed from all earlier micro-batches.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_KEY = ("run_id", "doc_id")
_DOCUMENT = schemas.build_schema(
    schemas.build_schema(run_id=schemas.LONG, doc_id=schemas.STRING),
    schemas.WINDOW_BOUNDS,
)
# arrived_at is the window's latest message arrival time; ingested_at is the timestamp of the batch that wrote it.
_LIVE_WINDOW = schemas.build_schema(
    _DOCUMENT,
    schemas.WINDOW_METRICS,
    arrived_at=schemas.TIMESTAMP,
    ingested_at=schemas.TIMESTAMP,
)


class MetricsStream:
    """Aggregates metric messages into sliding windows and upserts changed windows, even open ones, on each trigger.

    A window accepts late events until event time is ``lateness`` past its end, after which its state is evicted.
    Invalid messages are skipped. ``on_change`` is called with each micro-batch's windows as soon as they are
    readable, for example to forward them to a search index keyed by ``doc_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str | None = None,
        window: str = WINDOW,
        slide: str = SLIDE,
        lateness: str = LATENESS,
        on_change: Callable[[DataFrame, int], None] | None = None,
    ):
        self._checkpoint = checkpoint or f"{target}/checkpoint"
        self._window = window
        self._slide = slide
        self._lateness = lateness
        self._on_change = on_change
        self.table = KeyedTable(spark, f"{target}/windows", _LIVE_WINDOW, _KEY)

    def start(self, messages: DataFrame, trigger: str | None = None) -> StreamingQuery:
        events = decode_metric_events(messages).filter(is_valid())
        latest_arrival = F.max("arrived_at")
        windows = window_metrics(
            events,
            self._window,
            self._slide,
            lateness=self._lateness,
            arrived_at=latest_arrival,
        )
        with session_settings(messages.sparkSession, _SINGLE_WATERMARK_SETTINGS):
            return start_foreach_batch(
                with_window_doc_id(windows),
                self._upsert,
                self.table,
                self._checkpoint,
                trigger,
            )

    def subscribe(
        self, topics: Topics, starting: str = LATEST, trigger: str | None = TRIGGER
    ) -> StreamingQuery:
        """Start consuming the metrics topic, by default from the latest offset with a ten-second trigger."""
        return self.start(
            topics.subscribe(
                METRICS_TOPIC, starting=starting, checkpoint=self._checkpoint
            ),
            trigger,
        )

    def _upsert(self, windows: DataFrame, batch_id: int) -> None:
        written = self.table.upsert(
            windows.withColumn("ingested_at", F.current_timestamp()), batch_id
        )
        if written and self._on_change:
            self._on_change(self.table.changes.read([batch_id]), batch_id)

    def read(self) -> DataFrame:
        """Return the latest version of each window."""
        return self.table.read()

    def visibility(self) -> DataFrame:
        """Return each window update's latency in seconds, from its latest message's arrival until it was readable.

        ``wait_s`` is the portion spent waiting for the micro-batch to start. An update counts as visible at its
        data file's modification time, which comes from the file system's clock.
        """
        changes = self.table.changes.read()
        visible_at = (
            F.col("_metadata.file_modification_time")
            if self.table.changes.batch_ids()
            else F.col("ingested_at")
        )
        return (
            changes.withColumn("visible_at", visible_at)
            .select(
                "run_id",
                "window_start",
                "total_events",
                "arrived_at",
                "ingested_at",
                "visible_at",
            )
            .withColumn("wait_s", seconds_between("arrived_at", "ingested_at"))
            .withColumn("latency_s", seconds_between("arrived_at", "visible_at"))
        )


class WindowStore:
    """Upserts window updates, keeping the highest ``write_seq`` per window regardless of arrival order."""

    def __init__(self, spark: SparkSession, target: str):
        self._checkpoint = f"{target}/checkpoint"
        table_schema = schemas.build_schema(_DOCUMENT, schemas.WINDOW_UPDATE)
        self.table = KeyedTable(
            spark, f"{target}/windows", table_schema, _KEY, version=["write_seq"]
        )

    def start(self, updates: DataFrame, trigger: str | None = None) -> StreamingQuery:
        self.table.changes.create()
        return start_foreach_batch(
            with_window_doc_id(updates),
            self._merge,
            self.table,
            self._checkpoint,
            trigger,
        )

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest_per_key(updates, _KEY, self.table.version), batch_id)

    def read(self) -> DataFrame:
        """Return the latest version of each window."""
        return self.table.read()
