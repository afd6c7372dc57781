"""Tables derived from metric messages and events: decoded events, backfilled windows and request sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.operators.demand import request_sketches
from zonepulse.operators.messages import decode_metric_events
from zonepulse.operators.requests import is_valid
from zonepulse.operators.windows import SLIDE, WINDOW, exact_window_metrics
from zonepulse.schemas import TIMESTAMP, LONG, STRING
from zonepulse.sources.versioned_tables import ReplaceableTable, RunTable

DECODED_MESSAGE = schemas.build_schema(
    schemas.build_schema(msg_id=LONG, run_id=LONG, verdict=STRING),
    schemas.EVENT,
    event_time=TIMESTAMP,
    payload=STRING,
)


class DecodedMessages:
    """Decoded metric messages, partitioned by verdict: typed events, and rejected messages with their raw payload."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = ReplaceableTable(
            spark, path, DECODED_MESSAGE, partition_by=["verdict"]
        )

    def load(self, messages: DataFrame) -> None:
        """Decode the messages in a single pass and overwrite the table."""
        decoded = decode_metric_events(messages)
        self._table.replace(
            decoded.withColumn("payload", F.when(~is_valid(), F.col("payload")))
        )

    def read(self) -> DataFrame:
        """Return every message with its verdict and any fields that could be decoded."""
        return self._table.read().drop("payload")

    def events(self) -> DataFrame:
        """Return the valid events."""
        return self.read().filter(is_valid()).drop("verdict")

    def rejected(self) -> DataFrame:
        """Return the rejected messages with their raw payload."""
        return (
            self._table.read()
            .filter(~is_valid())
            .select("msg_id", "run_id", "verdict", "payload")
        )


def backfill_windows(
    events: DataFrame, target_path: str, window: str = WINDOW, slide: str = SLIDE
) -> DataFrame:
    """Recompute exact window metrics for the runs in ``events`` and return the stored windows of all runs."""
    table = RunTable(events.sparkSession, target_path, schemas.WINDOW)
    table.replace(exact_window_metrics(events, window, slide), covered=events)
    return table.read()


def store_request_sketches(
    events: DataFrame, zones: DataFrame, target_path: str
) -> DataFrame:
    """Store a distinct-request sketch per zone and hour. The sketches can be merged over any range of hours."""
    sketches = request_sketches(events, zones)
    table = ReplaceableTable(events.sparkSession, target_path, sketches.schema)
    table.replace(sketches)
    return table.read()
