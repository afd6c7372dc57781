"""Ingest and validate raw request messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.functions.requests import MAIN_TOPIC, RETRY_TOPIC, on_topic
from zonepulse.operators.messages import interpret_requests
from zonepulse.operators.requests import is_valid, validate_requests
from zonepulse.schemas import INT, STRING
from zonepulse.streaming.runner import build_stream_writer

_VALIDATED_MESSAGE = schemas.build_schema(
    schemas.REQUEST,
    verdict=STRING,
    status=INT,
    error=STRING,
    payload=STRING,
    lane=STRING,
)


class RequestIntake:
    """Decodes the main and retry streams and classifies each message as accepted or rejected.

    Both outputs are ``lane`` partitions of one file sink, so each message is parsed once and written exactly once.
    """

    def __init__(self, zones: DataFrame, target: str):
        self._zones, self._target = zones, target

    def start(self, messages: DataFrame, trigger: str | None = None) -> StreamingQuery:
        requests = interpret_requests(
            messages.filter(on_topic(MAIN_TOPIC, RETRY_TOPIC))
        )
        validated = validate_requests(requests, self._zones).withColumns(
            {
                "lane": F.when(is_valid(), "accepted").otherwise("rejected"),
                "payload": F.when(~is_valid(), F.col("payload")),
            }
        )
        writer = build_stream_writer(
            validated.select(*_VALIDATED_MESSAGE.names),
            f"{self._target}/checkpoint",
            trigger,
        )
        return writer.partitionBy("lane").start(f"{self._target}/messages", "parquet")

    def read(self) -> DataFrame:
        """Return every message ingested so far, with its verdict and status."""
        return self._zones.sparkSession.read.schema(_VALIDATED_MESSAGE).parquet(
            f"{self._target}/messages"
        )

    def accepted(self) -> DataFrame:
        """Return the valid requests, with typed columns and defaults applied."""
        return (
            self.read()
            .filter(F.col("lane") == "accepted")
            .select(*schemas.REQUEST.names)
        )

    def rejected(self) -> DataFrame:
        """Return the invalid messages with their raw payload and rejection reason."""
        rejected = self.read().filter(F.col("lane") == "rejected")
        return rejected.select(
            *schemas.ENVELOPE.names, "verdict", "status", "error", "payload"
        )
