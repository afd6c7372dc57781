"""File-backed and Kafka message topics with a common publish, read and subscribe interface.

A message has the columns of ``schemas.MESSAGE`` and an optional ``attempt``, the number of times it was processed.
``msg_key`` and ``payload`` are serialized as the UTF-8 record key and value, and the rest as headers.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.frames import conform_to_schema, create_empty_df
from zonepulse.functions.requests import METRICS_TOPIC

EARLIEST = "earliest"
LATEST = "latest"

TOPIC_MESSAGE = schemas.build_schema(schemas.MESSAGE, attempt=schemas.INT)

_HEADERS = schemas.select_fields(TOPIC_MESSAGE, "msg_id", "run_id", "attempt")
_STORED_MESSAGE = schemas.build_schema(
    _HEADERS, arrived_at=schemas.TIMESTAMP, key=BinaryType(), value=BinaryType()
)

# Without a msg_id header, a Kafka message's ID is built from its offset (high bits) and partition (low bits).
_PARTITION_BITS = 16


def _binary_key_value_columns() -> list[Column]:
    return [
        F.col("msg_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    ]


def _to_topic_messages(records: DataFrame) -> DataFrame:
    return conform_to_schema(
        records.withColumnsRenamed({"key": "msg_key", "value": "payload"}),
        TOPIC_MESSAGE,
    )


class Topics(ABC):
    """Interface for publishing to and consuming from a set of topics."""

    @abstractmethod
    def publish(self, messages: DataFrame, delivery: str) -> None:
        """Publish each message to its ``topic``. ``delivery`` identifies this set of messages across retries."""

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently on the given topics, or on every topic if none is given."""

    @abstractmethod
    def subscribe(
        self, *topics: str, starting: str = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Read the topics as a stream. ``starting`` applies only the first time ``checkpoint`` is used."""


class FileTopics(Topics):
    """Topics stored as directories of Parquet files. Publishing a delivery is atomic and idempotent per topic.

    ``options`` are passed to Spark's file source. A file cannot span micro-batches, so ``messages_per_trigger``
    caps the records per file; files are then written in arrival order and read one per trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        messages_per_trigger: int | None = None,
    ):
        self.spark, self.path = spark, path
        self._messages_per_file = messages_per_trigger or 0
        self._stream_options = (
            {"maxFilesPerTrigger": "1"} if messages_per_trigger else {}
        ) | dict(options or {})

    def publish(self, messages: DataFrame, delivery: str) -> None:
        delivered_topics = [
            topic
            for topic in Folder(self.spark, self.path).partition_values("topic")
            if Folder(
                self.spark, f"{self.path}/topic={topic}/delivery={delivery}"
            ).exists()
        ]
        records = (
            conform_to_schema(messages, TOPIC_MESSAGE)
            .filter(~F.col("topic").isin(delivered_topics))
            .select(
                *_HEADERS.names,
                "arrived_at",
                *_binary_key_value_columns(),
                "topic",
                F.lit(delivery).alias("delivery"),
            )
        )
        if self._messages_per_file:
            sort_columns = ["arrived_at", "msg_id"]
            records = records.repartitionByRange(*sort_columns).sortWithinPartitions(
                "topic", "delivery", *sort_columns
            )
        writer = records.write.partitionBy("topic", "delivery").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.option("maxRecordsPerFile", self._messages_per_file).mode(
            "overwrite"
        ).parquet(self.path)
        if self._messages_per_file:
            # The file source orders files by modification time, but parallel tasks can finish in any order.
            Folder(self.spark, self.path).date_files_by_name(
                f"topic=*/delivery={delivery}/*.parquet"
            )

    def read(self, *topics: str) -> DataFrame:
        if not Folder(self.spark, self.path).partition_values("topic"):
            return create_empty_df(self.spark, TOPIC_MESSAGE)
        schema = schemas.build_schema(
            _STORED_MESSAGE, topic=schemas.STRING, delivery=schemas.STRING
        )
        records = self.spark.read.schema(schema).parquet(self.path)
        return _to_topic_messages(
            records.filter(F.col("topic").isin(*topics))
            if topics
            else records.fillna({"topic": ""})
        )

    def subscribe(
        self, *topics: str, starting: str = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        start_filter = (
            F.lit(True)
            if starting == EARLIEST
            else self._since_first_subscription(starting, checkpoint)
        )

        def stream_topic(topic: str) -> DataFrame:
            topic_path = f"{self.path}/topic={topic}"
            Folder(self.spark, topic_path).create()
            reader = self.spark.readStream.schema(_STORED_MESSAGE).options(
                recursiveFileLookup=True, **self._stream_options
            )
            return (
                reader.parquet(topic_path)
                .filter(start_filter)
                .withColumn("topic", F.lit(topic))
            )

        return _to_topic_messages(
            reduce(DataFrame.unionByName, map(stream_topic, topics))
        )

    def _since_first_subscription(
        self, starting: str, checkpoint: str | None
    ) -> Column:
        if starting != LATEST or checkpoint is None:
            raise ValueError(
                f"Start from {EARLIEST!r}, or from {LATEST!r} with a checkpoint to remember when."
            )
        marker = Folder(self.spark, f"{checkpoint}/subscribed")
        marker.create()
        return (
            F.unix_millis("_metadata.file_modification_time") >= marker.modified_at_ms()
        )


class KafkaTopics(Topics):
    """Topics on a Kafka cluster. Requires Spark's Kafka connector. Republishing a delivery creates duplicates.

    Messages without headers default to ``run_id``. ``options`` are passed to the connector. A stream
    fails if requests are deleted from the broker before it reads them; lost metrics are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        run_id: int = 0,
        options: Mapping[str, str] | None = None,
        messages_per_trigger: int | None = None,
    ):
        self.spark, self.run_id = spark, run_id
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "includeHeaders": "true",
            **(options or {}),
        }
        self._rate = (
            {"maxOffsetsPerTrigger": str(messages_per_trigger)}
            if messages_per_trigger
            else {}
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Serialize messages to the Kafka connector's record schema."""
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in _HEADERS.names
        ]
        non_null_headers = F.filter(
            F.array(*headers), lambda header: header["value"].isNotNull()
        )
        return conform_to_schema(messages, TOPIC_MESSAGE).select(
            "topic", *_binary_key_value_columns(), non_null_headers.alias("headers")
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Deserialize Kafka connector records into messages."""

        def get_header(name: str) -> Column:
            last_header = F.try_element_at(
                F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
            )
            return last_header["value"].cast("string").try_cast(_HEADERS[name].dataType)

        fallback_msg_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
        envelope = {
            "msg_id": F.coalesce(get_header("msg_id"), fallback_msg_id),
            "run_id": F.coalesce(get_header("run_id"), F.lit(self.run_id)),
            "attempt": get_header("attempt"),
            "arrived_at": F.col("timestamp"),
        }
        return _to_topic_messages(records.withColumns(envelope))

    def publish(self, messages: DataFrame, delivery: str) -> None:
        self.to_records(messages).write.format("kafka").options(**self._options).save()

    def read(self, *topics: str) -> DataFrame:
        subscribe_options = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return self.from_records(
            self.spark.read.format("kafka")
            .options(**self._options, **subscribe_options)
            .load()
        )

    def subscribe(
        self, *topics: str, starting: str = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        data_loss_options = {
            "failOnDataLoss": "false" if set(topics) == {METRICS_TOPIC} else "true"
        }
        reader = self.spark.readStream.format("kafka").options(
            **(data_loss_options | self._rate | self._options)
        )
        return self.from_records(
            reader.load(subscribe=",".join(topics), startingOffsets=starting)
        )


def open_topics(
    spark: SparkSession,
    location: str,
    run_id: int = 0,
    options: Mapping[str, str] | None = None,
    messages_per_trigger: int | None = None,
) -> Topics:
    """Return ``KafkaTopics`` for a ``kafka://host:port[,host:port]`` location, otherwise ``FileTopics``."""
    if location.startswith("kafka://"):
        return KafkaTopics(
            spark,
            location.removeprefix("kafka://"),
            run_id,
            options,
            messages_per_trigger,
        )
    return FileTopics(spark, location, options, messages_per_trigger)
