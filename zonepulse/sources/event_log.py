"""Persistent log of metric events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.frames import with_api_names
from zonepulse.parallel.joins import look_up
from zonepulse.sources.batch_tables import BATCH, BatchLog


class EventLog:
    """An append-only log of events from all runs, where ``seq`` defines the arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.batches = BatchLog(spark, f"{path}/events", schemas.LOGGED_EVENT)
        self._resets = BatchLog(
            spark,
            f"{path}/resets",
            schemas.build_schema(run_id=schemas.LONG, kept_from=schemas.LONG),
        )

    def append(self, events: DataFrame, batch_id: int) -> bool:
        """Append a batch of events idempotently, and return whether it has rows."""
        return self.batches.append(events, batch_id)

    def reset(self, run_id: int) -> None:
        """Soft-delete a run's existing events. Other runs and events appended later are not affected.

        Files contain multiple runs, so this writes a tombstone that is applied on read instead of rewriting them.
        """
        tombstone = {
            "run_id": F.lit(run_id),
            "kept_from": F.lit(self.batches.next_batch_id()),
        }
        self._resets.append(
            self._spark.range(1).withColumns(tombstone), self._resets.next_batch_id()
        )

    def read(self) -> DataFrame:
        """Read the events in no particular order, excluding those deleted by a reset."""
        events = self.batches.read()
        if self._resets.batch_ids():
            latest_resets = (
                self._resets.read()
                .groupBy("run_id")
                .agg(F.max("kept_from").alias("kept_from"))
            )
            events_with_resets = look_up(
                events, latest_resets, ["run_id"], ["seq"], "left"
            )
            events = events_with_resets.filter(
                F.col(BATCH) >= F.coalesce("kept_from", F.lit(0))
            )
        return with_api_names(events.select(schemas.LOGGED_EVENT.names))

    def scan(self, run_id: int | None = None) -> DataFrame:
        """Read the events of one run, or of all runs, in arrival order."""
        events = self.read()
        return (
            events if run_id is None else events.filter(F.col("run_id") == run_id)
        ).orderBy("seq")

    def stream(self) -> DataFrame:
        """Stream all events from the start of the log as they are appended, ignoring resets."""
        self.batches.create()
        reader = self._spark.readStream.schema(schemas.LOGGED_EVENT).option(
            "recursiveFileLookup", True
        )
        return with_api_names(reader.parquet(self.batches.path))
