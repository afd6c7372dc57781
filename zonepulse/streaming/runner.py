"""Shared helpers for starting checkpointed streaming queries and identifying their micro-batches."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonepulse.folders import Folder
from zonepulse.session import PARTITIONS_SETTING, is_local, session_settings
from zonepulse.sources.batch_tables import BatchLog, KeyedTable
from zonepulse.workspace import scratch_scope

# Default time between micro-batches.
TRIGGER = "10 seconds"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

ROCKSDB_STATE = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_large_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for starting queries whose state grows with the data.

    On a cluster, their state is kept in RocksDB instead of on the executor heap, unless the session already
    configures a state store provider.
    """
    skip_override = is_local(spark) or spark.conf.get(_STATE_STORE_SETTING, None)
    return session_settings(spark, {} if skip_override else ROCKSDB_STATE)


def _use_local_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """In local mode, default to one shuffle partition per core, since streams never coalesce Spark's default 200."""
    skip_override = not is_local(spark) or spark.conf.get(PARTITIONS_SETTING, None)
    return session_settings(
        spark,
        (
            {}
            if skip_override
            else {PARTITIONS_SETTING: spark.sparkContext.defaultParallelism}
        ),
    )


def build_stream_writer(
    stream: DataFrame, checkpoint: str, trigger: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that fires every ``trigger`` interval, or uses ``availableNow`` if none is given."""
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger_options
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: BatchLog | KeyedTable,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or changed rows to ``process_batch``, which writes them to ``output``.

    Raises ``ValueError`` if the checkpoint is new but ``output`` already has batches. Batch IDs would restart
    at 0, and the output would mistake the new batches for replays.
    """
    if (
        output.batch_ids()
        and not Folder(stream.sparkSession, f"{checkpoint}/offsets").exists()
    ):
        raise ValueError(
            f"{output.path} was not written under the checkpoint {checkpoint}; use a new target."
        )

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    with _use_local_shuffle_partitions(stream.sparkSession):
        return (
            build_stream_writer(stream, checkpoint, trigger)
            .outputMode("update")
            .foreachBatch(process_with_cleanup)
            .start()
        )


def delivery_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for publishing a batch, unique across queries and stable across replays."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to each row. Spark reuses the same timestamp when it replays a batch.

    When aggregating these rows, a condition is first met in the current batch if and only if its
    ``first_batch_timestamp`` equals the group's ``last_batch_timestamp``.
    """
    return stream.withColumn("_batch_time", F.current_timestamp())


def first_batch_timestamp(condition: Column | None = None) -> Column:
    """Return an aggregate for the group's earliest batch timestamp, optionally over rows matching ``condition``."""
    return F.min(
        "_batch_time" if condition is None else F.when(condition, F.col("_batch_time"))
    )


def last_batch_timestamp() -> Column:
    """Return an aggregate for the group's latest batch timestamp."""
    return F.max("_batch_time")
