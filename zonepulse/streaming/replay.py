"""Replay captured metric messages through the metrics stream, one batch at a time.

Unlike a backfill, which processes all events at once, a replay reproduces the live stream's behavior: which
late events it drops, and how long it takes to emit windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.folders import Folder
from zonepulse.functions.requests import METRICS_TOPIC
from zonepulse.functions.times import bucket_start
from zonepulse.session import session_settings
from zonepulse.sources.topics import EARLIEST, FileTopics
from zonepulse.streaming.windows import MetricsStream
from zonepulse.workspace import new_scratch_path

DELIVERY_S = 3 * 3600


def replay_metrics(
    messages: DataFrame,
    target: str,
    bucket_s: int = DELIVERY_S,
    trigger: str = "0 seconds",
    **stream_options: str,
) -> MetricsStream:
    """Replay messages through a ``MetricsStream``, one batch per ``bucket_s`` seconds of captured arrival time.

    Each batch is published once the stream has processed the previous one, with ``arrived_at`` set to the publish time.
    """
    spark = messages.sparkSession
    staging_path = new_scratch_path(messages.sparkSession, "deliveries")
    bucketed = messages.withColumn(
        "block", F.unix_seconds(bucket_start("arrived_at", bucket_s))
    )
    bucketed.repartition("block", "msg_id").write.partitionBy("block").parquet(
        staging_path
    )

    topics = FileTopics(spark, f"{target}/topics")
    stream = MetricsStream(spark, target, **stream_options)
    # The stream is never idle for long, so state eviction for closed windows can wait for the next batch.
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        query = stream.subscribe(topics, EARLIEST, trigger)
    envelope = {"topic": F.lit(METRICS_TOPIC), "arrived_at": F.current_timestamp()}
    try:
        for block in sorted(
            map(int, Folder(spark, staging_path).partition_values("block"))
        ):
            batch_df = spark.read.schema(messages.schema).parquet(
                f"{staging_path}/block={block}"
            )
            topics.publish(batch_df.withColumns(envelope), f"from-{block}")
            query.processAllAvailable()
    finally:
        query.stop()
    return stream
