"""Persistent answer cache shared by consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.folders import Folder
from zonepulse.frames import create_empty_df
from zonepulse.functions.times import to_micros
from zonepulse.operators.request_flow import CACHED_ANSWER
from zonepulse.sources.batch_tables import BatchLog

_HOUR_US = to_micros(3600)


class AnswerStore:
    """Stores every answer with its validity interval, giving lagging consumers a point-in-time view of the cache.

    Each consumer appends its own batches. Batches are partitioned by the hour of their latest expiry, so a
    lookup scans only recent partitions, regardless of how much history the store holds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(
        self, answers: DataFrame, writer: str, batch_id: int, last_expiry_us: int
    ) -> None:
        """Append a consumer's batch idempotently."""
        log_path = (
            f"{self.path}/until_hour={last_expiry_us // _HOUR_US}/writer={writer}"
        )
        BatchLog(self.spark, log_path, CACHED_ANSWER).append(answers, batch_id)

    def read(self, unexpired_at_us: int | None = None) -> DataFrame:
        """Read all answers, or only those not yet expired at ``unexpired_at_us`` (epoch microseconds)."""
        expiry_hours = map(
            int, Folder(self.spark, self.path).partition_values("until_hour")
        )
        hours_to_scan = [
            hour
            for hour in expiry_hours
            if unexpired_at_us is None or hour >= unexpired_at_us // _HOUR_US
        ]
        if not hours_to_scan:
            return create_empty_df(self.spark, CACHED_ANSWER)
        reader = self.spark.read.schema(CACHED_ANSWER).option(
            "recursiveFileLookup", True
        )
        answers = reader.parquet(
            *[f"{self.path}/until_hour={hour}" for hour in hours_to_scan]
        )
        if unexpired_at_us is None:
            return answers
        return answers.filter(
            F.col("expires_at") > F.timestamp_micros(F.lit(unexpired_at_us))
        )

    def mark_complete(self, before_us: int) -> None:
        """Record that all of the main topic's answers earlier than ``before_us`` have been written."""
        Folder(self.spark, f"{self.path}/_complete/before={before_us}").create()

    def complete_before(self) -> int | None:
        """Return the latest timestamp recorded by ``mark_complete``, if any."""
        return max(
            map(
                int,
                Folder(self.spark, f"{self.path}/_complete").partition_values("before"),
            ),
            default=None,
        )
