"""Parquet tables with idempotent writes, keyed by batch ID.

``foreachBatch`` may replay a micro-batch. These tables handle replays without needing a table format:
each batch is a partition, which Spark writes to a staging directory and then moves into place.
Existing partitions are never rewritten, so writes only ever add files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.frames import conform_to_schema, create_empty_df
from zonepulse.parallel.ordering import latest_per_key

BATCH = "batch"


class BatchLog:
    """An append-only table, partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def create(self) -> None:
        """Create an empty table with the schema if none exists, so that any reader can open it."""
        if not Folder(self.spark, self.path).partition_values(BATCH):
            create_empty_df(self.spark, self.schema).write.parquet(self._folder_of(-1))

    def batch_ids(self) -> list[int]:
        """Return the IDs of the batches written so far, in ascending order."""
        written_ids = map(int, Folder(self.spark, self.path).partition_values(BATCH))
        return sorted(batch_id for batch_id in written_ids if batch_id >= 0)

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch unless it already exists, and return whether it has rows. Empty batches write no files."""
        batch_folder = Folder(self.spark, self._folder_of(batch_id))
        if batch_folder.exists():
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
            return True
        writer = (
            conform_to_schema(df, self.schema)
            .withColumn(BATCH, F.lit(batch_id))
            .write.partitionBy(BATCH)
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        return batch_folder.exists()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        paths = [
            self._folder_of(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        schema = schemas.build_schema(self.schema, **{BATCH: schemas.LONG})
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before ``batch_id``, even if that batch has already been written."""
        return self.read(
            [written_id for written_id in self.batch_ids() if written_id < batch_id]
        )


class KeyedTable:
    """A merge-on-read table whose current row per key has the highest ``version``, with ties going to the latest batch.

    An upsert writes only its own rows, which must have unique keys, and readers deduplicate across batches.
    After every ``compact_after`` upserts the current rows are compacted into a snapshot, and readers skip
    all older batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[Column | str] = (),
        compact_after: int = 100,
    ):
        self.path = path
        self.key = key
        self.version = version
        self.compact_after = compact_after
        self.changes = BatchLog(spark, f"{path}/changes", schema)
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema)

    def batch_ids(self) -> list[int]:
        """Return the batch IDs that make up the current state: the latest snapshot, if any, and later changes."""
        snapshot_ids, change_ids = self._live_batches()
        return snapshot_ids + change_ids

    def _live_batches(self, before: int | None = None) -> tuple[list[int], list[int]]:
        snapshot_ids, change_ids = (
            [
                batch_id
                for batch_id in log.batch_ids()
                if before is None or batch_id < before
            ]
            for log in (self.snapshots, self.changes)
        )
        latest_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids[-1:], [
            batch_id for batch_id in change_ids if batch_id > latest_snapshot_id
        ]

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Merge a batch into the table, and return whether the batch has rows."""
        if not self.changes.append(df, batch_id):
            return False
        if len(self._live_batches()[1]) >= self.compact_after:
            self.snapshots.append(self.read(before=batch_id + 1), batch_id)
        return True

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, or those that were current ``before`` the given batch ID.

        ``only`` filters the rows before deduplication to reduce the shuffle. If it drops a key's
        current row, it must also drop that key's older rows.
        """
        snapshot_ids, change_ids = self._live_batches(before)
        df = self.changes.read(change_ids)
        if snapshot_ids:
            df = df.unionByName(self.snapshots.read(snapshot_ids))
        if only:
            df = only(df)
        if len(snapshot_ids + change_ids) > 1:
            df = latest_per_key(df, self.key, [*self.version, BATCH])
        return df.select(*self.changes.schema.names)
