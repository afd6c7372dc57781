"""Update per-run statistics incrementally from the event stream, without rereading the log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.functions.events import (
    DLQ,
    HIT,
    MISS_OK,
    RETRY,
    count_outcome,
    has_id,
    is_recovery,
    outcome_is,
)
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.operators.run_stats import recovery_rate_pct
from zonepulse.sources.batch_tables import KeyedTable
from zonepulse.streaming.runner import (
    first_batch_timestamp,
    use_large_state_store,
    last_batch_timestamp,
    with_batch_timestamp,
    start_foreach_batch,
)
from zonepulse.workspace import materialize

_EVENT_COUNTS = ("total_events", "ok_events", "retry_events")
_REQUEST_COUNTS = ("unique_requests", "dlq_count", "recovered_count", "troubled_count")


class RunCounters:
    """Maintains exact event, request, dead-letter and recovery counts per run. Late events are never dropped.

    A single streaming aggregation keeps one row per run, with its event counts, and one row per request, with
    the micro-batch in which it was first seen, retried, recovered or dead-lettered. Each batch's request count
    deltas are derived from the rows it updated.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._checkpoint = f"{target}/checkpoint"
        schema = schemas.build_schema(
            **dict.fromkeys(("run_id", *_EVENT_COUNTS, *_REQUEST_COUNTS), schemas.LONG)
        )
        self.table = KeyedTable(spark, f"{target}/counters", schema, ["run_id"])

    def start(self, events: DataFrame, trigger: str | None = None) -> StreamingQuery:
        def flag_if_new(first_seen_at: Column) -> Column:
            return first_seen_at.eqNullSafe(last_batch_timestamp()).cast("int")

        dlq_at = first_batch_timestamp(outcome_is(DLQ))
        recovered_at = first_batch_timestamp(is_recovery())
        recovered_and_dlq_at = F.when(
            dlq_at.isNotNull() & recovered_at.isNotNull(),
            F.greatest(dlq_at, recovered_at),
        )
        updates = (
            with_batch_timestamp(events)
            .withColumn("is_run", F.explode(F.lit([True, False])))
            .groupBy(
                "run_id",
                "is_run",
                F.when(~F.col("is_run"), F.col("id")).alias("request"),
            )
            .agg(
                F.count("*").alias("total_events"),
                count_outcome(HIT, MISS_OK).alias("ok_events"),
                count_outcome(RETRY).alias("retry_events"),
                flag_if_new(first_batch_timestamp(has_id())).alias("unique_requests"),
                flag_if_new(dlq_at).alias("dlq_count"),
                (flag_if_new(recovered_at) - flag_if_new(recovered_and_dlq_at)).alias(
                    "recovered_count"
                ),
                flag_if_new(
                    first_batch_timestamp(outcome_is(RETRY) | is_recovery())
                ).alias("troubled_count"),
            )
        )
        with use_large_state_store(events.sparkSession):
            return start_foreach_batch(
                updates.drop("request"),
                self._update,
                self.table,
                self._checkpoint,
                trigger,
            )

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        is_run = F.col("is_run")
        changes = updates.groupBy("run_id").agg(
            *[F.max(F.when(is_run, F.col(name))).alias(name) for name in _EVENT_COUNTS],
            *[
                F.sum(F.when(~is_run, F.col(name))).alias(name)
                for name in _REQUEST_COUNTS
            ],
        )
        self.table.upsert(
            self._add_earlier(changes, batch_id) if self.table.batch_ids() else changes,
            batch_id,
        )

    def _add_earlier(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Add the request count deltas to the previous totals. Only the changed runs are looked up."""
        changes = materialize(changes, "changes")
        stored = self.table.read(
            before=batch_id, only=lambda runs: runs.join(changes, "run_id", "left_semi")
        )
        previous_totals = stored.select(
            "run_id", F.struct(*_REQUEST_COUNTS).alias("earlier")
        )
        totals = {
            name: F.col(name) + coalesce_zero(F.col("earlier")[name])
            for name in _REQUEST_COUNTS
        }
        return changes.join(previous_totals, "run_id", "left").withColumns(totals)

    def read(self) -> DataFrame:
        """Return the current statistics for every run."""
        return (
            self.table.read()
            .withColumn("recovery_rate_pct", recovery_rate_pct())
            .drop("troubled_count")
        )
