"""Match the request stream against the event stream to find requests that miss their deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.functions.events import has_id, is_final
from zonepulse.functions.requests import MAIN_TOPIC, on_topic
from zonepulse.functions.times import epoch_seconds
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.running import running_last, with_running_aggregates
from zonepulse.schemas import DOUBLE, LONG, STRING
from zonepulse.sources.batch_tables import BATCH, BatchLog, KeyedTable
from zonepulse.streaming.runner import start_foreach_batch

OVERDUE = "overdue"

_REQUEST_KEY = ["run_id", "id"]

# Each row is either a message (msg_id) or a final event (seq, outcome). The time is in epoch seconds.
_OBSERVATION = schemas.build_schema(
    run_id=LONG, id=STRING, time=DOUBLE, msg_id=LONG, seq=LONG, outcome=STRING
)
_STATE = schemas.build_schema(
    msg_id=LONG, run_id=LONG, id=STRING, outcome=STRING, event_seq=LONG, event_ts=DOUBLE
)


class CompletionTracker:
    """Tracks each main-topic message's first final event within ``deadline_s`` of arrival, or marks it ``overdue``.

    Either side may arrive first and be arbitrarily late, which rules out a watermarked join. Instead, both are
    logged, and each micro-batch is matched against the logged rows for its request keys and time range.
    Only batches that overlap that range are read; after a restart, one scan rebuilds their time ranges.
    When several states are written for a message, the one with the earliest event takes precedence.
    """

    def __init__(self, spark: SparkSession, target: str, deadline_s: float = 60):
        self._checkpoint = f"{target}/checkpoint"
        self._deadline_s = deadline_s
        self._sightings = BatchLog(spark, f"{target}/sightings", _OBSERVATION)
        self._spans: dict[int, tuple[float, float]] = {}
        earliest_event_order = [-F.col("event_ts"), -F.col("event_seq")]
        self.table = KeyedTable(
            spark, f"{target}/states", _STATE, ["msg_id"], earliest_event_order
        )

    def start(
        self, requests: DataFrame, events: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        messages = requests.filter(on_topic(MAIN_TOPIC) & has_id()).select(
            *_REQUEST_KEY, epoch_seconds("arrived_at").alias("time"), "msg_id"
        )
        final_events = events.filter(is_final() & has_id()).select(
            *_REQUEST_KEY, F.col("ts").alias("time"), "seq", "outcome"
        )
        observations = messages.unionByName(
            final_events, allowMissingColumns=True
        ).dropna(subset="time")
        return start_foreach_batch(
            observations, self._match, self._sightings, self._checkpoint, trigger
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._sightings.append(batch_df, batch_id):
            return
        # In descending time order, the last event preceding a message is the first one at or after its arrival.
        sort_keys = {
            "countdown": -F.col("time"),
            "is_message": F.col("msg_id").isNotNull(),
            "tie": -F.coalesce("seq", "msg_id"),
        }
        event_struct = F.when(~F.col("is_message"), F.struct("time", "seq", "outcome"))
        timeline = self._with_related_history(batch_id).withColumns(sort_keys)
        matched = with_running_aggregates(
            timeline, _REQUEST_KEY, list(sort_keys), match=running_last(event_struct)
        ).filter("is_message")
        on_time_event = F.when(
            F.col("match.time") <= F.col("time") + self._deadline_s, F.col("match")
        )
        states = matched.withColumns(
            {
                "outcome": F.coalesce(on_time_event["outcome"], F.lit(OVERDUE)),
                "event_seq": on_time_event["seq"],
                "event_ts": on_time_event["time"],
            }
        )
        self.table.upsert(states, batch_id)

    def _with_related_history(self, batch_id: int) -> DataFrame:
        batch_df = self._sightings.read([batch_id])
        if self._sightings.batch_ids()[0] == batch_id:
            return batch_df
        self._measure_new_batches()
        (min_time, max_time), margin_s = self._spans[batch_id], self._deadline_s + 1
        start = min_time - margin_s
        end = max_time + margin_s
        overlapping_ids = [
            logged_id
            for logged_id, (low, high) in self._spans.items()
            if logged_id < batch_id and low <= end and high >= start
        ]
        if not overlapping_ids:
            return batch_df
        history = self._sightings.read(overlapping_ids).filter(
            F.col("time").between(start, end)
        )
        return batch_df.unionByName(
            look_up(
                history,
                batch_df.select(_REQUEST_KEY).distinct(),
                _REQUEST_KEY,
                ["msg_id", "seq"],
            )
        )

    def _measure_new_batches(self) -> None:
        """Cache the min and max time of each logged batch whose range is not yet known."""
        new_batches = self._sightings.read(
            [
                batch_id
                for batch_id in self._sightings.batch_ids()
                if batch_id not in self._spans
            ]
        )
        time_ranges = new_batches.groupBy(BATCH).agg(F.min("time"), F.max("time"))
        self._spans |= {
            batch_id: (min_time, max_time)
            for batch_id, min_time, max_time in time_ranges.collect()
        }

    def read(self) -> DataFrame:
        """Return the current state of every message."""
        return self.table.read().drop("event_ts")
