"""Backlog alerts for each run's main topic: raised when consumer lag builds up and cleared when it recovers."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.operators.backlog import RECOVERED_FRACTION, RECOVERED_MESSAGES
from zonepulse.parallel.shipping import register_pickle_by_value
from zonepulse.schemas import DOUBLE, LONG
from zonepulse.sources.batch_tables import KeyedTable
from zonepulse.streaming.runner import start_foreach_batch

register_pickle_by_value(__name__)

ALERT = schemas.build_schema(
    run_id=LONG,
    raised_at_s=DOUBLE,
    cleared_at_s=DOUBLE,
    peak_lag=LONG,
    peak_at_s=DOUBLE,
)

_BLOCK_S = 600
_ALERTS_PER_BATCH = 10_000


class BacklogAlerts:
    """Raises an alert when ``lag_main`` reaches ``raise_at``, and clears it at 5% of its peak or 1 message.

    An alert is upserted into the table when it is raised, reaches a new peak or clears. Each run's samples
    must arrive in time order. They are split into time blocks and pruned in parallel to those that can change
    an alert's state. Alerts fully contained in a block are detected in a separate group, keyed by ``lane``.
    The run-level group holds only the block boundary samples, which are sorted and scanned in constant memory.

    Every micro-batch writes all alerts that are still open, and the next one reads them as its initial state.
    """

    def __init__(self, spark: SparkSession, target: str, raise_at: int = 20):
        self._checkpoint = f"{target}/checkpoint"
        self._raise_at = raise_at
        self.table = KeyedTable(
            spark, f"{target}/alerts", ALERT, ["run_id", "raised_at_s"]
        )

    def start(self, samples: DataFrame, trigger: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            samples, self._follow, self.table, self._checkpoint, trigger
        )

    def _follow(self, samples: DataFrame, batch_id: int) -> None:
        raise_at = self._raise_at
        changelog = self.table.changes
        lags = samples.select(
            "run_id",
            F.floor(F.col("t_rel") / _BLOCK_S).alias("block"),
            "t_rel",
            "lag_main",
        )
        candidates = lags.groupBy("run_id", "block").applyInArrow(
            lambda block: _prune_block(block, raise_at),
            schemas.build_schema(lags.schema, lane=LONG),
        )
        previous_alerts = changelog.read(
            [logged_id for logged_id in changelog.batch_ids() if logged_id < batch_id][
                -1:
            ]
        )
        # Carry each open alert into the run-level group as its peak sample, which precedes all new samples.
        open_peaks = previous_alerts.where(F.col("cleared_at_s").isNull()).select(
            "run_id",
            F.col("peak_at_s").alias("t_rel"),
            F.col("peak_lag").alias("lag_main"),
            "raised_at_s",
        )
        partitioned = candidates.unionByName(
            open_peaks, allowMissingColumns=True
        ).repartition("run_id", "lane")
        sorted_samples = partitioned.sortWithinPartitions(
            "run_id", "lane", F.isnull("raised_at_s"), "t_rel"
        )
        self.table.upsert(
            sorted_samples.mapInArrow(
                partial(_generate_alert_batches, raise_at=raise_at), ALERT
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return all alerts so far. ``cleared_at_s`` is null for open alerts."""
        return self.table.read()


def _should_clear_alert(lag: int, peak: float) -> bool:
    return lag <= max(RECOVERED_MESSAGES, RECOVERED_FRACTION * peak)


def _prune_block(block: pa.Table, raise_at: int) -> pa.Table:
    """Prune a block to its alert candidates. ``lane`` is the block ID for interior samples, null for boundary ones."""
    block = block.sort_by("t_rel")
    boundary, interior = find_alert_candidates(block["lag_main"].to_pylist(), raise_at)
    lane_ids = [None] * len(boundary) + [block["block"][0].as_py()] * len(interior)
    return block.take(pa.array(boundary + interior, pa.int64())).append_column(
        "lane", pa.array(lane_ids, pa.int64())
    )


def find_alert_candidates(
    lags: Sequence[int], raise_at: int
) -> tuple[list[int], list[int]]:
    """Return the indices of the lags that could raise an alert, set its peak or clear it, given any prior state.

    The result is ``(boundary, interior)``. Interior indices lie between two samples after which no alert can be open.

    All possible states are tracked at once: whether there may be no open alert (idle), and the range of possible
    peaks for an open one. Of consecutive candidates that only increase the peak, only the last is kept.
    """
    may_be_idle = True
    min_peak = raise_at
    max_peak = math.inf
    candidates = []
    idle_offsets = []
    prev_is_peak_only = False
    for index, lag in enumerate(lags):
        may_be_open = min_peak <= max_peak
        may_raise = may_be_idle and lag >= raise_at
        may_clear = may_be_open and _should_clear_alert(lag, max_peak)
        may_set_peak = may_be_open and lag > min_peak
        if may_raise or may_clear or may_set_peak:
            is_peak_only = not (may_raise or may_clear)
            if is_peak_only and prev_is_peak_only:
                candidates.pop()
            candidates.append(index)
            prev_is_peak_only = is_peak_only

        may_stay_open = may_be_open and not _should_clear_alert(lag, min_peak)
        peaks = (
            [max(min_peak, lag), min(max(max_peak, lag), lag / RECOVERED_FRACTION)]
            if may_stay_open
            else []
        )
        peaks += [lag] if may_raise else []
        min_peak = min(peaks, default=math.inf)
        max_peak = max(peaks, default=0)
        may_be_idle = may_clear or (may_be_idle and not may_raise)
        if not peaks:
            idle_offsets.append(len(candidates))
    start = min(idle_offsets, default=0)
    end = max(idle_offsets, default=0)
    return candidates[:start] + candidates[end:], candidates[start:end]


def _generate_alert_batches(
    batches: Iterator[pa.RecordBatch], raise_at: int
) -> Iterator[pa.RecordBatch]:
    groups = groupby(
        (sample for batch in batches for sample in batch.to_pylist()),
        itemgetter("run_id", "lane"),
    )
    alerts = (
        alert for _, samples in groups for alert in _detect_alerts(samples, raise_at)
    )
    while chunk := list(islice(alerts, _ALERTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(ALERT))


def _detect_alerts(samples: Iterable[dict], raise_at: int) -> Iterator[dict]:
    alert = None
    for sample in samples:
        time = sample["t_rel"]
        lag = sample["lag_main"]
        prev_raised_at = sample["raised_at_s"]
        if alert is None:
            if lag >= raise_at or prev_raised_at is not None:
                raised_at = time if prev_raised_at is None else prev_raised_at
                alert = {
                    "run_id": sample["run_id"],
                    "raised_at_s": raised_at,
                    "peak_lag": lag,
                    "peak_at_s": time,
                }
        elif lag > alert["peak_lag"]:
            alert |= {"peak_lag": lag, "peak_at_s": time}
        elif _should_clear_alert(lag, alert["peak_lag"]):
            yield alert | {"cleared_at_s": time}
            alert = None
    if alert:
        yield alert
