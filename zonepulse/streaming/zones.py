"""Streaming zone aggregations: running building totals and rankings of the most requested zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from zonepulse.operators.demand import top_zones, zone_traffic
from zonepulse.operators.zone_stats import (
    DEFAULT_THRESHOLDS,
    complete_totals,
    partial_totals,
)
from zonepulse.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from zonepulse.sources.batch_tables import KeyedTable
from zonepulse.streaming.runner import use_large_state_store, start_foreach_batch


class LiveZoneTotals:
    """Maintains each zone's building count, area and density per confidence threshold. State is one row per zone."""

    def __init__(
        self,
        zones: DataFrame,
        target: str,
        thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    ):
        self._zones = zones
        self._thresholds = thresholds
        self._checkpoint = f"{target}/checkpoint"
        schema = build_schema(
            zone_id=STRING,
            confidence_min=DOUBLE,
            n=LONG,
            n_measured=LONG,
            total_area=DOUBLE,
        )
        self.table = KeyedTable(
            zones.sparkSession,
            f"{target}/totals",
            schema,
            ["zone_id", "confidence_min"],
        )

    def start(self, buildings: DataFrame, trigger: str | None = None) -> StreamingQuery:
        totals = partial_totals(buildings, self._zones, self._thresholds)
        return start_foreach_batch(
            totals, self.table.upsert, self.table, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return the current zone statistics, with zeros for zones that have no buildings yet."""
        totals = complete_totals(self.table.read(), self._zones, self._thresholds)
        return totals.select(
            "zone_id", "confidence_min", "n", "density", "total_area", "avg_area"
        )


class LiveTopZones:
    """Maintains the ``top`` most requested zones per time window. Late events are never dropped.

    Each window's ranking is stored as a single row, so a zone that drops out of the ranking leaves no stale row.
    """

    def __init__(
        self, zones: DataFrame, target: str, top: int = 5, window_s: int = 300
    ):
        spark = zones.sparkSession
        self._zones = zones
        self._top = top
        self._window_s = window_s
        self._checkpoint = f"{target}/checkpoint"
        traffic_schema = build_schema(
            window_start=TIMESTAMP, zone_id=STRING, messages=LONG
        )
        self._traffic = KeyedTable(
            spark, f"{target}/traffic", traffic_schema, ["window_start", "zone_id"]
        )
        self._place = build_schema(
            zone_rank=INT, zone_id=STRING, zone_name=STRING, messages=LONG, share=DOUBLE
        )
        rankings_schema = build_schema(
            window_start=TIMESTAMP, ranking=ArrayType(self._place)
        )
        self.table = KeyedTable(
            spark, f"{target}/rankings", rankings_schema, ["window_start"]
        )

    def start(self, requests: DataFrame, trigger: str | None = None) -> StreamingQuery:
        traffic = zone_traffic(requests, self._zones, self._window_s)
        with use_large_state_store(requests.sparkSession):
            return start_foreach_batch(
                traffic, self._rerank, self._traffic, self._checkpoint, trigger
            )

    def _rerank(self, changed_counts: DataFrame, batch_id: int) -> None:
        if not self._traffic.upsert(changed_counts, batch_id):
            return
        changed_windows = (
            self._traffic.changes.read([batch_id]).select("window_start").distinct()
        )
        traffic = self._traffic.read(
            only=lambda counts: counts.join(
                changed_windows, "window_start", "left_semi"
            )
        )
        ranking = F.sort_array(F.collect_list(F.struct(*self._place.names))).alias(
            "ranking"
        )
        self.table.upsert(
            top_zones(traffic, self._zones, self._top)
            .groupBy("window_start")
            .agg(ranking),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current rankings, with one row per window and rank."""
        return self.table.read().select("window_start", F.inline("ranking"))
