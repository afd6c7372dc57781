"""Detect slowdowns and backlog spikes, and classify their likely root cause.

Events, requests and offset polls are aggregated into time slots per run. A slot is degraded if the main-topic
backlog or the mean first-attempt response time is high, and nearby degraded slots are sessionized into an
incident. The first rule that matches the incident's metrics determines the cause:

``traffic_spike``
    Requests arrived at several times the run's nominal rate.
``failing_service``
    Many calls failed with service-side errors. Rejections of invalid requests do not count.
``cold_cache``
    The hit rate was well below the run's warm hit rate, and the run has at least the median number of consumers.
``too_few_consumers``
    The run has fewer consumers than the median, or normal traffic on a warm cache saturated them.
``unexplained``
    No rule matched, for example when one consumer pauses in an otherwise idle run.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    HIT,
    MISS_OK,
    count_outcome,
    has_turnaround,
    is_success,
    is_recovery,
    measured_latency,
)
from zonepulse.functions.numbers import safe_divide
from zonepulse.functions.requests import DLQ_TOPIC, MAIN_TOPIC, RETRY_TOPIC, on_topic
from zonepulse.functions.times import epoch_seconds
from zonepulse.operators.offsets import main_backlog
from zonepulse.operators.requests import STATUS_REJECTED
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.running import count, previous, with_running_aggregates
from zonepulse.workspace import materialize

TRAFFIC_SPIKE = "traffic_spike"
FAILING_SERVICE = "failing_service"
COLD_CACHE = "cold_cache"
TOO_FEW_CONSUMERS = "too_few_consumers"
UNEXPLAINED = "unexplained"


@dataclass(frozen=True)
class DiagnosisRules:
    """Thresholds for flagging degraded slots, splitting them into incidents and classifying the cause."""

    slot_s: int = 5
    high_backlog: int = 20
    slow_answer_s: float = 3.0
    calm_slots: int = 2
    spike_ratio: float = 2.5
    failing_share: float = 0.15
    warmer_by: float = 0.1
    # Latencies exclude the time a consumer spends between requests, so it saturates at a load well below 1.
    busy_load: float = 0.5


def diagnose_incidents(
    events: DataFrame,
    requests: DataFrame,
    offsets: DataFrame,
    runs: DataFrame,
    rules: DiagnosisRules = DiagnosisRules(),
) -> DataFrame:
    """Return one row per incident with its time range, severity, diagnostic metrics and ``cause``.

    ``arrival_ratio`` is the ratio of peak to nominal request rate, ``failure_share`` the fraction of failed
    calls, ``warm_hit_rate`` the hit rate in the run's last quarter, and ``load`` the utilization per consumer
    (processing seconds per second). Runs without settings fall back to their own mean rate and one consumer.
    """
    slots = materialize(
        _aggregate_slots(events, requests, offsets, rules.slot_s), "slots"
    )
    start_s = F.col("first_slot") * rules.slot_s
    end_s = (F.col("last_slot") + 1) * rules.slot_s
    baseline_rate = F.coalesce("rate_per_s", F.col("mean_arrivals") / rules.slot_s)
    incident_metrics = (
        _sessionize_incidents(slots, rules)
        .join(_compute_run_baselines(slots), "run_id")
        .join(
            runs.select("run_id", "scenario", "rate_per_s", "consumers"),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "scenario",
            F.timestamp_seconds(start_s).alias("started_at"),
            F.timestamp_seconds(end_s).alias("ended_at"),
            "peak_backlog",
            "slowest_answer_s",
            safe_divide(F.col("peak_arrivals") / rules.slot_s, baseline_rate).alias(
                "arrival_ratio"
            ),
            safe_divide("faults", F.col("faults") + F.col("misses")).alias(
                "failure_share"
            ),
            safe_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
            "warm_hit_rate",
            "consumers",
            (
                F.col("work_ms")
                / 1000
                / (end_s - start_s)
                / F.greatest("consumers", F.lit(1))
            ).alias("load"),
        )
    )
    median_consumers = runs.agg(F.percentile_approx("consumers", 0.5)).scalar()
    return incident_metrics.withColumn(
        "cause", _classify_cause(rules, median_consumers)
    )


def _classify_cause(rules: DiagnosisRules, median_consumers: Column) -> Column:
    is_underprovisioned = (F.col("consumers") < median_consumers).eqNullSafe(True)
    is_cache_cold = F.col("hit_rate") + rules.warmer_by <= F.col("warm_hit_rate")
    return (
        F.when(F.col("arrival_ratio") >= rules.spike_ratio, TRAFFIC_SPIKE)
        .when(F.col("failure_share") >= rules.failing_share, FAILING_SERVICE)
        .when(is_cache_cold & ~is_underprovisioned, COLD_CACHE)
        .when(
            is_underprovisioned | (F.col("load") >= rules.busy_load), TOO_FEW_CONSUMERS
        )
        .otherwise(UNEXPLAINED)
    )


def _aggregate_slots(
    events: DataFrame, requests: DataFrame, offsets: DataFrame, slot_s: int
) -> DataFrame:
    """Aggregate metrics per run and time slot. Responses are assigned to slots by request creation time."""

    def aggregate_by_slot(
        df: DataFrame, time_s: Column, **aggregates: Column
    ) -> DataFrame:
        slot = F.floor(time_s / slot_s).alias("slot")
        return df.groupBy("run_id", slot).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    is_service_fault = on_topic(RETRY_TOPIC, DLQ_TOPIC) & ~F.col(
        "last_error.status_code"
    ).eqNullSafe(STATUS_REJECTED)
    metric_dfs = [
        aggregate_by_slot(
            events.filter(is_success() & has_turnaround()),
            F.col("created_at"),
            hits=count_outcome(HIT),
            misses=count_outcome(MISS_OK),
            work_ms=F.sum(measured_latency()),
            answer_s=F.avg(F.when(~is_recovery(), F.col("ts") - F.col("created_at"))),
        ),
        aggregate_by_slot(
            requests,
            epoch_seconds("arrived_at"),
            arrivals=F.count_if(on_topic(MAIN_TOPIC)),
            faults=F.count_if(is_service_fault),
        ),
        aggregate_by_slot(
            main_backlog(offsets), epoch_seconds("sampled_at"), backlog=F.max("lag")
        ),
    ]
    merged = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metric_cols = merged.drop("run_id", "slot").columns
    return (
        merged.groupBy("run_id", "slot")
        .agg(*[F.max(name).alias(name) for name in metric_cols])
        .fillna(0)
    )


def _sessionize_incidents(slots: DataFrame, rules: DiagnosisRules) -> DataFrame:
    degraded_slots = slots.filter(
        (F.col("backlog") >= rules.high_backlog)
        | (F.col("answer_s") >= rules.slow_answer_s)
    )
    hot_groups = HotGroups.find(degraded_slots, BY_RUN)
    with_previous = with_running_aggregates(
        degraded_slots, BY_RUN, ["slot"], hot_groups, slot_before=previous("slot")
    )
    is_new_incident = F.col("slot") - F.col("slot_before") > rules.calm_slots
    return (
        with_running_aggregates(
            with_previous, BY_RUN, ["slot"], hot_groups, incident=count(is_new_incident)
        )
        .groupBy("run_id", "incident")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.max("backlog").alias("peak_backlog"),
            F.max("answer_s").alias("slowest_answer_s"),
            F.max("arrivals").alias("peak_arrivals"),
            *[
                F.sum(name).alias(name)
                for name in ("arrivals", "faults", "hits", "misses", "work_ms")
            ],
        )
    )


def _compute_run_baselines(slots: DataFrame) -> DataFrame:
    """Compute each run's mean arrivals per active slot and its hit rate in the last quarter of its active period."""
    active_slot = F.when(F.col("arrivals") > 0, F.col("slot"))
    cutoffs = slots.groupBy("run_id").agg(
        ((F.min(active_slot) + 3 * F.max(active_slot)) / 4).alias("late_from")
    )

    def sum_last_quarter(name: str) -> Column:
        return F.sum(F.when(F.col("slot") >= F.floor("late_from"), F.col(name)))

    return (
        look_up(slots, cutoffs, BY_RUN, ["slot"])
        .groupBy("run_id")
        .agg(
            safe_divide(F.sum("arrivals"), F.count(active_slot)).alias("mean_arrivals"),
            safe_divide(
                sum_last_quarter("hits"),
                sum_last_quarter("hits") + sum_last_quarter("misses"),
            ).alias("warm_hit_rate"),
        )
    )
