"""Consumer lag and throughput from broker offset snapshots. A *poll* is one run's snapshot at a point in time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import BY_RUN
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.requests import (
    DLQ_TOPIC,
    MAIN_TOPIC,
    REQUEST_TOPICS,
    RETRY_TOPIC,
    on_topic,
)
from zonepulse.functions.times import seconds_between
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.running import (
    assign_streak_ids,
    previous,
    with_running_aggregates,
)
from zonepulse.workspace import materialize

POLL_KEY = ("run_id", "sampled_at")
PARTITION_KEY = ("run_id", "topic", "partition_no")

LAG_COLUMNS = {"lag_main": MAIN_TOPIC, "lag_retry": RETRY_TOPIC, "lag_dlq": DLQ_TOPIC}


def _waiting(produced: Column, consumed: Column) -> Column:
    # Lag is clamped to zero per topic, so a commit past one partition's end offset cancels out lag on another.
    return F.greatest(coalesce_zero(produced) - coalesce_zero(consumed), F.lit(0))


def topic_lag(offsets: DataFrame, topics: Sequence[str] = REQUEST_TOPICS) -> DataFrame:
    """Return the offsets, consumer lag and partition count of each topic at every poll.

    A topic missing from a poll gets zeros. A topic whose poll failed gets nulls and the ``poll_error``.
    """

    def build_topic_metrics(topic: str) -> Column:
        def topic_col(name: str) -> Column:
            return F.when(on_topic(topic), F.col(name))

        error = F.min(topic_col("poll_error"))
        produced = F.sum(topic_col("end_offset"))
        consumed = F.sum(topic_col("committed_offset"))
        metrics = {
            "end_offsets": coalesce_zero(produced),
            "committed": coalesce_zero(consumed),
            "consumer_lag": _waiting(produced, consumed),
            "partition_count": F.count(topic_col("partition_no")),
        }
        metric_cols = [
            F.when(error.isNull(), value).alias(name) for name, value in metrics.items()
        ]
        return F.struct(
            F.lit(topic).alias("topic"), *metric_cols, error.alias("poll_error")
        )

    return (
        offsets.groupBy(*POLL_KEY)
        .agg(F.array(*map(build_topic_metrics, topics)).alias("topics"))
        .select(*POLL_KEY, F.inline("topics"))
    )


def polled_lags(offsets: DataFrame) -> DataFrame:
    """Return the ``lag`` of each topic present in a poll, or null if polling that topic failed."""
    lag = F.when(
        F.count("poll_error") == 0,
        _waiting(F.sum("end_offset"), F.sum("committed_offset")),
    )
    return offsets.groupBy(*POLL_KEY, "topic").agg(lag.alias("lag"))


def main_backlog(offsets: DataFrame) -> DataFrame:
    """Return the ``lag`` at each successful poll of the main topic."""
    return (
        polled_lags(offsets.filter(on_topic(MAIN_TOPIC)))
        .drop("topic")
        .dropna(subset="lag")
    )


def backlog_series(offsets: DataFrame) -> DataFrame:
    """Return one row per poll with seconds since the run's first poll (``t_rel``), per-topic lag and ``lag_total``.

    Lag defaults to 0 for a topic that is missing or whose poll failed.
    """

    def sum_lag(*topics: str) -> Column:
        return coalesce_zero(F.sum(F.when(on_topic(*topics), F.col("lag"))))

    lags = [sum_lag(topic).alias(name) for name, topic in LAG_COLUMNS.items()]
    lag_total = sum_lag(*REQUEST_TOPICS).alias("lag_total")
    polls = materialize(
        polled_lags(offsets).groupBy(*POLL_KEY).agg(*lags, lag_total), "polls"
    )
    first_polls = polls.groupBy("run_id").agg(F.min("sampled_at").alias("first_poll"))
    t_rel = seconds_between("first_poll", "sampled_at").alias("t_rel")
    return look_up(polls, first_polls, BY_RUN, ["sampled_at"]).select(
        *POLL_KEY, t_rel, *LAG_COLUMNS, "lag_total"
    )


def _valid_partition_offsets(offsets: DataFrame) -> DataFrame:
    """Return successfully polled partition offsets, treating a missing committed offset as 0."""
    return (
        offsets.dropna(subset=["partition_no", "end_offset"])
        .filter(F.col("poll_error").isNull())
        .select(
            *PARTITION_KEY,
            "sampled_at",
            F.col("end_offset").alias("produced"),
            coalesce_zero("committed_offset").alias("consumed"),
        )
    )


def topic_flow_rates(offsets: DataFrame) -> DataFrame:
    """Compute produced and consumed message counts and rates per topic since each partition's previous sample.

    Negative offset deltas are clamped to zero.
    """
    offset_cols = ("produced", "consumed")
    with_previous = with_running_aggregates(
        _valid_partition_offsets(offsets),
        PARTITION_KEY,
        ["sampled_at"],
        before=previous(F.struct("sampled_at", *offset_cols)),
    )
    deltas = {
        name: F.greatest(F.col(name) - F.col("before")[name], F.lit(0))
        for name in offset_cols
    }
    elapsed_s = seconds_between("before.sampled_at", "sampled_at")
    return (
        with_previous.filter(F.col("before").isNotNull())
        .groupBy("run_id", "topic", "sampled_at")
        .agg(
            *[F.sum(delta).alias(name) for name, delta in deltas.items()],
            *[
                F.sum(delta / elapsed_s).alias(f"{name}_per_s")
                for name, delta in deltas.items()
            ],
        )
    )


def stalled_partitions(offsets: DataFrame, min_seconds: float = 10) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a partition had lag and an unchanged committed offset."""
    samples = _valid_partition_offsets(offsets).withColumn(
        "waiting", F.col("produced") - F.col("consumed")
    )
    has_lag = F.col("waiting") > 0
    latest_samples = samples.groupBy(*PARTITION_KEY).agg(
        F.max("sampled_at").alias("last_reading")
    )
    return (
        assign_streak_ids(
            samples, PARTITION_KEY, ["sampled_at"], F.when(has_lag, F.col("consumed"))
        )
        .filter(has_lag)
        .groupBy(*PARTITION_KEY, "streak")
        .agg(
            F.min("sampled_at").alias("stalled_from"),
            F.max("sampled_at").alias("stalled_until"),
            F.count("*").alias("readings"),
            F.max("waiting").alias("max_waiting"),
        )
        .filter(seconds_between("stalled_from", "stalled_until") >= min_seconds)
        .join(latest_samples, list(PARTITION_KEY))
        .withColumn("still_open", F.col("stalled_until") == F.col("last_reading"))
        .drop("streak", "last_reading")
    )
