"""Cache analysis: lookups, miss causes, and TTL and capacity simulations.

A computed answer is cached by run and key, and stays valid until its TTL expires. Hits do not refresh
the TTL. Requests are ordered by ``arrived_at``, then ``msg_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    HIT,
    MISS_OK,
    count_outcome,
    has_id,
    is_success,
    has_timestamp,
    outcome_is,
)
from zonepulse.functions.requests import (
    COMPARISON,
    DEFAULT_TTL_S,
    HISTOGRAM,
    MAIN_TOPIC,
    QUERY_PARAMETERS,
    effective_threshold,
    on_topic,
    query_type_is,
)
from zonepulse.functions.times import MICROS_PER_SECOND, epoch_seconds, to_micros
from zonepulse.operators.answers import confidence_profile, with_answers
from zonepulse.operators.requests import valid_main_requests
from zonepulse.parallel.expiry import count_cache_writes, with_cache_source
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import join_as_of, join_salted, look_up
from zonepulse.parallel.ordering import latest_per_key
from zonepulse.parallel.recency import compute_reuse_distances
from zonepulse.parallel.running import count, previous, with_running_aggregates, total
from zonepulse.schemas import DOUBLE, INT, LONG, STRING, build_schema
from zonepulse.workspace import materialize

CACHE_KEY = build_schema(
    run_id=LONG,
    query_type=STRING,
    zone_id=STRING,
    key_threshold=DOUBLE,
    key_zone_b=STRING,
    key_bins=INT,
)
KEY = tuple(CACHE_KEY.names)

SWEPT_TTLS_S = (10, 60, 300, 900, 3600)
SWEPT_CAPACITIES = (8, 32, 128, 512)


def with_cache_key(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Add the remaining ``KEY`` columns from the raw request parameters, without applying defaults.

    Parameters that do not apply to the query type are null. Histogram keys exclude the threshold unless
    ``strict`` is set, so a hit may return an answer computed for a different threshold.
    """
    return requests.withColumns(
        {
            # Adding zero normalizes -0.0 to 0.0, since some operators treat them as different keys.
            "key_threshold": F.when(
                F.lit(strict) | ~query_type_is(HISTOGRAM), F.col("confidence_min") + 0.0
            ),
            "key_zone_b": F.when(query_type_is(COMPARISON), F.col("zone_id_b")),
            "key_bins": F.when(query_type_is(HISTOGRAM), F.col("bins")),
        }
    )


def _logged_misses(
    requests: DataFrame, events: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the ``KEY`` and ``ts`` of each logged cache miss, with ``aggregates`` over its duplicate events.

    Events do not include the cache key, so it is taken from the request's first main-topic message.
    """
    keyed_requests = with_cache_key(requests.filter(on_topic(MAIN_TOPIC) & has_id()))
    first_messages = latest_per_key(
        keyed_requests, ["run_id", "id"], [-F.col("msg_id")]
    ).select(*KEY, "id")
    miss_events = events.filter(outcome_is(MISS_OK) & has_timestamp() & has_id())
    misses = miss_events.groupBy("run_id", "id", "ts").agg(*aggregates)
    return join_salted(
        misses, first_messages, HotGroups.find(miss_events, ["run_id", "id"]), ["ts"]
    ).drop("id")


def stored_answer_writes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Derive cache writes from the event log, returning the ``KEY``, ``written_ts`` and ``event_seq``."""
    # Among duplicate events, only the one with the highest seq can be the latest write.
    writes = _logged_misses(requests, events, F.max("seq").alias("event_seq"))
    return writes.select(*KEY, F.col("ts").alias("written_ts"), "event_seq")


def miss_causes(
    requests: DataFrame, events: DataFrame, ttl_s: float = DEFAULT_TTL_S
) -> DataFrame:
    """Aggregate logged misses and compute time by run and ``cause``, keeping the first of any duplicate events.

    The first miss for a key is ``first_use``. Later misses are classified by start time: before the previous
    write (``concurrent``), after its TTL (``expired``), or in between, when the entry must have been ``evicted``.
    """
    cost = F.greatest(F.min_by("latency_ms", "seq"), F.lit(0.0))
    misses = materialize(
        _logged_misses(
            requests, events, F.min("seq").alias("seq"), cost.alias("cost_ms")
        ),
        "misses",
    )
    age = F.col("ts") - F.col("stored_ts") - F.col("cost_ms") / 1000
    cause = (
        F.when(age.isNull(), "first_use")
        .when(age < 0, "concurrent")
        .when(age >= ttl_s, "expired")
    )
    return (
        with_running_aggregates(misses, KEY, ["ts", "seq"], stored_ts=previous("ts"))
        .groupBy("run_id", cause.otherwise("evicted").alias("cause"))
        .agg(F.count("*").alias("misses"), F.sum("cost_ms").alias("compute_ms"))
    )


def lookup_results(
    requests: DataFrame, writes: DataFrame, ttl_s: float = DEFAULT_TTL_S
) -> DataFrame:
    """Add ``found``, plus the ``event_seq`` and ``written_ts`` of the latest unexpired write as of arrival."""
    arrival_ts = epoch_seconds("arrived_at")
    matched = join_as_of(
        with_cache_key(requests),
        materialize(writes, "writes"),
        KEY,
        (arrival_ts, F.col("msg_id")),
        (F.col("written_ts"), F.col("event_seq")),
    )
    found = F.coalesce(arrival_ts < F.col("match.written_ts") + ttl_s, F.lit(False))
    write_cols = [
        F.when(found, F.col("match")[name]).alias(name)
        for name in ("event_seq", "written_ts")
    ]
    return matched.select(*requests.columns, found.alias("found"), *write_cols)


def label_repeats(
    requests: DataFrame,
    ttl_s: float = DEFAULT_TTL_S,
    strict: bool = False,
    time_col: str = "arrived_at",
    keep: Sequence[str] = ("msg_id", "run_id"),
) -> DataFrame:
    """Label valid requests as cache misses (``miss_ok``) or hits (``hit``), starting from an empty cache.

    Returns the ``keep`` columns, which must include ``msg_id``, followed by ``outcome``, ``source_msg_id``
    (the request that wrote the cache entry) and ``expires_at`` (when that entry expires).
    """
    if ttl_s <= 0:
        raise ValueError("ttl_s must be positive")
    labelled = with_cache_source(
        with_cache_key(requests, strict),
        KEY,
        time_col,
        "msg_id",
        to_micros(ttl_s),
        keep,
    )
    return labelled.select(
        *keep,
        F.when(F.col("source.msg_id") == F.col("msg_id"), MISS_OK)
        .otherwise(HIT)
        .alias("outcome"),
        F.col("source.msg_id").alias("source_msg_id"),
        F.timestamp_micros("source.expires_us").alias("expires_at"),
    )


def hot_request_keys(
    requests: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each run's most requested cache keys and their share of valid requests, for cache warming."""
    keyed_requests = with_cache_key(valid_main_requests(requests, zones))
    counts = (
        keyed_requests.groupBy(*KEY)
        .count()
        .toDF("run_id", *QUERY_PARAMETERS, "messages")
    )
    totals = counts.groupBy("run_id").agg(F.sum("messages").alias("run_messages"))
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc("messages"), *QUERY_PARAMETERS
    )
    share = (F.col("messages") / F.col("run_messages")).alias("share")
    return (
        counts.withColumn("key_rank", F.row_number().over(rank_window))
        .filter(F.col("key_rank") <= top_n)
        .join(totals, "run_id")
        .select("run_id", "key_rank", *QUERY_PARAMETERS, "messages", share)
    )


def ttl_sweep(
    requests: DataFrame, zones: DataFrame, ttls_s: Sequence[int] = SWEPT_TTLS_S
) -> DataFrame:
    """Simulate cache hits and misses for each run's valid requests under each TTL."""
    if min(ttls_s) <= 0:
        raise ValueError("every expiry time must be positive")
    keyed_requests = with_cache_key(valid_main_requests(requests, zones))
    hits = F.col("uses") - F.col("stores")
    return count_cache_writes(
        keyed_requests, KEY, "arrived_at", sorted(set(map(to_micros, ttls_s))), BY_RUN
    ).select(
        "run_id",
        (F.col("ttl_us") / MICROS_PER_SECOND).cast("int").alias("ttl_s"),
        hits.alias("hits"),
        F.col("stores").alias("misses"),
        F.col("keys").alias("distinct_keys"),
        (hits / F.col("uses")).alias("hit_rate"),
    )


def capacity_curve(
    requests: DataFrame, zones: DataFrame, capacities: Sequence[int] = SWEPT_CAPACITIES
) -> DataFrame:
    """Compute each run's hit rate for an LRU cache of each capacity, ignoring TTL."""
    keyed_requests = with_cache_key(valid_main_requests(requests, zones)).withColumn(
        "at", F.unix_micros("arrived_at")
    )
    sizes = sorted(set(capacities))
    hit_counts = [
        F.struct(
            F.lit(n).alias("capacity"), F.count_if(F.col("distance") < n).alias("hits")
        )
        for n in sizes
    ]
    return (
        compute_reuse_distances(keyed_requests, BY_RUN, KEY[1:], ["at", "msg_id"])
        .groupBy("run_id")
        .agg(F.count("*").alias("messages"), F.array(*hit_counts).alias("trials"))
        .select("run_id", "messages", F.inline("trials"))
        .select(
            "run_id",
            "capacity",
            "messages",
            "hits",
            (F.col("hits") / F.col("messages")).alias("hit_rate"),
        )
    )


def stale_histogram_hits(
    requests: DataFrame,
    buildings: DataFrame,
    zones: DataFrame,
    ttl_s: float = DEFAULT_TTL_S,
) -> DataFrame:
    """Find histogram requests served an answer for a different threshold because of a cache key collision.

    ``asked_total`` and ``served_total`` are the building counts of the requested and served histograms.
    """
    histograms = with_cache_key(
        valid_main_requests(requests.filter(query_type_is(HISTOGRAM)), zones)
    )
    with_source = with_cache_source(
        histograms.withColumn("asked_min", effective_threshold()),
        KEY,
        "arrived_at",
        "msg_id",
        to_micros(ttl_s),
        keep=["msg_id", "run_id", "zone_id", "asked_min"],
        carry=["asked_min"],
    )
    stale_hits = (
        with_source.withColumns(
            {
                "source_msg_id": F.col("source.msg_id"),
                "served_min": F.col("source.asked_min"),
            }
        )
        .filter(F.col("asked_min") != F.col("served_min"))
        .select(
            "msg_id", "run_id", "source_msg_id", "zone_id", "asked_min", "served_min"
        )
    )
    # Compute each total as a single-bin histogram request.
    single_bin_requests = (
        materialize(stale_hits, "stale")
        .withColumns(
            {
                "query_type": F.lit(HISTOGRAM),
                "bins": F.lit(1),
                "zone_id_b": F.lit(None).cast(STRING),
            }
        )
        .withColumn("confidence_min", F.explode(F.array("asked_min", "served_min")))
    )
    building_count = F.get("histogram", 0)["count"]
    totals = [
        F.max(
            F.when(F.col("confidence_min") == F.col(f"{prefix}_min"), building_count)
        ).alias(f"{prefix}_total")
        for prefix in ("asked", "served")
    ]
    return (
        with_answers(single_bin_requests, confidence_profile(buildings, zones))
        .groupBy(*stale_hits.columns)
        .agg(*totals)
    )


def warmup_curve(
    events: DataFrame, runs: DataFrame, block_size: int = 100
) -> DataFrame:
    """Compute per-block and cumulative hit rates of successful requests for each traffic distribution."""
    successes = events.filter(is_success() & has_timestamp()).select(
        "run_id", "ts", "seq", "outcome"
    )
    run_blocks = (
        with_running_aggregates(successes, BY_RUN, ["ts", "seq"], number=count())
        .groupBy(
            "run_id", F.floor((F.col("number") - 1) / block_size).alias("block_no")
        )
        .agg(F.count("*").alias("answered"), count_outcome(HIT).alias("hits"))
    )
    blocks = (
        look_up(run_blocks, runs.select("run_id", "dist"), BY_RUN, ["block_no"])
        .groupBy("dist", "block_no")
        .agg(
            F.count("*").alias("run_count"),
            F.sum("answered").alias("answered"),
            F.sum("hits").alias("hits"),
        )
    )
    running_totals = with_running_aggregates(
        materialize(blocks, "blocks"),
        ["dist"],
        ["block_no"],
        all_hits=total("hits"),
        all_answered=total("answered"),
    )
    return running_totals.select(
        *blocks.columns,
        (F.col("hits") / F.col("answered")).alias("hit_rate"),
        (F.col("all_hits") / F.col("all_answered")).alias("cumulative_hit_rate"),
    )
