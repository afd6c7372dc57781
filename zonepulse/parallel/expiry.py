"""TTL cache simulation: determine which rows of a key write a value and which reuse an unexpired one.

A key's first row writes to the cache. The next write is the first row at or after that entry's expiry, and so
on, forming a chain. Whether a row writes depends on the previous *write*, so neither ``lag`` nor session or
tumbling windows can express it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.parallel.hot_groups import SLICE, HotGroups
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.shipping import register_pickle_by_value
from zonepulse.workspace import materialize

register_pickle_by_value(__name__)

# Sentinel earlier than any timestamp, used as the expiry of a key that has no cached value yet.
_MIN_TIMESTAMP_US = -(2**62)


def with_cache_source(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreaker: str,
    ttl_us: int,
    keep: Sequence[str],
    carry: Sequence[str] = (),
    request_start_col: str | None = None,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Return each row's ``keep`` columns and its ``source``, the row that wrote the cached value it uses.

    ``source`` holds that row's ``tiebreaker`` and ``carry`` columns and ``expires_us``, in epoch microseconds.
    A row that writes is its own source. Rows are ordered by the timestamp ``time_col``, then ``tiebreaker``.

    If ``request_start_col`` is given, a row writes only if no entry has been valid since that timestamp, and
    never if it is null. A row that neither hits nor writes the cache has a null source.
    """
    hot = HotGroups.find(df, key) if hot is None else hot
    time_us = F.unix_micros(time_col)
    timed = df.withColumns(
        {
            "_at": time_us,
            "_since": F.unix_micros(request_start_col or time_col),
            "expires_us": time_us + ttl_us,
        }
    )
    source_cols = [tiebreaker, "expires_us", *carry]
    labelled = _scan_cache_sources(
        timed.filter(~hot.holds_row()), key, [tiebreaker], keep, source_cols
    )
    if not hot:
        return labelled

    # For hot keys, find the few writes first and join them back to the rows. Each TTL-length period has at
    # most one write, and a row's source is in either its own period or the previous one.
    hot_rows = timed.filter(hot.holds_row())
    writes = _find_hot_key_writes(
        hot_rows.dropna(subset="_since"),
        key,
        source_cols,
        hot,
        may_be_late=request_start_col is not None,
    )
    covered_periods = F.explode(F.array("_period", F.col("_period") + 1)).alias(
        "_period"
    )
    candidates = writes.select(
        *key, covered_periods, F.struct(*source_cols).alias("offer")
    ).groupBy(*key, "_period")
    candidates = materialize(
        candidates.agg(F.collect_list("offer").alias("_offers")), "stores"
    )
    joined = look_up(
        hot_rows.withColumn("_period", _ttl_period()),
        candidates,
        [*key, "_period"],
        [tiebreaker],
        "left",
    )

    def is_valid_source(candidate: Column) -> Column:
        already_written = F.struct(
            candidate["expires_us"], candidate[tiebreaker]
        ) <= F.struct("expires_us", tiebreaker)
        return already_written & (F.col("_at") < candidate["expires_us"])

    return labelled.unionByName(
        joined.select(
            *keep, F.get(F.filter("_offers", is_valid_source), 0).alias("source")
        )
    )


def _find_hot_key_writes(
    df: DataFrame,
    key: Sequence[str],
    source_cols: Sequence[str],
    hot: HotGroups,
    may_be_late: bool,
) -> DataFrame:
    """Return the cache writes of hot keys. ``may_be_late`` means a request can start before its row's timestamp.

    If the chain then includes a request that started before the previous entry expired, all requests that
    span that expiry are dropped and the chain is recomputed.
    """

    def deduplicate(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        value_cols = [
            name for name in (*source_cols, "_since") if name not in extra_keys
        ]
        return candidates.groupBy(*key, *extra_keys).agg(
            *[F.min_by(name, source_cols[0]).alias(name) for name in value_cols]
        )

    candidates = materialize(deduplicate(df, "_at", "_since"), "instants")
    if not may_be_late:
        return _find_write_timestamps(candidates, key, hot)
    previous_expiry = F.lag("expires_us").over(Window.partitionBy(*key).orderBy("_at"))
    spans_expiry = (F.col("_since") < F.col("_expiry")) & (
        F.col("_expiry") <= F.col("_at")
    )
    while True:
        writes = materialize(
            _find_write_timestamps(deduplicate(candidates, "_at"), key, hot), "stores"
        )
        invalid_writes = writes.withColumn("_expiry", previous_expiry).filter(
            spans_expiry
        )
        first_conflicts = invalid_writes.groupBy(*key).agg(
            F.min("_expiry").alias("_expiry")
        )
        if first_conflicts.isEmpty():
            return writes
        joined = look_up(candidates, first_conflicts, key, ["_at"], "left")
        candidates = materialize(
            joined.filter(~spans_expiry.eqNullSafe(True)).drop("_expiry"), "instants"
        )


def count_cache_writes(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    ttls_us: Sequence[int],
    by: Sequence[str],
) -> DataFrame:
    """Count ``uses`` (rows), distinct ``keys`` and ``stores`` (writes) per ``by`` (part of the key) and ``ttl_us``.

    The rows are shuffled and sorted once for all the TTLs.
    """
    metric_cols = ("uses", "keys", "stores")

    def count_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expiries = dict.fromkeys(ttls_us, 0)
        for batch in batches:
            is_first, time_us = np.asarray(batch["_is_first"]), np.asarray(batch["_at"])
            key_starts, ones = np.union1d([0], np.flatnonzero(is_first)), np.ones_like(
                is_first
            )
            for ttl in ttls_us:
                is_write, expiries[ttl] = _mark_cache_writes(
                    is_first, time_us, time_us + ttl, expiries[ttl]
                )
                counts = [
                    np.add.reduceat(flags, key_starts, dtype=np.int64)
                    for flags in (ones, is_first, is_write)
                ]
                groups = [batch[name].take(key_starts) for name in by]
                yield pa.record_batch(
                    [*groups, np.full(len(key_starts), ttl), *counts],
                    [*by, "ttl_us", *metric_cols],
                )

    hot = HotGroups.find(df, key)
    timed = df.withColumn("_at", F.unix_micros(time_col))
    output_schema = schemas.build_schema(
        schemas.select_fields(df.schema, *by),
        **dict.fromkeys(("ttl_us", *metric_cols), schemas.LONG),
    )
    counts = _partition_and_sort(
        timed.filter(~hot.holds_row()), key, [], by
    ).mapInArrow(count_sorted_batches, output_schema)
    if hot:
        timestamps = (
            timed.filter(hot.holds_row())
            .groupBy(*key, "_at")
            .agg(F.count("*").alias("uses"))
        )
        timestamps = materialize(timestamps, "instants")
        exploded_ttls = F.explode(F.lit(list(ttls_us)).cast("array<long>"))
        candidates = timestamps.withColumn("ttl_us", exploded_ttls).withColumn(
            "expires_us", F.col("_at") + F.col("ttl_us")
        )
        writes = _find_write_timestamps(candidates, [*key, "ttl_us"], hot).select(
            *by, "ttl_us", F.lit(1).alias("stores")
        )
        key_counts = timestamps.groupBy(*key).agg(
            F.sum("uses").alias("uses"), F.lit(1).alias("keys")
        )
        for partial_counts in (
            writes,
            key_counts.select(*by, "uses", "keys", exploded_ttls.alias("ttl_us")),
        ):
            counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    return counts.groupBy(*by, "ttl_us").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def _partition_and_sort(
    df: DataFrame, key: Sequence[str], tiebreakers: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Partition by key and sort by time, replacing the key columns with a flag on each key's first row.

    The window order matches the final order, so Spark sorts only once. Leading with a hash speeds up that sort.
    """
    sort_cols = [*key, "_at", *tiebreakers]
    key_struct = F.struct(*key)
    previous_key = F.lag(key_struct).over(
        Window.partitionBy("_key_hash").orderBy(*sort_cols)
    )
    return (
        df.withColumn("_key_hash", F.xxhash64(*key))
        .withColumn("_is_first", ~key_struct.eqNullSafe(previous_key))
        .sortWithinPartitions("_key_hash", *sort_cols)
        .select(*dict.fromkeys([*keep, "_is_first", "_at"]))
    )


def _mark_cache_writes(
    is_first: np.ndarray, start_us: np.ndarray, expires_us: np.ndarray, expiry: int
) -> tuple[np.ndarray, int]:
    """Return a write mask for the sorted rows and the final expiry, starting from the given ``expiry``."""
    is_write = np.zeros(len(start_us), dtype=bool)
    for index, (is_new_key, start, end) in enumerate(
        zip(is_first.tolist(), start_us.tolist(), expires_us.tolist())
    ):
        if is_new_key:
            expiry = _MIN_TIMESTAMP_US
        if start >= expiry:
            is_write[index], expiry = True, end
    return is_write, expiry


def _scan_cache_sources(
    df: DataFrame,
    key: Sequence[str],
    tiebreakers: Sequence[str],
    keep: Sequence[str],
    source_cols: Sequence[str],
) -> DataFrame:
    """Return each row's ``keep`` columns and, as ``source``, the ``source_cols`` of the write valid at its time."""

    def attach_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expiry, current_source = _MIN_TIMESTAMP_US, None
        for batch in batches:
            is_first, time_us, expires_us = (
                np.asarray(batch[name]) for name in ("_is_first", "_at", "expires_us")
            )
            previous_expiry = expiry
            start_us = np.asarray(batch["_since"].fill_null(_MIN_TIMESTAMP_US - 1))
            is_write, expiry = _mark_cache_writes(
                is_first, start_us, expires_us, expiry
            )
            batch_sources = batch.select(source_cols).to_struct_array()
            # Index 0 holds the source carried over from the previous batch.
            candidates = pa.concat_arrays(
                [
                    batch_sources[:1] if current_source is None else current_source,
                    batch_sources,
                ]
            )
            expiries = np.append(
                previous_expiry, np.where(is_write, expires_us, _MIN_TIMESTAMP_US)
            )
            source_indices = np.maximum.accumulate(
                (is_write | is_first) * np.arange(1, len(batch) + 1)
            )
            current_source = candidates.take(source_indices[-1:])
            sources = candidates.take(
                pa.array(source_indices, mask=time_us >= expiries[source_indices])
            )
            yield batch.select(keep).append_column("source", sources)

    sorted_df = _partition_and_sort(
        df, key, tiebreakers, [*keep, *source_cols, "expires_us", "_since"]
    )
    output_template = sorted_df.select(*keep, F.struct(*source_cols).alias("source"))
    return sorted_df.mapInArrow(attach_sources, output_template.schema.toNullable())


def _ttl() -> Column:
    return F.col("expires_us") - F.col("_at")


def _ttl_period() -> Column:
    return F.call_function("div", F.col("_at") - F.pmod("_at", _ttl()), _ttl())


def _find_write_timestamps(
    timestamps: DataFrame, key: Sequence[str], hot: HotGroups
) -> DataFrame:
    """Find the chain of writes among each key's distinct timestamps, loading one band at a time per task.

    A band holds the timestamps whose phase (time modulo the TTL) falls in one range. An expiry has the same
    phase as its write, so the chain stays in a band until the band has no candidate left in the next period,
    and it can only enter a band at the first timestamp of a period. This allows three steps: compute the
    chain's exit for every entry point of each band, scan only the entry points to select those on the chain,
    and expand the selected ones within their bands.
    """
    with_phase = timestamps.withColumns(
        {"_period": _ttl_period(), "_phase": F.pmod("_at", _ttl()) / _ttl()}
    )
    bands = hot.slice(with_phase, ["_phase"]).drop("_phase")
    by_band = bands.groupBy(*key, SLICE)
    entry_points = by_band.applyInArrow(_entries_with_exit, bands.schema).withColumn(
        "_since", F.col("_at")
    )
    selected = _scan_cache_sources(
        entry_points, key, [], [*key, SLICE, "_at"], ["_at"]
    ).filter(F.col("source._at") == F.col("_at"))
    return by_band.cogroup(selected.groupBy(*key, SLICE)).applyInArrow(
        _expand_entries, bands.schema
    )


def _find_successors(band: pa.Table) -> np.ndarray:
    """Return the index of the next write for each sorted timestamp, or its own index if the chain exits the band."""
    time_us, expires_us, period = (
        band[name].to_numpy() for name in ("_at", "expires_us", "_period")
    )
    next_indices = np.minimum(np.searchsorted(time_us, expires_us), len(time_us) - 1)
    stays_in_band = (time_us[next_indices] >= expires_us) & (
        period[next_indices] == period + 1
    )
    return np.where(stays_in_band, next_indices, np.arange(len(time_us)))


def _entries_with_exit(band: pa.Table) -> pa.Table:
    band = band.sort_by("_at")
    exit_indices = _find_successors(band)
    while not np.array_equal(exit_indices, next_indices := exit_indices[exit_indices]):
        exit_indices = next_indices
    _, entry_indices = np.unique(band["_period"].to_numpy(), return_index=True)
    last_expiry = band["expires_us"].take(exit_indices[entry_indices])
    return band.take(entry_indices).set_column(
        band.schema.get_field_index("expires_us"), "expires_us", last_expiry
    )


def _expand_entries(band: pa.Table, taken: pa.Table) -> pa.Table:
    band = band.sort_by("_at")
    successors = _find_successors(band)
    is_write = np.zeros(len(band), dtype=bool)
    for index in np.searchsorted(band["_at"].to_numpy(), taken["_at"].to_numpy()):
        while not is_write[index]:
            is_write[index] = True
            index = successors[index]
    return band.filter(is_write)
