"""Helpers for building small test inputs from dicts and collecting results as Python values."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepulse.frames import with_api_names
from zonepulse.sources.tables import TABLES, stream_table

START = datetime(2024, 1, 1, tzinfo=UTC)
T0 = START.timestamp()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_building(
    latitude: float | None,
    longitude: float | None,
    area: float | None,
    confidence: float | None,
) -> dict:
    return {
        "latitude": latitude,
        "longitude": longitude,
        "area_in_meters": area,
        "confidence": confidence,
    }


def make_request(msg_id: int, offset_s: float = 0, **overrides: object) -> dict:
    """Build a valid count request on the main topic, with optional field overrides."""
    envelope = {
        "msg_id": msg_id,
        "run_id": 1,
        "topic": "queries.main",
        "arrived_at": at(offset_s),
    }
    query_fields = {
        "id": f"r{msg_id}",
        "query_type": "Q1",
        "zone_id": "Z1",
        "confidence_min": 0.0,
    }
    return (
        envelope
        | query_fields
        | {"retry_count": 0, "created_at": T0 + offset_s}
        | overrides
    )


def make_event(seq: int, offset_s: float = 0, **overrides: object) -> dict:
    """Build a metric event for a first-attempt cache hit, with optional field overrides."""
    attempt = {
        "id": f"r{seq}",
        "consumer_id": "c1",
        "tipo": "Q1",
        "zona": "Z1",
        "outcome": "hit",
    }
    timing = {
        "retry_count": 0,
        "retried": False,
        "latencia_ms": 1.0,
        "created_at": T0 + offset_s,
        "ts": T0 + offset_s,
    }
    return {"seq": seq, "run_id": 1} | attempt | timing | overrides


def make_window_write(write_seq: int, start_s: int = 0, **overrides: object) -> dict:
    bounds = {"window_start": at(start_s), "window_end": at(start_s + 60)}
    return (
        {"write_seq": write_seq, "run_id": 1, "batch_no": write_seq}
        | bounds
        | overrides
    )


def make_lag_samples(
    run_id: int, main_lags: Iterable[int], rest: Iterable[int] = (), first_t: int = 0
) -> list[dict]:
    """Build one backlog sample per second for a run; ``rest`` is the combined lag of the non-main topics."""
    other_lags = dict(enumerate(rest))
    return [
        {
            "run_id": run_id,
            "t_rel": float(first_t + n),
            "lag_main": lag,
            "lag_total": lag + other_lags.get(n, 0),
        }
        for n, lag in enumerate(main_lags)
    ]


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, table_or_schema: str | StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with API column names for an input table or explicit schema. Missing fields are null."""
    schema = (
        TABLES[table_or_schema] if isinstance(table_or_schema, str) else table_or_schema
    )
    return with_api_names(spark.createDataFrame(_to_arrow_table(rows, schema), schema))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect a dict mapping ``key_col`` to its row, or to ``value_col`` if given. Keys must be unique."""
    rows = collect_dicts(df)
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


class FileStreamSource:
    """A streaming input table that tests append to, one Parquet file at a time."""

    def __init__(self, spark: SparkSession, data_dir: Path, name: str):
        self._spark = spark
        self._data_dir = str(data_dir)
        self._name = name
        self._files = data_dir / f"{name}.parquet"
        self._files.mkdir(parents=True)

    def deliver(self, rows: Iterable[dict]) -> DataFrame:
        """Write the rows to a new file and return a streaming DataFrame over all files."""
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            _to_arrow_table(rows, TABLES[self._name]),
            self._files / f"{file_index}.parquet",
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_table(self._spark, self._data_dir, self._name)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before it, so the batch is replayed."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
