"""Collision-free integer ids for byte strings, assigned with one distributed sort. Equal strings share an id."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize

# An id holds the range partition index in its high bits and a per-partition counter in this many low bits.
_RANGE_BITS = 32


def assign_content_ids(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Replace the binary ``content`` column with a long id column, ``name``. Ids match only if the bytes match.

    Rows are sorted by hash, then by content. Range partitioning on the hash and ``spread_by`` keeps the partition
    bounds small and distributes hot values across tasks. Each task numbers the distinct values in its partition,
    and a value that spans several partitions takes its id from the first.
    """
    hashed_df = rows.withColumn("hash", _sort_hash())
    sorted_df = hashed_df.repartitionByRange("hash", *spread_by).sortWithinPartitions(
        "hash", "content"
    )
    schema = StructType(list(hashed_df.schema.toNullable())).add("name", "long")
    ids_df = materialize(sorted_df.mapInArrow(_assign_partition_ids, schema), "names")
    aliases = materialize(_build_alias_mapping(ids_df), "aliases")
    joined_df = look_up(
        ids_df.drop("content", "hash"), aliases, ["name"], spread_by, "left"
    )
    return joined_df.withColumn("name", F.coalesce("first_name", "name")).drop(
        "first_name"
    )


def _sort_hash() -> Column:
    return F.xxhash64("content")


def _assign_partition_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign sequential ids to sorted values. Retain one copy of a value only if its hash is on a batch boundary."""
    last_id = TaskContext.get().partitionId() << _RANGE_BITS
    last_content = None
    for batch in filter(len, batches):
        contents = batch["content"]
        hashes = batch["hash"].to_numpy()
        differs_from_previous = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.concatenate(
            [[contents[0].as_py() != last_content], differs_from_previous]
        )
        ids = last_id + np.cumsum(is_new)
        last_id = ids[-1]
        last_content = contents[-1].as_py()
        is_boundary = is_new & np.isin(hashes, hashes[[0, -1]])
        boundary_contents = contents.take(
            pa.array(np.arange(len(batch)), mask=~is_boundary)
        )
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns))
            | {"content": boundary_contents, "name": ids}
        )


def _build_alias_mapping(ids_df: DataFrame) -> DataFrame:
    """Map each additional id (``name``) of a value to its canonical, smallest id (``first_name``)."""
    canonical_id = (
        F.min("name").over(Window.partitionBy("hash", "content")).alias("first_name")
    )
    return (
        ids_df.dropna(subset="content")
        .select("name", canonical_id)
        .filter("name != first_name")
    )
