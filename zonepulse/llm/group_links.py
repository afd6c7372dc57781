"""Connected components within groups under a pairwise predicate, without enumerating all pairs.

Pairs already known to be connected are skipped. A group of duplicates is therefore resolved by comparing one
central member with the rest, and tasks only emit edges that add connectivity.

A group too large for one task is hash-partitioned into blocks, and its most central members (the anchors) are
replicated to every block. Most members connect to the anchors and form the core component. Non-core members are
then compared with all others, one block pair at a time. No connection is missed, and the cost is proportional
to the group size times the number of non-core members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.arrays import iter_sorted_groups
from zonepulse.llm.steps import stored
from zonepulse.parallel.joins import look_up
from zonepulse.session import get_shuffle_partitions
from zonepulse.workspace import materialize

# Takes a row index and an array of candidate row indices, and returns the candidates that match the row.
Test = Callable[[int, np.ndarray], np.ndarray]
TestMaker = Callable[[pa.RecordBatch], Test]

BLOCK_BYTES = 4 << 20

_NUM_ANCHORS = 8
_ROW_OVERHEAD_BYTES = 256
_TILES_PER_BATCH = 1000
_TILE_KEY = ["group", "tile"]


@stored
def link_within_groups(
    members: DataFrame, make_test: TestMaker, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching pairs within each group.

    ``members`` is a materialized table with the long columns ``group``, ``id`` and ``centrality`` (higher means more
    expected matches), plus the binary columns that ``make_test`` uses to build the predicate for a task's rows.
    """
    payload_sizes = [
        F.length(name) for name, dtype in members.dtypes if dtype == "binary"
    ]
    weighted = members.withColumn(
        "weight",
        F.least(sum(payload_sizes, F.lit(_ROW_OVERHEAD_BYTES)), F.lit(block_bytes)),
    )
    block_counts = weighted.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"), "large-groups")
    tiled = look_up(weighted, large_groups, ["group"], ["id"], "left").withColumns(
        {"tile": _assign_block(F.coalesce("blocks", F.lit(1))), "label": F.col("id")}
    )
    if large_groups.isEmpty():
        return _labels_to_edges(_label_tiles(tiled, make_test))

    split = tiled.filter("blocks > 1")
    labels = materialize(
        _label_tiles(tiled.unionByName(_replicate_anchors(split)), make_test), "labels"
    )
    labelled = (
        split.drop("label")
        .join(labels, [*_TILE_KEY, "id"], "left")
        .withColumn("label", F.coalesce("label", "id"))
    )
    pair_tiles = _build_block_pair_tiles(materialize(labelled, "labelled"), block_bytes)
    return _labels_to_edges(labels.union(_label_tiles(pair_tiles, make_test)))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _labels_to_edges(labels: DataFrame) -> DataFrame:
    return labels.select(F.col("id").alias("a"), F.col("label").alias("b")).distinct()


def _replicate_anchors(members: DataFrame) -> DataFrame:
    """Replicate each group's most central members to every block except their own."""
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("centrality"), "id")
    )
    anchors = (
        members.withColumn("place", rank)
        .filter(F.col("place") <= _NUM_ANCHORS)
        .drop("place")
    )
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), F.col("tile")
    )
    return anchors.withColumn("tile", F.explode(other_blocks))


def _build_block_pair_tiles(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Reassign core and non-core members to separate blocks, and build a tile per block pair except core-core pairs."""
    components = labelled.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    layouts = components.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("core"),
        F.ceil(F.max("weight") / block_bytes).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer"),
    )
    with_layout = look_up(
        labelled, materialize(layouts.filter("outer > 0"), "layouts"), ["group"], ["id"]
    )
    in_core = F.col("label") == F.col("core")
    num_core_blocks = F.col("inner")
    num_outer_blocks = F.col("outer")
    block = F.when(
        in_core, num_outer_blocks + _assign_block(num_core_blocks)
    ).otherwise(_assign_block(num_outer_blocks))
    partners = F.sequence(
        F.lit(0),
        F.when(in_core, num_outer_blocks).otherwise(num_outer_blocks + num_core_blocks)
        - 1,
    )
    paired = with_layout.withColumn("own", block).withColumn(
        "other", F.explode(F.array_remove(partners, F.col("own")))
    )
    tile = F.least("own", "other") * (num_outer_blocks + num_core_blocks) + F.greatest(
        "own", "other"
    )
    return paired.withColumn("tile", tile).select(labelled.columns)


def _label_tiles(members: DataFrame, make_test: TestMaker) -> DataFrame:
    """Return the members connected to a more central member of their tile, with that member's label."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for tile in iter_sorted_groups(batches, _TILE_KEY):
            columns = {name: tile[name].to_numpy() for name in [*_TILE_KEY, "id"]}
            columns["label"] = _merge_labels(tile["label"].to_numpy(), make_test(tile))
            is_relabelled = columns["label"] != columns["id"]
            buffer.append(
                pa.record_batch(
                    {name: values[is_relabelled] for name, values in columns.items()}
                )
            )
            if len(buffer) == _TILES_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE_KEY
    )
    sorted_members = repartitioned.sortWithinPartitions(
        *_TILE_KEY, F.desc("centrality"), "id"
    )
    return sorted_members.mapInArrow(
        label_partition, "group long, tile long, id long, label long"
    )


def _merge_labels(labels: np.ndarray, find_matches: Test) -> np.ndarray:
    """Assign each row the label of the first row in its connected component.

    Each visited row is compared with all unvisited rows in other components. The smallest components are
    visited first, so the largest never needs to be visited.
    """
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    unvisited = np.arange(len(labels))
    while np.count_nonzero(sizes := np.bincount(roots[unvisited])) > 1:
        row = unvisited[sizes[roots[unvisited]].argmin()]
        unvisited = unvisited[unvisited != row]
        if len(matches := find_matches(row, unvisited[roots[unvisited] != roots[row]])):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return labels[roots]
