"""Connected components of grid cells, in a number of steps that does not depend on their shape."""

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.shipping import register_pickle_by_value
from zonepulse.workspace import materialize

register_pickle_by_value(__name__)

# Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_BITS_PER_LEVEL = 4


def label_connected_components(cells: DataFrame, tile_bits: int = 8) -> DataFrame:
    """Add a ``component`` label to distinct cells with non-negative ``y`` and ``x``, using 8-connectivity.

    Cells are first labelled within square tiles of ``2 ** tile_bits`` cells a side. The remaining cross-tile
    edges are resolved in tiles whose side grows sixteenfold per level. A task therefore holds only one small
    tile, or the cross-tile edges inside a larger one, even if a component spans the whole grid.
    """
    tile_cols = [F.shiftright(axis, tile_bits).alias(f"_tile_{axis}") for axis in "yx"]
    labelled = materialize(
        cells.select("*", *tile_cols)
        .groupBy("_tile_y", "_tile_x")
        .applyInPandas(
            _label_tile, schemas.build_schema(cells.schema, component=schemas.LONG)
        ),
        "tiles",
    )
    edges = materialize(_find_cross_tile_edges(labelled, tile_bits), "links")
    for level in sorted(edges.agg(F.collect_set("level")).first()[0]):
        edges_by_tile = edges.where(F.col("level") == level).groupBy("tile")
        label_mapping = materialize(
            edges_by_tile.applyInPandas(_merge_components, "old long, new long"),
            "merges",
        )
        labelled = _relabel(labelled, "component", label_mapping, spread_by=["y", "x"])
        edges = edges.where(F.col("level") > level)
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, label_mapping, spread_by=["tile"])
    return labelled


def _find_cross_tile_edges(cells: DataFrame, tile_bits: int) -> DataFrame:
    """Return labels ``a`` and ``b`` adjacent across a tile border, with the lowest-level tile containing the edge."""
    max_offset = (1 << tile_bits) - 1

    def is_on_border(axis: str) -> Column:
        return F.col(axis).bitwiseAND(max_offset).isin(0, max_offset)

    border_cells = cells.where(is_on_border("y") | is_on_border("x"))
    neighbours = [
        F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = border_cells.select(
        F.col("component").alias("a"),
        F.struct("y", "x").alias("start"),
        F.inline(F.array(*neighbours)),
    )
    differing_bits = F.greatest(
        *[F.col(axis).bitwiseXOR(F.col("start")[axis]) for axis in "yx"]
    )
    level = F.ceil(
        (F.length(F.bin(differing_bits)) - tile_bits) / _BITS_PER_LEVEL
    ).cast("int")
    tile_size = F.pow(2, tile_bits + _BITS_PER_LEVEL * F.col("level"))
    return (
        candidate_edges.join(
            border_cells.select("y", "x", F.col("component").alias("b")), ["y", "x"]
        )
        .withColumn("level", level)
        .where(F.col("level") > 0)
        .select(
            "a",
            "b",
            "level",
            F.array(*[F.floor(F.col(axis) / tile_size) for axis in "yx"]).alias("tile"),
        )
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, label_mapping: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    joined = look_up(
        df, label_mapping.withColumnRenamed("old", column), [column], spread_by, "left"
    )
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _find_component_roots(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node in its component, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for a, b in links:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    cell_ids = [(y << 32) + x for y, x in zip(tile["y"].tolist(), tile["x"].tolist())]
    occupied = set(cell_ids)
    offsets = [(dy << 32) + dx for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS]
    roots = _find_component_roots(
        (cell, cell + offset)
        for cell in cell_ids
        for offset in offsets
        if cell + offset in occupied
    )
    return tile.drop(columns=["_tile_y", "_tile_x"]).assign(
        component=[roots.get(cell, cell) for cell in cell_ids]
    )


def _merge_components(links: pd.DataFrame) -> pd.DataFrame:
    roots = _find_component_roots(zip(links["a"].tolist(), links["b"].tolist()))
    return pd.DataFrame({"old": roots.keys(), "new": roots.values()})
