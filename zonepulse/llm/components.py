"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.steps import salted_shuffle_join, stored
from zonepulse.workspace import materialize

EDGES_PER_TASK = 500_000


@stored
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node ``id`` in the edge list (``a``, ``b``) with its smallest reachable id as ``component``.

    Each iteration contracts the nodes that select the same neighbour as leader, then continues on the edges
    between contracted nodes. The first iteration selects the smallest id, which resolves star graphs immediately.
    Later iterations use random priorities, which shrink any graph by a constant factor, until the remaining edge
    count fits in a single task.
    """
    return _contract_graph(links.select("a", "b"), 0, links_per_task)


def _contract_graph(links: DataFrame, iteration: int, links_per_task: int) -> DataFrame:
    node_map = materialize(_merge_neighbours(links, iteration), "merged")
    mapped_edges = links
    for endpoint, other in ("ab", "ba"):
        joined = salted_shuffle_join(
            mapped_edges,
            node_map.withColumnRenamed("id", endpoint),
            [endpoint],
            [other],
        )
        mapped_edges = joined.withColumnRenamed("node", f"node_{endpoint}")
    endpoints = F.least("node_a", "node_b").alias("a"), F.greatest(
        "node_a", "node_b"
    ).alias("b")
    remaining_edges = materialize(
        mapped_edges.select(*endpoints).filter("a < b").distinct(), "links"
    )

    edge_count = remaining_edges.count()
    if not edge_count:
        return node_map.select("id", F.col("node").alias("component"))
    if edge_count <= links_per_task:
        roots = remaining_edges.repartition(1).mapInArrow(
            _find_local_components, "id long, component long"
        )
    else:
        roots = _contract_graph(remaining_edges, iteration + 1, links_per_task)
    with_roots = salted_shuffle_join(
        node_map,
        materialize(roots.withColumnRenamed("id", "node"), "roots"),
        ["node"],
        ["id"],
        "left",
    )
    return with_roots.select("id", F.coalesce("component", "node").alias("component"))


def _merge_neighbours(links: DataFrame, iteration: int) -> DataFrame:
    """Map each ``id`` to its contracted ``node``. A component's smallest id is always preserved as a node id."""

    def priority(node: str) -> Column:
        return F.xxhash64(node, F.lit(iteration)) if iteration else F.col(node)

    edge_leader = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("id"), edge_leader.alias("node")
    )
    leaders = candidates.groupBy("id").agg(
        F.min_by("node", priority("node")).alias("node")
    )
    if not iteration:
        return leaders
    leaders = materialize(leaders, "followed")
    min_ids = leaders.groupBy("node").agg(F.min("id").alias("smallest"))
    return salted_shuffle_join(leaders, min_ids, ["node"], ["id"]).select(
        "id", F.col("smallest").alias("node")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find components within one task using union-find: link roots to smaller roots, then compress paths."""
    links = pa.Table.from_batches(batches)
    ids, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    parents = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    yield pa.record_batch({"id": ids, "component": ids[parents]})
