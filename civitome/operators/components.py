"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.operators.skew import get_hot_key_threshold, lookup_join
from civitome.plans.scratch import stage

# Number of edges a task holds in memory at a time.
_EDGES_AT_ONCE = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and an arbitrary ``component`` id for each endpoint of the edges (``a``, ``b``), all bigints.

    Each iteration renumbers the nodes at random and merges each into the lowest-numbered node
    reachable from it within any one partition's edges. That includes all its neighbours, so the graph
    shrinks by a constant factor and even a long chain takes few iterations. Once the edge count is
    within the hot key threshold, a single task labels the remaining graph. The result is materialised.
    """
    single_task_limit = min(get_hot_key_threshold(edges.sparkSession), _EDGES_AT_ONCE)
    edges = stage(edges, "edges")
    leader_history = []
    while edges.count() > single_task_limit:
        leaders = stage(_select_leaders(edges, seed=len(leader_history)), "leaders")
        leader_history.append(leaders)
        edges = stage(_contract_edges(edges, leaders), "edges")

    labels = stage(
        _propose_labels(edges.coalesce(1), seed=len(leader_history)).withColumnRenamed(
            "bid", "component"
        ),
        "labels",
    )
    for seed, leaders in reversed(list(enumerate(leader_history))):
        joined = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        # Apply the later renumberings to components that converged early too, so their ids stay distinct.
        renumbered_sql = "leader"
        for later_seed in range(seed + 1, len(leader_history) + 1):
            renumbered_sql = _renumber(renumbered_sql, later_seed)
        labels = stage(
            joined.selectExpr(
                "node", f"coalesce(component, {renumbered_sql}) AS component"
            ),
            "labels",
        )
    return labels


def _renumber(node_sql: str, seed: int) -> str:
    """Build SQL that hashes a node id. xxHash64 permutes the 64-bit integers, so ids cannot collide."""
    return f"xxhash64({seed}, {node_sql})"


def _propose_labels(edges: DataFrame, seed: int) -> DataFrame:
    labelled_edges = edges.selectExpr(
        "a", "b", f"least({_renumber('a', seed)}, {_renumber('b', seed)}) AS bid"
    )
    return labelled_edges.mapInArrow(
        _make_local_search(_EDGES_AT_ONCE), "node bigint, bid bigint"
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    return (
        _propose_labels(edges, seed).groupBy("node").agg(F.expr("min(bid) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        leader_lookup = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS {endpoint}_leader"
        )
        joined = lookup_join(joined, leader_lookup, [endpoint])
    cross_edges = joined.filter("a_leader <> b_leader")
    return cross_edges.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    ).distinct()


def _make_local_search(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # A closure is pickled by value, so executors do not need this package installed.
    def read_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk, n_edges = [], 0
        while n_edges < chunk_size and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            n_edges += len(batch)
        return chunk

    def find_min_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run union-find on each chunk and yield every node with the minimum edge label of its local component."""
        while chunk := read_chunk(batches):
            a, b, edge_labels = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
            left, right = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            min_labels = np.full(len(nodes), np.iinfo(np.int64).max)
            np.minimum.at(min_labels, root[left], edge_labels)
            yield pa.record_batch([nodes, min_labels[root]], names=["node", "bid"])

    return find_min_labels
