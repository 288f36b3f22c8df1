"""Connected components of a graph given as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from panelsmith.llm.tables import store
from panelsmith.operators.skew import look_up, slice_rows


class UnionFind:
    """Vectorized union-find over the items of a single task.

    A task emits this spanning forest instead of the edges it finds, which limits the output to one
    edge per item regardless of cluster density.
    """

    def __init__(self, n_items: int):
        self.root = np.arange(n_items)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing ``a[i]`` and ``b[i]`` for every ``i``."""
        while (is_disjoint := self.root[a] != self.root[b]).any():
            a = self.root[a[is_disjoint]]
            b = self.root[b[is_disjoint]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``node``, a long. ``links`` is an undirected edge list with the
    columns ``node`` and ``other``, and may contain duplicates.
    """
    labels = _label_components(links, depth=0)
    labelled_nodes = store(labels.join(nodes.select("node", "first_id"), "node"))
    components = labelled_nodes.groupBy("label").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    component_ids = look_up(labelled_nodes, store(components), "label", "size").select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _label_components(links: DataFrame, depth: int) -> DataFrame:
    """Assign each linked ``node`` a ``label``, the representative node of its component.

    Uses randomized graph contraction. Each round draws a new random ranking and merges every node
    into the lowest-ranked of itself and its neighbours. This shrinks any graph, including long
    chains, by a constant factor in expectation. Rounds repeat until the edges fit in a single task.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    links = store(links.where("node != other").select(*endpoints).distinct())
    if links.count() <= slice_rows(links.sparkSession):
        return links.groupBy().applyInArrow(
            _label_components_locally, "node long, label long"
        )

    def random_rank(column: str):
        return struct(
            xxhash64(lit(depth), column).alias("rank"), col(column).alias("id")
        )

    leaders = store(
        links.union(links.select("other", "node"))
        .groupBy("node")
        .agg(F.min(random_rank("other")).alias("first"), count("*").alias("degree"))
        .select(
            "node", least("first", random_rank("node"))["id"].alias("leader"), "degree"
        )
    )
    for _ in endpoints:
        with_leaders = look_up(links, leaders, "node", "degree")
        links = store(
            with_leaders.select(
                col("other").alias("node"), col("leader").alias("other")
            )
        )
    contracted_labels = _label_components(links, depth + 1).withColumnRenamed(
        "node", "leader"
    )
    leader_labels = store(
        leaders.groupBy("leader").count().join(contracted_labels, "leader")
    )
    labelled = look_up(leaders, leader_labels, "leader", "count")
    return labelled.select("node", coalesce("label", "leader").alias("label"))


def _label_components_locally(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(*node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "label": nodes[union_find.root]})
