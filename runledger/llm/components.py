"""Connected components of a near-duplicate graph; no component has to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    pmod,
    xxhash64,
)

from runledger.llm.batches import Batches, rebatch_by_group
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node long, root long"
# Nodes with more edges than this are salted to spread their edges across tasks.
HUB_DEGREE_THRESHOLD = 16


class UnionFind:
    """Union-find over the rows of one batch; reduces any number of links to one per row."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids, self.ranks = np.unique(ids, return_inverse=True)
        self.parents = np.arange(len(self.ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        endpoints = np.stack([self.ranks[left_rows], self.ranks[right_rows]])
        while endpoints.size:
            endpoints = self._tops(endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(self.parents, endpoints.max(axis=0), endpoints.min(axis=0))

    def roots(self) -> np.ndarray:
        """Return the smallest id connected to each of ``ids``."""
        return self.ids[self._tops(np.arange(len(self.ids)))]

    def edges(self) -> pa.RecordBatch:
        """Return an edge from every non-root id to the smallest id in its set."""
        roots = self.roots()
        is_non_root = roots != self.ids
        return pa.record_batch(
            {"node": self.ids[is_non_root], "root": roots[is_non_root]}
        )

    def _tops(self, indices: np.ndarray) -> np.ndarray:
        while True:
            parents = self.parents[indices]
            grandparents = self.parents[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self.parents[indices] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest id in its connected component as ``root``.

    ``edges_df`` is a materialised table of per-task spanning forests, so ``root < node`` in every
    row and a node has at most one row per forest. A component's smallest id has no row of its own.

    Iterations alternate the large-star step of Kiveris et al. (2014), a join whose skewed root keys
    are split by adaptive query execution, with per-batch union-find until every component is a
    star. Edges are deduplicated and hub edges are salted before the union-find step. Each iteration
    is written to shared storage, so losing an executor costs at most one iteration.
    """
    while True:
        degrees_df = materialize(_compute_degrees(edges_df), "nodes")
        if degrees_df.filter("upward > 1 OR (upward = 1 AND downward > 0)").isEmpty():
            return edges_df
        parents_df = degrees_df.select(col("node").alias("root"), "parent").dropna()
        relinked_df = edges_df.join(parents_df, "root", "left")
        relinked_df = relinked_df.select(
            "node", coalesce("parent", "root").alias("root")
        ).distinct()
        hubs_df = degrees_df.filter(col("upward") > HUB_DEGREE_THRESHOLD).select(
            "node", "upward"
        )
        salt = pmod(
            xxhash64("root", "upward"), ceil(col("upward") / HUB_DEGREE_THRESHOLD)
        )
        salted_df = relinked_df.join(hubs_df, "node", "left").repartition("node", salt)
        sorted_df = salted_df.select("node", "root").sortWithinPartitions(
            "node", "root"
        )
        edges_df = materialize(
            sorted_df.mapInArrow(_contract_edges, EDGE_SCHEMA), "edges"
        )


def _compute_degrees(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, NULL) AS (node, parent)"
    )
    return endpoints_df.groupBy("node").agg(
        F.min("parent").alias("parent"),
        count("parent").alias("upward"),
        count_if(isnull("parent")).alias("downward"),
    )


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    for edges, _ in rebatch_by_group(batches, ["node"]):
        union_find = UnionFind(np.concatenate([edges["node"], edges["root"]]))
        union_find.link(*np.arange(2 * len(edges)).reshape(2, -1))
        yield union_find.edges()
