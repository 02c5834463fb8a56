"""Group near duplicates into connected components using the links found in each tile."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from footfall.llm.tables import Workspace, spread_join


def find_tile_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the component root of each row, then each column, of an adjacency matrix.

    The root is the first row in the component, or -1 for a node with no links. One edge from each
    node to its root preserves connectivity, so a tile of mutual duplicates never emits all pairs.
    """
    row_roots = np.full(len(adjacency), -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return np.concatenate([row_roots, column_roots])


def with_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` from ``roots_df``, defaulting to the node itself."""
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(
    nodes_df: DataFrame, roots_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component."""
    rooted_df = workspace.keep(with_roots(nodes_df, roots_df))
    component_ids_df = workspace.keep(
        rooted_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return spread_join(rooted_df, component_ids_df, "root", "node").drop(
        "root", "first_id"
    )
