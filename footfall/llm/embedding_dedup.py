"""Deduplicate embeddings using k-means cells and blocked cosine similarity, keeping one per group.

Identical vectors are first collapsed into one node. Each node is assigned to several cells so that
pairs near a cell boundary are still compared, and a pair counts only in the first cell it shares.
Cells of any size are split into tiles, which emit link counts and a spanning forest, not all pairs.

Nodes within half the threshold angle of the same centroid are guaranteed to be linked. Links in
such a clique are counted without pairwise comparison, so the cost stays linear even for very large
groups of near duplicates.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from footfall.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    with_computed_columns,
)
from footfall.llm.groups import find_tile_roots, with_component_ids
from footfall.llm.tables import (
    Workspace,
    explode_buckets,
    fingerprint,
    hash_bucket,
    pack_other_columns,
    count_buckets,
    materialize,
)
from footfall.llm.vectors import (
    BLOCK_ELEMENTS,
    as_matrix,
    iter_cosine_blocks,
    is_valid_vector,
    row_norms,
    spherical_kmeans,
    normalize_rows,
    most_common_dimension,
)
from footfall.operators.graphs import find_component_roots
from footfall.operators.skew import detect_hot_keys, salted_join

MIN_CELLS = 16
# Cap the size of the centroid matrix because it is sent to every task.
MAX_CENTROID_ELEMENTS = 2**23
SAMPLE_ROWS_PER_CELL = 64
NO_CLIQUE = -1


def _fit_centroids(
    nodes_df: DataFrame, num_cells: int, workspace: Workspace
) -> np.ndarray:
    num_buckets = max(nodes_df.count() // (num_cells * SAMPLE_ROWS_PER_CELL), 1)
    return spherical_kmeans(
        workspace.keep(nodes_df.filter(hash_bucket(lit(num_buckets), "node") == 0)),
        num_cells,
    )


def _assign_cells(
    centroids: np.ndarray, probes: int, threshold: float, vectors: pa.Array
) -> Columns:
    """Assign each vector its nearest ``cells`` and its ``clique``.

    The clique is the first centroid within half the threshold angle, or ``NO_CLIQUE`` if none is.
    """
    probes = min(probes, len(centroids))
    clique_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    cells, cliques = [], []
    for block in iter_cosine_blocks(normalize_rows(vectors), centroids):
        cells.append(np.argpartition(block, -probes)[:, -probes:].flatten())
        in_clique = block >= clique_threshold
        cliques.append(
            np.where(in_clique.any(axis=1), in_clique.argmax(axis=1), NO_CLIQUE)
        )
    nearest_cells = to_list_array(np.concatenate(cells), np.full(len(vectors), probes))
    return {"cells": nearest_cells, "clique": np.concatenate(cliques)}


def _build_clique_links(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.filter(col("clique") != NO_CLIQUE)
    aggs = F.min("node").alias("other"), F.sum("copies").alias("total")
    joined_df = members_df.join(
        broadcast(members_df.groupBy("clique").agg(*aggs)), "clique"
    )
    return joined_df.selectExpr("node", "other", "total - copies AS links")


def _build_tiles(assigned_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell into buckets and replicate each node to every bucket pair containing its own.

    The cell's largest clique (its core) gets separate buckets, which are not paired with each other.
    """
    members_df = assigned_df.withColumn("cell", explode("cells"))
    clique_sizes_df = members_df.groupBy("cell", "clique").count()
    largest_clique = F.max(when(col("clique") != NO_CLIQUE, struct("count", "clique")))
    core_size = coalesce(largest_clique["count"], lit(0))
    layouts_df = clique_sizes_df.groupBy("cell").agg(
        largest_clique["clique"].alias("core"),
        ceil(core_size / tile_rows).cast("int").alias("core_parts"),
        count_buckets(F.sum("count") - core_size, tile_rows).alias("loose_parts"),
    )
    is_core = expr("clique = core")
    non_core_buckets = col("loose_parts")
    core_buckets = col("core_parts")
    bucket = when(
        is_core, non_core_buckets + hash_bucket(core_buckets, "node")
    ).otherwise(hash_bucket(non_core_buckets, "node"))
    paired_bucket = explode_buckets(
        when(is_core, non_core_buckets).otherwise(non_core_buckets + core_buckets)
    )
    paired_df = members_df.join(broadcast(layouts_df), "cell").select(
        *members_df.columns, bucket.alias("part"), paired_bucket.alias("partner")
    )
    tile_keys = {
        "down": least("part", "partner"),
        "across": greatest("part", "partner"),
    }
    return paired_df.withColumns(tile_keys).drop("partner")


def _shares_earlier_cell(left: pa.Table, right: pa.Table, cell: int) -> np.ndarray:
    """Return a mask of the pairs that also share a cell with a lower id than ``cell``."""
    left_cells, right_cells = (
        pc.list_flatten(side["cells"]).to_numpy() for side in (left, right)
    )
    probes = len(left_cells) // len(left)
    mask = np.zeros((len(left), len(right)), bool)
    for earlier_cell in np.intersect1d(left_cells[left_cells < cell], right_cells):
        rows, columns = (
            np.flatnonzero(side == earlier_cell) // probes
            for side in (left_cells, right_cells)
        )
        mask[np.ix_(rows, columns)] = True
    return mask


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    blocks = np.array_split(left, math.ceil(len(left) * len(right) / BLOCK_ELEMENTS))
    right_norms = row_norms(right)
    return np.vstack(
        [x @ right.T / np.outer(row_norms(x), right_norms) >= threshold for x in blocks]
    )


def _find_tile_links(threshold: float, tile: pa.Table) -> Columns:
    tile = tile.sort_by("node")
    cell, left_bucket, right_bucket = (
        tile[name][0].as_py() for name in ("cell", "down", "across")
    )
    left, right = (
        tile.filter(pc.field("part") == bucket)
        for bucket in (left_bucket, right_bucket)
    )
    if not len(left) or not len(right):
        return {"node": [], "other": [], "links": []}
    adjacency = _meets_cosine_threshold(
        as_matrix(left["vector"]), as_matrix(right["vector"]), threshold
    )
    if left_bucket == right_bucket:
        np.fill_diagonal(adjacency, False)
    if adjacency.any():
        left_cliques = left["clique"].to_numpy()[:, None]
        right_cliques = right["clique"].to_numpy()
        adjacency &= (
            (left_cliques != right_cliques) | (left_cliques == NO_CLIQUE)
        ) & ~_shares_earlier_cell(left, right, cell)

    members = left
    link_counts = np.einsum("ij,j->i", adjacency, right["copies"].to_numpy())
    if left_bucket == right_bucket:
        # In a diagonal tile each node is both a row and a column, and both must get the same root.
        np.fill_diagonal(adjacency, link_counts > 0)
    else:
        members = pa.concat_tables([left, right])
        link_counts = np.append(
            link_counts, np.einsum("ij,i->j", adjacency, left["copies"].to_numpy())
        )
    nodes = members["node"]
    roots = find_tile_roots(adjacency)
    linked_indices = np.flatnonzero(link_counts)
    return {
        "node": nodes.take(linked_indices),
        "other": nodes.take(roots[linked_indices]),
        "links": link_counts[linked_indices],
    }


def cluster_by_embedding(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probes: int = 6,
    tile_rows: int = 4096,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and
    they share one of their ``probes`` nearest cells. More probes improve recall. A vector is never
    linked if it is null or zero, has a null or non-finite element, or does not have the most common
    dimension. Duplicate rows are linked like any identical vectors, and all rows with a component's
    minimum id are kept. Rows with a null id are also linked, but are kept only if their component
    has no non-null id.
    """
    df = embeddings_df.select(
        pack_other_columns(embeddings_df, ["n_links", "component_id", "kept"]).alias(
            "row"
        ),
        col(id_col).alias("id"),
        col(vector_col).alias("vector"),
    )
    dimension, num_vectors = most_common_dimension(df)
    # Target half a tile per cell so that few cells need to be split.
    target_cells = max(2 * probes * num_vectors // tile_rows, MIN_CELLS)
    num_cells = min(target_cells, MAX_CENTROID_ELEMENTS // max(dimension, 1))
    df = df.withColumn("usable", is_valid_vector("vector", dimension))
    df = df.withColumn("node", fingerprint("usable", "vector", when(~df.usable, df.id)))

    with Workspace(embeddings_df.sparkSession) as workspace:
        valid_df = df.filter("usable")
        aggs = count("*").alias("copies"), F.min("id").alias("first_id")
        nodes_df = workspace.keep(valid_df.groupBy("node", "vector").agg(*aggs))
        edges_df = nodes_df.select(
            "node", col("node").alias("other"), col("copies").alias("links")
        )
        if num_vectors:
            assign_cells = partial(
                _assign_cells,
                _fit_centroids(nodes_df, num_cells, workspace),
                probes,
                threshold,
            )
            added_ddl = "cells array<int>, clique int"
            assigned_df = workspace.keep(
                with_computed_columns(
                    nodes_df.drop("first_id"), nodes_df.vector, assign_cells, added_ddl
                )
            )
            tiles_df = _build_tiles(assigned_df, tile_rows)
            find_links = partial(_find_tile_links, threshold)
            tile_edges_df = map_groups(
                tiles_df, ["cell", "down", "across"], find_links, edges_df.schema
            )
            edges_df = workspace.keep(
                tile_edges_df.union(_build_clique_links(assigned_df))
            )
        link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats_df = nodes_df.drop("vector").join(link_counts_df, "node", "left")
        components_df = materialize(
            with_component_ids(node_stats_df, find_component_roots(edges_df), workspace)
        )

    joined_df = salted_join(
        df, components_df, ["node"], "id", detect_hot_keys(df, "node"), how="left"
    )
    component_id = when(col("usable"), col("component_id")).otherwise(col("id"))
    return joined_df.select(
        "row.*",
        expr("ifnull(links, 0) + ifnull(copies, 1) - 1").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
