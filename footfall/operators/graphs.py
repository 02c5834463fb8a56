"""Graph algorithms implemented as iterative joins.

Each algorithm runs in passes of several steps and checkpoints its state to shared scratch storage
after each pass. This truncates the lineage and limits the cost of a lost executor to one pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from footfall.functions.exact import coalesce_zero
from footfall.operators.skew import (
    detect_hot_keys,
    detect_hot_keys_by_column,
    salted_join,
    with_group_total,
)
from footfall.sources.scratch import Scratch, materialize

STEPS_PER_PASS = 8


def _propagate_state(
    edges: DataFrame, state: DataFrame, is_hot_source: Column | None
) -> GroupedData:
    """Send each node's state along its outgoing edges and group the messages by target ``node``."""
    source_state = state.withColumnRenamed("node", "source")
    messages = salted_join(edges, source_state, ["source"], "target", is_hot_source)
    return messages.groupBy(col("target").alias("node"))


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop to every node, so a single join both propagates and retains state."""
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    return edges.unionByName(self_loops, allowMissingColumns=True)


def _iterate_scores(
    nodes: DataFrame, transitions: DataFrame, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Solve ``x = 1 + inflow(x)`` iteratively and normalise the scores to sum to 1.

    Since the constant term is 1, the largest residual bounds the relative error of every node.
    The convergence check therefore guarantees that every score is within ``tolerance``.
    """
    is_hot_source = detect_hot_keys(transitions, "source")
    score = col("score")
    residual = col("score") - col("before")
    update_exprs = [
        (1 + coalesce_zero(F.sum(score * col("share")))).alias("score"),
        F.max(when(col("share").isNull(), score)).alias("before"),
    ]
    scores = nodes.select("node", lit(1.0).alias("score"))
    while True:
        for _ in range(STEPS_PER_PASS):
            # A shuffle hash join avoids both re-sorting the edges and broadcasting the scores.
            scores = _propagate_state(
                transitions, scores.hint("shuffle_hash"), is_hot_source
            ).agg(*update_exprs)
        scores = scratch.keep(scores)
        node_count, total_score, mean_resid, min_resid, max_resid = scores.agg(
            count("*"), F.sum("before"), avg(residual), F.min(residual), F.max(residual)
        ).first()
        if not node_count or max(max_resid - mean_resid, mean_resid - min_resid) <= (
            1 - mean_resid
        ) * tolerance / (2 + tolerance):
            return scores.select(
                "node", (col("before") / lit(total_score)).alias("score")
            )
        # A residual common to all nodes is only a scaling error; rescaling speeds up convergence.
        scores = scores.select(
            "node", ((score - mean_resid) / (1 - mean_resid)).alias("score")
        )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to a relative ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight`` columns and must not contain self-loops. The
    random walk follows an edge with probability ``damping``; otherwise, or at a dangling node, it
    teleports to a random node. Nodes are first mapped to numeric IDs, since dozens of joins are
    much cheaper on integers than on long strings.
    """
    weighted_edges = with_group_total(edges, "source", "outflow", F.sum("weight"))
    transition_prob = (damping * col("weight") / col("outflow")).alias("share")
    transitions = weighted_edges.select("source", "target", transition_prob)
    with Scratch(nodes.sparkSession) as scratch:
        node_index = scratch.keep(
            nodes.select("node", monotonically_increasing_id().alias("number"))
        )
        for join_key, salt_col in (("source", "target"), ("target", "source")):
            lookup = node_index.withColumnRenamed("node", join_key)
            transitions = salted_join(
                transitions,
                lookup,
                [join_key],
                salt_col,
                detect_hot_keys(edges, join_key),
            )
            transitions = transitions.drop(join_key).withColumnRenamed(
                "number", join_key
            )

        node_ids = node_index.select(col("number").alias("node"))
        transitions = scratch.keep(_with_self_loops(transitions, node_ids))
        scores = _iterate_scores(node_ids, transitions, tolerance, scratch).toDF(
            "number", "score"
        )
        return materialize(node_index.join(scores, "number").drop("number"))


def compute_shortest_paths(
    nodes: DataFrame, edges: DataFrame, origin: str
) -> DataFrame:
    """Return each ``node`` reachable from ``origin``, with its ``depth`` and predecessor ``via``.

    Uses breadth-first search, breaking ties by the smallest predecessor. Edges into visited nodes
    are pruned after each pass. The first passes are short because they visit most of a site, so
    the long tail of remaining steps runs on very few edges.
    """
    is_hot_source, is_hot_target = detect_hot_keys_by_column(edges, "source", "target")
    frontier = nodes.filter(col("node") == origin).select(
        "node", lit(0).alias("depth"), lit(None).cast("string").alias("via")
    )
    active_edges = _with_self_loops(edges.select("source", "target"), nodes)
    active_edges = active_edges.filter(col("target") != origin)
    candidate_path = when(
        col("source") == col("target"), struct("depth", "via")
    ).otherwise(struct((col("depth") + 1).alias("depth"), col("source").alias("via")))

    visited_dfs, depth, num_steps = [frontier], 0, 2
    with Scratch(nodes.sparkSession) as scratch:
        while True:
            reached = frontier
            for _ in range(num_steps):
                messages = _propagate_state(active_edges, reached, is_hot_source)
                reached = messages.agg(F.min(candidate_path).alias("best")).select(
                    "node", "best.*"
                )
            reached = scratch.keep(reached)
            visited_dfs.append(reached)
            depth, num_steps = depth + num_steps, min(2 * num_steps, STEPS_PER_PASS)
            frontier = reached.filter(col("depth") == depth)
            if frontier.isEmpty():
                return materialize(reduce(DataFrame.unionByName, visited_dfs))
            visited_targets = reached.select(col("node").alias("target"))
            active_edges = scratch.keep(
                salted_join(
                    active_edges,
                    visited_targets,
                    ["target"],
                    "source",
                    is_hot_target,
                    how="left_anti",
                )
            )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, backward)))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's ``smallest`` neighbour and flag the nodes that have not converged.

    ``tangled`` is true if a node has multiple neighbours and at least one is smaller than itself.
    """
    min_neighbour = F.min("other")
    is_unconverged = ((min_neighbour < col("node")) & (count("*") > 1)).alias("tangled")
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(min_neighbour.alias("smallest"), is_unconverged)
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    joined = salted_join(
        reversed_edges,
        neighbourhoods,
        ["node"],
        "other",
        detect_hot_keys(reversed_edges, "node"),
    )
    return joined.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    edges_with_min = with_group_total(edges, "node", "smallest", F.min("other"))
    return edges_with_min.select(
        child_node.alias("node"), col("smallest").alias("other")
    ).distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of (``node``, ``other``) edges.

    Returns each non-root ``node`` with its ``root``, the smallest node in its component. Uses the
    alternating large-star and small-star algorithm of Kiveris et al. (2014), so long chains
    converge in few passes.
    """
    node, other = col("node"), col("other")
    canonical_cols = [
        greatest(node, other).alias("node"),
        least(node, other).alias("other"),
    ]
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(
            edges.filter(node != other).select(*canonical_cols).distinct()
        )
        while (
            not (neighbourhoods := scratch.keep(_summarise_neighbourhoods(edges)))
            .filter("tangled")
            .isEmpty()
        ):
            edges = scratch.keep(
                _small_star(scratch.keep(_large_star(edges, neighbourhoods)))
            )
        return materialize(edges.withColumnRenamed("other", "root"))
