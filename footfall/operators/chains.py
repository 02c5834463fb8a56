"""Solve an absorbing Markov chain exactly, using join-based state elimination.

This is sparse Gaussian elimination followed by Takahashi's selected inversion. A state is
eliminated after all its less frequent neighbours, and paths through it become direct edges between
the remaining ones. The backward pass derives each state's values from its more frequent neighbours.
A long tail of rare states is eliminated in one pass, and hubs go last, when few neighbours remain.
A state's neighbours are not collected before then, and values are stored only for connected pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    every,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.sources.scratch import Scratch, materialize

# Sentinel for the absorbing success state, which sorts last and is never eliminated.
_SUCCESS_STATE = f"named_struct('touches', {2**63 - 1}L, 'draw', 0L, 'state', '')"


def _links(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Build edges oriented from ``low`` to ``high``, with probabilities ``up`` and ``down``."""
    sort_key = struct("touches", xxhash64("state").alias("draw"), "state")
    keyed_transitions = transitions
    for endpoint, other_endpoint in (("state", "next"), ("next", "state")):
        sort_keys = states.select(
            col("state").alias(endpoint), sort_key.alias(f"{endpoint}_place")
        )
        keyed_transitions = salted_join(
            keyed_transitions,
            sort_keys,
            [endpoint],
            other_endpoint,
            detect_hot_keys(transitions, endpoint),
        )
    success_edges = states.select(sort_key, expr(_SUCCESS_STATE), "wins", lit(0.0))
    return keyed_transitions.selectExpr(
        "least(state_place, next_place) AS low",
        "greatest(state_place, next_place) AS high",
        "IF(state_place <= next_place, chance, 0) AS up",
        "IF(state_place >= next_place, chance, 0) AS down",
    ).union(success_edges)


def _aggregate_by_state(edges: DataFrame) -> DataFrame:
    """Aggregate edges into one adjacency row per ``state``.

    ``loop`` is the self-loop probability, ``neighbours`` lists the more frequent neighbours, and
    ``ready`` marks states that can be eliminated.
    """
    low_entry = "named_struct('state', low, 'high', high, 'up', up, 'down', down, 'ready', true)"
    high_entry = "named_struct('state', high, 'high', high, 'up', 0D, 'down', 0D, 'ready', low = high)"
    edge_totals = (
        edges.selectExpr(f"inline(array({low_entry}, {high_entry}))")
        .filter(f"state != {_SUCCESS_STATE}")
        .groupBy("state", "high")
        .agg(
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
            every("ready").alias("ready"),
        )
    )
    return edge_totals.groupBy("state").agg(
        expr("sum(IF(high = state, up, 0)) AS loop"),
        expr(
            "collect_list(IF(high = state, NULL, struct(high, up, down))) AS neighbours"
        ),
        every("ready").alias("ready"),
    )


def _get_neighbour_pairs(ready_states: DataFrame) -> DataFrame:
    pairs = ready_states.selectExpr(
        "*", "1 / (1 - loop) AS stay", "explode(neighbours) AS one"
    )
    return pairs.withColumn("other", explode("neighbours")).drop("neighbours")


def _eliminate_ready_states(level: DataFrame) -> DataFrame:
    """Eliminate the ready states and return the edges of the reduced chain."""
    fill_in_pairs = _get_neighbour_pairs(level.filter("ready")).filter(
        "one.high <= other.high"
    )
    self_loop = "named_struct('high', state, 'up', loop, 'down', loop)"
    remaining_edges = level.filter("NOT ready").selectExpr(
        "state", f"inline(neighbours || array({self_loop}))"
    )
    return fill_in_pairs.selectExpr(
        "one.high AS low",
        "other.high AS high",
        "one.down * stay * other.up AS up",
        "other.down * stay * one.up AS down",
    ).union(remaining_edges)


def _compute_expected_visits(ready_states: DataFrame, solved: DataFrame) -> DataFrame:
    """Compute expected visits ``up`` and ``down`` the ready states' edges, including self-loops."""
    endpoints = sort_array(array("one.high", "other.high"))
    pairs = _get_neighbour_pairs(ready_states).withColumn("link", to_json(endpoints))
    lookup = solved.select(to_json(array("low", "high")).alias("link"), "up", "down")
    pair_visits = salted_join(
        pairs, lookup, ["link"], "state", detect_hot_keys(pairs, "link")
    )
    edge_visits = pair_visits.groupBy("state", "stay", "other").agg(
        expr("stay * sum(one.up * IF(one.high <= other.high, up, down)) AS there"),
        expr("stay * sum(IF(other.high <= one.high, up, down) * one.down) AS back"),
    )
    state_visits = edge_visits.groupBy("state", "stay").agg(
        expr("collect_list(struct(other.high, there AS up, back AS down)) AS links"),
        expr("stay * (1 + sum(other.up * back)) AS own"),
    )
    diagonal_entry = "named_struct('high', state, 'up', own, 'down', own)"
    return state_visits.selectExpr(
        "state AS low", f"inline(array_append(links, {diagonal_entry}))"
    )


def solve_markov_chain(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each starting ``state``'s ``success`` probability and expected ``visits`` to itself.

    ``states`` provides ``wins``, the probability of moving directly to success, and ``touches``,
    which only determines the elimination order. ``transitions`` provides ``chance``, the
    probability of moving from ``state`` to ``next``. Any remaining probability goes to failure.
    """
    spark = states.sparkSession
    with Scratch(spark) as scratch:
        levels, edges = [], _links(states, transitions)
        while not (level := scratch.keep(_aggregate_by_state(edges))).isEmpty():
            levels.append(level)
            edges = _eliminate_ready_states(level)
        solved = spark.sql(
            f"SELECT {_SUCCESS_STATE} AS low, {_SUCCESS_STATE} AS high, 1D AS up, 1D AS down"
        )
        for level in reversed(levels):
            solved = solved.union(
                scratch.keep(_compute_expected_visits(level.filter("ready"), solved))
            )
        solution = solved.filter(f"low != {_SUCCESS_STATE}").groupBy("low.state")
        success, visits = (
            expr(f"max(IF(high = {target}, up, NULL))")
            for target in (_SUCCESS_STATE, "low")
        )
        return materialize(
            solution.agg(success.alias("success"), visits.alias("visits"))
        )
