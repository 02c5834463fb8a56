"""Navigation graph analysis, with pages as nodes and observed page transitions as edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, count_distinct, inline

from footfall.functions.exact import safe_divide
from footfall.operators.flatten import page_list, with_successors, deduplicate_rows
from footfall.operators.graphs import compute_shortest_paths, pagerank
from footfall.operators.skew import with_group_total
from footfall.sources.scratch import materialize

HOME_PAGE = "/"


def _page_paths() -> Column:
    return array_compact(page_list("page_path")["page_path"]).alias("paths")


def _explode_transitions(session_paths: DataFrame) -> DataFrame:
    """Explode ``paths`` into one row per ``source`` pageview, with any next page as ``target``."""
    return session_paths.select(
        "user_id", inline(with_successors("paths")).alias("source", "target")
    )


def _build_site_graph(session_paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the page nodes and weighted edges, excluding self-loops, in one pass over the hits."""
    counts = (
        _explode_transitions(session_paths)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    transitions = materialize(counts)
    nodes = transitions.select(col("source").alias("node")).distinct()
    return nodes, transitions.filter(col("source") != col("target"))


def page_transitions(rows: DataFrame) -> DataFrame:
    """Count transitions and distinct visitors for each pair of consecutive pages."""
    transitions = _explode_transitions(deduplicate_rows(rows, _page_paths())).filter(
        col("target").isNotNull()
    )
    pair_counts = materialize(
        transitions.groupBy(
            col("source").alias("from_page"), col("target").alias("to_page")
        ).agg(
            count("*").alias("transitions"), count_distinct("user_id").alias("visitors")
        )
    )
    with_totals = with_group_total(
        pair_counts, "from_page", "leaving", F.sum("transitions")
    )
    return with_totals.withColumn("share", safe_divide("transitions", "leaving")).drop(
        "leaving"
    )


def page_importance(rows: DataFrame) -> DataFrame:
    """Compute each page's PageRank and in-degree in the navigation graph."""
    nodes, edges = _build_site_graph(deduplicate_rows(rows, _page_paths()))
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("linking_pages")
    )
    scores = (
        pagerank(nodes, edges)
        .join(in_degrees, "node", "left")
        .fillna(0, ["linking_pages"])
    )
    return scores.withColumnRenamed("node", "page_id")


def page_click_depth(rows: DataFrame, home: str = HOME_PAGE) -> DataFrame:
    """Compute each page's shortest-path distance in clicks from ``home``; null if unreachable."""
    nodes, edges = _build_site_graph(rows.select("user_id", _page_paths()))
    depths = nodes.join(compute_shortest_paths(nodes, edges, home), "node", "left")
    return depths.toDF("page_id", "depth", "via_page")
