"""Recommend unseen products based on popularity and each visitor's interaction history.

A product's score for a visitor is its recent popularity times the visitor's affinity for its
category. The ranking within a category is the same for all visitors, so the exact top products
come from the head of a few ranked lists, without a cross join of visitors and products.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    mode,
    sequence,
    struct,
    when,
)

from footfall.operators.flatten import filter_date_range, product_rows
from footfall.operators.ranking import top_per_group
from footfall.operators.sequences import walk
from footfall.operators.skew import (
    detect_hot_keys,
    salted_join,
    get_shuffle_partitions,
    with_group_total,
)
from footfall.sources.schemas import SHOPPING_ACTIONS
from footfall.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
POPULARITY_HALF_LIFE_DAYS = 90
# Smoothing prior: pseudo-interactions per visitor, distributed by overall popularity.
PRIOR_TOUCHES = 4

# Nearly every visitor joins to a list's top ranks, making them hot keys; long lists are paginated.
_HOT_RANKS = 32
_PAGE_SIZE = 10_000
_ALL_PRODUCTS = "all"


def _candidate_lists() -> Column:
    """Return the keys of a product's two ranked lists: global and per category."""
    return array(lit(_ALL_PRODUCTS), concat_ws(" ", lit("category"), "category"))


def _rank_products(products: DataFrame) -> DataFrame:
    """Rank products in each list, adding the product's and list's share of total popularity."""
    popularity = col("popularity")
    list_entries = products.withColumn("list", explode(_candidate_lists())).withColumn(
        "standing", -popularity
    )
    with_totals = with_group_total(
        list_entries, "list", "list_total", F.sum(popularity)
    )
    order_cols = ["standing", "product_id"]
    ranked = walk(
        with_totals,
        "list",
        order_cols,
        detect_hot_keys(list_entries, "list"),
        totals={"rank": lit(1)},
    )
    total_popularity = products.agg(F.sum(popularity)).scalar()
    return materialize(
        ranked.select(
            struct("list", "rank").alias("slot"),
            "product_id",
            (popularity / total_popularity).alias("share"),
            (col("list_total") / total_popularity).alias("list_share"),
        )
    )


def _get_candidate_slots(interaction_counts: DataFrame, top_n: int) -> DataFrame:
    """Generate enough ranks per visitor and list to cover the best ``top_n`` unseen products."""
    max_rank = col("touched") + top_n
    page_end = least(col("page") + _PAGE_SIZE - 1, max_rank)
    return (
        interaction_counts.withColumn(
            "page", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE)))
        )
        .repartition(get_shuffle_partitions(interaction_counts), "user_id", "page")
        .withColumn("rank", explode(sequence("page", page_end)))
        .select("user_id", "touched", struct("list", "rank").alias("slot"))
    )


def recommend_products(
    rows: DataFrame, before: date, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the best ``top_n`` unseen products per visitor, using rows earlier than ``before``."""
    entries = product_rows(
        filter_date_range(rows, through=before - timedelta(days=1)), SHOPPING_ACTIONS
    )
    interactions = materialize(
        entries.groupBy("user_id", "product_id").agg(
            datediff(lit(before), F.max("date_id")).alias("age"),
            F.max("product_category").alias("described_as"),
        )
    )
    # Integer thousandths sum identically in any order, which keeps ties between products stable.
    recency_weight = ceil(
        1000 * F.pow(lit(0.5), col("age") / POPULARITY_HALF_LIFE_DAYS)
    )
    products = materialize(
        interactions.groupBy("product_id").agg(
            F.sum(recency_weight).alias("popularity"),
            mode("described_as", deterministic=True).alias("category"),
        )
    )

    is_hot_product = detect_hot_keys(interactions, "product_id")
    interaction_counts = (
        salted_join(interactions, products, ["product_id"], "user_id", is_hot_product)
        .select("user_id", explode(_candidate_lists()).alias("list"))
        .groupBy("user_id", "list")
        .agg(count("*").alias("touched"))
    )
    is_hot_slot = col("slot.rank") <= _HOT_RANKS
    affinity = when(col("slot.list") == _ALL_PRODUCTS, 1).otherwise(
        1 + col("touched") / (PRIOR_TOUCHES * col("list_share"))
    )
    candidates = (
        salted_join(
            _get_candidate_slots(interaction_counts, top_n),
            _rank_products(products),
            ["slot"],
            "user_id",
            is_hot_slot,
        )
        .groupBy("user_id", "product_id")
        .agg(F.max(col("share") * affinity).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    order_cols = [desc("score"), "product_id"]
    top_products = top_per_group(candidates, ["user_id"], order_cols, top_n, "rec_rank")
    return top_products.select("user_id", "rec_rank", "product_id", "score")
