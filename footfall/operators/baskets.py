"""Find item pairs that co-occur in at least two baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    least,
    lit,
    struct,
    when,
)

from footfall.functions.exact import coalesce_zero
from footfall.operators.skew import detect_hot_keys, salted_join, with_group_total
from footfall.sources.scratch import materialize

# Large baskets are salted into slices of this many items to spread the self-join across tasks.
SLICE_SIZE = 256


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Find the item pairs ``a`` < ``b`` that co-occur in at least two baskets.

    Expects distinct rows of ``basket`` and ``item``. Returns the exact ``shared``, ``baskets_a``,
    ``baskets_b`` and ``all_baskets`` counts.

    Prefix filtering avoids generating every pair in a basket. Two items that share two baskets
    also share one that is the largest of neither, so each item is excluded from its largest
    basket. A one-off bulk order thus yields no pairs at all. The one basket that a candidate pair
    may have missed this way is looked up afterwards.
    """
    with_sizes = with_group_total(
        materialize(basket_items), "basket", "size", count("*")
    )
    memberships = materialize(
        with_sizes.select("item", struct("size", "basket").alias("basket"))
    )
    item_stats = memberships.groupBy("item").agg(
        count("*").alias("baskets"), F.max("basket").alias("largest")
    )
    prefix_rows = materialize(
        salted_join(
            memberships,
            item_stats,
            ["item"],
            "basket",
            detect_hot_keys(memberships, "item"),
        ).filter((col("basket") != col("largest")) & (col("basket.size") > 1))
    )

    def build_join_side(name: str) -> DataFrame:
        return prefix_rows.withColumnsRenamed(
            {"item": name, "baskets": f"baskets_{name}", "largest": f"largest_{name}"}
        )

    num_slices = ceil(col("basket.size") / SLICE_SIZE).cast("int")
    candidates = (
        salted_join(
            build_join_side("a"),
            build_join_side("b"),
            ["basket"],
            "a",
            hot=num_slices > 1,
            salts=num_slices,
        )
        .filter(col("a") < col("b"))
        .groupBy("a", "b", "baskets_a", "baskets_b", "largest_a", "largest_b")
        .agg(count("*").alias("seen"))
    )
    lookup_item = when(col("largest_a") < col("largest_b"), col("b")).otherwise(
        col("a")
    )
    lookups = candidates.withColumns(
        {"basket": least("largest_a", "largest_b"), "item": lookup_item}
    )
    verified = lookups.join(
        memberships.withColumn("missed", lit(1)), ["item", "basket"], "left"
    )
    return verified.select(
        "a",
        "b",
        (col("seen") + coalesce_zero("missed")).alias("shared"),
        "baskets_a",
        "baskets_b",
        memberships.agg(count_distinct("basket")).scalar().alias("all_baskets"),
    ).filter(col("shared") >= 2)
