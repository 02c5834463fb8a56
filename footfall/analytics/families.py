"""Entity resolution for reissued or renamed SKUs of the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from footfall.functions.text import normalize_text
from footfall.operators.flatten import product_rows
from footfall.operators.graphs import find_component_roots
from footfall.operators.skew import with_group_total
from footfall.sources.schemas import SHOPPING_ACTIONS
from footfall.sources.scratch import materialize

PLACEHOLDER_NAME = "(not set)"


def product_families(rows: DataFrame) -> DataFrame:
    """Group SKUs into connected components by shared name, using the smallest SKU as family ID.

    SKUs that share a name are linked to the smallest of them rather than pairwise, so a common
    name adds only one edge per SKU.
    """
    products = (
        product_rows(rows, SHOPPING_ACTIONS)
        .select("product_id", "product_name")
        .distinct()
    )
    sku_names = materialize(
        products.select(
            col("product_id").alias("node"),
            normalize_text("product_name").alias("name"),
        )
    )
    valid_names = sku_names.filter(col("name") != PLACEHOLDER_NAME)
    edges = with_group_total(valid_names, "name", "other", F.min("node"))
    members = (
        sku_names.select("node")
        .distinct()
        .join(find_component_roots(edges), "node", "left")
        .select(
            col("node").alias("product_id"), coalesce("root", "node").alias("family_id")
        )
    )
    return with_group_total(
        materialize(members), "family_id", "family_size", count("*")
    )
