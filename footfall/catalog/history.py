"""Current product state, price history and changes derived from catalogue snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from footfall.catalog.snapshots import PRODUCT_COLUMNS, flatten_product
from footfall.operators.merging import insert_missing
from footfall.operators.ranking import latest_per_key
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

PRODUCTS = "catalog_products"
LINES_WITHOUT_ID = "catalog_lines_without_id"

_ATTRIBUTE_COLUMNS = {
    path: name for path, name in PRODUCT_COLUMNS.items() if path != "id"
}


def listings(snapshots: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by id and snapshot, keeping the last line."""
    lines_with_id = snapshots.filter(col("id").isNotNull())
    return latest_per_key(lines_with_id, ["id", "snapshot_at"], ["line_id"])


def merge_products(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Upsert snapshot lines into the table of all products ever listed.

    The latest record is chosen by snapshot time and line id across stored and new rows, so the
    merge is idempotent and order-independent. Lines without an id go to a quarantine table.
    """
    lines_without_id = snapshots.filter(col("id").isNull())
    insert_missing(
        warehouse, LINES_WITHOUT_ID, lines_without_id, ["snapshot_at", "line_id"]
    )

    candidates = snapshots.filter(col("id").isNotNull()).select(
        *flatten_product(),
        col("snapshot_at").alias("first_seen_at"),
        col("snapshot_at").alias("last_seen_at"),
        "line_id",
    )
    if warehouse.exists(PRODUCTS):
        candidates = candidates.unionByName(warehouse.read(PRODUCTS).drop("is_listed"))

    # The latest snapshot may contain only lines without an id.
    quarantined = warehouse.read(LINES_WITHOUT_ID).select("snapshot_at")
    latest_snapshot_at = (
        candidates.select("last_seen_at")
        .union(quarantined)
        .agg(F.max("last_seen_at"))
        .scalar()
    )
    merged = candidates.groupBy("id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max(struct("last_seen_at", "line_id", *_ATTRIBUTE_COLUMNS.values())).alias(
            "winner"
        ),
    )
    products = merged.select("id", "first_seen_at", "winner.*")
    warehouse.replace(
        PRODUCTS,
        products.withColumn("is_listed", col("last_seen_at") == latest_snapshot_at),
    )


def read_current_products(warehouse: Warehouse) -> DataFrame:
    """Read the current state of every product ever listed."""
    columns = (*PRODUCT_COLUMNS.values(), "first_seen_at", "last_seen_at", "is_listed")
    return warehouse.read(PRODUCTS).select(*columns)


def price_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per product and price period (SCD Type 2), with the percent price change."""
    product_window = Window.partitionBy("id").orderBy("snapshot_at")
    price = col("price")
    previous_price = col("previous_price")
    period_starts = (
        listings(snapshots.select("id", "snapshot_at", "line_id", "price"))
        .withColumns(
            {
                "position": row_number().over(product_window),
                "previous_price": lag("price").over(product_window),
                "end": count("*").over(Window.partitionBy("id")) + 1,
            }
        )
        .filter((col("position") == 1) | ~price.eqNullSafe(previous_price))
    )
    next_position = coalesce(lead("position").over(product_window), "end")
    return period_starts.select(
        "id",
        col("snapshot_at").alias("valid_from"),
        lead("snapshot_at").over(product_window).alias("valid_to"),
        "price",
        (next_position - col("position")).alias("snapshots"),
        "previous_price",
        when(previous_price > 0, (price - previous_price) / previous_price * 100).alias(
            "change_pct"
        ),
    )


def _build_change_record(
    snapshot_col: str, previous_col: str, change_type: str, fields: Column | None = None
) -> Column:
    return struct(
        col(snapshot_col).alias("snapshot_at"),
        col(previous_col).alias("previous_snapshot_at"),
        "id",
        lit(change_type).alias("change_type"),
        lit(fields).cast("string").alias("changed_fields"),
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive snapshots."""
    # There is one row per snapshot here, so a single window partition is safe. Materializing the
    # result gives Spark the size statistics it needs to choose a broadcast join.
    snapshot_window = Window.orderBy("snapshot_at")
    snapshot_times = materialize(
        snapshots.select("snapshot_at")
        .distinct()
        .withColumn("earlier", lag("snapshot_at").over(snapshot_window))
        .withColumn("later", lead("snapshot_at").over(snapshot_window))
    )
    product_window = Window.partitionBy("id").orderBy("snapshot_at")
    changed_fields = [
        when(~col(path).eqNullSafe(lag(path).over(product_window)), path)
        for path in _ATTRIBUTE_COLUMNS
    ]
    compared = (
        listings(snapshots)
        .join(snapshot_times, "snapshot_at")
        .withColumns(
            {
                "arrives": ~lag("snapshot_at")
                .over(product_window)
                .eqNullSafe(col("earlier")),
                "leaves": ~lead("snapshot_at")
                .over(product_window)
                .eqNullSafe(col("later")),
                "differences": concat_ws(",", *changed_fields),
            }
        )
    )
    is_changed = col("earlier").isNotNull() & (col("differences") != "")
    added_or_changed = when(
        col("arrives"), _build_change_record("snapshot_at", "earlier", "added")
    ).when(
        is_changed,
        _build_change_record("snapshot_at", "earlier", "changed", col("differences")),
    )
    removed = when(
        col("leaves"), _build_change_record("later", "snapshot_at", "removed")
    )
    return compared.select(inline(array_compact(array(added_or_changed, removed))))
