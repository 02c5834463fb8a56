"""Data quality checks that explain discrepancies between star schema tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.dates import month_label
from footfall.functions.exact import (
    cast_decimals_to_double,
    exact_sum,
    micros_to_currency,
    coalesce_zero,
    safe_divide,
)
from footfall.operators.flatten import (
    explode_action_hits,
    has_action,
    hit_field,
    hit_list,
    purchase_lines,
    deduplicate_rows,
)
from footfall.sources.schemas import PAGE_HIT, PURCHASE
from footfall.star.facts import fact_orders
from footfall.star.schema import FACTS, TABLES, StarSource


def audit_keys(star: StarSource) -> DataFrame:
    """Count each star table's null keys (dropped by joins) and duplicate keys (join fan-out)."""
    has_key = col("key").isNotNull()
    rows_per_key = col("copies")
    metrics = [
        coalesce_zero(F.sum(rows_per_key)).alias("row_count"),
        coalesce_zero(F.sum(when(~has_key, rows_per_key))).alias("null_key_rows"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
        coalesce_zero(F.max(when(has_key, rows_per_key))).alias("max_rows_per_key"),
    ]
    profiles = (
        star.read(name)
        .groupBy(col(table.key).alias("key"))
        .agg(count("*").alias("copies"))
        .select(
            lit(name).alias("table_name"), lit(table.key).alias("key_column"), *metrics
        )
        for name, table in TABLES.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def compute_table_growth(before: StarSource, after: StarSource) -> DataFrame:
    """Count the rows added per dimension and per fact date, with user and revenue totals."""

    def compute_table_stats(name: str) -> DataFrame:
        df, row_count = after.read(name), count("*")
        users, revenue = lit(None), lit(None)
        if "user_id" in df.columns:
            users = count_distinct("user_id")
        if "transaction_revenue" in df.columns:
            revenue = exact_sum("transaction_revenue")
        name_col = lit(name).alias("table_name")
        group_cols = ["date_id"] if name in FACTS else []
        after_df = df.groupBy(*group_cols).agg(
            row_count.alias("rows_after"),
            users.cast("long").alias("users"),
            revenue.cast("double").alias("revenue"),
            name_col,
        )
        before_df = (
            before.read(name)
            .groupBy(*group_cols)
            .agg(row_count.alias("rows_before"), name_col)
        )
        return after_df.unionByName(before_df, allowMissingColumns=True)

    stats = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(compute_table_stats, TABLES),
    )
    rows_before = coalesce_zero(F.max("rows_before"))
    rows_after = coalesce_zero(F.max("rows_after"))
    return stats.groupBy("table_name", "date_id").agg(
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
        F.max("users").alias("users"),
        F.max("revenue").alias("revenue"),
    )


def profile_published_columns(spark: SparkSession, database: str) -> DataFrame:
    """Return the data type and null count of every star table column in a catalog database."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(f"`{database}`.{name}")
        column_exprs = ", ".join(
            f"struct('{name}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type,"
            f" count(*) AS row_count, count(*) - count(`{column}`) AS null_count)"
            for column, dtype in df.dtypes
        )
        return df.selectExpr(f"array({column_exprs}) AS columns").select(
            inline("columns")
        )

    return reduce(DataFrame.unionByName, map(profile_table, TABLES))


def _order_totals() -> Column:
    """Count the distinct transaction IDs in a row's purchase hits and sum each ID's max amount."""
    hits = F.filter(
        hit_list("action_type", "transaction_id", "order_micros"),
        lambda hit: (hit["action_type"] == PURCHASE)
        & hit["transaction_id"].isNotNull(),
    )
    amounts = transform(
        hits,
        lambda hit: struct(
            hit["transaction_id"].alias("id"),
            coalesce_zero(hit["order_micros"]).alias("micros"),
        ),
    )

    def add_if_new(acc: Column, hit: Column) -> Column:
        updated = struct(
            hit["id"].alias("id"),
            (acc["orders"] + 1).alias("orders"),
            (acc["micros"] + hit["micros"]).alias("micros"),
        )
        return when(hit["id"] == acc["id"], acc).otherwise(updated)

    initial = expr("named_struct('id', string(NULL), 'orders', 0L, 'micros', 0L)")
    sorted_amounts = sort_array(amounts, asc=False)
    return when(has_action(PURCHASE), aggregate(sorted_amounts, initial, add_if_new))


def reconcile_totals(rows: DataFrame) -> DataFrame:
    """Return one row per session row and measure whose stated total does not match its hits.

    The comparison runs map-side, so only the mismatches are shuffled.
    """
    hit_types = hit_field("hit_type")
    derived_cols = {
        "hit_count": array_size(hit_types),
        "page_count": array_size(hit_types)
        - array_size(array_remove(hit_types, PAGE_HIT)),
        "bought": _order_totals(),
    }
    measures = {
        "hits": ("total_hits", "hit_count"),
        "pageviews": ("pageviews", "page_count"),
        "transactions": ("transactions", "bought.orders"),
        "revenue_micros": ("revenue_micros", "bought.micros"),
    }
    checks = [
        struct(
            lit(name).alias("measure"),
            coalesce_zero(stated).alias("stated"),
            coalesce_zero(derived).cast("long").alias("derived"),
        )
        for name, (stated, derived) in measures.items()
    ]
    mismatches = (
        rows.withColumns(derived_cols)
        .select("*", inline(array(*checks)))
        .filter(col("stated") != col("derived"))
    )
    deduplicated_df = deduplicate_rows(
        mismatches, "session_id", "measure", "stated", "derived"
    )
    return deduplicated_df.select(
        "session_id", "date_id", "measure", "stated", "derived"
    )


def reconcile_revenue(rows: DataFrame) -> DataFrame:
    """Compare monthly revenue across the four ways the star schema can calculate it.

    ``order_revenue`` counts each order once; a purchase hit without a transaction ID counts as a
    separate order. ``session_revenue`` and ``product_revenue`` sum the session totals and the
    purchase line items, including duplicate rows. ``reported_revenue`` repeats the order total on
    each line item, as the customer and engagement reports do, and ``overstatement`` is its ratio to
    ``order_revenue``.
    """
    hits = explode_action_hits(rows, [PURCHASE], "transaction_id", "order_micros")
    hits_without_id = deduplicate_rows(
        hits.filter(col("transaction_id").isNull()), "order_micros"
    )
    revenue_dfs = [
        fact_orders(rows).selectExpr("date_id", "revenue AS order_revenue"),
        hits_without_id.select(
            "date_id", micros_to_currency("order_micros").alias("order_revenue")
        ),
        rows.selectExpr("date_id", "revenue AS session_revenue"),
        purchase_lines(rows, "order_micros").select(
            "date_id",
            micros_to_currency("line_micros").alias("product_revenue"),
            micros_to_currency("order_micros").alias("reported_revenue"),
        ),
    ]
    amounts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), revenue_dfs
    )
    monthly_totals = amounts.groupBy(month_label("date_id").alias("year_month")).agg(
        *(
            coalesce_zero(exact_sum(name)).alias(name)
            for name in amounts.drop("date_id").columns
        )
    )
    overstatement = safe_divide("reported_revenue", "order_revenue")
    return cast_decimals_to_double(
        monthly_totals.withColumn("overstatement", overstatement)
    )
