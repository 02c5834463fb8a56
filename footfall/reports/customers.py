"""Monthly customer spending patterns over the past year.

Revenue is the order total summed once per product row, matching the grain of ``fact_transactions``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, lag, when

from footfall.functions.dates import month_label, months_before, resolve_as_of_date
from footfall.functions.exact import cast_decimals_to_double, exact_sum, safe_divide
from footfall.star.schema import StarSource, purchases

WINDOW_MONTHS = 12
TOP_CUSTOMERS = 5
# Exclusive thresholds for high and low spending, as percentages of the year's monthly average.
HIGH_SPENDING_PCT = 150
LOW_SPENDING_PCT = 50


def window_start(as_of: date | None) -> date:
    """Return the inclusive start date of the lookback window."""
    return months_before(resolve_as_of_date(as_of), WINDOW_MONTHS)


def _read_recent_purchases(star: StarSource, as_of: date | None) -> DataFrame:
    columns = ("user_id", "date_id", "transaction_id", "transaction_revenue")
    line_items = purchases(star, columns, window_start(as_of))
    return line_items.withColumn("year_month", month_label("date_id"))


def _spending_aggregates(revenue_alias: str) -> list[Column]:
    return [
        exact_sum("transaction_revenue").alias(revenue_alias),
        count_distinct("transaction_id").alias("transaction_count"),
    ]


def _with_spending_patterns(monthly_spending: DataFrame, *order_by: str) -> DataFrame:
    """Compare each row's revenue with the user's yearly total and with their previous row."""
    monthly = col("monthly_revenue")
    yearly = col("yearly_revenue")
    annualised_pct = monthly * (WINDOW_MONTHS * 100)
    previous = lag(monthly).over(Window.partitionBy("user_id").orderBy(*order_by))
    return monthly_spending.withColumns(
        {
            "pct_of_yearly_spend": safe_divide(monthly, yearly),
            "spending_pattern": when(
                annualised_pct > yearly * HIGH_SPENDING_PCT, "High Spending Month"
            )
            .when(annualised_pct < yearly * LOW_SPENDING_PCT, "Low Spending Month")
            .otherwise("Normal Spending Month"),
            "mom_change_pct": safe_divide(monthly - previous, previous) * 100,
        }
    )


def _rank_top_customers(star: StarSource, as_of: date | None, count: int) -> DataFrame:
    """Return the top ``count`` (user, country, device category) groups by revenue.

    Revenue counts once per ``dim_user`` row in a group, so the user's total is multiplied by that
    row count. Groups per user are bounded by the number of countries and device categories.
    """
    group_columns = ("user_id", "country", "device_category")
    profiles = (
        star.read("dim_user")
        .groupBy(*group_columns)
        .agg(F.count("*").alias("profiles"))
    )
    spending = (
        _read_recent_purchases(star, as_of)
        .groupBy("user_id")
        .agg(*_spending_aggregates("revenue"))
    )
    total_revenue = (col("revenue") * col("profiles")).alias("total_revenue")
    return (
        profiles.join(spending, "user_id")
        .select(*group_columns, total_revenue, "transaction_count")
        .orderBy(desc("total_revenue"), *group_columns)
        .limit(count)
    )


def top_customers(
    star: StarSource, as_of: date | None = None, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the (user, country, device) groups with the highest revenue in the past year."""
    return cast_decimals_to_double(_rank_top_customers(star, as_of, count))


def customer_purchase_report(
    star: StarSource, as_of: date | None = None, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Report the top customers' monthly spending, classified and compared with the previous row.

    A user in several top groups has several rows per month, and each row after the first is
    compared with a row from the same month.
    """
    as_of = resolve_as_of_date(as_of)
    group_columns = ("user_id", "country", "device_category")
    top_groups = _rank_top_customers(star, as_of, count).select(
        *group_columns, col("total_revenue").alias("yearly_revenue")
    )
    spending = (
        _read_recent_purchases(star, as_of)
        .join(
            broadcast(top_groups), "user_id"
        )  # Safe to broadcast: at most `count` rows.
        .groupBy(*group_columns, "year_month", "yearly_revenue")
        .agg(*_spending_aggregates("monthly_revenue"))
        .select(
            *group_columns,
            "year_month",
            "monthly_revenue",
            "transaction_count",
            "yearly_revenue"
        )
    )
    report = cast_decimals_to_double(
        _with_spending_patterns(spending, "year_month", "country", "device_category")
    )
    return report.orderBy(
        desc("yearly_revenue"), "user_id", "year_month", "country", "device_category"
    )


def customer_spending_patterns(
    star: StarSource, as_of: date | None = None
) -> DataFrame:
    """Classify every customer's monthly spending over the past year."""
    spending = (
        _read_recent_purchases(star, as_of)
        .groupBy("user_id", "year_month")
        .agg(*_spending_aggregates("monthly_revenue"))
        .withColumn(
            "yearly_revenue",
            F.sum("monthly_revenue").over(Window.partitionBy("user_id")),
        )
    )
    return cast_decimals_to_double(_with_spending_patterns(spending, "year_month"))
