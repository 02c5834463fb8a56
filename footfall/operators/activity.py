"""Monthly visitor activity, retention and churn."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from footfall.functions.dates import month_of
from footfall.functions.exact import coalesce_zero, safe_divide


def aggregate_visitor_months(rows: DataFrame) -> DataFrame:
    """Return one row per visitor and active ``month``, with all their active months in ``months``.

    Requires ``user_id`` and ``date_id``. The sets are aggregated map-side and hold at most one
    entry per calendar month, so one shuffle suffices however many rows a visitor has.
    """
    active_months = rows.groupBy("user_id").agg(
        collect_set(month_of("date_id")).alias("months")
    )
    return active_months.withColumn("month", explode("months"))


def with_churn(monthly_counts: DataFrame) -> DataFrame:
    """Add month-over-month churn, given ``active_users`` and ``retained_users`` per ``month``."""
    # There is one row per month here, so a single window partition is safe.
    previous_row = lag(struct("month", "active_users")).over(Window.orderBy("month"))
    is_consecutive = previous_row["month"] == add_months("month", -1)
    previous_users = when(is_consecutive, previous_row["active_users"]).otherwise(0)
    return (
        monthly_counts.withColumn("previous_active_users", previous_users)
        .withColumn(
            "churned_users", col("previous_active_users") - col("retained_users")
        )
        .withColumn("churn_rate", safe_divide("churned_users", "previous_active_users"))
    )


def compute_monthly_retention(rows: DataFrame) -> DataFrame:
    """Count active, previously active, retained and churned visitors per ``month`` with data."""
    is_retained = array_contains("months", add_months("month", -1))
    counts = (
        count("*").alias("active_users"),
        count_if(is_retained).alias("retained_users"),
    )
    return with_churn(aggregate_visitor_months(rows).groupBy("month").agg(*counts))


def fill_period_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last_period: Column,
    measure_col: str,
) -> DataFrame:
    """Fill in the missing periods of each series, from its first period through ``last_period``.

    Periods are integer day or month indexes. Added rows are forward-filled from the previous row,
    with ``measure_col`` set to 0.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return (
        df.withColumns({"_own": col(period_col), "_last": last_period})
        .withColumn("_last", coalesce(next_period - 1, "_last"))
        .withColumn(period_col, explode(sequence("_own", "_last")))
        .withColumn(
            measure_col,
            coalesce_zero(when(col(period_col) == col("_own"), col(measure_col))),
        )
        .drop("_own", "_last")
    )
