"""Forecast next month's units for each recently sold product."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    when,
)

from footfall.functions.dates import month_end, months_apart, months_before
from footfall.functions.exact import coalesce_zero, safe_divide
from footfall.operators.flatten import (
    SESSION_KEY,
    filter_date_range,
    product_rows,
    deduplicate_rows,
)
from footfall.sources.schemas import PURCHASE, SHOPPING_ACTIONS
from footfall.sources.scratch import materialize

HISTORY_MONTHS = 6
# Exponential decay factor: each month's weight relative to the following month.
MONTHLY_DECAY = 0.8
BACKTEST_MONTHS = 3
# Candidate weights for blending a product's own sales with its interest-based estimate.
OWN_SALES_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
# Candidate deductions in units, since rare bulk orders lift the mean above the typical month.
BULK_ALLOWANCES = (0.0, 0.25, 0.5, 0.75, 1.0)


def _build_product_features(rows: DataFrame, month: date) -> DataFrame:
    """Build point-in-time product features for ``month`` and each backtest offset ``back``."""
    rows_in_range = filter_date_range(
        rows, months_before(month, HISTORY_MONTHS + BACKTEST_MONTHS), month_end(month)
    )
    entries = deduplicate_rows(
        product_rows(rows_in_range, SHOPPING_ACTIONS),
        "product_id",
        "action_type",
        "quantity",
    )
    is_purchase = col("action_type") == PURCHASE
    monthly = entries.groupBy(
        "product_id", months_apart("date_id", lit(month)).alias("ago")
    ).agg(
        count_distinct(*SESSION_KEY).alias("sessions"),
        bool_or(is_purchase).alias("sold"),
        F.sum(when(is_purchase, col("quantity"))).alias("units"),
    )

    age_months = col("ago") - col("back")
    total_weight = sum(MONTHLY_DECAY**months for months in range(HISTORY_MONTHS))
    weight = when(
        age_months > 0, F.pow(lit(MONTHLY_DECAY), age_months - 1) / total_weight
    )

    def sum_units_at_lag(lag_months: int) -> Column:
        return coalesce_zero(F.sum(when(age_months == lag_months, col("units"))))

    products = materialize(
        monthly.withColumn("back", explode(lit(list(range(BACKTEST_MONTHS + 1)))))
        .filter(age_months.between(0, HISTORY_MONTHS))
        .groupBy("back", "product_id")
        .agg(
            bool_or(col("sold") & (age_months > 0)).alias("sold"),
            coalesce_zero(F.sum(weight * col("units"))).alias("sales"),
            F.sum(weight * col("sessions")).alias("interest"),
            sum_units_at_lag(1).alias("last_month_units"),
            sum_units_at_lag(0).alias("actual_units"),
        )
        .filter("sold")
    )
    rates = products.groupBy("back").agg(
        safe_divide(F.sum("sales"), F.sum("interest")).alias("rate")
    )
    with_rates = products.join(
        broadcast(rates), "back"
    )  # rates has one row per forecast month
    return with_rates.withColumn("suggested", col("interest") * col("rate"))


def _forecast(sales_weight: Column, bulk_allowance: Column) -> Column:
    expected_units = sales_weight * col("sales") + (1 - sales_weight) * col("suggested")
    return greatest(expected_units - bulk_allowance, lit(0.0))


def _tune_forecast_params(backtest_features: DataFrame) -> list[float]:
    """Grid-search the weight and allowance that minimise absolute error.

    Falls back to plain exponential smoothing when there is no backtest data.
    """
    param_grid = lit(
        [list(params) for params in product(OWN_SALES_WEIGHTS, BULK_ALLOWANCES)]
    )
    error = F.abs(_forecast(col("blend")[0], col("blend")[1]) - col("actual_units"))
    best = (
        backtest_features.withColumn("blend", explode(param_grid))
        .groupBy("blend")
        .agg(F.round(F.sum(error), 3).alias("error"))
        .orderBy("error", "blend")
        .first()
    )
    return best.blend if best else [1.0, 0.0]


def forecast_demand(rows: DataFrame, month: date) -> DataFrame:
    """Return forecast and actual units in ``month`` for products sold in the previous six months.

    Most products have sparse sales but are viewed far more often. The forecast blends a product's
    smoothed sales with an estimate from its share of shopping sessions, using parameters tuned by
    backtesting on the previous three months.
    """
    features = _build_product_features(rows, month.replace(day=1))
    best_params = _tune_forecast_params(features.filter(col("back") > 0))
    forecast = _forecast(*map(lit, best_params)).alias("forecast_units")
    current_features = features.filter(col("back") == 0)
    return current_features.select(
        "product_id", "last_month_units", forecast, "actual_units"
    )
