"""Purchase funnel and cart abandonment analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, bool_or, col, count, count_if, when

from footfall.functions.dates import month_label, month_of
from footfall.functions.exact import (
    to_decimal,
    micros_to_currency,
    coalesce_zero,
    safe_divide,
)
from footfall.operators.flatten import (
    SESSION_KEY,
    hit_field,
    product_rows,
    merge_session_parts,
    deduplicate_rows,
)
from footfall.sources.schemas import (
    ADD_TO_CART,
    CHECKOUT,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
)

FUNNEL_STEPS = {
    "viewed": VIEW,
    "carted": ADD_TO_CART,
    "checked_out": CHECKOUT,
    "purchased": PURCHASE,
}


def purchase_funnel(rows: DataFrame) -> DataFrame:
    """Count sessions that reach view, cart, checkout and purchase in order, by month and device.

    Each row's funnel steps are encoded as a short string of action codes before the shuffle.
    """
    codes = list(FUNNEL_STEPS.values())
    action_sequence = array_join(
        F.filter(hit_field("action_type"), lambda code: code.isin(codes)), ""
    )
    sessions = merge_session_parts(
        rows, "device_category", action_sequence.alias("trail")
    ).select(
        month_of(col("parts")[0]["date_id"]).alias("month"),
        col("parts")[0]["device_category"].alias("device_category"),
        array_join("parts.trail", "").alias("trail"),
    )
    step_conditions = {
        name: col("trail").rlike(
            "^" + "".join(f"[^{code}]*+{code}" for code in codes[:n_steps])
        )
        for n_steps, name in enumerate(FUNNEL_STEPS, start=1)
    }
    return (
        sessions.groupBy("month", "device_category")
        .agg(
            count("*").alias("sessions"),
            *(
                count_if(condition).alias(name)
                for name, condition in step_conditions.items()
            ),
        )
        .select(
            month_label("month").alias("year_month"),
            "device_category",
            "sessions",
            *FUNNEL_STEPS,
            safe_divide("purchased", "viewed").alias("completion_rate"),
        )
    )


def cart_abandonment(rows: DataFrame) -> DataFrame:
    """Compute abandoned-cart sessions, abandonment rate and abandoned value per product."""
    cart_events = deduplicate_rows(
        product_rows(rows, [ADD_TO_CART, REMOVE_FROM_CART, PURCHASE]),
        "product_id",
        "action_type",
        "price_micros",
        "quantity",
    )
    action = col("action_type")
    line_value = to_decimal(micros_to_currency("price_micros")) * col("quantity")
    cart_items = cart_events.groupBy(*SESSION_KEY, "product_id").agg(
        bool_or(action == ADD_TO_CART).alias("carted"),
        bool_or(action == REMOVE_FROM_CART).alias("removed"),
        bool_or(action == PURCHASE).alias("bought"),
        F.sum(when(action == ADD_TO_CART, line_value)).alias("value"),
    )
    is_abandoned = ~col("bought")
    abandoned_value = coalesce_zero(F.sum(when(is_abandoned, col("value"))))
    by_product = cart_items.filter("carted").groupBy("product_id")
    return by_product.agg(
        count("*").alias("cart_sessions"),
        count_if("bought").alias("purchased_sessions"),
        count_if(is_abandoned).alias("abandoned_sessions"),
        count_if(is_abandoned & col("removed")).alias("removed_sessions"),
        safe_divide(count_if(is_abandoned), count("*")).alias("abandonment_rate"),
        abandoned_value.cast("double").alias("abandoned_value"),
    )
