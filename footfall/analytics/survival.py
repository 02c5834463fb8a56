"""Survival analysis of time to first purchase, accounting for right-censored visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    product,
    struct,
    when,
)


def time_to_first_purchase(session_rows: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier cumulative purchase probability by first-visit medium and days elapsed.

    Visitors without a purchase are censored at the latest date in the data. Visitors are aggregated
    by duration first, so each medium's window partition is bounded by the number of days covered.
    """
    visitors = session_rows.groupBy("user_id").agg(
        F.min(struct("date_id", "start_time", "visit_id", "medium")).alias("first"),
        F.min(when(col("converted"), col("date_id"))).alias("bought_on"),
    )
    observed_until = coalesce("bought_on", session_rows.agg(F.max("date_id")).scalar())
    days = datediff(observed_until, "first.date_id").cast("long")
    durations = (
        visitors.withColumn("days", days)
        .groupBy("first.medium", "days")
        .agg(count("*").alias("visitors"), count("bought_on").alias("buyers"))
    )
    medium_window = Window.partitionBy("medium")
    survival = product(1 - col("buyers") / col("at_risk")).over(
        medium_window.orderBy("days")
    )
    at_risk = F.sum("visitors").over(medium_window.orderBy(desc("days")))
    return durations.withColumn("at_risk", at_risk).select(
        "medium",
        "days",
        "at_risk",
        "buyers",
        (col("visitors") - col("buyers")).alias("censored"),
        (1 - survival).alias("purchase_probability"),
    )
