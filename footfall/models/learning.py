"""Shared helpers for the visitor models: daily activity aggregates and logistic regression."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least, lit, log1p

from footfall.functions.exact import exact_sum, coalesce_zero
from footfall.operators.flatten import deduplicate_rows
from footfall.sources.scratch import Scratch

NUM_HASH_FEATURES = 256
RIDGE_PENALTY = 0.01
# Model predictions are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-4


def aggregate_visitor_days(rows: DataFrame) -> DataFrame:
    """Deduplicate session rows and aggregate them to one row per visitor and active day.

    A visitor has at most one row per calendar day, so windows by visitor are safe from skew.
    """
    deduplicated = deduplicate_rows(
        rows, "visit_number", "pageviews", "converted", "revenue"
    )
    return deduplicated.groupBy("user_id", "date_id").agg(
        F.count("*").alias("sessions"),
        F.max("visit_number").alias("visit_number"),
        coalesce_zero(F.sum("pageviews")).alias("pageviews"),
        count_if("converted").alias("orders"),
        coalesce_zero(exact_sum("revenue")).alias("revenue"),
    )


def damped(count: Column | str) -> Column:
    """Apply ``log1p`` to a count, treating null and negative values as zero."""
    return log1p(greatest(count, lit(0)).cast("double"))


def fit_logistic_regression(
    examples: DataFrame,
    label: Column,
    numeric_features: Sequence[Column],
    categorical_cols: Sequence[str] = (),
) -> Callable[[DataFrame, str], DataFrame]:
    """Fit a ridge logistic regression and return a function that adds its probability as a column.

    ``numeric_features`` must not be null. ``categorical_cols`` are hashed, so nulls and unseen
    values need no special handling. Identical examples are collapsed into weighted rows, so each
    Newton iteration scans far less data. If the training data has only one class, every row gets
    the smoothed base rate.
    """
    numeric_cols = {
        f"_number_{index}": feature.cast("double")
        for index, feature in enumerate(numeric_features)
    }

    def with_features(df: DataFrame) -> DataFrame:
        input_cols = list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                numFeatures=NUM_HASH_FEATURES, inputCols=list(categorical_cols)
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, hasher.getOutputCol()]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)

    labelled = examples.withColumns({**numeric_cols, "label": label.cast("double")})
    weighted = labelled.groupBy(*numeric_cols, *categorical_cols, "label").count()
    with Scratch(examples.sparkSession) as scratch:
        training = scratch.keep(
            with_features(weighted).select("features", "label", "count")
        )
        label_counts = dict(training.groupBy("label").sum("count").collect())
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=RIDGE_PENALTY, tol=1e-3
        )
        model = estimator.fit(training) if len(label_counts) == 2 else None

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        if model is None:
            base_rate = (label_counts.get(1.0, 0) + 1) / (
                sum(label_counts.values()) + 2
            )
            return df.withColumn(output_col, lit(base_rate))
        floored = greatest("prediction", lit(MIN_PROBABILITY))
        clipped = least(floored, lit(1 - MIN_PROBABILITY))
        scored = model.transform(with_features(df.withColumns(numeric_cols)))
        return scored.select(*df.columns, clipped.alias(output_col))

    return predict
