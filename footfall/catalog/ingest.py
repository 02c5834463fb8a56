"""Validate fetched catalogue responses and write the accepted ones to snapshots."""

from datetime import datetime
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from footfall.catalog.snapshots import write_snapshots
from footfall.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    starts_with_bracket,
    parse_strict_json,
)
from footfall.operators.merging import insert_missing
from footfall.session import run_concurrently, default_settings
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse

REJECTED_RESPONSES = "rejected_catalog_responses"
ACCEPTED = "accepted"
MIN_ERROR_STATUS = 400


def read_saved_responses(spark: SparkSession, path: str, run_at: datetime) -> DataFrame:
    """Read JSON array files, such as downloaded catalogue pages, as the responses of one run.

    ``run_at`` is in UTC. Each file is read in full by one task, so keep the catalogue paginated.
    """
    run_timestamp = lit(f"{run_at:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path", run_timestamp).alias("fetch_id"),
        run_timestamp.alias("run_at"),
        lit(HTTPStatus.OK.value).alias("http_status"),
        col("value").alias("body"),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a validation ``outcome``. Accepted responses get JSON ``lines`` and a null body."""
    body, value = col("body"), col("value")
    elements = try_variant_get(value, "$", "array<variant>")
    outcome = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") >= MIN_ERROR_STATUS, "http_error")
        .when(value.isNull(), "invalid_json")
        .when(~starts_with_bracket(body, "["), "not_array")
        .when(array_size(elements) == 0, "empty")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED
    return (
        responses.withColumn("value", parse_strict_json(body))
        .withColumn("outcome", outcome)
        .select(
            "fetch_id",
            "run_at",
            "http_status",
            "outcome",
            when(~is_accepted, body).alias("body"),
            when(is_accepted, transform(elements, lambda item: to_json(item))).alias(
                "lines"
            ),
        )
    )


def explode_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return one row per element of the accepted responses, with its run time and source id."""
    return validated.selectExpr(
        "run_at", "fetch_id AS source_id", "explode(lines) AS line"
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their body and rejection reason."""
    return validated.filter(col("outcome") != ACCEPTED).drop("lines")


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> None:
    """Idempotently append accepted responses to their run's snapshot and record rejected ones.

    A run with no accepted elements creates no snapshot, so an outage cannot be mistaken for an
    empty catalogue.
    """
    spark = warehouse.spark
    with default_settings(spark, ALLOW_DUPLICATE_KEYS_CONF), Scratch(spark) as scratch:
        validated = scratch.keep(validate_responses(responses))
        run_concurrently(
            spark,
            lambda: write_snapshots(explode_accepted_lines(validated), warehouse.root),
            lambda: insert_missing(
                warehouse,
                REJECTED_RESPONSES,
                get_rejected_responses(validated),
                ["fetch_id"],
            ),
        )
