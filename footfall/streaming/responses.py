"""Validate streaming catalogue responses and add the accepted ones to their run's snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.catalog.ingest import (
    explode_accepted_lines,
    validate_responses,
    get_rejected_responses,
)
from footfall.catalog.snapshots import write_snapshots
from footfall.functions.exact import coalesce_zero
from footfall.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from footfall.session import run_concurrently, default_settings
from footfall.sources.warehouse import Warehouse
from footfall.streaming.runner import Batch, start_stream

INPUT = "catalog_fetches"
TABLE = "live_catalog_tally"
QUARANTINE_TABLE = "live_catalog_quarantine"


def _to_count_increments(validated_df: DataFrame) -> DataFrame:
    element_count = coalesce_zero(array_size("lines")).cast("long").alias("elements")
    return validated_df.select(
        "run_at", "outcome", lit(1).cast("long").alias("responses"), element_count
    )


def start(
    responses_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Route each response to its run's snapshot or to quarantine, and update the outcome counts.

    Snapshots track which responses they contain, so replays and the batch job add no duplicates.
    """
    validated_df = validate_responses(responses_df)
    warehouse.create(QUARANTINE_TABLE, get_rejected_responses(validated_df).schema)
    warehouse.create(TABLE, _to_count_increments(validated_df).schema)

    def process_batch(batch: Batch) -> None:
        combined_df = warehouse.read(TABLE).unionByName(
            _to_count_increments(batch.rows)
        )
        totals_df = combined_df.groupBy("run_at", "outcome").agg(
            F.sum("responses").alias("responses"), F.sum("elements").alias("elements")
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_snapshots(explode_accepted_lines(batch.rows), warehouse.root),
            lambda: warehouse.append(
                QUARANTINE_TABLE, get_rejected_responses(batch.rows), batch.token
            ),
            lambda: warehouse.replace(TABLE, totals_df, token=batch.token),
        )

    # A streaming query captures the session config at start, so it keeps it after this block exits.
    with default_settings(warehouse.spark, ALLOW_DUPLICATE_KEYS_CONF):
        return start_stream(validated_df, warehouse, TABLE, process_batch, every)
