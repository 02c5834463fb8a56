"""Streaming job that appends page hits to a fact table as session rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.flatten import ROW_KEY, session_rows, prune_hits
from footfall.sources.warehouse import Warehouse
from footfall.star.facts import PAGE_FIELDS, fact_pageviews
from footfall.streaming.runner import Batch, Ledger, start_stream

INPUT = "web_sessions"
TABLE = "live_fact_pageviews"
LEDGER = Ledger("live_fact_pageviews_ledger", ROW_KEY, "date_id")


def start(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each session row's page hits exactly once, even with late or duplicate deliveries."""
    hits = prune_hits("hit_type", "page_path", *PAGE_FIELDS)
    rows = session_rows(raw_df).select(*ROW_KEY, "session_id", hits)
    warehouse.create(TABLE, fact_pageviews(rows).schema, dated_by="date_id")

    def process_batch(batch: Batch) -> None:
        warehouse.append(TABLE, fact_pageviews(batch.rows), batch.token)

    return start_stream(rows, warehouse, TABLE, process_batch, every, LEDGER)
