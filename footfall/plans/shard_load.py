"""Load landed JSON session shards: store valid lines in a table and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, try_variant_get, when
from pyspark.sql.types import StructType

from footfall.functions.dates import try_parse_shard_date
from footfall.functions.exact import coalesce_zero
from footfall.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    starts_with_bracket,
    parse_strict_json,
    get_typed_field,
)
from footfall.functions.text import composite_key
from footfall.operators.flatten import session_rows
from footfall.operators.merging import insert_missing, anti_join
from footfall.session import run_concurrently, default_settings
from footfall.sources.schemas import SESSION
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse, collect_distinct_dates
from footfall.star.schema import DIMENSIONS, FACTS, TABLES

LOADED_SESSIONS_TABLE = "loaded_sessions"
QUARANTINE_TABLE = "session_line_quarantine"
LINE_STATUS_TABLE = "session_line_status"

_DEDUP_KEY = ["fullVisitorId", "visitId", "date_id"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once, producing either a ``session`` or a rejection ``reason``."""
    value = col("value")
    parsed = lines.withColumn("value", parse_strict_json(col("line"))).withColumns(
        {
            "session_id": composite_key(
                get_typed_field(value, "fullVisitorId", "string"),
                get_typed_field(value, "visitId", "bigint"),
            ),
            "date_id": try_parse_shard_date(get_typed_field(value, "date", "string")),
        }
    )
    reason = (
        when(value.isNull() | ~starts_with_bracket(col("line"), "{"), "malformed")
        .when(col("session_id").isNull(), "bad_key")
        .when(col("date_id").isNull(), "bad_date")
    )
    hits = try_variant_get(value, "$.hits", "array<variant>")
    session_columns = {
        "session_id": col("session_id"),
        "date_id": col("date_id"),
        "hit_count": coalesce_zero(array_size(hits)).cast("long"),
        "session": try_variant_get(
            value, "$", StructType.fromDDL(SESSION).simpleString()
        ),
    }
    is_valid = col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "line_id",
        "file_name",
        "reason",
        when(~is_valid, col("line")).alias("line"),
        *(
            when(is_valid, column).alias(name)
            for name, column in session_columns.items()
        ),
    )


def _with_status(parsed: DataFrame) -> DataFrame:
    """Add a ``status`` column that distinguishes the first line per key from its duplicates.

    Joining back on the line id instead of the key avoids skew from heavily duplicated keys.
    """
    first_lines = (
        parsed.filter(col("reason").isNull())
        .groupBy("session.fullVisitorId", "session.visitId", "date_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", lit("loaded").alias("status"))
    )
    joined = parsed.join(first_lines, "line_id", "left")
    return joined.withColumn("status", coalesce("reason", "status", lit("repeated")))


def _store_sessions(
    warehouse: Warehouse, sessions: DataFrame, scratch: Scratch
) -> None:
    sessions = sessions.withColumn(
        "load_number", lit(warehouse.version(LOADED_SESSIONS_TABLE) + 1)
    )
    if not warehouse.exists(LOADED_SESSIONS_TABLE):
        warehouse.replace(LOADED_SESSIONS_TABLE, sessions, dated_by="date_id")
        return
    sessions = scratch.keep(sessions)
    existing = warehouse.read_days(
        LOADED_SESSIONS_TABLE, collect_distinct_dates(sessions, "date_id")
    )
    warehouse.append(LOADED_SESSIONS_TABLE, anti_join(sessions, existing, _DEDUP_KEY))


def load_shards(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert new sessions, quarantine new invalid lines and return the status of every line.

    A line is ``malformed`` if it is not a single JSON object, ``bad_key`` if it lacks a string
    visitor id or an integer visit id, ``bad_date`` if it lacks a valid yyyyMMdd date, and
    ``repeated`` if an earlier valid line has the same visitor, visit and date. All others are
    ``loaded``.
    """
    spark = warehouse.spark
    with default_settings(spark, ALLOW_DUPLICATE_KEYS_CONF), Scratch(spark) as scratch:
        parsed = scratch.keep(parse_lines(lines))
        classified = _with_status(parsed)
        sessions = classified.filter(col("status") == "loaded").select(
            "session.*", "date_id"
        )
        rejected = parsed.filter(col("reason").isNotNull()).select(
            *lines.columns, "reason"
        )
        statuses = classified.select(
            "line_id", "file_name", "status", "session_id", "date_id", "hit_count"
        )
        run_concurrently(
            spark,
            lambda: _store_sessions(warehouse, sessions, scratch),
            lambda: insert_missing(
                warehouse, QUARANTINE_TABLE, rejected, ["file_name", "line_id"]
            ),
            lambda: warehouse.replace(LINE_STATUS_TABLE, statuses),
        )
    return warehouse.read(LINE_STATUS_TABLE)


def add_loaded_sessions(warehouse: Warehouse) -> None:
    """Incrementally append newly loaded sessions to each stored star schema table.

    Each table commits its load number high-water mark atomically with its rows, so reruns and
    restarts are idempotent and a rebuilt table reprocesses all loads. Facts are append-only, so
    existing files are never rewritten.
    """
    spark = warehouse.spark
    latest_load = warehouse.version(LOADED_SESSIONS_TABLE)
    loaded = warehouse.read(LOADED_SESSIONS_TABLE).filter(
        col("load_number") <= latest_load
    )

    def append_new_rows(table: str) -> None:
        new_sessions = loaded.filter(
            col("load_number") > warehouse.mark(table, "shard_loads")
        )
        df = TABLES[table].build(session_rows(new_sessions))
        with Scratch(spark) as scratch:
            if table in DIMENSIONS:
                df = anti_join(scratch.keep(df), warehouse.read(table), df.columns)
            warehouse.append(table, df, shard_loads=latest_load)

    # Load dimensions first so that readers never see a fact without its dimension rows.
    for tables in (DIMENSIONS, FACTS):
        run_concurrently(spark, *(partial(append_new_rows, table) for table in tables))
