"""Helpers for building synthetic raw input rows in tests."""

import calendar
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.flatten import (
    HIT_FIELDS,
    PRODUCT_FIELDS,
    SESSION_FIELDS,
    session_rows,
)
from footfall.operators.skew import MIN_HOT_ROWS_SETTING
from footfall.sources.inputs import input_path
from footfall.sources.schemas import INPUT_SCHEMAS, PURCHASE
from footfall.star.schema import DerivedStar

MILLION = 1_000_000

# Force small inputs through the same code paths as large ones, in a non-UTC time zone.
CLUSTER_LIKE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def make_spark_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a separate Spark session with the given config overrides."""
    new_session = spark.newSession()
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def _build_nested_row(field_paths: dict[str, str], values: dict) -> dict:
    row = {}
    for name, value in values.items():
        *parents, leaf = field_paths[name].split(".")
        node = row
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return row


def product(sku: str | None, **fields) -> dict:
    """Build a product entry. This and the builders below take flattened field names."""
    return _build_nested_row(PRODUCT_FIELDS, {"product_id": sku, **fields})


def hit(**fields) -> dict:
    return _build_nested_row(HIT_FIELDS, fields)


def page(path: str | None, **fields) -> dict:
    return hit(hit_type="PAGE", page_path=path, **fields)


def action(code: str, *products: dict | str, **fields) -> dict:
    entries = [
        product(entry) if isinstance(entry, str) else entry for entry in products
    ]
    return hit(action_type=code, products=entries, **fields)


def purchase(*products: dict | str, **fields) -> dict:
    return action(PURCHASE, *products, **fields)


def session(
    user: str, visit: int, day: str, *hits: dict, second: int = 0, **fields
) -> dict:
    """Build a session row starting ``second`` seconds after midnight UTC on ISO date ``day``."""
    midnight = calendar.timegm(date.fromisoformat(day).timetuple())
    keys = {"user_id": user, "visit_id": visit, "shard": day.replace("-", "")}
    values = {**keys, "start_time": midnight + second, "hits": list(hits), **fields}
    return _build_nested_row(SESSION_FIELDS, values)


def update(update_id: int, exported_at: str, row: dict) -> dict:
    return {
        "update_id": update_id,
        "exported_at": datetime.fromisoformat(exported_at),
        **row,
    }


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def make_input_df(
    spark: SparkSession, rows: list[dict], name: str = "web_sessions"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), INPUT_SCHEMAS[name])


def flat(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return session_rows(make_input_df(spark, rows))


def star(spark: SparkSession, rows: list[dict]) -> DerivedStar:
    return DerivedStar.of_sessions(make_input_df(spark, rows))


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a flat DataFrame via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_input(data_dir: str | Path, name: str, rows: list[dict]) -> Path:
    """Append a Parquet shard to an input table and return its path."""
    input_dir = Path(input_path(data_dir, name))
    input_dir.mkdir(parents=True, exist_ok=True)
    shard_path = input_dir / f"shard-{len(list(input_dir.iterdir()))}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(name, rows), input_dir / "_incoming")
    return (input_dir / "_incoming").rename(shard_path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) in row order as tuples, or scalars if only one."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]
