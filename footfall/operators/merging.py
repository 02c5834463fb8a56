"""Insert and upsert operations for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.operators.sifting import split_by_key_bitmap
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse, collect_distinct_dates


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    return left.join(
        right_keys, expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def semi_join(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``history`` whose key occurs in ``batch``, using null-safe equality.

    ``batch`` should be materialized so Spark knows its size and can broadcast it if it is small.
    ``history`` is then scanned without a shuffle.
    """
    return _null_safe_join(history, batch, keys, "left_semi")


def anti_join(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a materialized ``batch`` whose key does not occur in ``history``."""
    return _null_safe_join(batch, semi_join(history, batch, keys), keys, "left_anti")


def insert_missing(
    warehouse: Warehouse, table_name: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Insert the rows whose key is not yet in the table, creating the table if needed."""
    if not warehouse.exists(table_name):
        warehouse.replace(table_name, df)
        return
    with Scratch(warehouse.spark) as scratch:
        warehouse.append(
            table_name, anti_join(scratch.keep(df), warehouse.read(table_name), keys)
        )


def replace_rows(
    warehouse: Warehouse,
    table_name: str,
    dated_by: str,
    delete_keys: DataFrame,
    new_rows: DataFrame,
    token: str | None = None,
) -> None:
    """Atomically delete the rows that match ``delete_keys`` and insert ``new_rows``.

    ``delete_keys`` must contain no nulls, include the table's date column and cover every date in
    ``new_rows``. Only those date partitions are read and rewritten. Existing rows keep their date
    partitioning for any number of keys: only new rows and candidate matches are shuffled.
    """
    dates = collect_distinct_dates(delete_keys, dated_by)
    candidates, unmatched = split_by_key_bitmap(
        warehouse.read_days(table_name, dates), delete_keys, *delete_keys.columns
    )
    retained = candidates.join(delete_keys, delete_keys.columns, "left_anti")
    rebalanced = retained.union(new_rows.select(*retained.columns)).hint(
        "rebalance", dated_by
    )
    warehouse.replace_days(
        table_name, dates, unmatched.unionByName(rebalanced), token, shuffle=False
    )
