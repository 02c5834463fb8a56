"""Registry of the eight star tables, with helpers to derive them on the fly or materialize them."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.exact import micros_to_currency
from footfall.operators.flatten import (
    HIT_FIELDS,
    filter_date_range,
    purchase_lines,
    session_rows,
)
from footfall.session import run_concurrently
from footfall.sources.inputs import read_session_rows
from footfall.sources.schemas import PURCHASE
from footfall.sources.warehouse import Warehouse, is_clustered
from footfall.star import dimensions, facts


@dataclass(frozen=True)
class StarTable:
    """A table definition: its builder over flattened session rows, key and date partition column.

    ``product_fields`` lists the product fields it requires in addition to the SKU.
    """

    build: Callable[..., DataFrame]
    key: str
    dated_by: str | None = None
    product_fields: Sequence[str] = ()


DIMENSIONS = {
    "dim_date": StarTable(dimensions.dim_date, "date_id"),
    "dim_user": StarTable(dimensions.dim_user, "user_id"),
    "dim_traffic_source": StarTable(dimensions.dim_traffic_source, "traffic_source_id"),
    "dim_page": StarTable(dimensions.dim_page, "page_id"),
    "dim_product": StarTable(
        dimensions.dim_product,
        "product_id",
        product_fields=dimensions.PRODUCT_ATTRIBUTES,
    ),
}
FACTS = {
    "fact_sessions": StarTable(facts.fact_sessions, "session_id", "date_id"),
    "fact_pageviews": StarTable(facts.fact_pageviews, "pageview_id", "date_id"),
    "fact_transactions": StarTable(
        facts.fact_transactions, "transaction_item_id", "date_id", facts.LINE_FIELDS
    ),
}
TABLES = DIMENSIONS | FACTS


class StarSource(Protocol):
    """Interface for reading star tables by name, implemented by ``Warehouse`` and ``DerivedStar``."""

    spark: SparkSession

    def read(
        self, name: str, since: date | None = None, through: date | None = None
    ) -> DataFrame:
        """Read a table. Fact tables can be filtered to an inclusive date range."""


@dataclass(frozen=True)
class DerivedStar:
    """Star tables as views over the raw export, for materialization or ad hoc queries.

    ``rows`` takes product field names and returns flattened session rows with at least those fields.
    """

    spark: SparkSession
    rows: Callable[..., DataFrame]

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "DerivedStar":
        """Derive the star schema from a data directory. Each table scans only the fields it needs."""
        return cls(spark, cache(partial(read_session_rows, spark, data_dir)))

    @classmethod
    def of_sessions(cls, raw_df: DataFrame) -> "DerivedStar":
        """Derive the star schema from any DataFrame with the export schema."""
        rows = session_rows(raw_df)
        return cls(raw_df.sparkSession, lambda *_: rows)

    def read(
        self, name: str, since: date | None = None, through: date | None = None
    ) -> DataFrame:
        table = TABLES[name]
        return table.build(
            filter_date_range(self.rows(*table.product_fields), since, through)
        )

    def read_by_date(self, name: str, since: date | None = None) -> DataFrame:
        """Read a fact table repartitioned by date."""
        table = FACTS[name]
        return table.build(
            filter_date_range(self.rows(*table.product_fields), since), by_date=True
        )


def store_star(
    source: StarSource,
    warehouse: Warehouse,
    names: Iterable[str] = TABLES,
    token: str | None = None,
    facts_since: date | None = None,
) -> Warehouse:
    """Create or replace star tables concurrently.

    Facts are written without a shuffle if the export is clustered by date. ``facts_since``
    excludes older facts; dimensions always cover the whole export.
    """
    names = [name for name in names if not warehouse.has_applied(name, token)]
    has_facts = any(name in FACTS for name in names)
    shuffle = has_facts and not is_clustered(
        source.read("fact_sessions", facts_since), "date_id"
    )

    def make_write_task(name: str) -> Callable[[], None]:
        write_table = partial(
            warehouse.replace, name, dated_by=TABLES[name].dated_by, token=token
        )
        if shuffle and name in FACTS and isinstance(source, DerivedStar):
            return partial(
                write_table, source.read_by_date(name, facts_since), shuffle=False
            )
        df = source.read(name, facts_since if name in FACTS else None)
        return partial(write_table, df, shuffle=shuffle)

    # A full fact_sessions write has a partition for every date, so dim_date needs no extra scan.
    dates_from_facts = {"dim_date", "fact_sessions"} <= set(names) and not facts_since
    if dates_from_facts:
        names.remove("dim_date")
    # Start the fact tables first because they take longest.
    run_concurrently(
        warehouse.spark,
        *map(make_write_task, sorted(names, key=DIMENSIONS.__contains__))
    )
    if dates_from_facts:
        dates = pa.table(
            {"date_id": pa.array(warehouse.days("fact_sessions"), pa.date32())}
        )
        dim_date_df = dimensions.dim_date(
            warehouse.spark.createDataFrame(dates).coalesce(1)
        )
        warehouse.replace("dim_date", dim_date_df, token=token)
    return warehouse


def store_missing(
    source: StarSource, warehouse: Warehouse, names: Iterable[str]
) -> Warehouse:
    """Build any of the named star tables that do not yet exist in the warehouse."""
    return store_star(
        source, warehouse, [name for name in names if not warehouse.exists(name)]
    )


def purchases(
    star: StarSource, columns: Sequence[str], since: date, through: date | None = None
) -> DataFrame:
    """Select ``fact_transactions`` columns for completed purchases in an inclusive date range."""
    if not isinstance(star, DerivedStar):
        line_items = star.read("fact_transactions", since, through)
        return line_items.filter(col("action_type") == PURCHASE).select(*columns)

    # Spark cannot push column pruning or the action filter down through two levels of explode.
    fields = [facts.AMOUNT_FIELDS.get(name, name) for name in columns]
    rows = filter_date_range(
        star.rows(*(name for name in fields if name in facts.LINE_FIELDS)),
        since,
        through,
    )
    line_items = purchase_lines(rows, *(name for name in fields if name in HIT_FIELDS))
    amounts = {
        name: micros_to_currency(facts.AMOUNT_FIELDS[name])
        for name in columns
        if name in facts.AMOUNT_FIELDS
    }
    return line_items.withColumns(amounts).select(*columns)
