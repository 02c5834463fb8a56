"""Row counts for multiple tables in a single report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each table, including empty ones, with its name in ``name_col``."""
    counts = (
        table.select(lit(name).alias(name_col), count("*").alias(count_col))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
