"""Register warehouse tables as persistent views in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from footfall.sources.files import Location


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_or_replace_view(
    db_dir: Location,
    table_dir: Location,
    version: int,
    schema: StructType,
    subdirs: Sequence[str],
) -> None:
    """Create or replace a view over the Parquet data in the given ``subdirs`` of ``table_dir``.

    The view is named after ``table_dir`` and its database after ``db_dir``. A missing database is
    created at ``db_dir``. Replacing a view is atomic, so readers always see a complete version.
    """
    spark = table_dir.spark
    database = db_dir.hadoop_path.getName()
    view = f"`{database}`.`{table_dir.hadoop_path.getName()}`"
    comment = f"version {version} of {table_dir.address()}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_literal(db_dir.address())}"
    )
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == comment
    ):
        return
    if subdirs:
        query = f"SELECT * FROM parquet.`{table_dir.address()}/{{{','.join(subdirs)}}}`"
    else:
        query = f"SELECT inline(CAST(NULL AS array<{schema.simpleString()}>))"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT {_sql_literal(comment)} AS {query}"
    )
