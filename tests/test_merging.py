"""Test merging rows into stored tables when the key set is too large to broadcast."""

from footfall.operators.merging import replace_rows
from footfall.sources.warehouse import Warehouse
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session, values


def test_replace_rows_keeps_unchanged_rows_in_one_file(spark, tmp_path):
    spark_session = make_spark_session(spark, CLUSTER_LIKE_SETTINGS)
    warehouse = Warehouse(spark_session, str(tmp_path / "warehouse"))

    def make_range_df(start, stop):
        return spark_session.range(start, stop).selectExpr(
            "id", "DATE'2025-05-01' AS day"
        )

    warehouse.replace("t", make_range_df(0, 300), "day")
    replace_rows(
        warehouse,
        "t",
        "day",
        make_range_df(0, 5).select("day", "id"),
        make_range_df(300, 302),
    )

    stored_df = warehouse.read("t")
    assert sorted(values(stored_df, "id")) == list(range(5, 302))
    assert (
        len(set(values(stored_df.filter("id < 300").selectExpr("input_file_name()"))))
        == 1
    )
