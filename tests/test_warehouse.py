"""Test warehouse table storage and scratch space."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from footfall.session import default_settings
from footfall.sources.scratch import Scratch, materialize, get_checkpoint_dir
from footfall.sources.warehouse import Warehouse, is_clustered
from tests.interrupting import interrupt_after_writes
from tests.samples import table, values

MAY_1 = date(2025, 5, 1)
MAY_2 = date(2025, 5, 2)
JUNE_1 = date(2025, 6, 1)


def days(spark, *rows):
    return table(spark, "day date, n int", rows)


def sorted_n_values(df):
    return sorted(values(df, "n"))


def test_reads_are_snapshot_isolated(spark, warehouse):
    warehouse.replace("t", days(spark, (MAY_1, 1)))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.withColumn("n", col("n") + 1))
    assert (sorted_n_values(snapshot_df), sorted_n_values(warehouse.read("t"))) == (
        [1],
        [2],
    )


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", days(spark, (MAY_1, 1)), dated_by="day")
    with pytest.raises(PySparkException):
        warehouse.append(
            "t", warehouse.read("t").withColumn("n", raise_error("no").cast("int"))
        )
    assert interrupt_after_writes(
        0, warehouse, lambda wh: wh.append("t", days(spark, (MAY_1, 2)))
    )
    assert sorted_n_values(warehouse.read("t")) == [1]
    assert len(warehouse.superseded("t")) == 1


def test_write_with_token_is_idempotent(spark, warehouse):
    warehouse.create("t", days(spark).schema)
    versions = []
    for token in ("first", "first", "second", *[None] * 6):
        warehouse.append("t", days(spark, (MAY_1, 1)), token)
        versions.append(warehouse.version("t"))
    assert versions == [2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert warehouse.read("t").count() == 8


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, warehouse
):
    class ConflictingWarehouse(Warehouse):
        def _publish(self, *args):
            warehouse.append("t", days(spark, (MAY_1, 1)))
            super()._publish(*args)

    warehouse.create("t", days(spark).schema)
    with pytest.raises(FileExistsError):
        ConflictingWarehouse(spark, warehouse.root.path).append(
            "t", days(spark, (MAY_1, 2))
        )
    assert sorted_n_values(warehouse.read("t")) == [1]


def test_replace_days_preserves_other_partitions(spark, warehouse):
    warehouse.replace(
        "t", days(spark, (MAY_1, 1), (MAY_2, 2), (JUNE_1, 3)), dated_by="day"
    )
    june_files = warehouse.read("t", since=JUNE_1).inputFiles()

    warehouse.replace_days("t", [MAY_1], days(spark, (MAY_1, 10), (JUNE_1, 30)))
    assert sorted_n_values(warehouse.read("t")) == [2, 3, 10]
    assert sorted_n_values(warehouse.read("t", MAY_2, MAY_2)) == [2]
    warehouse.replace_days("t", [MAY_2], days(spark))
    assert sorted_n_values(warehouse.read_days("t", [MAY_1, MAY_2])) == [10]
    assert len(june_files) == 1
    assert warehouse.read("t", since=JUNE_1).inputFiles() == june_files


def test_compaction_preserves_rows_and_last_token(spark, warehouse):
    warehouse.replace("t", days(spark, (JUNE_1, 9)), dated_by="day")
    for n in range(3):
        warehouse.append("t", days(spark, (MAY_1, n)), token=str(n))
    warehouse.compact("t")
    assert sorted_n_values(warehouse.read("t")) == [0, 1, 2, 9]
    assert len(warehouse.read("t").inputFiles()) == 2
    assert len(warehouse.superseded("t")) == 3
    assert warehouse.has_applied("t", "2")


def test_other_sessions_read_exported_views_by_name(spark, warehouse):
    warehouse.create("blank_days", days(spark).schema)
    warehouse.replace("plain_days", days(spark, (MAY_1, 5)))
    warehouse.replace(
        "dated_days", days(spark, (MAY_1, 1), (JUNE_1, 2)), dated_by="day"
    )
    warehouse.replace_days("dated_days", [MAY_1], days(spark, (MAY_1, 3)))
    warehouse.export_views("default")

    other_session = spark.newSession()
    for name, expected in {
        "blank_days": [],
        "plain_days": [5],
        "dated_days": [2, 3],
    }.items():
        assert other_session.table(name).dtypes == [("day", "date"), ("n", "int")]
        assert sorted_n_values(other_session.table(name)) == expected


def test_exported_views_reflect_later_loads_after_interruption(
    spark, warehouse, monkeypatch
):
    warehouse.export_views("followed")
    other_warehouse = Warehouse(spark.newSession(), warehouse.root.path)
    other_warehouse.replace("t", days(spark, (MAY_1, 1)), dated_by="day")
    assert sorted_n_values(spark.newSession().table("followed.t")) == [1]

    monkeypatch.setattr(other_warehouse, "_update_views", lambda name: None)
    other_warehouse.append("t", days(spark, (MAY_2, 2)))
    Warehouse(spark, warehouse.root.path)
    assert sorted_n_values(spark.newSession().table("followed.t")) == [1, 2]


def test_is_clustered_requires_enough_partitions_with_few_dates_each(spark):
    parallelism = max(spark.sparkContext.defaultParallelism, 10)

    def check_clustered(day_expr, num_partitions):
        df = spark.range(0, 5000, 1, num_partitions)
        return is_clustered(
            df.selectExpr(f"date_from_unix_date(int({day_expr})) AS day"), "day"
        )

    assert check_clustered("id div 100", parallelism)
    assert not check_clustered("id % 50", parallelism)
    assert not check_clustered("id div 100", 1)


def test_partitions_with_overlapping_dates_are_not_clustered(spark):
    df = spark.range(0, 5000, 1, max(spark.sparkContext.defaultParallelism, 10))
    overlapping_df = df.selectExpr(
        "date_from_unix_date(int(id div 100 + id % 5)) AS day"
    )
    assert not is_clustered(overlapping_df, "day")


def test_hex_digests_are_stored_compressed(spark, warehouse):
    warehouse.replace(
        "t", spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS digest")
    )
    files_df = spark.read.format("binaryFile").load(warehouse.read("t").inputFiles())
    assert files_df.selectExpr("sum(length)").first()[0] < 20_000 * 20


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("missing")


def test_default_settings_persist_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"spark.footfall.example": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.footfall.example") == "on"
    assert spark.conf.get("spark.footfall.example", None) is None


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    with Scratch(spark, str(tmp_path)) as scratch:
        scratch.keep(spark.range(3))
        assert Path(scratch.folder.path).exists()
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]
