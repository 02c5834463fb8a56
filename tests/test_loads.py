"""Test that load jobs produce the same tables regardless of batching, replays or interruptions."""

import json
from datetime import date
from functools import partial

import pytest

from footfall.plans import incremental, queries, shard_load
from footfall.plans.refresh import update_warehouse
from footfall.sources.inputs import CLOSING_DATE, input_fingerprint, read_input
from footfall.star.schema import DIMENSIONS, FACTS, TABLES, DerivedStar, store_star
from tests import odd_data
from tests.comparing import assert_same_rows
from tests.interrupting import interrupt_after_writes
from tests.samples import (
    make_input_df,
    page,
    purchase,
    session,
    star,
    update,
    values,
    write_input,
)


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(spark, warehouse):
    original_row = session("1", 1, "2025-05-01", purchase("A", "B"), pageviews=3)
    next_day_row = session("1", 1, "2025-05-02", purchase("C"), pageviews=4)
    store_star(
        star(spark, [original_row, original_row, next_day_row, next_day_row]),
        warehouse,
        FACTS,
    )
    next_day_files = set(
        warehouse.read_days("fact_sessions", [date(2025, 5, 2)]).inputFiles()
    )

    newer_update = update(1, "2025-06-02", session("1", 1, "2025-05-01"))
    older_update = update(
        2, "2025-06-01", session("1", 1, "2025-05-01", purchase("Z"), pageviews=9)
    )
    for update_row in (newer_update, older_update):
        incremental.merge_facts(
            warehouse, make_input_df(spark, [update_row], "session_updates")
        )

    sessions_df = warehouse.read("fact_sessions")
    assert values(sessions_df.orderBy("date_id"), "pageviews") == [None, 4, 4]
    assert values(warehouse.read("fact_transactions"), "product_id") == ["C", "C"]
    assert next_day_files and next_day_files < set(sessions_df.inputFiles())


@pytest.mark.parametrize("name", FACTS)
def test_upsert_after_build_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path, name
):
    days = [date(2025, 5, day) for day in (1, 2, 3)]
    rows = [session("1", 1, str(day), page("/"), purchase("A")) for day in days]
    write_input(tmp_path, "web_sessions", rows)
    write_input(tmp_path, "session_updates", [update(1, "2025-06-01", rows[1])])
    queries.star_schema_build(spark, str(tmp_path), warehouse.root.path)
    files_before = [warehouse.read_days(name, [day]).inputFiles() for day in days]
    getattr(queries, f"{name}_upsert")(spark, str(tmp_path), warehouse.root.path)
    files_after = [warehouse.read_days(name, [day]).inputFiles() for day in days]
    assert [old == new for old, new in zip(files_before, files_after)] == [
        True,
        False,
        True,
    ]


def test_versions_are_tracked_per_table_and_reset_on_rebuild(spark, warehouse):
    def make_row(version):
        return session("1", 1, "2025-05-01", purchase(f"v{version}"), pageviews=version)

    def merge_version(version, table_name):
        update_row = update(version, f"2025-06-0{version}", make_row(version))
        incremental.merge_facts(
            warehouse,
            make_input_df(spark, [update_row], "session_updates"),
            [table_name],
        )
        return warehouse.read(table_name)

    store_star(star(spark, [make_row(0)]), warehouse, FACTS)
    assert values(merge_version(2, "fact_sessions"), "pageviews") == [2]
    assert values(merge_version(1, "fact_transactions"), "product_id") == ["v1"]
    store_star(star(spark, [make_row(0)]), warehouse, ["fact_sessions"])
    assert values(merge_version(1, "fact_sessions"), "pageviews") == [1]


def test_ingested_lines_are_loaded_into_star_schema_exactly_once(
    spark, warehouse, tmp_path
):
    exported_rows = [
        session("1", 1, "2025-05-01", page("/old"), revenue_micros=1_500_000)
    ]
    ingested_rows = [
        exported_rows[0],
        session("2", 1, "2025-05-28", page("/new"), purchase("A"), country="Mu"),
    ]
    raw_lines = [
        *map(json.dumps, ingested_rows),
        "not JSON",
        json.dumps(ingested_rows[1]),
    ]
    records = [
        {"line_id": n, "file_name": "a", "line": line}
        for n, line in enumerate(raw_lines)
    ]
    run_load = partial(
        queries.shard_warehouse_load, spark, str(tmp_path), warehouse.root.path
    )
    write_input(tmp_path, "web_sessions", exported_rows)
    write_input(tmp_path, "session_lines", records[:1])
    run_load()
    initial_files = set(warehouse.read("fact_sessions").inputFiles())

    write_input(tmp_path, "session_lines", records[1:])
    shard_load.load_shards(
        make_input_df(spark, records[1:], "session_lines"), warehouse
    )
    assert interrupt_after_writes(6, warehouse, shard_load.add_loaded_sessions)
    load_summary_df = run_load().filter("table_name IN ('fact_sessions', 'dim_user')")

    assert_same_rows(
        load_summary_df.collect(),
        [
            ("fact_sessions", date(2025, 5, 1), 1, 1, 2, 1, 3.0),
            ("fact_sessions", date(2025, 5, 28), 0, 1, 1, 1, None),
            ("dim_user", None, 1, 1, 2, 2, None),
        ],
    )
    assert initial_files < set(warehouse.read("fact_sessions").inputFiles())
    full_build = star(spark, exported_rows + ingested_rows)
    for table_name in TABLES:
        assert_same_rows(
            warehouse.read(table_name).collect(), full_build.read(table_name).collect()
        )


def test_empty_export_is_published_and_loaded(spark, empty_dir):
    assert set(
        values(queries.star_publish(spark, empty_dir), "row_count", "null_count")
    ) == {(0, 0)}
    assert (
        values(queries.shard_warehouse_load(spark, empty_dir), "rows_after") == [0] * 5
    )


def test_incremental_dimension_load_matches_full_build(spark, warehouse, odd_dir):
    store_star(DerivedStar.of_folder(spark, odd_dir), warehouse, DIMENSIONS)
    updates_df = read_input(spark, odd_dir, "session_updates")
    assert interrupt_after_writes(
        3, warehouse, partial(incremental.extend_dimensions, updates=updates_df)
    )
    incremental.extend_dimensions(warehouse, updates_df)

    inputs = odd_data.generate_inputs()
    full_build = star(spark, inputs["web_sessions"] + inputs["session_updates"])
    for table_name in DIMENSIONS:
        assert_same_rows(
            warehouse.read(table_name).collect(), full_build.read(table_name).collect()
        )


def test_valid_lines_load_once_and_invalid_lines_are_quarantined_verbatim(
    spark, warehouse
):
    row = session("1", 1, "2025-05-28", page("/é"), purchase("A"))
    # Synthetic, deliberately corrupted lines.
    status_by_line = {
        json.dumps(row)[:-1]: "malformed",
        json.dumps(row | {"visitId": "1"}): "bad_key",
        json.dumps(row | {"date": "20250231"}): "bad_date",
        json.dumps(row | {"unknown": 1, "totals": "many"}): "loaded",
        json.dumps(row | {"hits": []}): "repeated",
    }
    records = [
        {"line_id": n, "file_name": "a", "line": line}
        for n, line in enumerate(status_by_line)
    ]
    run_load = partial(
        shard_load.load_shards, make_input_df(spark, records, "session_lines")
    )

    assert interrupt_after_writes(1, warehouse, run_load)
    for _ in range(2):
        assert values(run_load(warehouse).orderBy("line_id"), "status") == list(
            status_by_line.values()
        )
    stored_df = warehouse.read(shard_load.LOADED_SESSIONS_TABLE)
    nested_fields_df = stored_df.selectExpr(
        "date_id", "hits[0].page.pagePath", "hits[1].product.productSKU"
    )
    assert values(nested_fields_df) == [(date(2025, 5, 28), "/é", ["A"])]
    quarantined_rows = values(
        warehouse.read(shard_load.QUARANTINE_TABLE), "line", "reason"
    )
    assert_same_rows(quarantined_rows, list(status_by_line.items())[:3])


def test_update_warehouse_refreshes_stored_reports(spark, warehouse):
    def make_purchase_session(micros, country):
        return session(
            "1", 1, "2025-05-01", purchase("A", order_micros=micros), country=country
        )

    store_star(star(spark, [make_purchase_session(9_000_000, "Ys")]), warehouse)
    updates_df = make_input_df(
        spark,
        [update(1, "2025-06-01", make_purchase_session(2_000_000, "Mu"))],
        "session_updates",
    )
    update_warehouse(updates_df, warehouse, CLOSING_DATE)
    report_df = warehouse.read("customer_purchase_report")
    assert_same_rows(
        values(report_df, "country", "monthly_revenue"), [("Ys", 2.0), ("Mu", 2.0)]
    )


def test_new_shard_changes_input_fingerprint(spark, tmp_path):
    get_fingerprint = partial(input_fingerprint, spark, str(tmp_path), "web_sessions")
    write_input(tmp_path, "web_sessions", [session("1", 1, "2025-05-01")])
    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint
    write_input(tmp_path, "web_sessions", [session("2", 1, "2025-05-01")])
    assert get_fingerprint() != initial_fingerprint
