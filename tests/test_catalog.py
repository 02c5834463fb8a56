"""Test writing catalog snapshots and merging them into the product table."""

import json
from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest

from footfall.catalog import history, ingest, snapshots
from footfall.catalog.queries import catalog_ingest
from footfall.sources.files import Location
from footfall.sources.inputs import read_input
from footfall.streaming.queries import stream_catalog_ingest
from tests import odd_data
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.interrupting import interrupt_after_writes
from tests.samples import make_input_df, table, values

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 5, day, 2, 8, 25) for day in (19, 20, 23))


def responses(spark, *rows):
    columns = ("fetch_id", "run_at", "http_status", "body")
    return make_input_df(
        spark, [dict(zip(columns, row)) for row in rows], "catalog_fetches"
    )


def read_stored_lines(warehouse):
    """Read the JSON records of each snapshot without Spark, keyed by snapshot name."""
    return {
        snapshot_dir.name: [
            json.loads(line)
            for part_file in sorted(snapshot_dir.glob("*/part-*"))
            for line in part_file.read_bytes().splitlines()
        ]
        for snapshot_dir in Path(
            warehouse.root.path, snapshots.SNAPSHOT_FOLDER
        ).iterdir()
    }


def test_snapshot_preserves_all_elements_and_unknown_fields(spark, warehouse):
    items = [
        {"id": 1, "title": "é🌿\n ", "price": 695, "new": {"a": [1.5]}},
        None,
        "text",
        {},
        {},
    ]
    body = json.dumps(items, indent=4)
    ingest.ingest_responses(responses(spark, (1, MONDAY, 200, body)), warehouse)
    assert read_stored_lines(warehouse) == {"products_2025-05-19_02-08-25.json": items}


def test_reruns_preserve_snapshots_and_do_not_duplicate_rejections(spark, warehouse):
    # The failed responses are synthetic.
    first_batch = [
        (1, MONDAY, 200, '[{"id": 1}]'),
        (2, MONDAY, 503, "[1]"),
        (3, MONDAY, None, None),
    ]
    second_batch = [
        (4, TUESDAY, 200, '[{"id": 1, "id": 2}]'),
        (5, TUESDAY, 200, '{"id": 3}'),
    ]
    second_batch += [(6, FRIDAY, 200, "<html>"), (7, FRIDAY, 200, "[]")]

    first_batch_df = responses(spark, *first_batch)
    assert interrupt_after_writes(
        0,
        warehouse,
        lambda failing_warehouse: ingest.ingest_responses(
            first_batch_df, failing_warehouse
        ),
    )
    for rows in (first_batch, second_batch, first_batch + second_batch):
        ingest.ingest_responses(responses(spark, *rows), warehouse)

    assert read_stored_lines(warehouse) == {
        "products_2025-05-19_02-08-25.json": [{"id": 1}],
        "products_2025-05-20_02-08-25.json": [{"id": 2}],
    }
    rejected_df = warehouse.read(ingest.REJECTED_RESPONSES).orderBy("fetch_id")
    reasons = ["http_error", "no_response", "not_array", "invalid_json", "empty"]
    assert values(rejected_df, "fetch_id", "outcome") == list(
        zip([2, 3, 5, 6, 7], reasons)
    )


def test_late_arriving_page_is_appended_to_snapshot_once(spark, warehouse):
    pages = [(1, MONDAY, 200, "[1]"), (2, MONDAY, 200, "[2]"), (3, MONDAY, 200, "[1]")]
    for rows in (pages[:1], pages[:1], pages, pages[1:]):
        ingest.ingest_responses(responses(spark, *rows), warehouse)
    assert [sorted(lines) for lines in read_stored_lines(warehouse).values()] == [
        [1, 1, 2]
    ]


@pytest.mark.parametrize("renames", range(4))
def test_snapshot_write_recovers_from_failure_at_any_step(
    spark, warehouse, monkeypatch, renames
):
    rows = [(MONDAY, 1, "1"), (MONDAY, 1, "1"), (TUESDAY, 2, "2")]
    lines_df = table(spark, "run_at timestamp_ntz, source_id long, line string", rows)
    allowed_calls = iter([Location.publish_as] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Location, "publish_as", lambda *paths: next(allowed_calls)(*paths)
        )
        snapshots.write_snapshots(lines_df, warehouse.root)
    snapshots.write_snapshots(lines_df, warehouse.root)
    assert sorted(read_stored_lines(warehouse).values()) == [[1, 1], [2]]


@pytest.mark.parametrize(
    "jobs", list(permutations([catalog_ingest, stream_catalog_ingest]))
)
def test_batch_and_streaming_ingestion_share_snapshots(
    spark, warehouse, small_dir, jobs
):
    for job in jobs:
        job(spark, small_dir, warehouse.root.path)
    assert_matches_sql(
        snapshots.read_fetched_products(warehouse.root), "catalog_ingest", small_dir
    )


def test_reexport_appends_only_missing_lines(spark, warehouse, odd_dir):
    products_df = read_input(spark, odd_dir, "catalog_snapshots")
    for batch_df in (products_df.filter("line_id % 2 = 0"), products_df, products_df):
        snapshots.export_products(batch_df, warehouse.root)
    exported_df = snapshots.read_exported_products(warehouse.root)
    assert_matches_sql(exported_df, "catalog_ndjson_roundtrip", odd_dir)


def test_snapshot_merge_is_order_independent_and_idempotent(spark, warehouse, odd_dir):
    rows = odd_data.generate_inputs()["catalog_snapshots"]
    for snapshot_indices in ([4, 1], [0, 3], [1, 2]):
        snapshot_times = [odd_data.SNAPSHOTS[i] for i in snapshot_indices]
        batch = [row for row in rows if row["snapshot_at"] in snapshot_times]
        history.merge_products(
            make_input_df(spark, batch, "catalog_snapshots"), warehouse
        )
    assert_matches_sql(
        history.read_current_products(warehouse), "catalog_upsert", odd_dir
    )
    quarantined_line_ids = values(warehouse.read(history.LINES_WITHOUT_ID), "line_id")
    assert sorted(quarantined_line_ids) == [
        row["line_id"] for row in rows if row["id"] is None
    ]


def test_snapshot_gap_marks_product_removed_but_keeps_price_interval_open(spark):
    listings = [
        (MONDAY, 1, 9.0),
        (MONDAY, 1, 5.0),
        (TUESDAY, None, 1.0),
        (FRIDAY, 1, 5.0),
    ]
    rows = [
        {
            "line_id": line_id,
            "snapshot_at": snapshot_at,
            "id": product_id,
            "price": price,
        }
        for line_id, (snapshot_at, product_id, price) in enumerate(listings)
    ]
    snapshots_df = make_input_df(spark, rows, "catalog_snapshots")
    assert values(history.price_history(snapshots_df)) == [
        (1, MONDAY, None, 5.0, 2, None, None)
    ]
    assert_same_rows(
        history.snapshot_diff(snapshots_df).collect(),
        [(TUESDAY, MONDAY, 1, "removed", None), (FRIDAY, TUESDAY, 1, "added", None)],
    )
