"""Test that streaming matches batch results across arrival orders, micro-batches and restarts."""

import os
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from footfall.operators.skew import MIN_HOT_ROWS_SETTING
from footfall.session import default_settings
from footfall.sources.inputs import stream_input
from footfall.streaming import (
    carts,
    pageviews,
    queries,
    retention,
    visits,
)
from tests.samples import action, page, purchase, session, update, values, write_input


def run_streaming_job(job, data_dir, warehouse):
    stream_df = stream_input(warehouse.spark, data_dir, job.INPUT, files_per_batch=1)
    job.start(stream_df, warehouse).awaitTermination()


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes rows to one file, runs the job and returns its output table."""

    def ingest_rows(job, *rows):
        write_input(tmp_path, job.INPUT, list(rows))
        run_streaming_job(job, str(tmp_path), warehouse)
        return warehouse.read(job.TABLE)

    return ingest_rows


def test_late_row_merges_two_visits_across_midnight(deliver):
    page_hit = page("/", hit_time=0)
    evening = session("1", 1, "2025-01-31", page_hit, second=86_400 - 1800)
    night = session("1", 2, "2025-02-01", page_hit, second=1800)
    assert deliver(visits, evening, night).count() == 2
    merged_df = deliver(visits, session("1", 3, "2025-02-01", page_hit), evening)
    assert values(merged_df, "started_at", "ended_at", "hits") == [
        (datetime(2025, 1, 31, 23, 30), datetime(2025, 2, 1, 0, 30), 3)
    ]
    assert values(deliver(visits, night), "hits") == [3]


def test_purchase_converts_cart_additions_from_previous_24_hours(deliver):
    additions = [action("3", "A", hit_time=millis) for millis in (0, 1)]
    initial_df = deliver(carts, session("1", 1, "2025-01-31", *additions))
    assert values(initial_df, "status") == ["not_purchased"] * 2
    updated_df = deliver(
        carts, session("1", 2, "2025-02-01", purchase("A", hit_time=1))
    )
    assert values(updated_df.orderBy("added_at"), "status") == [
        "not_purchased",
        "purchased",
    ]


@pytest.mark.parametrize("job", [visits, carts])
def test_batch_rewrites_only_changed_partitions_and_cleans_up_scratch(
    spark, deliver, job
):
    def make_noon_session(visit_id, day_offset):
        iso_date = str(date(2025, 1, 1) + timedelta(day_offset))
        return session(
            "1", visit_id, iso_date, action("3", "A", hit_time=visit_id), second=43_200
        )

    files_before = set(
        deliver(job, *(make_noon_session(1, day) for day in range(40))).inputFiles()
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.iterdir())
    with default_settings(spark, {MIN_HOT_ROWS_SETTING: "2"}):
        files_after = set(
            deliver(job, make_noon_session(2, 0), make_noon_session(2, 39)).inputFiles()
        )
    rewritten_partitions = {
        Path(file).parent.name for file in files_before ^ files_after
    }
    assert rewritten_partitions == {"period=2025-01-01", "period=2025-02-09"}
    assert set(checkpoint_dir.iterdir()) == dirs_before


def test_late_row_updates_next_month_retention(deliver):
    deliver(retention, session("1", 1, "2025-01-01"), session("2", 1, "2025-02-01"))
    retention_df = deliver(retention, session("2", 2, "2025-01-31")).orderBy("month")
    counts = values(retention_df, "active_users", "retained_users", "churn_rate")
    assert counts == [(2, 0, None), (1, 1, 0.5)]


def test_late_file_with_old_modification_time_is_processed(deliver, tmp_path):
    deliver(pageviews, session("1", 1, "2025-05-01", page("/punctual")))
    late_file = write_input(
        tmp_path, pageviews.INPUT, [session("2", 1, "2025-03-01", page("/late"))]
    )
    old_mtime = time.time() - 60 * 86_400
    os.utime(late_file, (old_mtime, old_mtime))
    assert sorted(values(deliver(pageviews), "page_id")) == ["/late", "/punctual"]


def test_stream_with_trigger_interval_picks_up_new_files(spark, warehouse, tmp_path):
    write_input(tmp_path, pageviews.INPUT, [])
    stream_df = stream_input(spark, str(tmp_path), pageviews.INPUT)
    query = pageviews.start(stream_df, warehouse, every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_input(
            tmp_path, pageviews.INPUT, [session("1", 1, "2025-05-01", page("/new"))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(pageviews.TABLE), "page_id") == ["/new"]
