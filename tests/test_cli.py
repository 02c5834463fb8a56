"""Test the command-line interface."""

import json

import pytest

from footfall.cli import main
from footfall.registry import discover_queries


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_query_requires_data_dir_option(capsys):
    with pytest.raises(SystemExit):
        main(["dim_date"])
    assert "--data-dir" in capsys.readouterr().err


def test_model_requires_cutoff_option(capsys):
    with pytest.raises(SystemExit):
        main(["churn_prediction", "--data-dir", "anywhere"])
    assert "required: --month" in capsys.readouterr().err


def test_stored_tables_can_be_queried_and_compacted(spark, odd_dir, tmp_path, capsys):
    output_args = ["--output-dir", str(tmp_path)]
    for _ in range(2):
        main(["dim_date", "--data-dir", odd_dir, *output_args])
    capsys.readouterr()
    main(
        [
            "sql",
            *output_args,
            "--statement",
            "SELECT min_by(day_of_week, date_id) FROM dim_date",
        ]
    )
    assert "Thursday" in capsys.readouterr().out
    main(["compact", *output_args])
    assert capsys.readouterr().out.count("dim_date/load-") == 1


def test_convert_catalog_combines_json_array_files_into_one_snapshot(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "1.json").write_text(json.dumps([{"id": 1}, {"id": 2}], indent=4))
    (pages_dir / "2.json").write_text(json.dumps([{"id": 3}]))
    (pages_dir / "lone object.json").write_text(json.dumps({"id": 4}))
    options = ["--files", str(pages_dir), "--output-dir", str(tmp_path)]
    main(["convert_catalog", *options, "--run-at", "2025-05-20T02:08:25"])

    part_files = (tmp_path / "products/products_2025-05-20_02-08-25.json").glob(
        "*/part-*"
    )
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["id"] for line in lines) == [1, 2, 3]
