"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from wardflow import cli
from wardflow.operators.cohort import CohortRules
from wardflow.settings import StudySettings


def test_options_match_job_signature():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["extract_all", "in", "--output-dir", "out", "--single-file"]
    )
    assert (args.data_dir, args.output_dir, args.single_file) == ("in", "out", True)
    assert parser.parse_args(["jaccard_similar_pairs", "in"]).threshold == 0.5
    with pytest.raises(SystemExit):
        parser.parse_args(["grid_export", "in"])


def test_parses_settings_and_table_names_from_json():
    settings_json = '{"rules": {"min_age": 18}, "pad_codes": false}'
    args = cli.build_parser().parse_args(
        [
            "extract_all_from_csv",
            "in",
            "--settings",
            settings_json,
            "--table-names",
            '{"a": "b"}',
        ]
    )
    assert args.settings == StudySettings(CohortRules(min_age=18), pad_codes=False)
    assert args.table_names == {"a": "b"}


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_prints_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(["jaccard_top_k", small_dir, "--k", "3", "--save", str(tmp_path / "top")])
    assert "similarity" in capsys.readouterr().out
    assert sorted(pq.read_table(tmp_path / "top")["position"].to_pylist()) == [1, 2, 3]
