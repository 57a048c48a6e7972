"""Tests for the multi-stage study pipeline, from source tables to the report."""

import pytest

from tests.helpers import rows_of
from wardflow.models import sequence
from wardflow.plans.study import mortality_study


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_rejects_missing_upstream_stage_and_unknown_stage(spark, messy_dir, tmp_path):
    with pytest.raises(RuntimeError, match="needs extracts"):
        mortality_study(spark, messy_dir, str(tmp_path), stage="grid")
    with pytest.raises(ValueError, match="Unknown stage"):
        mortality_study(spark, messy_dir, str(tmp_path), stage="plots")


def test_empty_input_reports_zero_counts_and_null_metrics(spark, empty_dir):
    assert rows_of(mortality_study(spark, empty_dir)) == [
        (model, 0, 0, 0, 0, *[None] * 6) for model in ("logistic", "sequence")
    ]
