"""End-to-end tests from input CSV files to the grid, models and scores. All input is synthetic."""

import csv
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.helpers import time_at, rows_of, run_named_query
from wardflow.plans import grids, modelling
from wardflow.plans.extraction import SOURCE_TABLES
from wardflow.plans.study import mortality_study_from_csv
from wardflow.presets import FEATURES
from wardflow.sources.tables import MissingColumnError


def write_csv(path: Path, header: list[str], rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def on_one_line(value):
    return (
        value.replace("\n", " ").replace("\r", " ") if isinstance(value, str) else value
    )


def export_tables_to_csv(data_dir: str, output_dir: Path) -> str:
    """Export the source tables as CSV files with their columns in reverse order."""
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = [[*map(on_one_line, reversed(row))] for row in rows_of(table)]
        write_csv(output_dir / f"{name.upper()}.csv", table.column_names[::-1], rows)
    return str(output_dir)


def test_scoring_new_patients_imputes_with_study_means(spark, medium_dir, tmp_path):
    scores_df = modelling.score_new_patients(
        spark, medium_dir, str(tmp_path / "scores")
    )
    grid_df = grids.grid_from_extracts(spark, medium_dir, str(tmp_path / "grid"))
    grid_means = dict(
        rows_of(pq.read_table(tmp_path / "grid/means"), "feature", "mean")
    )
    study_means = dict(
        rows_of(run_named_query(medium_dir, "feature_means"), "feature", "mean")
    )
    tensors = pq.read_table(f"{medium_dir}/model_weights.parquet")
    weights = dict(rows_of(tensors, "tensor", "weights"))

    expected = []
    for subject, *values in rows_of(
        grid_df.filter("step = 47"), "subject_id", *FEATURES
    ):
        imputed = [
            study_means[f] if v == grid_means[f] else v
            for f, v in zip(FEATURES, values)
        ]
        margin = weights["logistic.bias"][0] + sum(
            weight * value for weight, value in zip(weights["logistic.weight"], imputed)
        )
        expected.append((subject, pytest.approx(1 / (1 + math.exp(-margin)))))
    assert (
        rows_of(scores_df.filter("model = 'logistic'"), "subject_id", "score")
        == expected
    )
    assert scores_df.count() == 2 * len(expected) > 0


def test_reads_extracts_by_column_name_with_duplicate_and_null_ids(spark, tmp_path):
    def write_extract(name, header, rows):
        write_csv(tmp_path / name / "part.csv", header.split(), rows)

    heart_rate_rows = [
        (1, 5, time_at(1), "70"),
        (1, 5, time_at(1), "90"),
        (1, None, time_at(1), "99"),
    ]
    sodium_rows = [
        (None, 1, time_at(1), "130"),
        (None, 1, time_at(1), "130"),
        (9, 2, None, "160"),
    ]
    for name in FEATURES:
        rows = {"hr": heart_rate_rows, "sodium": sodium_rows}.get(name, [])
        write_extract(name, "SUBJECT_ID row_id charttime value", rows)
    with pytest.raises(AnalysisException, match="icustays"):
        grids.extracts_to_grid(spark, str(tmp_path))
    stays = [
        (time_at(0), stay_id, "x", subject)
        for stay_id, subject in [(7, 1), (7, 1), (7, 2), (None, 3)]
    ]
    write_extract("icustays", "intime icustay_id ward subject_id", stays)
    with pytest.raises(MissingColumnError, match="icustay_id, gcs"):
        grids.extracts_to_grid(spark, str(tmp_path))
    write_extract(
        "gcs", "gcs charttime icustay_id", [(6, time_at(1), 7), (12, time_at(1), None)]
    )

    grid_df = grids.extracts_to_grid(spark, str(tmp_path))
    assert grid_df.count() == 3 * 48
    assert rows_of(grid_df.filter("step = 0"), "subject_id", "hr", "sodium", "gcs") == [
        (1, 90, 140, 6),
        (2, pytest.approx(259 / 3), 140, 6),
        (3, pytest.approx(259 / 3), 140, 9),
    ]
