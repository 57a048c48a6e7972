"""Test the logistic regression jobs against a reference Newton solver."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, rows_of, write_tables
from tests.messy_data import generate_messy_tables
from wardflow.plans import modelling
from wardflow.plans.grids import hourly_grid


def index_by_subject(table) -> pd.DataFrame:
    return table.to_pandas().set_index("subject_id").sort_index()


def design_matrix(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([features.fillna(0).to_numpy(float), np.ones(len(features))])


def predict_probabilities(x, coefficients):
    return np.exp(-np.logaddexp(0, -x @ coefficients))


def regularised_log_loss(x, y, coefficients) -> float:
    margins = x @ coefficients
    return (np.logaddexp(0, margins) - y * margins).sum() + (
        coefficients[:-1] ** 2
    ).sum() / 2


def fit_reference_model(x, y):
    penalty, coefficients = np.diag([1.0] * (x.shape[1] - 1) + [0.0]), np.zeros(
        x.shape[1]
    )
    for _ in range(100):
        p = predict_probabilities(x, coefficients)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hessian, x.T @ (p - y) + penalty @ coefficients)
        candidates = [coefficients - step / 2**halvings for halvings in range(20)]
        coefficients = min(
            candidates, key=lambda candidate: regularised_log_loss(x, y, candidate)
        )
    return coefficients


def assert_scores_are_optimal(predictions: pd.DataFrame, features: pd.DataFrame):
    assert list(predictions.index) == list(features.index)
    x = design_matrix(features)
    is_train = (predictions["split"] == "train").to_numpy()
    expected = predict_probabilities(
        x, fit_reference_model(x[is_train], predictions["label"].to_numpy()[is_train])
    )
    np.testing.assert_allclose(predictions["score"], expected, atol=0.003)
    assert list(predictions["prediction"]) == list(predictions["score"] > 0.5)


def test_baseline_from_stored_grid(spark, messy_dir, empty_dir, tmp_path):
    hourly_grid(spark, messy_dir, str(tmp_path))
    grid_dir = str(tmp_path / "grid")
    assert_same_rows(
        modelling.logistic_baseline(spark, messy_dir, grid_dir=grid_dir),
        modelling.logistic_baseline(spark, messy_dir),
        tolerance=0.01,
    )
    with pytest.raises(PySparkException, match="has no label"):
        modelling.logistic_baseline(spark, empty_dir, grid_dir=grid_dir)


def test_single_class_labels_produce_no_model(spark, tmp_path):
    tables = generate_messy_tables(seed=0)
    tables["patients"] = [
        patient | {"expire_flag": 0} for patient in tables["patients"]
    ]
    data_dir = write_tables(tmp_path, **tables)
    assert modelling.logistic_fit(spark, data_dir).isEmpty()
    predictions = modelling.logistic_baseline(spark, data_dir)
    assert set(rows_of(predictions, "score", "prediction")) == {(None, None)}
