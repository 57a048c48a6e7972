"""Jobs that build, write, refresh and summarize the hourly grid."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import grid, series
from wardflow.operators.grid import GRID_KEY, GridSpec
from wardflow.plans.extraction import ExtractWriter, delivered_tables
from wardflow.plans.grid_store import GridStore
from wardflow.plans.study_data import open_extracted_study, open_study
from wardflow.settings import StudySettings
from wardflow.sources.matrix_folders import read_matrix_folders, write_matrix_folders
from wardflow.sources.tables import SCHEMAS, read_validated_parquet
from wardflow.sources.workspace import materialize, resolve_output_folder, store


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort subject's observations from the first 48 hours, with their grid step."""
    return open_study(spark, data_dir).observations


def bucket_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observation per subject, feature and step, before imputation."""
    return open_study(spark, data_dir).cells


def hourly_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write the fully imputed `grid` table: 48 hourly steps by 13 features per cohort subject."""
    data = open_study(spark, data_dir, settings=settings).scanned_once()
    return store(
        data.grid, f"{resolve_output_folder(spark, output_dir, 'hourly-grid')}/grid"
    )


def extracts_to_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write the `means` and `grid` tables using only the extracts in `data_dir`.

    Duplicate rows never produce duplicate subjects or GCS scores, and null IDs never match in
    joins. Both still count towards the means. Temperature conversion is the only setting that
    applies at this stage.
    """
    data = open_extracted_study(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "extracted-grid")
    return store(data.grid_with_stored_means(folder), f"{folder}/grid")


def grid_from_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write `extracts` from a CSV delivery and run `extracts_to_grid` on them."""
    folder = resolve_output_folder(spark, output_dir, "extracted-grid")
    extracts_dir = f"{folder}/extracts"
    ExtractWriter(
        spark, delivered_tables(spark, data_dir), extracts_dir, settings=settings
    ).write_all()
    return extracts_to_grid(spark, extracts_dir, folder, settings)


def grid_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str, late_dir: str | None = None
) -> DataFrame:
    """Build a grid store or, if `late_dir` is set, refresh only subjects affected by late events.

    `late_dir` is a Parquet table of the chart events added since the last run.
    """
    data = open_study(spark, data_dir)
    grid_store = GridStore(spark, output_dir)
    if late_dir:
        return grid_store.refresh(
            data, read_validated_parquet(spark, late_dir, SCHEMAS["chartevents"])
        )
    data = data.scanned_once()
    grid_store.rebuild(data, series.feature_means(data.values))
    return grid_store.read()


def grid_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export the grid as one matrix file per subject for single-machine tools, and read it back."""
    write_matrix_folders(open_study(spark, data_dir).grid, output_dir)
    return read_matrix_folders(spark, output_dir)


def grid_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a folder of per-subject matrix files into the `grid` table used by the models."""
    folder = resolve_output_folder(spark, output_dir, "imported-grid")
    return store(read_matrix_folders(spark, data_dir), f"{folder}/grid")


def grid_forward_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid using only forward fill, so future values cannot leak into earlier steps."""
    data = open_study(spark, data_dir)
    return grid.forward_fill_grid(data.cells, data.anchors)


def grid_plain_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid with unshifted hourly steps, treating measured zeros as valid values."""
    return open_study(spark, data_dir, GridSpec(shift=0, zero_is_missing=False)).grid


def grid_train_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the grid, imputing unmeasured series with training-set means to avoid leakage.

    The means are saved as `train_means` so that new subjects can be preprocessed the same way.
    """
    data = open_study(spark, data_dir).scanned_once()
    splits = materialize(data.splits, "splits")
    train_series = series.of_subjects(data.series, splits.filter("split = 'train'"))
    folder = resolve_output_folder(spark, output_dir, "train-means")
    means = store(series.feature_means(train_series), f"{folder}/train_means")
    imputed_grid = grid.fill_grid(data.cells, data.anchors, means)
    return imputed_grid.join(splits, "subject_id").select(
        *GRID_KEY, "split", *data.spec.features
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each feature's grid was measured and how the rest was imputed."""
    data = open_study(spark, data_dir)
    return grid.compute_coverage(data.cells, data.anchors)


def hourly_trend_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's hourly trend between survivors and non-survivors."""
    data = open_study(spark, data_dir)
    return grid.compute_trend_by_label(data.labelled(data.grid))
