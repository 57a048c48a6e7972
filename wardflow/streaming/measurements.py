"""Streaming jobs that reuse the batch operators unchanged."""

from pyspark.sql import DataFrame

from wardflow.graph.property_graph import get_latest_labs
from wardflow.operators import grid, series
from wardflow.operators.metrics import compute_loss_and_accuracy
from wardflow.operators.trainer_log import EVALUATION_KEY, get_valid_predictions
from wardflow.presets import LAB_ITEMS
from wardflow.streaming.feed import (
    StreamingJob,
    get_result_table_path,
    build_upsert_stream,
)


def build_chart_extract_stream(chartevents: DataFrame, folder: str) -> StreamingJob:
    """Build a job that appends chart entries exactly once to a table partitioned by feature."""
    entries_df = series.extract_chart_entries(chartevents)
    path = get_result_table_path(folder)

    def read_result_table() -> DataFrame:
        result_df = entries_df.sparkSession.read.schema(entries_df.schema).parquet(path)
        return result_df.select(entries_df.columns)

    writer = (
        entries_df.writeStream.format("parquet")
        .partitionBy("feature")
        .option("path", path)
    )
    return StreamingJob(entries_df.sparkSession, writer, folder, read_result_table)


def build_hourly_cell_stream(
    chartevents: DataFrame, anchors: DataFrame, folder: str
) -> StreamingJob:
    """Build a job that upserts the latest chart value per cohort subject, feature and time step."""
    readings_df = series.to_numeric_series(series.extract_chart_entries(chartevents))
    cells_df = grid.get_latest_per_cell(
        grid.filter_to_observation_window(readings_df, anchors)
    )
    return build_upsert_stream(cells_df, grid.CELL_KEY, folder)


def build_lab_mean_stream(labevents: DataFrame, folder: str) -> StreamingJob:
    """Build a job that upserts the running mean of each lab feature."""
    means_df = series.compute_observed_means(
        series.to_numeric_series(series.extract_lab_entries(labevents))
    )
    return build_upsert_stream(
        means_df, ["feature"], folder, state_partitions=len(LAB_ITEMS)
    )


def build_latest_lab_stream(
    labevents: DataFrame, patients: DataFrame, folder: str
) -> StreamingJob:
    """Build a job that upserts the latest result per lab item for each patient in `patients`."""
    latest_labs_df = series.of_subjects(get_latest_labs(labevents), patients)
    return build_upsert_stream(latest_labs_df, ["subject_id", "itemid"], folder)


def build_learning_curve_stream(trainer_log: DataFrame, folder: str) -> StreamingJob:
    """Build a job that upserts loss and accuracy per run, epoch and split from deduplicated rows."""
    metrics_df = compute_loss_and_accuracy(
        get_valid_predictions(trainer_log), EVALUATION_KEY
    )
    return build_upsert_stream(metrics_df, EVALUATION_KEY, folder)
