"""Streaming jobs. Each processes the available input files and returns its current result table.

Rerunning a job with the same `output_dir` resumes it and reads only new files. To run one
continuously instead, build its `StreamingJob` and call `follow`.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.study_data import open_study
from wardflow.sources.tables import read_table
from wardflow.sources.workspace import resolve_output_folder, load_or_build_table
from wardflow.streaming import measurements
from wardflow.streaming.coma import build_gcs_score_stream
from wardflow.streaming.feed import read_table_stream


def stream_chart_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new chart events to the four chart extracts with exactly-once semantics."""
    folder = resolve_output_folder(spark, output_dir, "chart-feed")
    chartevents = read_table_stream(spark, data_dir, "chartevents")
    return measurements.build_chart_extract_stream(chartevents, folder).catch_up()


def stream_gcs_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update GCS scores, recomputing them for late or out-of-order components."""
    folder = resolve_output_folder(spark, output_dir, "coma-feed")
    return build_gcs_score_stream(
        read_table_stream(spark, data_dir, "chartevents"), folder
    ).catch_up()


def stream_hourly_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the latest chart value per cohort subject, feature and step.

    The cohort is saved as `anchors` on the first run and stays fixed for the life of the stream.
    """
    folder = resolve_output_folder(spark, output_dir, "cell-feed")
    chartevents = read_table_stream(spark, data_dir, "chartevents")
    anchors = load_or_build_table(
        spark, lambda: open_study(spark, data_dir).anchors, f"{folder}/anchors"
    )
    return measurements.build_hourly_cell_stream(
        chartevents, anchors, folder
    ).catch_up()


def stream_lab_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running means of the seven lab features."""
    folder = resolve_output_folder(spark, output_dir, "lab-mean-feed")
    return measurements.build_lab_mean_stream(
        read_table_stream(spark, data_dir, "labevents"), folder
    ).catch_up()


def stream_latest_lab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the graph's lab edges with the latest result per patient and item."""
    folder = resolve_output_folder(spark, output_dir, "latest-lab-feed")
    labevents = read_table_stream(spark, data_dir, "labevents")
    patients = read_table(spark, data_dir, "patients")
    return measurements.build_latest_lab_stream(labevents, patients, folder).catch_up()


def stream_learning_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track loss and accuracy while a trainer is still appending to its log."""
    folder = resolve_output_folder(spark, output_dir, "learning-curve-feed")
    trainer_log = read_table_stream(spark, data_dir, "model_outputs")
    return measurements.build_learning_curve_stream(trainer_log, folder).catch_up()
