"""Jobs for irregular measurements: Glasgow Coma Scale (GCS), numeric series and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.numbers import first_number
from wardflow.operators import coma, quality, series
from wardflow.plans.study_data import open_study
from wardflow.presets import CHART_ITEMS, LAB_ITEMS, OUTPUT_ITEMS
from wardflow.sources.tables import parquet_tables, read_table
from wardflow.sources.workspace import resolve_output_folder, store


def _load_examinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return coma.build_examinations(read_table(spark, data_dir, "chartevents"))


def gcs_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stay's GCS examinations in order, with their motor, verbal and eye scores."""
    return coma.with_exam_number(_load_examinations(spark, data_dir))


def gcs_previous_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior examination, under six hours old, that can fill missing GCS components."""
    prev_columns = (
        f"previous.{name} AS prev_{name}" for name in ("charttime", *coma.COMPONENTS)
    )
    return coma.with_gcs_scores(_load_examinations(spark, data_dir)).selectExpr(
        *coma.EXAMINATION_KEY, *prev_columns, "components_measured"
    )


def gcs_hourly_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one GCS score per stay and clock hour, preferring complete, non-intubated, low ones."""
    return coma.select_hourly_scores(
        coma.with_gcs_scores(_load_examinations(spark, data_dir))
    )


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first number from each free-text lab result."""
    labevents = read_table(spark, data_dir, "labevents")
    return labevents.select(
        "row_id", "itemid", first_number(F.col("value")).alias("number")
    )


def temperature_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize body temperatures to Fahrenheit and flag the converted values."""
    return series.extract_temperatures(read_table(spark, data_dir, "chartevents"))


def feature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all 13 series into one numeric table, with GCS scores mapped to cohort subjects."""
    return open_study(spark, data_dir).series


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's global mean, used as the grid's imputation fallback."""
    return series.feature_means(open_study(spark, data_dir).values)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles per feature to detect outliers and mixed units."""
    return quality.compute_feature_quantiles(open_study(spark, data_dir).values)


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the undated, unparseable, retracted and duplicate rows per extracted feature."""
    load_table = parquet_tables(spark, data_dir)
    tagged_events = [
        series.tag_items(load_table("chartevents"), CHART_ITEMS),
        series.tag_items(load_table("labevents"), LAB_ITEMS),
        series.tag_items(load_table("outputevents"), OUTPUT_ITEMS),
    ]
    return quality.audit_events(tagged_events, load_table("patients"))


def events_by_subject(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_subjects: bool = False,
) -> DataFrame:
    """Write the cohort's series by feature and subject, and return a summary of the output.

    The `events` table is partitioned by feature and sorted by subject and time. Range partitioning
    lets a subject with many rows span several files, whereas hash partitioning would skew one task.
    """
    data = open_study(spark, data_dir).scanned_once()
    events = series.of_subjects(data.series, None if all_subjects else data.anchors)
    folder = resolve_output_folder(spark, output_dir, "events-by-subject")
    sorted_events = events.orderBy("feature", "subject_id", "charttime", "source_id")
    return series.summarize_series(
        store(sorted_events, f"{folder}/events", partition_by="feature")
    )
