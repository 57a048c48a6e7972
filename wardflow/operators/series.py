"""Irregular time series, extracted from event tables by item code and parsed to numeric values.

A numeric series has the columns `feature`, `source_id`, `subject_id`, `charttime` and `value`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clinical import is_celsius, to_fahrenheit
from wardflow.functions.numbers import first_number
from wardflow.operators.joins import skew_join, reindex_report
from wardflow.presets import CHART_ITEMS, FEATURES, LAB_ITEMS, OUTPUT_ITEMS, ItemMap

ENTRY_TO_SERIES_EXPRS = (
    "feature",
    "row_id AS source_id",
    "subject_id",
    "charttime",
    "value",
)
_TEMPERATURE_FEATURE = "body_temperature"


def _item_filter_expr(codes: Sequence[int]) -> str:
    return (
        f"itemid IN ({', '.join(f'{code:d}' for code in codes)})" if codes else "false"
    )


def tag_items(events: DataFrame, items: ItemMap) -> DataFrame:
    """Filter events to the given items and tag each with its `feature` in a single scan."""
    feature = F.coalesce(
        *(
            F.when(F.expr(_item_filter_expr(codes)), name)
            for name, codes in items.items()
        )
    )
    all_codes = [code for codes in items.values() for code in codes]
    return events.filter(_item_filter_expr(all_codes)).withColumn("feature", feature)


def extract_chart_entries(
    chartevents: DataFrame, items: ItemMap = CHART_ITEMS
) -> DataFrame:
    """Extract bedside series as raw text. FiO2 is keyed by admission, so its stay ID is null."""
    icustay_id = F.when(F.col("feature") != "fio2", F.col("icustay_id")).alias(
        "icustay_id"
    )
    return tag_items(chartevents, items).select(
        "feature", "row_id", "subject_id", "hadm_id", icustay_id, "charttime", "value"
    )


def extract_lab_entries(labevents: DataFrame, items: ItemMap = LAB_ITEMS) -> DataFrame:
    """Extract laboratory series as raw text."""
    return tag_items(labevents, items).select(
        "feature", "row_id", "subject_id", "hadm_id", "charttime", "value"
    )


def extract_output_entries(
    outputevents: DataFrame, items: ItemMap = OUTPUT_ITEMS
) -> DataFrame:
    """Extract fluid output series as raw text."""
    return tag_items(outputevents, items).select(
        "feature", "row_id", "subject_id", "hadm_id", "icustay_id", "charttime", "value"
    )


def parse_numeric_values(
    entries: DataFrame, convert_temperatures: bool = True
) -> DataFrame:
    """Parse the first number in each `value`, optionally converting temperatures to Fahrenheit."""
    value = F.col("value")
    parsed_df = entries.withColumn("value", first_number(value))
    converted_value = F.when(
        F.col("feature") == _TEMPERATURE_FEATURE, to_fahrenheit(value)
    ).otherwise(value)
    return (
        parsed_df.withColumn("value", converted_value)
        if convert_temperatures
        else parsed_df
    )


def to_numeric_series(
    *entries: DataFrame, convert_temperatures: bool = True
) -> DataFrame:
    """Union raw entries and parse them into a single numeric series."""
    raw_df = reduce(
        DataFrame.union, (df.selectExpr(*ENTRY_TO_SERIES_EXPRS) for df in entries)
    )
    return parse_numeric_values(raw_df, convert_temperatures)


def build_gcs_series(scores: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Convert GCS scores to a numeric series. `subject_id` is set only for stays in `cohort`."""
    series = scores.selectExpr(
        "'gcs' AS feature", "icustay_id AS source_id", "charttime", "gcs AS value"
    )
    if cohort is None:
        return series.withColumn("subject_id", F.lit(None).cast("long"))
    subject_lookup = cohort.selectExpr(
        "icustay_id AS source_id", "subject_id"
    ).distinct()
    return skew_join(series, subject_lookup, "source_id", "left")


def extract_temperatures(chartevents: DataFrame) -> DataFrame:
    """Extract every charted body temperature with its original reading and Fahrenheit value."""
    reading = F.col("reading")
    return (
        tag_items(
            chartevents, {_TEMPERATURE_FEATURE: CHART_ITEMS[_TEMPERATURE_FEATURE]}
        )
        .select(
            "row_id",
            "subject_id",
            "charttime",
            first_number(F.col("value")).alias("reading"),
        )
        .withColumns(
            {"fahrenheit": to_fahrenheit(reading), "converted": is_celsius(reading)}
        )
    )


def of_subjects(series: DataFrame, subjects: DataFrame | None) -> DataFrame:
    """Filter to the given subjects, or return all rows if `subjects` is None."""
    return (
        series if subjects is None else series.join(subjects, "subject_id", "left_semi")
    )


def compute_observed_means(series: DataFrame) -> DataFrame:
    """Compute the row count, non-null value count and mean of each feature in the series."""
    return series.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean"),
    )


def feature_means(series: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Reindex the output of `compute_observed_means` to exactly one row per requested feature."""
    means = reindex_report(compute_observed_means(series), "feature", features)
    return means.fillna(0, ["n_rows", "n_values"])


def summarize_series(series: DataFrame) -> DataFrame:
    """Compute the row count, non-null value count and time range per subject and feature."""
    return series.groupBy("subject_id", "feature").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min("charttime").alias("first_time"),
        F.max("charttime").alias("last_time"),
    )
