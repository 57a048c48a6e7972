"""Lazy definitions of the study's derived tables and their dependencies, shared by the jobs."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import admissions, cohort, coma, datasets, grid, series, static
from wardflow.operators.grid import GridSpec
from wardflow.presets import CHART_ITEMS, LAB_ITEMS, OUTPUT_ITEMS
from wardflow.session import run_concurrently
from wardflow.settings import StudySettings
from wardflow.sources.extracts import open_extracts
from wardflow.sources.tables import TableLoader, parquet_tables
from wardflow.sources.workspace import materialize, store

_CHARTED_FEATURES = (*CHART_ITEMS, *LAB_ITEMS, *OUTPUT_ITEMS)
_GRID_INPUTS = {
    "icustays": ("subject_id", "icustay_id", "intime"),
    "gcs": ("icustay_id", "charttime", "gcs"),
    **dict.fromkeys(_CHARTED_FEATURES, ("row_id", "subject_id", "charttime", "value")),
}


@dataclass
class StudyData:
    """DataFrames derived from a set of source tables, each built lazily on first access."""

    table: TableLoader
    spec: GridSpec = GridSpec()
    settings: StudySettings = StudySettings()

    @cached_property
    def patients(self) -> DataFrame:
        """All patients, including the mortality flag."""
        return self.table("patients")

    @cached_property
    def cohort(self) -> DataFrame:
        """ICU stays that meet the cohort inclusion criteria."""
        return cohort.select_cohort(
            self.table("icustays"), self.patients, self.settings.rules
        )

    @cached_property
    def entries(self) -> list[DataFrame]:
        """Raw measurements for the 12 charted features."""
        resolve_items = self.settings.item_map
        return [
            series.extract_chart_entries(
                self.table("chartevents"), resolve_items(CHART_ITEMS)
            ),
            series.extract_lab_entries(
                self.table("labevents"), resolve_items(LAB_ITEMS)
            ),
            series.extract_output_entries(
                self.table("outputevents"), resolve_items(OUTPUT_ITEMS)
            ),
        ]

    @cached_property
    def coma_scores(self) -> DataFrame:
        """Glasgow Coma Scale (GCS) scores per stay and chart time."""
        return coma.coma_scores(self.table("chartevents"))

    @cached_property
    def cohort_stays(self) -> DataFrame:
        """Cohort stays with the index stay flag, materialized for reuse across joins."""
        return materialize(cohort.with_index_stay(self.cohort), "cohort")

    @cached_property
    def index_stays(self) -> DataFrame:
        """The index stay of each cohort subject."""
        return self.cohort_stays.filter("is_index")

    @cached_property
    def anchors(self) -> DataFrame:
        """One row per cohort subject, with the start time of their grid."""
        return self.index_stays.selectExpr("subject_id", "intime AS anchor_time")

    @cached_property
    def stay_classes(self) -> DataFrame:
        """The admission class per stay."""
        return admissions.classify_stays(
            self.table("icustays"), self.table("admissions"), self.table("services")
        )

    @cached_property
    def subject_features(self) -> DataFrame:
        """The static features per cohort subject."""
        diagnoses = self.table("diagnoses_icd")
        pad_codes = self.settings.pad_codes
        return static.subject_features(
            self.index_stays, self.stay_classes, diagnoses, pad_codes
        )

    @cached_property
    def _readings(self) -> DataFrame:
        convert_temperatures = self.settings.convert_temperatures
        return series.to_numeric_series(
            *self.entries, convert_temperatures=convert_temperatures
        )

    @cached_property
    def values(self) -> DataFrame:
        """All 13 numeric series, for statistics that do not need a subject ID on GCS rows."""
        return self._readings.unionByName(series.build_gcs_series(self.coma_scores))

    @cached_property
    def series(self) -> DataFrame:
        """All 13 numeric series, with GCS scores mapped to subjects through the cohort stays."""
        # Open the event tables and build their plans while the cohort is being materialized.
        stays, readings, scores = run_concurrently(
            self.cohort.sparkSession,
            [
                lambda: self.cohort_stays,
                lambda: self._readings,
                lambda: self.coma_scores,
            ],
        )
        return readings.unionByName(series.build_gcs_series(scores, stays))

    @cached_property
    def means(self) -> DataFrame:
        """The mean of each feature that has at least one measurement."""
        return series.compute_observed_means(self.values)

    @cached_property
    def observations(self) -> DataFrame:
        """The series filtered to each cohort subject's observation window."""
        return grid.filter_to_observation_window(self.series, self.anchors, self.spec)

    @cached_property
    def cells(self) -> DataFrame:
        """The latest observation per subject, feature and time step."""
        return grid.get_latest_per_cell(self.observations)

    @cached_property
    def grid(self) -> DataFrame:
        """The dense time grid, with missing values imputed."""
        return grid.fill_grid(self.cells, self.anchors, self.means, self.spec)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Each subject's final grid row, with the label."""
        return self.labelled(
            grid.compute_final_step(self.cells, self.anchors, self.means, self.spec)
        )

    @cached_property
    def splits(self) -> DataFrame:
        """Each cohort subject's assignment in the ordered train/validation/test split."""
        return datasets.ordered_split(self.anchors).drop("position")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the subject's `label` to each row."""
        return datasets.with_label(df, self.patients)

    def grid_with_stored_means(self, output_dir: str) -> DataFrame:
        """Write the `means` table under `output_dir` and return the grid imputed with it."""
        means = store(series.feature_means(self.values), f"{output_dir}/means")
        return grid.fill_grid(self.cells, self.anchors, means, self.spec)

    def scanned_once(self) -> Self:
        """Return a copy with the numeric series materialized, for jobs that read them repeatedly.

        Each event table is scanned once, and each string value is parsed once.
        """
        study, (_, *other_entries) = replace(self), self.entries
        measurements = coma.measurements(
            self.table("chartevents"),
            self.settings.item_map(CHART_ITEMS),
            *other_entries,
            convert_temperatures=self.settings.convert_temperatures,
        )
        study.cohort_stays, materialized_df = run_concurrently(
            self.patients.sparkSession,
            [
                lambda: self.cohort_stays,
                lambda: materialize(measurements, "measurements"),
            ],
        )
        study._readings, study.coma_scores = coma.split_measurements(materialized_df)
        return study

    def restricted_to(self, stays: DataFrame) -> Self:
        """Return a copy restricted to `stays`, the `cohort_stays` rows of a subset of subjects."""
        subset = replace(self)
        subset.cohort_stays, subset.entries = stays, self.entries
        subset.coma_scores = coma.coma_scores(
            self.table("chartevents").join(stays, "icustay_id", "left_semi")
        )
        return subset


class ExtractedStudyData(StudyData):
    """A `StudyData` whose `table` loader returns extracts instead of source tables."""

    @cached_property
    def cohort(self) -> DataFrame:
        return self.table("icustays").filter("subject_id IS NOT NULL")

    @cached_property
    def entries(self) -> list[DataFrame]:
        return [
            self.table(f).selectExpr("*", f"'{f}' AS feature")
            for f in _CHARTED_FEATURES
        ]

    @cached_property
    def coma_scores(self) -> DataFrame:
        return self.table("gcs")


def open_study(
    spark: SparkSession,
    data_dir: str,
    spec: GridSpec = GridSpec(),
    settings: StudySettings = StudySettings(),
) -> StudyData:
    """Open a study backed by a directory of Parquet source tables."""
    return StudyData(parquet_tables(spark, data_dir), spec, settings)


def open_extracted_study(
    spark: SparkSession, extracts_dir: str, settings: StudySettings = StudySettings()
) -> StudyData:
    """Open a study that derives the series, means and grid from a directory of extracts."""
    return ExtractedStudyData(
        open_extracts(spark, extracts_dir, _GRID_INPUTS), settings=settings
    )
