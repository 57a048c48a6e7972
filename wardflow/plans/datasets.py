"""Jobs that build model inputs from the grid."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import datasets, grid
from wardflow.operators.cohort import CohortRules
from wardflow.operators.comorbidity import with_comorbidity_flags
from wardflow.plans.study_data import open_study
from wardflow.settings import StudySettings
from wardflow.sources.workspace import materialize, resolve_output_folder, store

# Adults with stays of at least one day. Includes blood-gas sodium; temperatures and codes are raw.
AS_RECORDED_SHORT_STAYS = StudySettings(
    rules=CohortRules(min_age=18, min_days=1),
    items={"sodium": (50824, 50983)},
    convert_temperatures=False,
    pad_codes=False,
)


def study_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write `means` and `dataset` (the grid with comorbidity flags and labels) for `settings`."""
    study = open_study(spark, data_dir, settings=settings).scanned_once()
    subjects = with_comorbidity_flags(
        study.anchors.select("subject_id"),
        study.table("diagnoses_icd"),
        pad=settings.pad_codes,
    )
    folder = resolve_output_folder(spark, output_dir, "dataset")
    dataset = study.grid_with_stored_means(folder).join(
        study.labelled(subjects), "subject_id"
    )
    return store(dataset, f"{folder}/dataset")


def custom_study_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `study_dataset` for adults with stays of at least one day, using values as recorded."""
    return study_dataset(spark, data_dir, output_dir, AS_RECORDED_SHORT_STAYS)


def labelled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each subject's grid to a matrix with a mortality label, for a sequence model."""
    study = open_study(spark, data_dir)
    return study.labelled(datasets.build_sequences(study.grid))


def last_step_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's last grid row with a mortality label, for logistic regression."""
    return open_study(spark, data_dir).snapshot


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort subjects by mortality label."""
    study = open_study(spark, data_dir)
    return datasets.compute_class_balance(
        study.labelled(study.cohort.select("subject_id").distinct())
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort in subject ID order into 60% train, 20% validation and 20% test sets."""
    cohort = open_study(spark, data_dir).cohort
    return datasets.ordered_split(cohort.select("subject_id").distinct())


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Hold out a reproducible random 30% of the cohort as the test set."""
    study = open_study(spark, data_dir)
    split_df = datasets.holdout_split(study.anchors, seed=seed)
    return study.labelled(split_df).select("subject_id", "label", "split")


def padded_batches(
    spark: SparkSession, data_dir: str, batch_size: int = datasets.BATCH_SIZE
) -> DataFrame:
    """Build zero-padded training batches from the observed part of each sequence, longest first."""
    study = open_study(spark, data_dir)
    cells = materialize(study.cells, "cells")
    filled_grid = grid.fill_grid(cells, study.anchors, study.means)
    sequences = datasets.build_network_inputs(filled_grid, number_type="float")
    trimmed_sequences = study.labelled(datasets.trim_to_observed(sequences, cells))
    return datasets.build_padded_batches(
        trimmed_sequences, datasets.assign_positions_by_id(study.anchors), batch_size
    )
