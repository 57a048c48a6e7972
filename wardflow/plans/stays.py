"""Jobs that describe patients, admissions and stays."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import admissions, cohort, comorbidity, static
from wardflow.plans.study_data import open_study
from wardflow.sources.tables import parquet_tables
from wardflow.sources.workspace import resolve_output_folder, store


def stay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's cohort eligibility fields: length of stay, age at admission and rank."""
    load_table = parquet_tables(spark, data_dir)
    return cohort.rank_stays(load_table("icustays"), load_table("patients"))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays and subjects left after each inclusion criterion, for the study flow chart."""
    load_table = parquet_tables(spark, data_dir)
    return cohort.compute_attrition(load_table("icustays"), load_table("patients"))


def stays_by_subject(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all stays of each cohort subject to the `stays` table, sorted by subject and time."""
    data = open_study(spark, data_dir)
    histories = cohort.get_stay_histories(data.table("icustays"), data.anchors)
    folder = resolve_output_folder(spark, output_dir, "stays-by-subject")
    return store(histories.orderBy("subject_id", "position"), f"{folder}/stays")


def first_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hospital service for each admission and flag surgical services."""
    load_table = parquet_tables(spark, data_dir)
    return admissions.with_first_service(
        load_table("admissions"), load_table("services")
    ).select(
        "hadm_id",
        "service_row_id",
        "transfertime",
        "curr_service",
        "surgical",
        "n_services",
    )


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every patient for AIDS, hematologic malignancy and metastatic cancer."""
    load_table = parquet_tables(spark, data_dir)
    subjects = load_table("patients").select("subject_id")
    return comorbidity.with_comorbidity_flags(subjects, load_table("diagnoses_icd"))


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's admission flags, capped or imputed age and hematologic malignancy flag."""
    data = open_study(spark, data_dir)
    return static.build_stay_features(
        data.stay_classes, data.cohort_stays, data.table("diagnoses_icd")
    )


def cohort_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cohort size, deaths, age and length of stay by admission class and comorbidity."""
    data = open_study(spark, data_dir)
    return static.compute_outcome_profile(data.labelled(data.subject_features))
