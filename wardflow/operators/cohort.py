"""Cohort selection: adults whose first ICU stay meets the minimum length of stay."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clinical import capped_age
from wardflow.functions.times import WEEK, days_between, time_bucket, years_between
from wardflow.operators.ordering import with_rank

ATTRITION_STAGES = ("all_stays", "known_patient", "first_stay", "adult", "two_days")


@dataclass(frozen=True)
class CohortRules:
    """Inclusion criteria for a subject's first stay. A null age or length of stay is ineligible."""

    min_age: float = 16
    min_days: float = 2

    def old_enough(self) -> Column:
        return F.col("age") >= self.min_age

    def long_enough(self) -> Column:
        return F.col("icu_length_of_stay") >= self.min_days


def _with_age_and_length(stays: DataFrame) -> DataFrame:
    intime = F.col("intime")
    return stays.withColumns(
        {
            "icu_length_of_stay": days_between(intime, F.col("outtime")),
            "age": years_between(F.col("dob"), intime),
        }
    )


def _get_first_stays(icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each known patient's earliest stay by `intime`, including ties. Nulls sort first.

    Spark also applies the rank = 1 filter before the shuffle, so a subject with many stays does
    not cause skew.
    """
    subject_window = Window.partitionBy("subject_id").orderBy("intime")
    ranked = icustays.withColumn("icustay_id_order", F.rank().over(subject_window))
    return _with_age_and_length(
        ranked.filter("icustay_id_order = 1").join(patients, "subject_id")
    )


def select_cohort(
    icustays: DataFrame, patients: DataFrame, rules: CohortRules = CohortRules()
) -> DataFrame:
    """Return first stays that meet the inclusion criteria, with no fallback to later stays."""
    return (
        _get_first_stays(icustays, patients)
        .filter(rules.old_enough() & rules.long_enough())
        .select(
            "subject_id",
            "hadm_id",
            "icustay_id",
            "intime",
            "icu_length_of_stay",
            "age",
            "icustay_id_order",
        )
    )


def with_index_stay(cohort: DataFrame) -> DataFrame:
    """Add `is_index` to flag each subject's earliest stay, breaking ties by smallest stay ID."""
    subject_window = Window.partitionBy("subject_id").orderBy("intime", "icustay_id")
    return cohort.withColumn("is_index", F.row_number().over(subject_window) == 1)


def rank_stays(
    icustays: DataFrame, patients: DataFrame, rules: CohortRules = CohortRules()
) -> DataFrame:
    """Return known patients' stays with length of stay, age, rank by `intime` and eligibility."""
    ranked = with_rank(
        icustays, ["subject_id"], ["intime"], time_bucket(F.col("intime"), WEEK)
    )
    is_eligible = (F.col("rank") == 1) & rules.old_enough() & rules.long_enough()
    return _with_age_and_length(ranked.join(patients, "subject_id")).select(
        "icustay_id",
        "subject_id",
        "icu_length_of_stay",
        "age",
        capped_age(F.col("age")).alias("capped_age"),
        F.col("rank").cast("int").alias("icustay_id_order"),
        F.coalesce(is_eligible, F.lit(False)).alias("eligible"),
    )


def get_stay_histories(icustays: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return all stays of the subjects in `anchors`, ranked by `intime`, with the anchor time."""
    ranked = with_rank(
        icustays.join(anchors, "subject_id"),
        ["subject_id"],
        ["intime", "icustay_id"],
        time_bucket(F.col("intime"), WEEK),
    )
    return ranked.select(
        "subject_id",
        "icustay_id",
        "hadm_id",
        "intime",
        "outtime",
        F.col("rank").cast("int").alias("position"),
        "anchor_time",
    )


def compute_attrition(
    icustays: DataFrame, patients: DataFrame, rules: CohortRules = CohortRules()
) -> DataFrame:
    """Count stays and subjects remaining after each of `ATTRITION_STAGES`, one row per stage."""
    known_patients = patients.selectExpr("subject_id", "true AS known")
    first_stay_counts = (
        _get_first_stays(icustays, patients)
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("first_stay"),
            F.count_if(rules.old_enough()).alias("adult"),
            F.count_if(rules.old_enough() & rules.long_enough()).alias("two_days"),
        )
    )
    stays_per_subject = (
        icustays.groupBy("subject_id")
        .agg(F.count("*").alias("all_stays"))
        .join(known_patients, "subject_id", "left")
        .withColumn("known_patient", F.when(F.col("known"), F.col("all_stays")))
        .join(first_stay_counts, "subject_id", "left")
    )
    stage_totals = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(stage), F.lit(0)).alias("n_stays"),
            F.count_if(F.col(stage) > 0).alias("n_subjects"),
        )
        for stage_no, stage in enumerate(ATTRITION_STAGES)
    ]
    return stays_per_subject.agg(F.array(*stage_totals).alias("stages")).select(
        F.inline("stages")
    )


def format_patients_for_export(patients: DataFrame) -> DataFrame:
    """Drop null subject IDs and cast the other export columns to strings, with nulls as ''."""
    string_cols = ("gender", "dob", "dod", "expire_flag")
    return (
        patients.filter(F.isnotnull("subject_id"))
        .select("subject_id", *(F.col(name).cast("string") for name in string_cols))
        .fillna("")
    )
