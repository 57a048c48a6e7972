"""Static (time-invariant) features: admission class, age and comorbidities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clinical import capped_age
from wardflow.functions.numbers import to_flag
from wardflow.operators.comorbidity import with_comorbidity_flags
from wardflow.operators.joins import skew_join
from wardflow.presets import ADMISSION_FLAGS, COMORBIDITIES

STATIC_INPUTS = ("age", *COMORBIDITIES, *ADMISSION_FLAGS)


def with_admission_flags(stays: DataFrame) -> DataFrame:
    """One-hot encode the admission class. All indicators are 0 when the class is unknown."""
    admission_class = F.col("admission_class")
    return stays.withColumns(
        {
            name: to_flag(admission_class == value)
            for name, value in ADMISSION_FLAGS.items()
        }
    )


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a column with the mean of its non-null values."""
    mean = df.agg(F.avg(column)).scalar()
    return df.withColumn(column, F.coalesce(column, mean))


def build_stay_features(
    stay_classes: DataFrame, cohort: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Build static features per classified stay, imputing the mean age for non-cohort subjects."""
    ages = cohort.groupBy("subject_id").agg(
        F.min(capped_age(F.col("age"))).alias("age")
    )
    cohort_stays = cohort.select("icustay_id", F.lit(True).alias("in_cohort"))
    stays = impute_mean(skew_join(stay_classes, ages, "subject_id", "left"), "age")
    blood_cancer_codes = {"hem": COMORBIDITIES["hem"]}
    return (
        with_comorbidity_flags(
            with_admission_flags(stays), diagnoses, blood_cancer_codes
        )
        .join(cohort_stays, "icustay_id", "left")
        .select(
            "icustay_id",
            "subject_id",
            *ADMISSION_FLAGS,
            "age",
            "hem",
            F.isnotnull("in_cohort").alias("in_cohort"),
        )
    )


def subject_features(
    index_stays: DataFrame,
    stay_classes: DataFrame,
    diagnoses: DataFrame,
    pad: bool = True,
) -> DataFrame:
    """Return `STATIC_INPUTS`, admission class and length of stay for each subject's index stay."""
    stays = index_stays.join(
        stay_classes.drop("subject_id"), "icustay_id", "left"
    ).select(
        "subject_id",
        "icu_length_of_stay",
        capped_age(F.col("age")).alias("age"),
        F.coalesce("admission_class", F.lit("Unknown")).alias("admission_class"),
    )
    return with_comorbidity_flags(with_admission_flags(stays), diagnoses, pad=pad)


def compute_outcome_profile(labelled_subjects: DataFrame) -> DataFrame:
    """Summarize counts, mortality, age and length of stay by admission class and comorbidities."""
    return labelled_subjects.groupBy("admission_class", *COMORBIDITIES).agg(
        F.count("*").alias("n_subjects"),
        F.sum("label").alias("n_died"),
        F.avg("label").alias("death_rate"),
        F.avg("age").alias("mean_age"),
        F.avg("icu_length_of_stay").alias("mean_length_of_stay"),
    )
