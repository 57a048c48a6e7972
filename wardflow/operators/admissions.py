"""Admission classification based on the admission type and first hospital service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clinical import admission_class, surgical_flag
from wardflow.operators.joins import skew_join


def with_first_service(admissions: DataFrame, services: DataFrame) -> DataFrame:
    """Add each admission's earliest service, its `surgical` flag and the number of services.

    Null transfer times sort first, and ties are broken by the smallest row ID. Admissions
    without a service are retained.
    """
    transfer = F.struct(
        "transfertime", F.col("row_id").alias("service_row_id"), "curr_service"
    )
    first_services = (
        services.groupBy("hadm_id")
        .agg(F.min(transfer).alias("first"), F.count("*").alias("n_services"))
        .select("hadm_id", "first.*", "n_services")
    )
    return admissions.join(first_services, "hadm_id", "left").withColumns(
        {
            "surgical": surgical_flag(F.col("curr_service")),
            "n_services": F.coalesce("n_services", F.lit(0)),
        }
    )


def classify_stays(
    icustays: DataFrame, admissions: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the admission class of each ICU stay that has a matching admission."""
    admission_classes = with_first_service(admissions, services).select(
        "hadm_id",
        admission_class(F.col("admission_type"), F.col("surgical")).alias(
            "admission_class"
        ),
    )
    classified = skew_join(icustays, admission_classes, "hadm_id")
    return classified.select("icustay_id", "subject_id", "admission_class")
