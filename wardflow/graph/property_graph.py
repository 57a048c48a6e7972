"""Vertices and edges of the patient graph. A vertex is identified by its `kind` and its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKETCH_SIZE_BITS = 14


def coded_events(
    diagnoses: DataFrame, medications: DataFrame, labevents: DataFrame
) -> DataFrame:
    """Return `subject_id`, `kind` and `code` for every event with a code, including duplicates."""
    return (
        diagnoses.selectExpr("subject_id", "'diagnosis' AS kind", "icd9_code AS code")
        .union(medications.selectExpr("subject_id", "'medication'", "drug"))
        .union(labevents.selectExpr("subject_id", "'lab'", "CAST(itemid AS string)"))
        .filter("code IS NOT NULL")
    )


def get_latest_diagnoses(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the latest diagnosis per subject and code, breaking ties by highest priority."""
    sort_key = F.struct("admittime", -F.col("seq_num").cast("long"), "seq_num")
    return (
        diagnoses.join(admissions.select("hadm_id", "admittime"), "hadm_id", "left")
        .groupBy("subject_id", "icd9_code")
        .agg(F.max(sort_key).alias("latest"))
        .select("subject_id", "icd9_code", "latest.admittime", "latest.seq_num")
    )


def get_latest_labs(labevents: DataFrame) -> DataFrame:
    """Return the latest lab result per subject and item, breaking ties by largest row ID."""
    return (
        labevents.groupBy("subject_id", "itemid")
        .agg(F.max(F.struct("charttime", "row_id", "value")).alias("latest"))
        .select(
            "subject_id", "itemid", "latest.row_id", "latest.charttime", "latest.value"
        )
    )


def get_latest_events(
    diagnoses: DataFrame,
    admissions: DataFrame,
    medications: DataFrame,
    labevents: DataFrame,
) -> DataFrame:
    """Return the `event_time` and `detail` of the latest event per subject, kind and code."""
    latest_diagnoses = get_latest_diagnoses(diagnoses, admissions).selectExpr(
        "subject_id",
        "'diagnosis' AS kind",
        "icd9_code AS code",
        "admittime AS event_time",
        "CAST(seq_num AS string) AS detail",
    )
    latest_medications = (
        medications.groupBy("subject_id", "drug")
        .agg(F.max("startdate").alias("startdate"))
        .selectExpr("subject_id", "'medication'", "drug", "startdate", "NULL")
    )
    latest_labs = get_latest_labs(labevents).selectExpr(
        "subject_id", "'lab'", "CAST(itemid AS string)", "charttime", "value"
    )
    return (
        latest_diagnoses.union(latest_medications)
        .union(latest_labs)
        .filter("code IS NOT NULL")
    )


def build_vertices(patients: DataFrame, events: DataFrame) -> DataFrame:
    """Build one vertex per patient, including those without events, and one per distinct code."""
    patient_vertices = patients.selectExpr(
        "'patient' AS kind",
        "CAST(subject_id AS string) AS vertex_key",
        "gender",
        "dob",
        "dod",
    )
    code_vertices = events.selectExpr("kind", "code AS vertex_key").distinct()
    return patient_vertices.unionByName(code_vertices, allowMissingColumns=True)


def build_edges(latest_events: DataFrame) -> DataFrame:
    """Build patient-to-code and code-to-patient edges for each row from `get_latest_events`."""
    directions_expr = """stack(2,
        'patient', CAST(subject_id AS string), kind, code,
        kind, code, 'patient', CAST(subject_id AS string)
    ) AS (src_kind, src_key, dst_kind, dst_key)"""
    return latest_events.selectExpr(directions_expr, "event_time", "detail")


def estimate_code_degrees(events: DataFrame) -> DataFrame:
    """Count events per code and estimate its distinct patients with HyperLogLog (about 1% error).

    Tasks shuffle one small sketch per code instead of one row per patient and code.
    """
    approx_patient_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("subject_id", _SKETCH_SIZE_BITS)
    )
    return events.groupBy("kind", "code").agg(
        F.count("*").alias("n_events"), approx_patient_count.alias("n_patients")
    )
