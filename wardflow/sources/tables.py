"""Schemas and readers for the source tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "patients": (
        "subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz, expire_flag int"
    ),
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, admission_type string"
    ),
    "icustays": (
        "icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, "
        "outtime timestamp_ntz"
    ),
    "services": "row_id bigint, hadm_id bigint, transfertime timestamp_ntz, curr_service string",
    "diagnoses_icd": "subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
    "medications": "subject_id bigint, startdate timestamp_ntz, drug string",
    "chartevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
        "charttime timestamp_ntz, storetime timestamp_ntz, value string, valuenum double, "
        "valueuom string, error int"
    ),
    "labevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, itemid int, charttime timestamp_ntz, "
        "value string"
    ),
    "outputevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
        "charttime timestamp_ntz, value string"
    ),
    "csv_lines": "path string, line_no bigint, line string",
    "model_outputs": (
        "subject_id bigint, run_name string, epoch int, split string, batch_no bigint, label int, "
        "logits array<double>"
    ),
    "model_weights": "tensor string, shape array<int>, weights array<double>",
}

# Loads a source table by name, with the schema declared above.
TableLoader = Callable[[str], DataFrame]


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns of a Parquet table by name, cast to their declared types.

    Passing the schema to the reader instead would silently fill missing columns with nulls.
    """
    df = spark.read.parquet(path)
    expected_schema = StructType.fromDDL(schema)
    actual_columns = {column.lower() for column in df.columns}
    missing = [name for name in expected_schema.names if name not in actual_columns]
    if missing:
        raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in expected_schema
        )
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from `data_dir` with its declared schema."""
    return read_validated_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def parquet_tables(spark: SparkSession, data_dir: str) -> TableLoader:
    """Return a memoized loader that opens each source table in `data_dir` on first use."""
    return cache(lambda name: read_table(spark, data_dir, name))
