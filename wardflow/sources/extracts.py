"""I/O for the 19 extracts: directories of CSV with headers, passed from extraction to modelling."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.presets import CHART_ITEMS, COMORBIDITIES, LAB_ITEMS, OUTPUT_ITEMS
from wardflow.session import run_concurrently
from wardflow.sources.tables import MissingColumnError, TableLoader

_ADMISSION_EVENT_SCHEMA = "row_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz, value string"
_STAY_EVENT_SCHEMA = (
    "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
    "charttime timestamp_ntz, value string"
)
EXTRACT_SCHEMAS = {
    "patients": "subject_id bigint, gender string, dob string, dod string, expire_flag int",
    "icustays": (
        "subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp_ntz, "
        "icu_length_of_stay double, age double, icustay_id_order int"
    ),
    **{
        feature: _ADMISSION_EVENT_SCHEMA if feature == "fio2" else _STAY_EVENT_SCHEMA
        for feature in CHART_ITEMS
    },
    **dict.fromkeys(LAB_ITEMS, _ADMISSION_EVENT_SCHEMA),
    **dict.fromkeys(OUTPUT_ITEMS, _STAY_EVENT_SCHEMA),
    "gcs": (
        "icustay_id bigint, charttime timestamp_ntz, gcs double, gcs_motor double, "
        "gcs_verbal double, gcs_eyes double, endotrach_flag int"
    ),
    **dict.fromkeys(COMORBIDITIES, "subject_id bigint"),
    "admission_type": "icustay_id bigint, subject_id bigint, admission_class string",
}
_SORT_COLUMNS = {"gcs": ("icustay_id", "charttime")}

# Use RFC 4180 quoting and preserve whitespace in the source values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Cap the file size: values may contain line breaks, so the files are not splittable on read.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    rows: DataFrame, path: str, order: Sequence[str] = (), single_file: bool = False
) -> None:
    """Write CSV files with headers, overwriting the output directory.

    If `order` is set, reading the files in name order yields sorted rows. With `single_file`, one
    task writes the output, but the rows are still computed in parallel.
    """
    if single_file:
        rows = rows.repartition(1)
    if order:
        rows = (
            rows.sortWithinPartitions(*order) if single_file else rows.orderBy(*order)
        )
    writer = rows.write.option(
        "maxRecordsPerFile", 0 if single_file else _ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
        path, mode="overwrite"
    )


def write_extracts(
    extracts: Mapping[str, DataFrame], output_dir: str, single_file: bool = False
) -> None:
    """Write each extract's declared columns to a subdirectory named after the extract."""

    def write_extract(name: str) -> None:
        df = extracts[name].selectExpr(*StructType.fromDDL(EXTRACT_SCHEMAS[name]).names)
        if len(df.columns) == 1:
            # A null would produce a blank line, which readers skip. An empty string is quoted.
            df = df.select(df[0].cast("string")).fillna("")
        write_csv(df, f"{output_dir}/{name}", _SORT_COLUMNS.get(name, ()), single_file)

    spark = next(iter(extracts.values())).sparkSession
    run_concurrently(spark, [partial(write_extract, name) for name in extracts])


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_extract(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, failing on a header mismatch or malformed row."""
    return (
        _create_csv_reader(spark)
        .schema(EXTRACT_SCHEMAS[name])
        .csv(f"{extracts_dir}/{name}")
    )


def open_extracts(
    spark: SparkSession,
    extracts_dir: str,
    required_columns: Mapping[str, Sequence[str]],
) -> TableLoader:
    """Return a loader for the required columns of each extract, resolved by name, not position.

    Fails fast on a missing extract or column, before any downstream computation.
    """

    def open_extract(name: str) -> DataFrame:
        path = f"{extracts_dir}/{name}"
        header = [
            column.lower() for column in _create_csv_reader(spark).csv(path).columns
        ]
        if missing := [
            column for column in required_columns[name] if column not in header
        ]:
            raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")
        declared = {
            column.name: column for column in StructType.fromDDL(EXTRACT_SCHEMAS[name])
        }
        fields = [
            declared.get(column, StructField(column, StringType())) for column in header
        ]
        return (
            _create_csv_reader(spark)
            .schema(StructType(fields))
            .csv(path)
            .select(*required_columns[name])
        )

    return dict(
        zip(
            required_columns,
            run_concurrently(
                spark, [partial(open_extract, name) for name in required_columns]
            ),
        )
    ).get
