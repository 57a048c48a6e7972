"""Read and write grids as one directory per subject, for exchange with single-machine tools.

Each directory is named after the subject ID and holds one headerless CSV file with a line per time
step. Prefer Parquet for storing grids, since this layout creates one small file per subject.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.presets import FEATURES
from wardflow.sources import files
from wardflow.sources.workspace import materialize

MATRIX_FILE = "time_series_feature.csv"
_LINE_END = "\r\n"
_FOLDERS_PER_TASK = 10_000
_FILES_PER_BATCH = 256


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each matrix via a hidden temporary file, so task retries never leave partial output."""
    fs, root = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for matrix in batch.to_pylist():
            subject_dir = f"{root}/{matrix['subject_id']}"
            temp_path = f"{subject_dir}/.{uuid4().hex}"
            fs.create_dir(subject_dir)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(matrix["text"].encode())
            fs.move(temp_path, f"{subject_dir}/{MATRIX_FILE}")
        yield batch.select(["subject_id"])


def write_matrix_folders(
    grid: DataFrame, output_dir: str, features: Sequence[str] = FEATURES
) -> None:
    """Create or overwrite the matrix file of each subject in the grid. Nulls become empty fields.

    Spark's built-in writers do not support custom file names, so tasks write through `pyarrow.fs`.
    """
    spark = grid.sparkSession
    fields = F.array(*features).cast("array<string>")
    line = F.concat(F.array_join(fields, ",", null_replacement=""), F.lit(_LINE_END))
    lines = F.sort_array(F.collect_list(F.struct("step", line.alias("line"))))["line"]
    matrices = grid.groupBy("subject_id").agg(F.array_join(lines, "").alias("text"))

    fs, hadoop_path = files.get_filesystem_and_path(spark, output_dir)
    fs.mkdirs(hadoop_path)
    written_subjects = matrices.mapInArrow(
        partial(_write_files, files.qualify_path(spark, output_dir)),
        "subject_id bigint",
    )
    written_subjects.write.format("noop").mode("append").save()


def _list_folders(
    folder_uri: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder_uri)
    entries = fs.get_file_info(FileSelector(root))
    dir_names = [
        entry.base_name for entry in entries if entry.type == FileType.Directory
    ]
    yield pa.record_batch({"name": pa.array(dir_names, pa.string())})


def _read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder_uri)

    def read_matrix_file(dir_name: str) -> bytes | None:
        try:
            with fs.open_input_stream(f"{root}/{dir_name}/{MATRIX_FILE}") as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            contents = pa.array(
                map(read_matrix_file, chunk["name"].to_pylist()), pa.string()
            )
            yield chunk.append_column("value", contents)


def read_matrix_folders(
    spark: SparkSession, input_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read per-subject matrix files into a grid, skipping directories with non-integer names.

    A single task lists the root directory, since file systems cannot partition a listing. The
    files are then read in parallel, so Spark keeps no file index on the driver.
    """
    uri = files.qualify_path(spark, input_dir)
    all_dirs = spark.range(0, 1, 1, 1).mapInArrow(
        partial(_list_folders, uri), "name string"
    )
    subject_dirs = materialize(
        all_dirs.filter(F.col("name").rlike(r"\A[-+]?[0-9]+\z")), "matrix-names"
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, subject_dirs.count() // _FOLDERS_PER_TASK
    )
    matrices = subject_dirs.repartition(n_tasks, "name").mapInArrow(
        partial(_read_files, uri), "name string, value string"
    )
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    feature_exprs = (
        f"CAST(nullif(fields[{i}], '') AS double) AS {f}"
        for i, f in enumerate(features)
    )
    return (
        matrices.withColumn("subject_id", F.col("name").try_cast("long"))
        .filter("subject_id IS NOT NULL AND value != ''")
        .select("subject_id", F.posexplode(lines).alias("step", "line"))
        .withColumn("fields", F.split("line", ","))
        .selectExpr("subject_id", "step", *feature_exprs)
    )
