"""Write output and scratch tables to shared storage that survives executor loss."""

import tempfile
from collections.abc import Callable
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return `output_folder` if set, otherwise a unique path under the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_or_build_table(
    spark: SparkSession, build_fn: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Load the table at `path`, building and writing it first if it has no `_SUCCESS` marker."""
    if not files.exists(spark, f"{path}/_SUCCESS"):
        writer = build_fn().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as a scratch table that is deleted when the application exits.

    This truncates the lineage, and the result survives executor loss. It also gives Spark accurate
    size statistics, so downstream joins broadcast the table only if it is actually small.
    """
    spark = rows.sparkSession
    path = resolve_output_folder(spark, None, purpose)
    materialized_df = store(rows, path, partition_by)
    file_system, hadoop_path = files.get_filesystem_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def delete_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only the exact DataFrame objects returned by `materialize` are affected; others are ignored.
    """
    for table in tables:
        if path := _scratch_paths.pop(table, None):
            file_system, hadoop_path = files.get_filesystem_and_path(
                table.sparkSession, path
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)
