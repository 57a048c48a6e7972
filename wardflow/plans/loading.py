"""CSV ingestion jobs. A delivery is a folder containing either CSV files or a `csv_lines` table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import revisions
from wardflow.session import run_concurrently
from wardflow.sources.deliveries import open_delivery
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.tables import read_table
from wardflow.sources.workspace import materialize, resolve_output_folder, store

_CHART_ID_COLUMNS = ("row_id", "subject_id")


def csv_register_tables(
    spark: SparkSession, data_dir: str, table_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Register delivered files as SQL views under their table names and return line counts.

    `table_names` overrides a file's table name, e.g. `{"export_7.csv": "patients"}`.
    """
    delivery = open_delivery(spark, data_dir, table_names)
    delivery.register_views()
    return delivery.summary()


def csv_chartevents_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered chart files into the typed `chartevents` table and return it.

    Invalid lines go to the `quarantine` table with their location, raw text and rejection reason.
    """
    folder = resolve_output_folder(spark, output_dir, "chart-load")
    valid_rows, quarantined_rows = open_delivery(spark, data_dir).load(
        "chartevents", _CHART_ID_COLUMNS
    )
    chartevents, _ = run_concurrently(
        spark,
        [
            partial(store, valid_rows, f"{folder}/chartevents"),
            partial(store, quarantined_rows, f"{folder}/quarantine"),
        ],
    )
    return chartevents


def chartevents_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered chart events into a merged table, keeping the latest by `storetime`.

    The first run copies the source chart table to `output_dir`. Each run then writes only the
    delivery's new or changed rows. The `action` column is relative to the source table.
    The delivery is read from `delivery_dir`, which defaults to `data_dir`.
    """
    source_rows = revisions.to_merged_schema(read_table(spark, data_dir, "chartevents"))
    folder = resolve_output_folder(spark, output_dir, "merged-chart")
    merged_table = KeyedTable(spark, folder, source_rows.schema, ["row_id"])
    if not merged_table.exists():
        merged_table.replace(source_rows)

    valid_rows, _ = open_delivery(spark, delivery_dir or data_dir).load(
        "chartevents", _CHART_ID_COLUMNS
    )
    incoming_rows = materialize(
        revisions.get_latest_versions(valid_rows), "delivered-chart"
    )
    merged_table.upsert(
        revisions.get_rows_to_upsert(merged_table.read(), incoming_rows)
    )
    return merged_table.read().drop("path", "line_no")
