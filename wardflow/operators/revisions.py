"""Upserts and change detection for late-arriving and corrected chart rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.coma import LOOKBACK
from wardflow.operators.grid import GRID_KEY, GridSpec, range_join_anchors

_TOLERANCE = 1e-9


def to_merged_schema(chartevents: DataFrame) -> DataFrame:
    """Convert original chart rows to the merged table schema, before any delivery is applied."""
    return chartevents.selectExpr(
        "*",
        "CAST(NULL AS string) AS path",
        "CAST(NULL AS bigint) AS line_no",
        "'kept' AS action",
    )


def get_latest_versions(incoming_df: DataFrame) -> DataFrame:
    """Return the latest row per `row_id` by `storetime`, breaking ties by last file and line."""
    version_cols = ["storetime", "path", "line_no"]
    payload_cols = [
        name for name in incoming_df.columns if name not in ("row_id", *version_cols)
    ]
    latest_row = F.max(F.struct(*version_cols, *payload_cols))
    return (
        incoming_df.groupBy("row_id")
        .agg(latest_row.alias("newest"))
        .select("row_id", "newest.*")
    )


def get_rows_to_upsert(merged_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows from `get_latest_versions` that need upserting, with their `action`.

    The merged table tracks each row's source file and line, both null for original rows. All
    versions of a row are therefore totally ordered, so the merge is idempotent and independent
    of the order in which deliveries are applied.
    """
    version = F.struct("storetime", "path", "line_no")
    existing_df = merged_df.join(incoming_df, "row_id", "left_semi").select(
        "row_id", version.alias("rival"), F.col("action").alias("rival_action")
    )
    action = F.when(F.col("rival_action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        incoming_df.join(existing_df, "row_id", "left")
        .filter(F.isnull("rival") | (version > F.col("rival")))
        .withColumn("action", action)
        .select(merged_df.columns)
    )


def find_affected_subjects(
    late_rows: DataFrame,
    cohort: DataFrame,
    anchors: DataFrame,
    spec: GridSpec = GridSpec(),
) -> DataFrame:
    """Return the subjects whose grid may be affected by late chart rows tagged with `feature`.

    GCS components are mapped to subjects through their ICU stay. Components recorded shortly
    before the window also count, since they can be carried forward into the next score.
    """
    measurements = late_rows.filter("feature != 'gcs'").select(
        "subject_id", "charttime"
    )
    gcs_components = (
        late_rows.filter("feature = 'gcs'")
        .select("icustay_id", "charttime")
        .distinct()
        .join(cohort.select("icustay_id", "subject_id"), "icustay_id")
        .select("subject_id", "charttime")
    )
    return (
        range_join_anchors(measurements, anchors, 0, spec.seconds)
        .union(range_join_anchors(gcs_components, anchors, -LOOKBACK, spec.seconds))
        .select("subject_id")
        .distinct()
    )


def with_revised_flag(
    grid: DataFrame, previous_grid: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Add `revised`, which flags rows where any feature value differs from the previous grid."""
    previous_values = previous_grid.select(
        *GRID_KEY, F.struct(*spec.features).alias("before")
    )
    changed_expr = " OR ".join(
        f"coalesce(abs({f} - before.{f}) > {_TOLERANCE}, {f} IS DISTINCT FROM before.{f})"
        for f in spec.features
    )
    joined_df = grid.join(previous_values, list(GRID_KEY), "left")
    return joined_df.selectExpr(*grid.columns, f"{changed_expr} AS revised")
