"""Resampling of irregular time series to a regular hourly grid per subject.

`anchors` has one row per subject, with the `anchor_time` at which the subject's grid starts.
The stages are `filter_to_observation_window`, `get_latest_per_cell` and `fill_grid`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import integer_divide
from wardflow.functions.times import HOUR, seconds_between
from wardflow.operators.joins import reindex_report
from wardflow.presets import FEATURES

CELL_KEY = ("subject_id", "feature", "step")
GRID_KEY = ("subject_id", "step")


@dataclass(frozen=True)
class GridSpec:
    """Grid dimensions and resampling options.

    Attributes:
        features: Feature columns, in order.
        steps: Number of rows per subject, and the observation window length in hours.
        shift: Hours subtracted before computing the step. With 1, step 0 spans the first two hours
            and the last step holds only the window's endpoint; with 0, each step is one hour.
        zero_is_missing: Whether to treat a measured 0 as a charting error and leave its cell empty.
    """

    features: tuple[str, ...] = FEATURES
    steps: int = 48
    shift: int = 1
    zero_is_missing: bool = True

    @property
    def seconds(self) -> int:
        """Length of the observation window in seconds."""
        return self.steps * HOUR

    @property
    def schema(self) -> str:
        """Schema of a grid table as a DDL string."""
        return "subject_id bigint, step int, " + ", ".join(
            f"{f} double" for f in self.features
        )

    def step_of(self, offset_seconds: Column) -> Column:
        """Return the step index for an observation `offset_seconds` after the anchor."""
        hours = integer_divide(offset_seconds, HOUR) - self.shift
        return F.least(F.greatest(hours, F.lit(0)), F.lit(self.steps - 1)).cast("int")


def range_join_anchors(
    df: DataFrame, anchors: DataFrame, start: int, end: int
) -> DataFrame:
    """Keep rows charted `start` to `end` seconds after their anchor and add `offset_seconds`.

    The join key is the subject plus the calendar day, to avoid skew. A window spans only a few
    days, and a subject with years of events is spread over many keys instead of a single task.
    """
    windows = anchors.selectExpr(
        "subject_id",
        "anchor_time",
        f"anchor_time + INTERVAL {start:d} SECONDS AS opens",
        f"anchor_time + INTERVAL {end:d} SECONDS AS closes",
    ).selectExpr(
        "*", "explode(sequence(unix_date(date(opens)), unix_date(date(closes)))) AS day"
    )
    return (
        df.selectExpr("*", "unix_date(date(charttime)) AS day")
        .join(windows, ["subject_id", "day"])
        .filter("charttime BETWEEN opens AND closes")
        .withColumn(
            "offset_seconds", seconds_between(F.col("anchor_time"), F.col("charttime"))
        )
        .select(*df.columns, "offset_seconds")
    )


def filter_to_observation_window(
    series: DataFrame, anchors: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Keep observations within each subject's window (bounds inclusive) and add their `step`."""
    observations = range_join_anchors(series, anchors, 0, spec.seconds)
    return observations.withColumn("step", spec.step_of(F.col("offset_seconds")))


def get_latest_per_cell(observations: DataFrame) -> DataFrame:
    """Return the latest observation per subject, feature and step, even if its value is null."""
    latest = F.max(F.struct("charttime", "source_id", "value"))
    return (
        observations.groupBy(*GRID_KEY, "feature")
        .agg(F.count("*").alias("n_observations"), latest.alias("latest"))
        .select(*CELL_KEY, "n_observations", "latest.charttime", "latest.value")
    )


def _filter_measured_cells(cells: DataFrame, spec: GridSpec) -> DataFrame:
    predicate = "value != 0" if spec.zero_is_missing else "value IS NOT NULL"
    return cells.filter(predicate).select(*CELL_KEY, "value")


def _build_mean_cells(
    anchors: DataFrame, means: DataFrame, spec: GridSpec, step: int
) -> DataFrame:
    """Build a feature-mean cell per subject and feature, at a sentinel step outside the grid."""
    features = list(spec.features)
    subject_features = anchors.select(
        "subject_id", F.explode(F.lit(features)).alias("feature")
    )
    feature_means = F.broadcast(means.select("feature", "mean"))
    return subject_features.join(feature_means, "feature", "left").selectExpr(
        "subject_id", "feature", f"{step:d} AS step", "mean AS value"
    )


def _pivot_to_dense_grid(
    cells: DataFrame, anchors: DataFrame, spec: GridSpec
) -> DataFrame:
    """Pivot to one row per subject and step with a column per feature. Missing cells are null.

    A subject has at most steps x features cells, so partitioning by subject is balanced. The
    pivot, the imputation and any later grouping by subject all reuse this single shuffle.
    """
    spine = anchors.selectExpr(
        "subject_id", f"explode(sequence(0, {spec.steps - 1})) AS step"
    )
    return (
        cells.unionByName(spine, allowMissingColumns=True)
        .repartition("subject_id")
        .groupBy(*GRID_KEY)
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE feature = '{f}') AS {f}")
                for f in spec.features
            )
        )
    )


_STEP_WINDOW_PREFIX = (
    "PARTITION BY subject_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND"
)


def _forward_fill_expr(feature: str) -> str:
    return f"last({feature}) IGNORE NULLS OVER ({_STEP_WINDOW_PREFIX} CURRENT ROW)"


def _first_non_null_expr(feature: str) -> str:
    return f"first({feature}) IGNORE NULLS OVER ({_STEP_WINDOW_PREFIX} UNBOUNDED FOLLOWING)"


def forward_fill_grid(
    cells: DataFrame, anchors: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Build a grid using forward fill only, so future values never leak into earlier steps."""
    return _pivot_to_dense_grid(
        _filter_measured_cells(cells, spec), anchors, spec
    ).selectExpr(*GRID_KEY, *(f"{_forward_fill_expr(f)} AS {f}" for f in spec.features))


def fill_grid(
    cells: DataFrame, anchors: DataFrame, means: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Build a fully imputed grid using forward fill, then backward fill, then the feature mean.

    The means are appended as an extra step after the last one, so they are backward-filled only
    into series with no measurements.
    """
    cells_with_means = _filter_measured_cells(cells, spec).unionByName(
        _build_mean_cells(anchors, means, spec, spec.steps)
    )
    fill_exprs = (
        f"coalesce({_forward_fill_expr(f)}, {_first_non_null_expr(f)}) AS {f}"
        for f in spec.features
    )
    extended_grid = _pivot_to_dense_grid(cells_with_means, anchors, spec).selectExpr(
        *GRID_KEY, *fill_exprs
    )
    return extended_grid.filter(f"step < {spec.steps}")


def compute_final_step(
    cells: DataFrame, anchors: DataFrame, means: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Compute each subject's last `fill_grid` row without building the full grid."""
    cells_with_means = _filter_measured_cells(cells, spec).unionByName(
        _build_mean_cells(anchors, means, spec, -1)
    )
    latest_exprs = (
        f"max_by(value, step) FILTER (WHERE feature = '{f}') AS {f}"
        for f in spec.features
    )
    return (
        cells_with_means.repartition("subject_id")
        .groupBy("subject_id")
        .agg(*map(F.expr, latest_exprs))
    )


def compute_coverage(
    cells: DataFrame, anchors: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Count measured, forward-filled, backward-filled and mean-imputed cells per feature.

    All four counts are derived from each series' first measured step and measured cell count.
    """
    totals = (
        _filter_measured_cells(cells, spec)
        .groupBy("subject_id", "feature")
        .agg(F.min("step").alias("first_step"), F.count("*").alias("n_cells"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_subjects_measured"),
            F.sum("n_cells").alias("n_measured"),
            F.sum("first_step").alias("n_backward"),
        )
    )
    return (
        reindex_report(totals, "feature", spec.features)
        .fillna(0)
        .withColumn("n_subjects", anchors.agg(F.count("*")).scalar())
        .selectExpr(
            "feature",
            "n_subjects",
            "n_subjects_measured",
            "n_measured",
            f"{spec.steps} * n_subjects_measured - n_measured - n_backward AS n_forward",
            "n_backward",
            f"{spec.steps} * (n_subjects - n_subjects_measured) AS n_mean",
        )
    )


def compute_trend_by_label(
    labelled_grid: DataFrame, spec: GridSpec = GridSpec()
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each feature per label and step."""
    summary_exprs = ", ".join(
        f"struct('{f}' AS feature, count({f}) AS n_subjects, avg({f}) AS mean, "
        f"min({f}) AS minimum, max({f}) AS maximum)"
        for f in spec.features
    )
    return (
        labelled_grid.groupBy("label", "step")
        .agg(F.expr(f"array({summary_exprs})").alias("summaries"))
        .select("label", "step", F.inline("summaries"))
        .select("label", "feature", "step", "n_subjects", "mean", "minimum", "maximum")
    )
