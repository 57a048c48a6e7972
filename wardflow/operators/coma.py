"""Glasgow Coma Scale (GCS) time series, computed from charted component scores."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clinical import coma_score, is_intubation_entry
from wardflow.functions.numbers import to_flag, is_finite
from wardflow.functions.times import HOUR, WEEK, time_bucket, start_of_hour
from wardflow.operators.ordering import with_previous_within, with_rank
from wardflow.operators.series import (
    ENTRY_TO_SERIES_EXPRS,
    tag_items,
    parse_numeric_values,
)
from wardflow.presets import COMA_ITEMS, ItemMap

LOOKBACK = 6 * HOUR
EXAMINATION_KEY = ("icustay_id", "charttime")
COMPONENTS = tuple(COMA_ITEMS)
SCORE_COLUMNS = (
    *EXAMINATION_KEY,
    "gcs",
    "gcs_motor",
    "gcs_verbal",
    "gcs_eyes",
    "endotrach_flag",
)
_VALID_ENTRY_FILTER = "error IS DISTINCT FROM 1"


def select_chart_and_gcs_events(chartevents: DataFrame, items: ItemMap) -> DataFrame:
    """Select the chart events for `items`, plus GCS events with `feature` set to 'gcs'.

    Materialize the result and use it in place of `chartevents` to avoid a second scan.
    """
    gcs_item_ids = [item_id for item_ids in COMA_ITEMS.values() for item_id in item_ids]
    return tag_items(chartevents, {**items, "gcs": gcs_item_ids}).drop(
        "storetime", "valueuom"
    )


def _is_intubated() -> Column:
    return is_intubation_entry(F.col("itemid"), F.col("value"))


def _component_score() -> Column:
    raw_score = F.col("valuenum")
    return F.when(_is_intubated(), 0.0).when(is_finite(raw_score), raw_score)


def _aggregate_component_scores(
    entries: DataFrame, score: Column, is_intubated: Column
) -> DataFrame:
    return entries.groupBy(*EXAMINATION_KEY).agg(
        *(
            F.max(F.when(F.col("feature") == name, score)).alias(name)
            for name in COMPONENTS
        ),
        F.max(to_flag(is_intubated)).alias("endotrach_flag"),
    )


def build_examinations(chartevents: DataFrame) -> DataFrame:
    """Return the maximum `motor`, `verbal` and `eyes` scores per stay and chart time.

    Entries flagged as errors are excluded. Intubation counts as verbal 0 and sets `endotrach_flag`.
    """
    return _aggregate_component_scores(
        tag_items(chartevents.filter(_VALID_ENTRY_FILTER), COMA_ITEMS),
        _component_score(),
        _is_intubated(),
    )


def measurements(
    chartevents: DataFrame,
    items: ItemMap,
    *extra_entries: DataFrame,
    convert_temperatures: bool = True,
) -> DataFrame:
    """Union chart items, extra raw entries and GCS components into one long-format numeric table.

    Scans `chartevents` once. Use `split_measurements` to separate the series from the GCS scores.
    """
    is_component = F.col("feature").isin(*COMPONENTS)
    tagged_events = tag_items(chartevents, {**items, **COMA_ITEMS}).filter(
        ~is_component | F.expr(_VALID_ENTRY_FILTER)
    )
    raw = tagged_events.select(
        "feature",
        F.when(is_component, F.col("icustay_id"))
        .otherwise(F.col("row_id"))
        .alias("source_id"),
        "subject_id",
        "charttime",
        F.when(~is_component, F.col("value")).alias("value"),
        F.when(is_component, _component_score()).alias("points"),
        _is_intubated().alias("is_tube"),
    )
    for entries in extra_entries:
        raw = raw.unionByName(
            entries.selectExpr(*ENTRY_TO_SERIES_EXPRS), allowMissingColumns=True
        )
    return parse_numeric_values(raw, convert_temperatures)


def split_measurements(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `measurements` into numeric series and GCS scores."""
    is_component = F.col("feature").isin(*COMPONENTS)
    components = df.filter(is_component).withColumnRenamed("source_id", "icustay_id")
    scores = with_gcs_scores(
        _aggregate_component_scores(components, F.col("points"), F.col("is_tube"))
    )
    return df.filter(~is_component).drop("points", "is_tube"), scores.select(
        *SCORE_COLUMNS
    )


def with_exam_number(exams: DataFrame) -> DataFrame:
    """Add `rn`, the 1-based examination number within each stay, ordered by chart time."""
    week_bucket = time_bucket(F.col("charttime"), WEEK)
    ranked = with_rank(exams, ["icustay_id"], ["charttime"], week_bucket)
    return ranked.withColumnRenamed("rank", "rn").drop("group_size")


def with_gcs_scores(exams: DataFrame) -> DataFrame:
    """Score each examination, falling back on the stay's previous one if within `LOOKBACK`.

    Adds the `previous` struct, the total `gcs`, the forward-filled components (`gcs_motor`,
    `gcs_verbal`, `gcs_eyes`) and their non-null count, `components_measured`.
    """
    current = {name: F.col(name) for name in COMPONENTS}
    previous = {name: F.col(f"previous.{name}") for name in COMPONENTS}
    filled = {
        f"gcs_{name}": F.coalesce(current[name], previous[name]) for name in COMPONENTS
    }
    n_measured = reduce(add, [to_flag(score.isNotNull()) for score in filled.values()])
    return with_previous_within(exams, *EXAMINATION_KEY, LOOKBACK).withColumns(
        {
            "gcs": coma_score(current, previous),
            **filled,
            "components_measured": n_measured,
        }
    )


def coma_scores(chartevents: DataFrame) -> DataFrame:
    """Compute the GCS score of each charted examination and return `SCORE_COLUMNS`."""
    return with_gcs_scores(build_examinations(chartevents)).select(*SCORE_COLUMNS)


def select_hourly_scores(scored_exams: DataFrame) -> DataFrame:
    """Deduplicate to one score per stay and clock hour.

    Prefers the most measured components, then no intubation, the lowest GCS and the latest time.
    """
    priority = F.struct(
        "components_measured",
        (-F.col("endotrach_flag")).alias("tube_free"),
        (-F.col("gcs")).alias("severity"),
        "charttime",
    )
    score_struct = F.struct("charttime", "gcs", "components_measured", "endotrach_flag")
    return (
        scored_exams.filter("icustay_id IS NOT NULL AND charttime IS NOT NULL")
        .groupBy("icustay_id", start_of_hour(F.col("charttime")).alias("chart_hour"))
        .agg(
            F.max_by(score_struct, priority).alias("chosen"),
            F.count("*").alias("n_candidates"),
        )
        .select("icustay_id", "chart_hour", "chosen.*", "n_candidates")
    )
