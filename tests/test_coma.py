"""Tests for Glasgow Coma Scale (GCS) scoring using a single synthetic stay."""

from tests.helpers import time_at, make_df, rows_of
from wardflow.operators import coma

TUBE = "tube"

# Hour, charted (motor, verbal, eyes), and the expected (gcs, motor, verbal, eyes, intubation flag).
STAY_EXAMS = [
    (0, (6, 5, 4), (15, 6, 5, 4, 0)),
    (2, (4, None, None), (13, 4, 5, 4, 0)),  # forward-filled from the previous exam
    (3, (None, None, 2), (11, 4, None, 2, 0)),  # forward fill looks back only one exam
    (
        9,
        (None, 3, None),
        (13, None, 3, None, 0),
    ),  # a six-hour-old exam is outside the lookback window
    (10, (2, TUBE, 1), (15, 2, 0, 1, 1)),
    (
        11,
        (3, None, None),
        (15, 3, 0, 1, 0),
    ),  # the patient is assumed to be still intubated
    (12, (1, TUBE, 1), (15, 1, 0, 1, 1)),
    (
        13,
        (None, 4, None),
        (14, 1, 4, 1, 0),
    ),  # scores recorded under sedation are excluded from the total
]


def make_chart_events(stay_id, charttime, subscores, error=None):
    return [
        {
            "icustay_id": stay_id,
            "charttime": charttime,
            "itemid": item_id,
            "error": error,
        }
        | (
            {"value": "1.0 ET/Trach", "valuenum": 1}
            if subscore == TUBE
            else {"valuenum": subscore}
        )
        for item_id, subscore in zip((454, 723, 220739), subscores)
        if subscore is not None
    ]


def scores(spark, rows):
    return rows_of(coma.coma_scores(make_df(spark, "chartevents", rows)))


def test_scoring_rules(spark):
    rows = [
        row
        for hour, subscores, _ in STAY_EXAMS
        for row in make_chart_events(1, time_at(hour), subscores)
    ]
    assert scores(spark, rows) == [
        (1, time_at(hour), *expected) for hour, _, expected in STAY_EXAMS
    ]


def test_ignores_events_flagged_as_errors(spark):
    rows = make_chart_events(
        1, time_at(0), (6, None, None), error=1
    ) + make_chart_events(1, time_at(0), (2, None, None), error=0)
    assert scores(spark, rows) == [(1, time_at(0), 11, 2, None, None, 0)]


def test_verbal_response_takes_precedence_over_intubation(spark):
    rows = make_chart_events(1, time_at(0), (None, TUBE, None)) + make_chart_events(
        1, time_at(0), (None, 2, None)
    )
    assert scores(spark, rows) == [(1, time_at(0), 12, None, 2, None, 1)]


def test_skips_forward_fill_when_stay_id_or_charttime_is_null(spark):
    rows = [
        *make_chart_events(None, time_at(0), (1, None, None)),
        *make_chart_events(None, time_at(1), (None, None, 1)),
        *make_chart_events(1, None, (1, None, None)),
        *make_chart_events(1, time_at(1), (None, None, 1)),
    ]
    assert [row[2] for row in scores(spark, rows)] == [10, 12, 10, 12]


def test_hourly_score_prefers_complete_then_non_intubated_then_lowest_then_latest(
    spark,
):
    exams = [(1, 1, None), (6, 5, 4), (5, 4, 3), (1, TUBE, 1), (4, 5, 3), (6, 4, 4)]
    rows = [
        row
        for minute, subscores in enumerate(exams)
        for row in make_chart_events(1, time_at(2, minute), subscores)
    ]
    exams_df = coma.build_examinations(make_df(spark, "chartevents", rows))
    hourly_df = coma.select_hourly_scores(coma.with_gcs_scores(exams_df))
    assert rows_of(hourly_df) == [(1, time_at(2), time_at(2, 4), 12, 3, 0, 6)]
