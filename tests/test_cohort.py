"""Tests for cohort rules, admission classes and static features using handwritten cases."""

from datetime import datetime

import pyarrow.parquet as pq

from tests.helpers import START, time_at, make_df, rows_of
from wardflow.operators import admissions, static
from wardflow.operators.cohort import CohortRules, compute_attrition, select_cohort
from wardflow.plans.stays import stays_by_subject

ADULT_DOB = datetime(2150, 1, 1)
PATIENTS = [
    *({"subject_id": subject, "dob": ADULT_DOB} for subject in range(1, 7)),
    {"subject_id": 7, "dob": START.replace(year=START.year - 15)},
    {"subject_id": 8, "dob": None},
]
STAYS = [
    (10, 1, None, time_at(0), time_at(48)),  # exactly two days
    (20, 2, None, time_at(0), time_at(48, seconds=-1)),
    (30, 3, None, time_at(0), time_at(5)),  # a short first stay, then a long one
    (31, 3, None, time_at(100), time_at(200)),
    (40, 4, None, time_at(0), time_at(60)),  # tied first stays
    (41, 4, None, time_at(0), time_at(70)),
    (50, 5, None, time_at(0), None),
    (60, 6, None, None, time_at(9)),  # a null intime sorts first
    (61, 6, None, time_at(0), time_at(90)),
    (70, 7, None, time_at(0), time_at(90)),
    (80, 8, None, time_at(0), time_at(90)),
    (90, 9, None, time_at(0), time_at(90)),  # no match in the patients table
]


def make_cohort_inputs(spark):
    return make_df(spark, "icustays", STAYS), make_df(spark, "patients", PATIENTS)


def test_only_long_first_stays_of_adults_qualify(spark):
    assert rows_of(select_cohort(*make_cohort_inputs(spark)), "icustay_id") == [
        (10,),
        (40,),
        (41,),
    ]


def test_cohort_rules_are_configurable(spark):
    cohort_df = select_cohort(
        *make_cohort_inputs(spark), CohortRules(min_age=10, min_days=2.6)
    )
    assert rows_of(cohort_df, "icustay_id") == [(41,), (70,)]


def test_attrition_applies_rules_in_order(spark):
    assert rows_of(compute_attrition(*make_cohort_inputs(spark))) == [
        (0, "all_stays", 12, 9),
        (1, "known_patient", 11, 8),
        (2, "first_stay", 9, 8),
        (3, "adult", 6, 5),
        (4, "two_days", 3, 2),
    ]


def test_admission_class_uses_only_first_service(spark):
    admission_types = [
        "ELECTIVE",
        "EMERGENCY",
        "ELECTIVE",
        "ELECTIVE",
        None,
        "elective",
    ]
    services = [
        (1, 0, time_at(0), "CSURG"),
        (2, 1, time_at(0), "Surg"),
        (3, 2, time_at(1), "SURG"),
        (4, 2, time_at(0), "MED"),
        (5, 4, time_at(0), "SURG"),
        (6, 5, None, "SURG"),
        (7, 5, time_at(0), "MED"),
    ]
    classified_df = admissions.classify_stays(
        make_df(spark, "icustays", [(stay_id, 1, stay_id) for stay_id in range(7)]),
        make_df(
            spark,
            "admissions",
            [(n, 1, START, adm_type) for n, adm_type in enumerate(admission_types)],
        ),
        make_df(spark, "services", services),
    )
    assert dict(rows_of(classified_df, "icustay_id", "admission_class")) == {
        0: "ScheduledSurgical",
        1: "UnscheduledSurgical",
        2: "Medical",
        3: "Medical",
        4: "Medical",
        5: "UnscheduledSurgical",
    }


def test_imputes_age_with_mean_over_stays(spark):
    classes = [
        (1, 1, "Medical"),
        (2, 1, "Medical"),
        (3, 2, "Medical"),
        (4, 3, "ScheduledSurgical"),
    ]
    features_df = static.build_stay_features(
        make_df(
            spark,
            "icustay_id bigint, subject_id bigint, admission_class string",
            classes,
        ),
        make_df(
            spark,
            "icustay_id bigint, subject_id bigint, age double",
            [(1, 1, 305), (3, 2, 30)],
        ),
        make_df(spark, "diagnoses_icd", [(3, 1, 1, "2386"), (3, 2, 1, "2386")]),
    )
    assert rows_of(features_df, "icustay_id", "ad_s", "age", "hem", "in_cohort") == [
        (1, 0, 90, 0, True),
        (2, 0, 90, 0, False),
        (3, 0, 30, 0, True),
        (4, 1, 70, 1, False),
    ]


def test_written_stays_are_sorted_by_subject_and_time(spark, messy_dir, tmp_path):
    for _ in range(2):
        stays_df = stays_by_subject(spark, messy_dir, str(tmp_path))
    rows = pq.read_table(sorted(tmp_path.glob("stays/*.parquet"))).to_pylist()
    sort_keys = [(row["subject_id"], row["intime"], row["icustay_id"]) for row in rows]
    assert sort_keys == sorted(set(sort_keys))
    assert len(sort_keys) == stays_df.count() > 0
