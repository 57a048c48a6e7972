"""Tests for column expressions. The corrupted texts are synthetic test data."""

import csv
import io
from datetime import datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from tests.helpers import time_at, make_df
from wardflow.functions import clinical, csv_text, numbers, times
from wardflow.presets import COMORBIDITIES


def apply_column_function(spark, column_fn, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, data_type, cases)))
        == cases
    )


def test_first_number(spark):
    cases = {
        "-5": 5,
        "-5.0": -5,
        "<0.1": 0.1,
        "1,200": 1,
        "1e-05": 1,
        ".5": 0.5,
        "120/80": 120,
        "0": 0,
        "x" * 100_000 + " 7": 7,
        **dict.fromkeys(
            ["ERROR", "NaN", "", None, "٣٧", "9" * 400, "-" + "9" * 400 + ".0"]
        ),
    }
    assert_maps(spark, numbers.first_number, "string", cases)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert (
        apply_column_function(spark, numbers.finite, "double", [1.5, nan, inf, -inf])
        == [1.5] + [None] * 3
    )


def test_sigmoid_and_softplus_do_not_overflow(spark):
    assert_maps(spark, numbers.sigmoid, "double", {-5000.0: 0, 0.0: 0.5, 5000.0: 1})
    assert_maps(
        spark, numbers.softplus, "double", {-5000.0: 0, 5000.0: 5000, None: None}
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(time_at(1), time_at(4)), (time_at(2, 30), time_at(2))],
    )
    assert [
        row[0] for row in df.select(times.seconds_between(df.a, df.b)).collect()
    ] == [
        3 * times.HOUR,
        -times.HOUR // 2,
    ]
    cases = {
        time_at(2, 59, 59): time_at(2),
        datetime(1960, 1, 1, 5, 1): datetime(1960, 1, 1, 5),
    }
    assert_maps(spark, times.start_of_hour, "timestamp_ntz", cases)


def test_temperature_conversion_and_age_capping(spark):
    temperatures = {37.0: pytest.approx(98.6), 0.0: 32, 50.0: 50, None: None}
    assert_maps(spark, clinical.to_fahrenheit, "double", temperatures)
    assert_maps(
        spark, clinical.capped_age, "double", {299.9: 299.9, 300.0: 90, None: None}
    )


@pytest.mark.parametrize(
    ("condition", "inside", "outside"),
    [
        ("aids", ["042", "0449", "043.1"], [" 042", "04491", "V08", ""]),
        ("hem", ["2386", "2733", "20238", "2023899"], ["20239", "23860"]),
        ("mets", ["1960", "199", "1991", "78951"], ["196", "19910", "1992"]),
    ],
)
def test_code_ranges(spark, condition, inside, outside):
    cases = {**dict.fromkeys(inside, True), **dict.fromkeys(outside, False)}
    ranges = COMORBIDITIES[condition]
    assert_maps(
        spark, lambda code: clinical.code_in_ranges(code, ranges), "string", cases
    )


def fields_of(line):
    return F.transform(csv_text.split_fields(line), csv_text.unquote)


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é\t'), min_size=1, max_size=5), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip_across_quoting_modes(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        apply_column_function(
            spark, fields_of, "string", buffer.getvalue().splitlines()
        )
        == expected
    )


def test_very_long_quoted_field(spark):
    line = '1,"' + 'a "" ,' * 50_000 + '",2'
    assert apply_column_function(spark, fields_of, "string", [line]) == [
        ["1", 'a " ,' * 50_000, "2"]
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {" 12 ": 12, "-3": -3, "+07": 7},
            ["1.0", "\t1", "1\n", "2147483648", "1x"],
        ),
        (
            DoubleType(),
            {"1.5": 1.5, " -.5": -0.5, "7": 7},
            ["NaN", "inf", "1d", "0x10", "9" * 400],
        ),
        (
            TimestampNTZType(),
            {" 2203-03-13 02:30:00 ": time_at(2, 30)},
            [
                "2203-02-30 00:00:00",
                "2203-01-01",
                "2203-01-01T00:00:00",
                "2203-01-01 24:00:00",
            ],
        ),
    ],
)
def test_parse_as_casts_valid_values_and_returns_null_otherwise(
    spark, data_type, readable, unreadable
):
    cases = {**readable, **dict.fromkeys(unreadable)}
    assert_maps(spark, lambda text: csv_text.parse_as(text, data_type), "string", cases)


def test_derives_table_name_from_path(spark):
    cases = {
        "in/PATIENTS.csv": "patients",
        "in/annex-diagnoses_icd.csv": "diagnoses_icd",
        "in/PATIENTS": "patients",
        "in/a.csv.csv": "csv",
        "in/What?.csv": "in/What?.csv",
    }
    assert_maps(spark, csv_text.table_name, "string", cases)
