"""Row-level clinical rules."""

from collections.abc import Mapping
from functools import reduce
from operator import add, or_
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.numbers import to_flag
from wardflow.presets import COMA_NORMAL_SCORES, INTUBATION_ENTRIES, CodeRanges

_CODE_WIDTH = 5
_MASKED_AGE = 300
_MASKED_AGE_REPLACEMENT = 90.0
_MIN_FAHRENHEIT = 50
_MAX_COMA_SCORE = 15.0


def capped_age(age: Column) -> Column:
    """Replace masked ages with 90. De-identification shifts the oldest patients' ages to 300+."""
    return F.when(age >= _MASKED_AGE, _MASKED_AGE_REPLACEMENT).otherwise(age)


def is_celsius(temperature: Column) -> Column:
    """Infer whether a body temperature is Celsius from its value; charted units are unreliable."""
    return temperature < _MIN_FAHRENHEIT


def to_fahrenheit(temperature: Column) -> Column:
    """Normalise a Celsius or Fahrenheit body temperature to Fahrenheit."""
    return F.when(is_celsius(temperature), temperature * 1.8 + 32).otherwise(
        temperature
    )


def code_in_ranges(code: Column, ranges: CodeRanges, pad: bool = True) -> Column:
    """Check whether an ICD-9 code is in any of the ranges, comparing five-character strings.

    If `pad` is false, only the range bounds are padded to five characters.
    """
    padded = F.rpad(code, _CODE_WIDTH, " ") if pad else code
    predicates = [
        padded.between(lo.ljust(_CODE_WIDTH), hi.ljust(_CODE_WIDTH))
        for lo, hi in ranges
    ]
    # The prefix filter rejects nearly all codes and is pushed down to the scan.
    prefixes = sorted({commonprefix(bounds) for bounds in ranges})
    return reduce(or_, map(code.startswith, prefixes)) & reduce(or_, predicates)


def surgical_flag(service: Column) -> Column:
    """Return 1 for any surgical service, otherwise 0."""
    return to_flag(F.lower(service).contains("surg"))


def admission_class(admission_type: Column, surgical: Column) -> Column:
    """Classify as scheduled or unscheduled surgery, or 'Medical' if non-surgical or of null type."""
    return (
        F.when((surgical == 1) & (admission_type == "ELECTIVE"), "ScheduledSurgical")
        .when((surgical == 1) & admission_type.isNotNull(), "UnscheduledSurgical")
        .otherwise("Medical")
    )


def is_intubation_entry(item_id: Column, text: Column) -> Column:
    """Check whether a charted verbal response indicates that the patient is intubated."""
    return reduce(
        or_,
        [
            (item_id == code) & (text == entry)
            for code, entry in INTUBATION_ENTRIES.items()
        ],
    )


def coma_score(current: Mapping[str, Column], previous: Mapping[str, Column]) -> Column:
    """Compute the Glasgow Coma Scale (GCS) total from the current and a recent previous exam.

    A verbal score of 0 marks intubation. Intubated patients are sedated and cannot be assessed, so
    they score the maximum of 15, and nothing from that exam is carried forward after extubation.
    Otherwise, missing components are filled from the previous exam or default to normal.
    """

    def sum_components(*exams: Mapping[str, Column]) -> Column:
        component_scores = [
            F.coalesce(*(exam[component] for exam in exams), F.lit(normal_score))
            for component, normal_score in COMA_NORMAL_SCORES.items()
        ]
        return reduce(add, component_scores)

    return (
        F.when(F.coalesce(current["verbal"], previous["verbal"]) == 0, _MAX_COMA_SCORE)
        .when(previous["verbal"] == 0, sum_components(current))
        .otherwise(sum_components(current, previous))
    )
