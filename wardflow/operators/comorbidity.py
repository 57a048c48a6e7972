"""Comorbidities identified from ICD-9 diagnosis code ranges."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clinical import code_in_ranges
from wardflow.functions.numbers import to_flag
from wardflow.operators.joins import skew_join
from wardflow.presets import COMORBIDITIES, CodeRanges


def _aggregate_comorbidity_flags(
    diagnoses: DataFrame, conditions: Mapping[str, CodeRanges], pad: bool
) -> DataFrame:
    """Return one row of flags per subject with at least one condition, using a single scan."""
    code = F.col("icd9_code")
    matches = {
        name: code_in_ranges(code, ranges, pad) for name, ranges in conditions.items()
    }
    return (
        diagnoses.filter(reduce(or_, matches.values()))
        .groupBy("subject_id")
        .agg(*(F.max(to_flag(match)).alias(name) for name, match in matches.items()))
    )


def build_comorbidity_lists(
    diagnoses: DataFrame,
    conditions: Mapping[str, CodeRanges] = COMORBIDITIES,
    pad: bool = True,
) -> DataFrame:
    """Return one row per `comorbidity` and subject with a matching diagnosis."""
    return (
        _aggregate_comorbidity_flags(diagnoses, conditions, pad)
        .unpivot("subject_id", list(conditions), "comorbidity", "affected")
        .filter("affected = 1")
        .select("comorbidity", "subject_id")
    )


def with_comorbidity_flags(
    subjects: DataFrame,
    diagnoses: DataFrame,
    conditions: Mapping[str, CodeRanges] = COMORBIDITIES,
    pad: bool = True,
) -> DataFrame:
    """Add a 0/1 flag column per condition, joined on `subject_id`."""
    flags = _aggregate_comorbidity_flags(diagnoses, conditions, pad)
    return skew_join(subjects, flags, "subject_id", "left").fillna(0, list(conditions))
