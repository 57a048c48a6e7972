"""Number extraction from free text and numerically stable arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a number in a charted value. The sign is included only if there is a decimal point.
NUMBER_PATTERN = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: false for NaN and infinity, null for null."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Unlike `when`, `nullif` evaluates its argument once, which avoids rerunning an upstream regex.
    nan_as_inf = F.nanvl(number, F.lit(math.inf))
    return F.nullif(F.nullif(nan_as_inf, F.lit(math.inf)), F.lit(-math.inf))


def first_number(text: Column) -> Column:
    """Extract the first number: '<0.1' gives 0.1, '120/80' gives 120 and 'ERROR' gives null."""
    return finite(F.regexp_substr(text, F.lit(NUMBER_PATTERN)).cast("double"))


def is_bare_number(text: Column) -> Column:
    """Check whether the entire string matches the pattern used by `first_number`."""
    return text.rlike(rf"\A(?:{NUMBER_PATTERN})\z")


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def softplus(margin: Column) -> Column:
    """Compute ln(1 + exp(margin)) without overflowing on large margins."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Integer-divide a non-negative value without losing precision on large inputs."""
    return F.call_function("div", dividend, F.lit(divisor))
