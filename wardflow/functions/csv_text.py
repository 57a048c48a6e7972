"""Column expressions for parsing CSV lines.

`from_csv` requires a single schema for all rows, but each input file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from wardflow.functions.numbers import finite

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Formats a field must match before casting. Spark's casts are more lenient and accept values such
# as 'NaN' or a date without a time.
_INTEGER_PATTERN = r"[-+]?[0-9]+"
_PATTERNS_BY_TYPE = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]+)?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones; return null if it is empty."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast a field to the given type, allowing surrounding spaces; return null if malformed."""
    if data_type == StringType():
        return text
    value = F.when(
        text.rlike(rf"\A *{_PATTERNS_BY_TYPE[data_type]} *\z"), text.try_cast(data_type)
    )
    return finite(value) if data_type == DoubleType() else value


def table_name(path: Column) -> Column:
    """The word that ends a file's name: 'inbox/annex-PATIENTS.csv' gives 'patients'."""
    suffix = F.regexp_substr(
        F.regexp_replace(path, r"\.csv\z", ""), F.lit(r"[A-Za-z0-9_]+\z")
    )
    return F.coalesce(F.lower(suffix), path)
