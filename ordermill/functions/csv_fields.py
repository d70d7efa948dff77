"""Strict parsing of a single CSV record.

`from_csv` tolerates stray quotes and accepts numbers such as `1e3`. Delivery validation must
report those, so records are parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
# Captures a comma-terminated field without its enclosing quotes. Assumes a well-formed record.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?,'
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0++)?\z"


def split_record(text: Column) -> Column:
    """Split a record into fields, leaving inner quotes escaped. Return null if it is malformed."""
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(_FIELD_CONTENT_PATTERN)
    )
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unescape the quotes in a field from `split_record`. Return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_value(value: Column, data_type: str) -> Column:
    """Parse `value` as a string, int (`2` or `2.0`) or double (`12.5`). Return null if invalid."""
    if data_type == "string":
        return value
    if data_type == "int":
        return regexp_extract(value, _INTEGER_PATTERN, 1).try_cast("int")
    if data_type == "double":
        return when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))
    raise ValueError(f"CSV fields cannot be read as {data_type}")
