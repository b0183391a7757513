"""Parse and serialize tick messages. Malformed input never raises, regardless of the session's ANSI mode."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from tickloom.schemas import TICK_FIELDS

# Timestamp format used by producers.
PRODUCER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_CORRUPT_RECORD_COLUMN = "_unreadable"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark's casts also accept "1.5d", "NaN", padded numbers and bare years, so validate against these patterns first.
_INTEGER = r"[+-]?\d+"
_SHORT_DECIMAL = r"\d{1,18}\.\d{1,18}"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_AND_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_DATE_AND_TIME = _DATE_AND_MINUTE + r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_PRODUCER_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Matches Spark's output when it normalizes an unquoted JSON number instead of preserving the original text.
_NORMALIZED_NUMBER = r'(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_json_fields(message: Column | str, field_types: Mapping[str, str]) -> Column:
    """Parse the given top-level JSON fields into a struct. Check the result with ``is_well_formed``."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**field_types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return F.from_json(message, schema, _JSON_OPTIONS)


def is_well_formed(parsed: Column) -> Column:
    """Check that ``parse_json_fields`` succeeded. With an all-string schema, any complete JSON object passes."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def read_text(text: Column, message: Column | str, field_name: str) -> Column:
    """Read a string field, preserving unquoted numbers verbatim so that IDs 1.5 and 1.50 stay distinct."""
    quoted = F.regexp_replace(
        message, rf'("{field_name}"\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
    )
    return F.when(
        _full_match(text, _NORMALIZED_NUMBER),
        F.get_json_object(quoted, f"$.{field_name}"),
    ).otherwise(text)


def read_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent; return null if invalid."""
    number = text.try_cast("double")
    # Fast path: short decimals are the common case and cannot overflow, so they skip the second cast.
    return F.when(
        _full_match(text, _SHORT_DECIMAL)
        | (_full_match(text, _NUMBER) & (F.abs(number) <= sys.float_info.max)),
        number,
    )


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no fraction or exponent; return null if invalid."""
    return F.when(_full_match(text, _INTEGER), text).try_cast("bigint")


def read_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with optional seconds and offset (default UTC); return null if invalid."""
    with_zone = F.when(_full_match(text, _DATE_AND_TIME + _ZONE), text).when(
        _full_match(text, _DATE_AND_TIME), F.concat(text, F.lit("Z"))
    )
    with_seconds = F.regexp_replace(
        F.concat(text, F.lit("Z")), f"({_DATE_AND_MINUTE})({_ZONE}).*", "$1:00$2"
    )
    return with_zone.when(
        _full_match(text, f"{_DATE_AND_MINUTE}{_ZONE}?"), with_seconds
    ).try_cast(TimestampType())


def parse_producer_time(text: Column) -> Column:
    """Parse a timestamp in the producer format (fractional seconds and ``Z``); return null if invalid."""
    return F.when(_full_match(text, _PRODUCER_TIME), text).try_cast(TimestampType())


_PARSERS_BY_TYPE = {
    DoubleType(): read_number,
    LongType(): read_integer,
    TimestampType(): read_time,
}


def parse_field(text: Column, field: StructField, message: Column | str) -> Column:
    """Parse a tick field's raw text into its schema type; return null if invalid."""
    return (
        read_text(text, message, field.name)
        if field.dataType == StringType()
        else _PARSERS_BY_TYPE[field.dataType](text)
    )


def tick_to_json() -> Column:
    """Serialize a row's tick fields as a compact JSON object, omitting null fields."""
    return F.to_json(
        F.struct(*TICK_FIELDS),
        {"timestampFormat": PRODUCER_TIME_FORMAT, "timeZone": "UTC"},
    )


def is_message_line(line: Column) -> Column:
    """Check whether a tick file line contains any non-whitespace character."""
    return line.rlike(r"\S")


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from ``text``, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)
