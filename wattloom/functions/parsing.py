"""Strict parsers for text in landed files. Malformed values parse to null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padded text, "NaN", "1d" or a bare year, so validate the format first.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATH_PATTERN = r"\A((?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2})/"

# Matches a comma and the next field. Possessive quantifiers keep matching linear-time on malformed lines.
_CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or ``T`` separator; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_integer(text: Column) -> Column:
    """Return whether the text is an optional sign followed by digits."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether the text is an integer with an optional fraction and an optional exponent."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null if invalid."""
    return F.when(is_number(text), text.try_cast("double"))


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside quotes and unquote each field. Accepts any number of fields."""
    return F.when(
        line.contains('"'), F.transform(split_raw_fields(line), unquote)
    ).otherwise(F.split(line, ","))


def split_raw_fields(line: Column) -> Column:
    """Split like ``split_fields`` but keep the quotes. Avoids lambdas to stay in whole-stage codegen."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Unquoted fields are returned unchanged."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def folder_date(path: Column) -> Column:
    """Parse the date from the ``yyyy/MM/dd`` directories just before the file name; null if missing or invalid."""
    date_path = F.regexp_extract(
        F.substring_index(path, "/", -4), _DATE_PATH_PATTERN, 1
    )
    return F.replace(date_path, F.lit("/"), F.lit("-")).try_cast("date")


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving plus signs that ``url_decode`` would turn into spaces."""
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)
