"""Pre-load checks for CSV files. ``lines`` has the columns ``file_path``, ``line_no`` and ``line_text``."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.parsing import (
    is_blank,
    is_integer,
    is_number,
    parse_time,
    split_fields,
)
from wattloom.schemas import NUMBER, Feed

_VALUE_TYPES = ("empty", "integer", "decimal", "timestamp", "other")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields(F.col("line_text")))


def audit_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate each file's header and count records with the wrong field count or invalid numeric values."""
    text, fields = F.col("line_text"), F.col("fields")
    is_header = F.col("line_no") == 1
    is_record = ~is_header & ~is_blank(text)
    numeric_fields = [
        F.get(fields, position)
        for position, data_type in enumerate(feed.fields.values())
        if data_type == NUMBER
    ]
    has_invalid_number = reduce(
        operator.or_, ((field != "") & ~is_number(field) for field in numeric_fields)
    )
    return (
        _with_fields(lines)
        .groupBy("file_path")
        .agg(
            F.bool_or(is_header & (text == ",".join(feed.fields))).alias("header_ok"),
            F.count_if(is_record).alias("record_count"),
            F.count_if(~is_header & is_blank(text)).alias("blank_lines"),
            F.count_if(is_record & (F.size(fields) < len(feed.fields))).alias(
                "short_records"
            ),
            F.count_if(is_record & (F.size(fields) > len(feed.fields))).alias(
                "long_records"
            ),
            F.count_if(is_record & has_invalid_number).alias("bad_number_records"),
        )
    )


def infer_column_types(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count values by type for each file and column, and infer the narrowest type that fits them all."""
    records = _with_fields(
        lines.filter((F.col("line_no") != 1) & ~is_blank(F.col("line_text")))
    )
    expected_fields = F.array(
        *(F.get("fields", position) for position in range(len(feed.fields)))
    )
    text = F.col("text")
    value_type = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(is_number(text), F.when(is_integer(text), "integer").otherwise("decimal"))
        .when(parse_time(text).isNotNull(), "timestamp")
        .otherwise("other")
    )
    counts = (
        records.select(
            "file_path", F.posexplode(expected_fields).alias("position", "text")
        )
        .withColumn("kind", value_type)
        .groupBy("file_path", (F.col("position") + 1).alias("column_position"))
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in _VALUE_TYPES
            )
        )
    )
    integer_count, decimal_count, timestamp_count, other_count = (
        F.col(f"{name}_values") for name in _VALUE_TYPES[1:]
    )
    non_empty_count = integer_count + decimal_count + timestamp_count + other_count
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(integer_count == non_empty_count, "integer")
        .when(integer_count + decimal_count == non_empty_count, "double")
        .when(timestamp_count == non_empty_count, "timestamp")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)
