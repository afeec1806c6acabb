"""The integer feed: raw lines split into valid items and quarantined lines.

A line's item is its text before the first space (the whole line when there is
none). It is valid when that text is an optional '-' followed by ASCII digits
and fits a signed 64-bit integer; anything else (empty text, a leading space or
tab, letters, full-width digits, overflow, junk) is quarantined untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# \A and \z anchor the whole token; '$' would also accept a trailing newline.
ITEM_PATTERN = r"\A-?[0-9]+\z"


def item_token(line: Column) -> Column:
    return F.substring_index(line, " ", 1)


def parse_item(line: Column) -> Column:
    """The line's item as a bigint, or null when the line is not valid."""
    token = item_token(line)
    return F.when(token.rlike(ITEM_PATTERN), token.try_cast("bigint"))


def with_items(lines: DataFrame) -> DataFrame:
    return lines.withColumn("item", parse_item(F.col("line")))


def valid_items(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, item) for every valid line."""
    return (with_items(lines).where(F.col("item").isNotNull())
            .select("file_name", "line_no", "item"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of every line without a valid item, as stored."""
    return (with_items(lines).where(F.col("item").isNull())
            .select("file_name", "line_no", "line"))
