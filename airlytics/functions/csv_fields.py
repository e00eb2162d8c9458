"""Strict parsing of single-line CSV records.

Spark's CSV parser silently repairs malformed quoting and maps fields by position using one schema
for all files. Deliveries need strict quote validation and per-file schemas, so records are parsed
with string expressions instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    try_to_date,
    when,
)

# Strings that represent a missing value in a delivery.
MISSING_MARKERS = ("", "NA", "NaN")

# RFC 4180. Possessive quantifiers avoid backtracking and recursion on long fields.
_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"|([^",]*+)'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
# Regex for each numeric field of a date pattern.
_DATE_DIGITS = dict(
    yyyy=r"(?!0000)\d{4}", MM=r"\d\d", M=r"\d\d?", dd=r"\d\d", d=r"\d\d?"
)
_PLAIN_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"


def split_record(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields; null if a quote is unclosed or misplaced."""
    # A line never contains a newline, so newline is a safe delimiter once quotes are stripped.
    delimited = regexp_replace(
        concat(lit(","), line), f",(?:{_FIELD_PATTERN})", "\n$1$2"
    )
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), split(unquoted, "\n")
    )


@dataclass(frozen=True)
class Dialect:
    """Optional missing-value markers and date formats to accept besides the standard ones.

    ``date_formats`` are Spark patterns such as ``yyyy/MM/dd``, tried in order.
    """

    missing_markers: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = ()

    def unless_missing(self, text: Column) -> Column:
        """Return ``text``, or null if it is a missing-value marker."""
        return when(~text.isin(*MISSING_MARKERS, *self.missing_markers), text)

    def date(self, text: Column) -> Column:
        """Parse a date in ``yyyy-MM-dd`` or one of ``date_formats``; null if invalid."""
        fallbacks = (
            try_to_date(_match_date_format(text, fmt), fmt) for fmt in self.date_formats
        )
        return coalesce(
            _match_date_format(text, "yyyy-MM-dd").try_cast("date"), *fallbacks
        )


def parse_strict_number(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5``.

    Returns null for anything else, including exponents, plus signs and whitespace.
    """
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def _match_date_format(text: Column, date_format: str) -> Column:
    """Return ``text`` if it matches the digit layout of ``date_format``, otherwise null.

    Without this check, Spark also accepts signs and extra leading zeros.
    """
    tokens = re.findall(r"(([A-Za-z])\2*|'[^']*'|\[.*\])|(.)", date_format)
    regex = "".join(
        re.escape(sep) or _DATE_DIGITS.get(field, ".*") for field, _, sep in tokens
    )
    return when(text.rlike(rf"\A{regex}\z"), text)
