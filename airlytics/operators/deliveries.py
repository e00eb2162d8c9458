"""Parse the lines of CSV deliveries into typed readings, rejects and per-file audits.

Malformed headers, lines and fields never fail a run. They are either loaded as null or quarantined.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    map_from_arrays,
    nullif,
    nullifzero,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from airlytics.functions.csv_fields import Dialect, split_record, parse_strict_number
from airlytics.functions.labels import first_matching_label
from airlytics.standards import DELIVERY_COLUMNS, MEASURES

# The declared schema of a delivery: the known headers, the columns that a usable file must have,
# and the non-string columns.
KNOWN_HEADERS = {**DELIVERY_COLUMNS, "Remarks": "remarks"}
REQUIRED_COLUMNS = ("city", "reading_date", "aqi", "pm25")
TYPED_COLUMNS = ("reading_date", *MEASURES)
# The columns that :func:`with_layout` adds.
LAYOUT_SCHEMA = (
    "".join(f"{column}_at int, " for column in KNOWN_HEADERS.values())
    + "width int, extra_names string, extras_at array<int>"
)


def with_layout(headers: DataFrame) -> DataFrame:
    """Replace ``header`` with its ``width`` and each known column's position as ``<column>_at``.

    Extra columns are listed in ``extra_names``, newline-separated, with positions in ``extras_at``.
    """
    names = split_record(col("header"))
    extras = array_except("names", lit(["", *KNOWN_HEADERS]))

    def find_position(name: Column | str) -> Column:
        return nullifzero(array_position("names", name)).cast("int")

    layout = {
        f"{column}_at": find_position(header)
        for header, column in KNOWN_HEADERS.items()
    }
    layout["width"] = array_size("names")
    layout["extra_names"] = nullif(array_join(extras, "\n"), lit(""))
    layout["extras_at"] = transform(extras, find_position)
    return (
        headers.withColumn("names", names).withColumns(layout).drop("names", "header")
    )


def parse_lines(lines: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse lines into typed fields. Each line must have its ``line_no`` and its file's layout.

    Adds the reading's columns, an ``extras`` map, ``is_data``, ``loaded``, ``malformed_fields``
    and the quarantine ``reason``, if any.
    """
    return mark_header_rows(parse_as_data(lines, dialect), col("line_no") == 1)


def has_known_header() -> Column:
    """Check whether the first line of the source file names any known column."""
    return coalesce(*(f"{column}_at" for column in KNOWN_HEADERS.values())).isNotNull()


def mark_header_rows(parsed: DataFrame, is_header: Column) -> DataFrame:
    """Clear the flags and reason that :func:`parse_as_data` set on headers, and mark usable headers."""
    flags = {name: ~is_header & col(name) for name in ("is_data", "loaded")}
    flags["is_usable_header"] = is_header & col("loaded")
    return parsed.withColumns({**flags, "reason": when(~is_header, col("reason"))})


def parse_as_data(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse like :func:`parse_lines`, for input whose header rows have not been identified yet."""
    columns = KNOWN_HEADERS.values()
    text_cols = {f"{c}_text": dialect.unless_missing(col(c)) for c in columns}
    typed = (
        lines.transform(_compute_once, {"fields": split_record(col("line"))})
        .withColumns({c: try_element_at("fields", f"{c}_at") for c in columns})
        .transform(_compute_once, text_cols)
        .withColumns({c: _parse_column(c, dialect) for c in columns})
    )
    extras = map_from_arrays(
        split("extra_names", "\n"),
        transform(
            "extras_at",
            lambda pos: dialect.unless_missing(try_element_at("fields", pos)),
        ),
    )

    is_data = col("line") != ""
    field_count_diff = array_size("fields") - col("width")
    malformed = {
        c: col(c).isNull() & col(f"{c}_text").isNotNull() for c in TYPED_COLUMNS
    }
    rejection_rules = {
        "bad_header": ~_has_required_columns(),
        "bad_quoting": col("fields").isNull(),
        "extra_fields": field_count_diff > 0,
    }
    warning_rules = {
        "short_line": field_count_diff < 0,
        "bad_date": malformed["reading_date"],
        "bad_number": reduce(
            operator.or_, (malformed[measure] for measure in MEASURES)
        ),
    }
    return typed.select(
        *lines.columns,
        *columns,
        extras.alias("extras"),
        is_data.alias("is_data"),
        (is_data & ~reduce(operator.or_, rejection_rules.values())).alias("loaded"),
        sum(flag.cast("int") for flag in malformed.values()).alias("malformed_fields"),
        when(
            is_data, first_matching_label((rejection_rules | warning_rules).items())
        ).alias("reason"),
    )


def select_loaded_readings(parsed: DataFrame) -> DataFrame:
    """Return the typed readings of all loaded lines, with their source file and line number."""
    return parsed.filter("loaded").select(
        "file_id", "line_no", *KNOWN_HEADERS.values(), "extras"
    )


def select_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that were ``rejected`` or loaded with defects, each with its first ``reason``."""
    rejected = (~col("loaded")).alias("rejected")
    quarantined = parsed.filter(col("reason").isNotNull())
    return quarantined.select("file_id", "line_no", "reason", rejected, "line")


def audit_files(parsed: DataFrame) -> DataFrame:
    """Return each file's missing columns and load metrics."""
    loaded = col("loaded")
    loaded_date = when(loaded, col("reading_date"))
    metrics = {
        "data_lines": count_if("is_data"),
        "loaded_rows": count_if(loaded),
        "missing_aqi": count_if(loaded & col("aqi").isNull()),
        "malformed_fields": F.sum(when(loaded, col("malformed_fields")).otherwise(0)),
        "first_date": F.min(loaded_date),
        "last_date": F.max(loaded_date),
    }
    positions = {
        header: col(f"{column}_at") for header, column in DELIVERY_COLUMNS.items()
    }
    missing = concat_ws(
        ",", *(when(pos.isNull(), header) for header, pos in positions.items())
    )
    return (
        parsed.groupBy("file_id", *positions.values())
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "file_id",
            missing.alias("missing_columns"),
            _has_required_columns().alias("usable"),
            *metrics,
        )
    )


def _has_required_columns() -> Column:
    """Check whether the file's header has all required columns."""
    return reduce(operator.and_, (col(f"{c}_at").isNotNull() for c in REQUIRED_COLUMNS))


def _compute_once(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a one-row generator, so that later filters do not re-evaluate them."""
    row = struct(*(value.alias(name) for name, value in columns.items()))
    return frame.select("*", inline(array(row)))


def _parse_column(column: str, dialect: Dialect) -> Column:
    text = col(f"{column}_text")
    if column == "reading_date":
        return dialect.date(text)
    return parse_strict_number(text) if column in MEASURES else text
