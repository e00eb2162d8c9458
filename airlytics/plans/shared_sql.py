"""Shared DuckDB SQL fragments for the queries' ``_SQL`` statements.

They use a straightforward implementation (row-level imputation, rounding by integer division) and
share no code or constants with the Spark side. Columns suffixed ``_h`` hold integer hundredths.
"""

from __future__ import annotations


def to_hundredths(value: str) -> str:
    """Return SQL that scales a measure to integer hundredths."""
    return f"CAST(round({value} * 100) AS BIGINT)"


def total(value: str) -> str:
    """Return SQL for the exact sum of a measure."""
    return f"sum({to_hundredths(value)}) / 100"


def mean(value: str) -> str:
    """Return SQL for the exact, unrounded mean of a measure."""
    return f"sum({to_hundredths(value)}) / (100 * nullif(count({value}), 0))"


def mean_two_decimals(value_h: str, over: str = "") -> str:
    """Return SQL for the mean of hundredths, rounded half to even to integer hundredths."""
    abs_sum = f"abs(sum({value_h}) {over})"
    count = f"nullif(count({value_h}) {over}, 0)"
    rounds_up = f"2 * ({abs_sum} % {count}) + ({abs_sum} // {count}) % 2 > {count}"
    return f"sign(sum({value_h}) {over}) * ({abs_sum} // {count} + CAST({rounds_up} AS INTEGER))"


def divide_one_decimal(dividend_h: str, divisor: str = "1") -> str:
    """Return SQL that divides and unscales hundredths to one decimal, ties away from zero."""
    abs_divisor = f"nullif(abs({divisor}), 0)"
    tenths = f"(2 * abs({dividend_h}) + 10 * {abs_divisor}) // (20 * {abs_divisor})"
    return f"sign({dividend_h}) * sign({divisor}) * ({tenths}) / 10"


def mean_one_decimal(value_h: str, over: str = "") -> str:
    """Return SQL that averages and unscales hundredths to one decimal, ties away from zero."""
    return divide_one_decimal(f"sum({value_h}) {over}", f"count({value_h}) {over}")


def percent_difference(value_h: str, base_h: str) -> str:
    """Return SQL for the percentage difference from a baseline, rounded to one decimal."""
    return divide_one_decimal(f"10000 * ({value_h} - {base_h})", base_h)


def category(aqi: str) -> str:
    """Return SQL that maps an AQI value to its category."""
    return f"""CASE WHEN {aqi} > 300 THEN 'Severe' WHEN {aqi} > 200 THEN 'Poor'
                    WHEN {aqi} > 100 THEN 'Moderate' WHEN {aqi} > 50 THEN 'Satisfactory'
                    WHEN {aqi} IS NOT NULL THEN 'Good' END"""


def season(month: str) -> str:
    """Return SQL that maps a month number to its season."""
    return f"['Winter', 'Spring', 'Monsoon', 'Post-Monsoon'][{month} % 12 // 3 + 1]"


def nan_to_null(table: str) -> str:
    """Return a subquery over ``table`` that replaces NaN measures with null."""
    measures = ("aqi", "pm25", "pm10", "no2")
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in measures
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def build_readings_cte(source: str) -> str:
    """Build the ``readings`` CTE, which adds year and month columns."""
    return f"""
    readings AS (
        SELECT *, CAST(year(reading_date) AS INTEGER) AS year,
               CAST(month(reading_date) AS INTEGER) AS month
        FROM {nan_to_null(source)})"""


def build_rollups_cte(source: str) -> str:
    """Build the ``readings``, ``filled``, ``keyed``, ``monthly`` and ``annual`` CTEs."""
    return f"""{build_readings_cte(source)},
    medians AS (SELECT city, median({to_hundredths("aqi")}) / 100 AS fill FROM readings GROUP BY city),
    filled AS (
        SELECT readings.* REPLACE (coalesce(aqi, fill) AS aqi), readings.aqi AS measured_aqi
        FROM readings LEFT JOIN medians USING (city)),
    keyed AS (SELECT * FROM filled WHERE city IS NOT NULL AND reading_date IS NOT NULL),
    monthly AS (
        SELECT city, year, month, {season("month")} AS season, count(*) AS row_count,
               {mean_two_decimals(to_hundredths("aqi"))} AS avg_h, avg_h / 100 AS avg_aqi,
               max(aqi) AS max_aqi, min(aqi) AS min_aqi, count(*) FILTER (aqi > 200) AS days_poor,
               {mean_two_decimals(to_hundredths("pm25"))} / 100 AS avg_pm25
        FROM keyed GROUP BY city, year, month),
    annual AS (
        SELECT city, year, {mean_one_decimal("avg_h")} AS annual_avg_aqi,
               {to_hundredths("annual_avg_aqi")} AS annual_h,
               CAST(sum(days_poor) AS BIGINT) AS total_poor_days
        FROM monthly GROUP BY city, year)"""


READINGS_CTE = build_readings_cte("city_day")
ROLLUPS_CTE = build_rollups_cte("city_day")

MEASURED_CTE = """
    measured AS (
        SELECT * FROM readings
        WHERE city IS NOT NULL AND reading_date IS NOT NULL AND aqi IS NOT NULL)"""

DAILY_MEANS_CTE = f"""{MEASURED_CTE},
    days AS (
        SELECT city, reading_date, year, month, {mean("aqi")} AS aqi FROM measured GROUP BY ALL)"""

REGISTER_CTE = """
    register AS (
        SELECT city, city_id, population, province, zone_name
        FROM cities LEFT JOIN provinces USING (province_id))"""
