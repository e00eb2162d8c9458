"""Analyses over the city adjacency graph.

Adjacency is defined solely by the border table. Each city's data is collected into one row and
joined to that table, so a city with many neighbours does not concentrate their data in one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    regr_count,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    zeroifnull,
)

from airlytics.functions.exact import exact_mean
from airlytics.functions.labels import is_poor
from airlytics.functions.statistics import correlation
from airlytics.operators.components import connected_components
from airlytics.operators.joins import Lookup, spread
from airlytics.operators.rollups import reading_year
from airlytics.operators.series import find_consecutive_runs
from airlytics.storage.scratch import (
    materialize,
    materialize_and_measure,
    scratch_folder,
)

BORDER_COLUMNS = ("city_id", "neighbor_id")


def neighbor_pairs(borders: DataFrame) -> DataFrame:
    """Return deduplicated border edges in both directions, excluding self-loops."""
    reverse = struct(
        col("neighbor_id").alias("city_id"), col("city_id").alias("neighbor_id")
    )
    edges = borders.select(inline(array(struct(*BORDER_COLUMNS), reverse)))
    return spread(
        edges.filter(col("city_id") != col("neighbor_id")).distinct(), *BORDER_COLUMNS
    )


def with_city_id(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_id`` to rows already aggregated per city, via an inner join on official name."""
    return df.join(cities.select("city", "city_id"), "city")


def propagate_to_neighbors(df: DataFrame, borders: DataFrame) -> DataFrame:
    """Replicate each city's rows to its neighbours, setting ``city_id`` to the neighbour's ID.

    The other columns must be fixed-width, and the row count per city bounded by the date range.
    """
    payload = struct(*(name for name in df.columns if name != "city_id"))
    lookup = Lookup(
        df.groupBy("city_id").agg(collect_list(payload).alias("rows")), ["city_id"]
    )
    joined_df = lookup.renamed(city_id="neighbor_id").join(
        neighbor_pairs(borders), "inner"
    )
    return joined_df.select("city_id", inline("rows"))


def versus_neighbors(
    annual_df: DataFrame, cities: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compare each registered city's annual AQI with its neighbours' mean and flag local maxima."""
    valid_df = annual_df.select("city", "year", "annual_avg_aqi").dropna(
        subset="annual_avg_aqi"
    )
    valid_df = materialize(with_city_id(valid_df, cities))
    neighbor_stats = (
        propagate_to_neighbors(valid_df.drop("city"), borders)
        .groupBy("city_id", "year")
        .agg(
            F.count("*").alias("neighbor_count"),
            exact_mean("annual_avg_aqi").alias("neighbor_avg"),
            F.max("annual_avg_aqi").alias("neighbor_max"),
        )
    )
    exceeds_neighbors = col("annual_avg_aqi") > col("neighbor_max")
    return valid_df.join(neighbor_stats, ["city_id", "year"], "left").select(
        "city",
        "year",
        "annual_avg_aqi",
        zeroifnull("neighbor_count").alias("neighbor_count"),
        "neighbor_avg",
        coalesce(exceeds_neighbors, lit(False)).alias("worst_locally"),
    )


def neighbor_correlation(
    daily_df: DataFrame,
    cities: DataFrame,
    borders: DataFrame,
    min_shared_days: int = 30,
) -> DataFrame:
    """Compute the daily AQI correlation of each pair of adjacent cities over their shared dates.

    The two series are aligned and aggregated within the border row's partition. This avoids
    shuffling the daily pairs, which outnumber the input rows several times over.
    """
    city_series = Lookup(
        with_city_id(_dense_series(daily_df), cities).drop("city"), ["city_id"]
    )
    neighbor_series = city_series.renamed(
        city_id="neighbor_id", first_day="other_day", series="other_series"
    )
    pairs = neighbor_pairs(borders).filter(col("city_id") < col("neighbor_id"))
    common_start = greatest("first_day", "other_day")

    def align_series(series_col: str, start_col: str) -> Column:
        return F.slice(
            series_col, common_start - col(start_col) + 1, array_size(series_col)
        )

    zipped_series = arrays_zip(
        align_series("series", "first_day").alias("aqi"),
        align_series("other_series", "other_day").alias("other_aqi"),
    )
    return (
        neighbor_series.join(city_series.join(pairs))
        .select(*BORDER_COLUMNS, inline_outer(zipped_series))
        .groupBy(*BORDER_COLUMNS)
        .agg(
            regr_count("aqi", "other_aqi").alias("shared_days"),
            correlation("aqi", "other_aqi", min_shared_days).alias("correlation"),
        )
    )


def _dense_series(daily_df: DataFrame) -> DataFrame:
    """Return each city's ``first_day`` and daily ``series`` array, with nulls for missing days."""
    entries = col("entries")

    def pad_gap(entry: Column, index: Column) -> Column:
        gap_days = zeroifnull(entry["day"] - get(entries, index - 1)["day"] - 1)
        null_padding = array_repeat(lit(None).cast("double"), gap_days)
        return array_append(null_padding, entry["aqi"])

    entry = struct(unix_date("reading_date").alias("day"), "aqi")
    return (
        daily_df.groupBy("city")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "city",
            entries[0]["day"].alias("first_day"),
            flatten(transform(entries, pad_gap)).alias("series"),
        )
    )


def regional_smog_episodes(
    daily_df: DataFrame, cities: DataFrame, borders: DataFrame
) -> DataFrame:
    """Group poor city-days into episodes, linking consecutive dates and same-date adjacent cities.

    Graph nodes are per-city streaks of poor days, as there are far fewer streaks than days.
    """
    poor_days = with_city_id(daily_df.filter(is_poor()), cities)
    streaks = find_consecutive_runs(
        poor_days, ["city_id"], "city_days", F.max("aqi").alias("peak_aqi")
    )
    streaks = materialize(streaks.withColumn("node", monotonically_increasing_id()))

    # Two streaks overlap if and only if one starts during the other, so an equi-join is sufficient.
    start = unix_date("start_date")
    end = unix_date("end_date")
    streak_starts = streaks.select(
        "city_id", start.alias("day"), col("node").alias("a")
    )
    streak_days = streaks.select(
        "city_id", explode(sequence(start, end)).alias("day"), col("node").alias("b")
    )
    overlaps = propagate_to_neighbors(streak_starts, borders).join(
        streak_days.hint("merge"), ["city_id", "day"]
    )

    first_streak = F.min(struct("start_date", "city_id"))
    return (
        streaks.join(connected_components(overlaps), "node", "left")
        .groupBy(coalesce("component", "node").alias("episode"))
        .agg(
            first_streak["start_date"].alias("start_date"),
            first_streak["city_id"].alias("first_city_id"),
            F.max("end_date").alias("end_date"),
            count_distinct("city_id").alias("city_count"),
            F.sum("city_days").alias("city_days"),
            F.max("peak_aqi").alias("peak_aqi"),
        )
        .drop("episode")
    )


def estimate_unmonitored_cities(
    readings: DataFrame, cities: DataFrame, borders: DataFrame
) -> DataFrame:
    """Estimate annual AQI for every registered city by breadth-first search from monitored cities.

    A city ``hops`` edges from the nearest monitored city is assigned the mean of its neighbours
    that are one hop closer. ``hops`` and ``estimated_aqi`` are null if no monitored city is
    reachable.
    """
    keys = ["city_id", "year"]
    annual_means, metrics = materialize_and_measure(
        readings.groupBy("city", reading_year()).agg(
            exact_mean("aqi").alias("estimated_aqi")
        ),
        years=collect_set("year"),
    )
    years = explode(lit(list(metrics["years"])).cast("array<int>")).alias("year")
    city_years = cities.select("city_id", "city", years).join(
        annual_means, ["city", "year"], "left"
    )
    city_years = materialize(city_years.select(*keys, "estimated_aqi"))
    unmonitored_df = city_years.filter(col("estimated_aqi").isNull()).select(*keys)
    # Estimates only propagate along edges that lead to an unmonitored city.
    pending_edges = propagate_to_neighbors(
        unmonitored_df.withColumn("target", col("city_id")), borders
    )

    estimates_path = scratch_folder(readings.sparkSession, "rings")
    frontier = Lookup(city_years.filter(col("estimated_aqi").isNotNull()), keys)
    for hops in count():
        frontier.table.withColumn("hops", lit(hops)).write.parquet(
            estimates_path, mode="append"
        )
        pending_edges = materialize(pending_edges)
        by_target = frontier.join(pending_edges, "inner").groupBy(
            col("target").alias("city_id"), "year"
        )
        frontier = Lookup(
            by_target.agg(avg("estimated_aqi").alias("estimated_aqi")), keys
        )
        if not frontier.row_count:
            break
        # Prune edges to visited cities, as they are no longer needed.
        pending_edges = (
            frontier.renamed(city_id="target")
            .join(pending_edges, "left_anti")
            .hint("rebalance")
        )

    estimates = readings.sparkSession.read.parquet(estimates_path).select(
        *keys, "hops", "estimated_aqi"
    )
    return city_years.select(*keys).join(estimates, keys, "left")
