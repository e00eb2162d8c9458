"""Tests for city name matching and border graph analyses against brute-force references."""

from __future__ import annotations

import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

from airlytics.plans import areas
from tests.support import (
    assert_same_rows,
    day,
    exact_day_values,
    group_by_key,
    records,
    rows,
    write_tables,
)


def normalised(text):
    return " ".join(filter(None, unicodedata.normalize("NFC", text).lower().split(" ")))


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_matches(data_dir):
    rules = {
        "exact": lambda text, city: text == city.city,
        "normalised": lambda text, city: normalised(text) == normalised(city.city),
        "alias": lambda text, city: any(
            normalised(text) == normalised(alias)
            for alias in city.aliases or []
            if alias is not None
        ),
        "typo": lambda text, city: is_one_edit_apart(
            normalised(text), normalised(city.city)
        ),
    }
    cities = records(data_dir, "cities")
    name_counts = Counter(
        row.city for row in records(data_dir, "city_day") if row.city is not None
    )
    for text, row_count in name_counts.items():
        rule_matches = (
            (rule, [city.city_id for city in cities if is_match(text, city)])
            for rule, is_match in rules.items()
        )
        rule, ids = next((match for match in rule_matches if match[1]), ("none", []))
        yield text, row_count, rule, len(ids), ids[0] if len(ids) == 1 else None


def neighbors_by_city(data_dir):
    neighbors = defaultdict(set)
    for border in records(data_dir, "city_borders"):
        if border.city_id != border.neighbor_id:
            neighbors[border.city_id].add(border.neighbor_id)
            neighbors[border.neighbor_id].add(border.city_id)
    return neighbors


def test_name_resolution_matches_pairwise_comparison(spark, data_dir):
    assert_same_rows(
        rows(areas.resolve_city_names(spark, data_dir)), expected_matches(data_dir)
    )


def test_resolved_name_variants_are_imputed_and_aggregated_together(spark, tmp_path):
    aqi_by_name = {
        "Ashby": 100,
        " ASHBY": 300,
        "Old Ash": None,
        "Ashbx": 7,
        "Elsewhere": 9,
    }
    tables = {
        "city_day": [(name, day(0), aqi) for name, aqi in aqi_by_name.items()],
        "cities": [(1, "Ashby", None, None, ["old ash"]), (2, "Ashbe")],
    }
    annual_df = areas.resolved_annual_rollup(spark, write_tables(tmp_path, tables))
    expected = [
        ("Ashby", 2023, 200.0, 1),
        ("Ashbx", 2023, 7.0, 0),
        ("Elsewhere", 2023, 9.0, 0),
    ]
    assert_same_rows(rows(annual_df), expected)


def test_similar_names_count_each_candidate_once(spark, tmp_path):
    alphabet = "ab\U0001d49c"
    names = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    tables = {"city_day": list(zip(names)), "cities": list(enumerate(names[1::5]))}
    input_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        rows(areas.resolve_city_names(spark, input_dir)), expected_matches(input_dir)
    )


def test_smog_episodes_match_flood_fill(spark, data_dir):
    city_ids = {city.city: city.city_id for city in records(data_dir, "cities")}
    neighbors = neighbors_by_city(data_dir)
    poor_day_aqi = {
        (date, city_ids[city]): float(aqi)
        for (city, date), aqi in exact_day_values(data_dir).items()
        if aqi > 200 and city in city_ids
    }
    expected, unvisited = [], set(poor_day_aqi)
    while unvisited:
        component = [unvisited.pop()]
        for date, city in component:
            adjacent = {(date + timedelta(days=offset), city) for offset in (-1, 1)}
            adjacent = (
                adjacent | {(date, neighbor) for neighbor in neighbors[city]}
            ) & unvisited
            unvisited -= adjacent
            component.extend(adjacent)
        city_count = len({city for _, city in component})
        peak_aqi = max(map(poor_day_aqi.get, component))
        expected.append(
            (*min(component), max(component)[0], city_count, len(component), peak_aqi)
        )
    assert_same_rows(rows(areas.regional_smog_episodes(spark, data_dir)), expected)


def test_unmonitored_estimates_match_breadth_first_search(spark, data_dir):
    city_ids = {city.city: city.city_id for city in records(data_dir, "cities")}
    neighbors = neighbors_by_city(data_dir)
    dated_rows = (row for row in records(data_dir, "city_day") if row.reading_date)
    expected = []
    for year, year_rows in group_by_key(
        (row.reading_date.year, row) for row in dated_rows
    ).items():
        measured_rows = (row for row in year_rows if row.aqi is not None)
        contributions = [
            (city_ids[row.city], row.aqi)
            for row in measured_rows
            if row.city in city_ids
        ]
        visited, hops = {}, 0
        while contributions:
            frontier = {
                city: statistics.fmean(values)
                for city, values in group_by_key(contributions).items()
            }
            visited |= {city: (hops, estimate) for city, estimate in frontier.items()}
            contributions = [
                (dst, frontier[city])
                for city in frontier
                for dst in neighbors[city] - visited.keys()
            ]
            hops += 1
        expected += [
            (city, year, *visited.get(city, (None, None))) for city in city_ids.values()
        ]
    assert_same_rows(rows(areas.unmonitored_estimates(spark, data_dir)), expected)
