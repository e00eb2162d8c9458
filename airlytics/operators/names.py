"""Match free-text city names to the city registry.

Every rule, including the one for typos, is an equi-join on keys derived from the names. Registry
entries are counted per key before the join, so names are never compared pairwise.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    substr,
    substring,
    when,
    zeroifnull,
)

from airlytics.functions.tasks import runs_in_tasks
from airlytics.operators.joins import Lookup, spread
from airlytics.operators.ranking import top_n_per_group
from airlytics.storage.scratch import materialize

# In order of precedence: the first rule that matches any city is used.
MATCH_RULES = ("exact", "normalised", "alias", "typo")


def resolve_city_names(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the matching rule for each distinct spelling, and the city ID if the match is unique.

    Names match exactly, after normalisation, by alias (a former name), or at an edit distance of one.
    """
    normalise = arrow_udf(_normalise, "string")
    spellings = (
        readings.dropna(subset="city")
        .groupBy("city")
        .agg(count("*").alias("row_count"))
    )
    spellings = materialize(spellings.withColumn("name", normalise("city")))
    all_names = array_prepend(coalesce(array_compact("aliases"), array()), col("city"))
    registry = cities.select("city_id", posexplode(all_names).alias("alias_no", "city"))
    registry = materialize(registry.withColumn("name", normalise("city")))
    official = registry.filter("alias_no = 0")
    aliases = registry.filter("alias_no > 0")

    direct_matches = _count_matches(
        _keys(spellings, "city", exact="city", normalised="name", alias="name"),
        _keys(official, "city_id", exact="city", normalised="name").union(
            _keys(aliases, "city_id", alias="name").distinct()
        ),
    )
    unmatched = spellings.join(registry, "name", "left_anti")
    typo_matches = _count_matches(
        _build_typo_keys(
            unmatched, "city", whole="letter lost", shortened="letter added"
        ),
        _build_typo_keys(
            official, "city_id", whole="letter added", shortened="letter lost"
        ),
    )
    precedence = array_position(lit(list(MATCH_RULES)), col("rule"))
    best_matches = top_n_per_group(
        direct_matches.union(typo_matches), ["city"], [precedence]
    )
    return spellings.join(best_matches, "city", "left").select(
        "city",
        "row_count",
        coalesce("rule", lit("none")).alias("matched_by"),
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("city_id")).alias("city_id"),
    )


def with_official_names(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace ``city`` with its official name, leaving unmatched and ambiguous spellings unchanged."""
    official = cities.select("city_id", col("city").alias("official"))
    resolved = resolve_city_names(readings, cities).join(official, "city_id")
    name_mapping = resolved.filter(col("city") != col("official")).select(
        "city", "official"
    )
    joined = Lookup(name_mapping, ["city"]).join(readings)
    return joined.withColumn("city", coalesce("official", "city")).select(
        readings.columns
    )


def _count_matches(spelling_keys: DataFrame, registry_keys: DataFrame) -> DataFrame:
    """Return the number of matching cities and their lowest ID per spelling and rule.

    Within a rule, a spelling matches a city on at most one key, so per-key counts can be summed.
    """
    join_keys = ["rule", "edit", "key"]
    min_city_id = F.min("city_id").alias("city_id")
    # Force a sort-merge join: Spark's size estimate ignores the many keys per name, so it could broadcast.
    counts = (
        registry_keys.groupBy(*join_keys)
        .agg(count("*").alias("cities"), min_city_id)
        .hint("merge")
    )
    matches = spelling_keys.join(counts, join_keys).groupBy("city", "rule")
    return matches.agg(F.sum("cities").alias("candidates"), min_city_id)


def _build_match_key(rule: str, text: Column, edit: Column | str = "") -> Column:
    return struct(lit(rule).alias("rule"), lit(edit).alias("edit"), text.alias("key"))


def _keys(names: DataFrame, id_col: str, **column_by_rule: str) -> DataFrame:
    keys = [
        _build_match_key(rule, col(column)) for rule, column in column_by_rule.items()
    ]
    return names.select(id_col, inline(array(*keys)))


def _build_typo_keys(
    names: DataFrame, id_col: str, whole: str, shortened: str
) -> DataFrame:
    """Build join keys that two different names share if and only if their edit distance is one.

    For a substitution, the names are equal after deleting the same position from both. For an
    insertion or deletion, one full name (labelled ``whole``) equals the other with a character
    removed (labelled ``shortened``). The two sides of the join swap these labels.
    """
    name, pos = col("name"), col("at")
    without_char = concat(left(name, pos - 1), substr(name, pos + 1))
    substitution_key = _build_match_key("typo", without_char, pos.cast("string"))
    # Deleting either of two identical adjacent characters gives the same key, which must count once.
    is_repeated = substring(name, pos, 1) == substring(name, pos + 1, 1)
    keys = (
        when(pos == 0, array(_build_match_key("typo", name, whole)))
        .when(is_repeated, array(substitution_key))
        .otherwise(
            array(substitution_key, _build_match_key("typo", without_char, shortened))
        )
    )
    positions = explode(sequence(lit(0), length(name)))
    return (
        spread(names, id_col).withColumn("at", positions).select(id_col, inline(keys))
    )


@runs_in_tasks
def _normalise(names: pa.Array) -> pa.Array:
    """Convert names to lowercase NFC, trimming and collapsing spaces. Spark has no built-in NFC."""
    lowercased = (
        unicodedata.normalize("NFC", name).lower() for name in names.to_pylist()
    )
    return pa.array(
        [" ".join(filter(None, name.split(" "))) for name in lowercased], pa.string()
    )
