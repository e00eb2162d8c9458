"""Change data capture (CDC) for late-arriving readings, corrections and deletes, by city and date.

A *versioned* row is a reading with the ``change_id``, ``received_at`` and ``op`` of its latest
change, all null for an original reading. Deletes are kept as tombstones so that an older change
arriving late cannot undo them. Applying changes is therefore order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from airlytics.functions.exact import exact_mean
from airlytics.functions.labels import first_matching_label
from airlytics.operators.joins import Lookup
from airlytics.operators.ranking import latest_per_key, range_partition_and_sort
from airlytics.standards import DAY_KEY, MEASURES

CHANGE_ORDER = ("received_at", "change_id")
VERSION_TYPES = {"change_id": "bigint", "received_at": "timestamp", "op": "string"}


def _defect_conditions() -> dict[str, Column]:
    return {
        "no_city": col("city").isNull(),
        "no_date": col("reading_date").isNull(),
        "unknown_op": col("op").isNull() | ~col("op").isin("upsert", "delete"),
    }


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes that have a city, a date and a supported operation, as versioned rows."""
    for is_invalid in _defect_conditions().values():
        changes = changes.filter(~is_invalid)
    return changes.select(*DAY_KEY, *MEASURES, *VERSION_TYPES)


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return deduplicated changes that fail validation, with the reason in ``defect``."""
    labelled_df = changes.withColumn(
        "defect", first_matching_label(_defect_conditions().items())
    )
    return labelled_df.filter(col("defect").isNotNull()).distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each city and date."""
    return latest_per_key(get_valid_changes(changes), DAY_KEY, CHANGE_ORDER)


def as_versioned(readings: DataFrame) -> DataFrame:
    """Convert readings to the versioned schema, with null version columns."""
    version_cols = [
        lit(None).cast(dtype).alias(name) for name, dtype in VERSION_TYPES.items()
    ]
    return readings.select(*DAY_KEY, *MEASURES, *version_cols)


def newest_versions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two sets of deduplicated changes and keep the latest for each city and date."""
    return latest_per_key(first.unionByName(second), DAY_KEY, CHANGE_ORDER)


def merge_versions(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert the latest changes into versioned rows, replacing all originals with a matching key."""
    is_original = col("change_id").isNull()
    changed_keys = Lookup(winners.select(*DAY_KEY), DAY_KEY)
    unchanged_df = changed_keys.sift(stored.filter(is_original), "left_anti")
    return unchanged_df.unionByName(
        newest_versions(stored.filter(~is_original), winners)
    )


def get_current_readings(versioned_df: DataFrame) -> DataFrame:
    """Return non-deleted readings, each with its latest ``change_id``, if any."""
    active_df = versioned_df.filter(~col("op").eqNullSafe("delete"))
    return active_df.select(*DAY_KEY, *MEASURES, "change_id")


def apply_changes(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all valid changes and return the current readings."""
    return get_current_readings(
        merge_versions(as_versioned(readings), get_latest_changes(changes))
    )


def reading_history(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each changed city-day, with validity ranges and previous AQI.

    The number of changes per key is unbounded, so they are range-partitioned into sorted slices.
    Values that cross a slice boundary come from one-row summaries of the key's other slices.
    """
    new_aqi = when(col("op") == "upsert", col("aqi")).alias("aqi")
    versions = (
        get_valid_changes(changes).select(*DAY_KEY, *VERSION_TYPES, new_aqi).distinct()
    )
    versions = range_partition_and_sort(versions, [*DAY_KEY, *CHANGE_ORDER])

    changed_keys = Lookup(versions.select(*DAY_KEY).distinct(), DAY_KEY)
    originals = (
        changed_keys.sift(readings, "left_semi")
        .groupBy(*DAY_KEY)
        .agg(exact_mean("aqi").alias("original_aqi"))
    )
    slice_summaries = versions.groupBy(*DAY_KEY, "slice").agg(
        count("*").alias("size"),
        max_by("aqi", "slice_row").alias("last_aqi"),
        F.min("received_at").alias("first_at"),
    )
    key_window = Window.partitionBy(*DAY_KEY).orderBy("slice")
    slice_boundaries = slice_summaries.join(originals, list(DAY_KEY), "left").select(
        *DAY_KEY,
        "slice",
        "original_aqi",
        (F.sum("size").over(key_window) - col("size")).alias("versions_before"),
        lag("last_aqi").over(key_window).alias("aqi_before"),
        lead("first_at").over(key_window).alias("received_after"),
    )

    slice_window = Window.partitionBy(*DAY_KEY, "slice").orderBy("slice_row")
    slice_row_number = row_number().over(slice_window)
    previous_aqi = (
        when(slice_row_number > 1, lag("aqi").over(slice_window))
        .when(col("versions_before") > 0, col("aqi_before"))
        .otherwise(col("original_aqi"))
    )
    return versions.join(slice_boundaries, [*DAY_KEY, "slice"]).select(
        "change_id",
        *DAY_KEY,
        (col("versions_before") + slice_row_number).cast("int").alias("version"),
        "op",
        "aqi",
        previous_aqi.alias("previous_aqi"),
        col("received_at").alias("valid_from"),
        coalesce(lead("received_at").over(slice_window), "received_after").alias(
            "valid_to"
        ),
    )
