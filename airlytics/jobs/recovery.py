"""Load deliveries and reprocess their malformed lines once the sender's CSV dialect is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, to_json, when
from pyspark.sql.types import StructType

from airlytics.functions.csv_fields import Dialect
from airlytics.operators.deliveries import (
    KNOWN_HEADERS,
    LAYOUT_SCHEMA,
    select_loaded_readings,
    parse_as_data,
)
from airlytics.sources.tables import SCHEMAS
from airlytics.storage.scratch import materialize, stage
from airlytics.storage.stored_tables import DEFAULT_BUCKETS, MergeTable, hash_buckets

LINE_KEY = ["file_id", "line_no"]
# Number of consecutive lines that share a bucket. This confines one sender's malformed lines to a
# few buckets while preventing skew from large files.
_LINES_PER_PARTITION = 100_000


class DeliveryStore:
    """A ``daily`` table of unimputed readings and a ``quarantine`` of lines with malformed fields.

    Each quarantined line stores its file's layout and its loaded values (``loaded_as``), so it can
    be reparsed and compared without the source file or the daily table. ``file_id_type`` is
    ``string`` for lines read from files and ``bigint`` for lines from the archive table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_id_type: str = "string",
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        key_ddl = f"file_id {file_id_type}, line_no bigint"
        daily_ddl = f"{key_ddl}, {SCHEMAS['city_day']}, remarks string, extras map<string, string>"
        quarantine_ddl = f"{key_ddl}, line string, {LAYOUT_SCHEMA}, loaded_as string"
        bucket_expr = hash_buckets(
            f"file_id, line_no div {_LINES_PER_PARTITION}", buckets
        )
        self.daily = MergeTable(spark, f"{folder}/daily", daily_ddl, bucket_expr)
        self.quarantine = MergeTable(
            spark, f"{folder}/quarantine", quarantine_ddl, bucket_expr
        )
        self._line_columns = StructType.fromDDL(quarantine_ddl).names

    def load(self, parsed_df: DataFrame) -> None:
        """Overwrite both tables from the parsed lines. Malformed fields are stored as null."""
        required_cols = dict.fromkeys(
            [*self._line_columns, *select_loaded_readings(parsed_df).columns, "loaded"]
        )
        replay_cols = {"line": col("line"), "loaded_as": _reading_to_json()}
        quarantine_cols = {
            name: when(_has_malformed_fields(), value)
            for name, value in replay_cols.items()
        }
        staged_df = stage(
            parsed_df.filter("loaded")
            .withColumns(quarantine_cols)
            .select(*required_cols)
        )
        # Clear first, so stale lines cannot be replayed into the new rows after a partial failure.
        self.quarantine.clear()
        self.daily.replace(select_loaded_readings(staged_df))
        self.quarantine.replace(
            staged_df.filter(isnotnull("line")).select(self._line_columns)
        )

    def replay(self, dialect: Dialect = Dialect()) -> DataFrame:
        """Reparse quarantined lines with ``dialect`` and return each reading with its ``outcome``.

        A line is ``released`` if no malformed fields remain, and ``held`` otherwise. In both cases
        its new reading is upserted into the daily table. Only changed buckets are rewritten, and
        the daily table is written first, so a replay is safe to rerun after success or failure.
        """
        reparsed_df = materialize(parse_as_data(self.quarantine.read(), dialect))
        has_changed = _reading_to_json() != col("loaded_as")
        self.daily.upsert(
            select_loaded_readings(reparsed_df.filter(has_changed)), LINE_KEY
        )

        def merge_quarantine(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            malformed_df = updates_df.filter(_has_malformed_fields()).withColumn(
                "loaded_as", _reading_to_json()
            )
            return existing_df.join(updates_df, LINE_KEY, "left_anti").union(
                malformed_df.select(existing_df.columns)
            )

        self.quarantine.merge(
            reparsed_df.filter(has_changed | ~_has_malformed_fields()), merge_quarantine
        )
        outcome = when(_has_malformed_fields(), "held").otherwise("released")
        return reparsed_df.select(
            *LINE_KEY, *KNOWN_HEADERS.values(), outcome.alias("outcome")
        )


def _has_malformed_fields() -> Column:
    return col("malformed_fields") > 0


def _reading_to_json() -> Column:
    return to_json(struct(*KNOWN_HEADERS.values(), "extras"))
