"""A catalog database with atomic table replacement, so readers never see a partial write."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airlytics.session import unsorted_writes
from airlytics.storage.files import Folder
from airlytics.storage.formats import COMPACT_PARQUET
from airlytics.storage.scratch import scratch_folder, unique_name
from airlytics.storage.versions import CommitLog, new_version_name, list_tables

log = logging.getLogger(__name__)

# A Parquet row group cannot be split across tasks, so its size limits scan parallelism.
ROW_GROUP_ROWS = 2_000_000

# A semicolon ends a statement unless it is inside a comment or quotes.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = rf"(?:{_COMMENT}|{_QUOTED}|[^;])+"


class Warehouse:
    """Manages the tables and views of one catalog database, stored under ``folder``.

    Each table version is written to its own folder. Once the write completes, the table name is
    atomically repointed to it, so the name always resolves. A failed write leaves the previous
    version active, and running queries keep their files. Each relation also has a commit log next
    to its data, which is used to re-register it in a session with an empty catalog.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str) -> None:
        self.spark = spark
        self.database = _validate_identifier(database)
        self.folder = Folder(spark, folder).uri()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_literal(self.folder)}"
        )
        self._restore_missing()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, unique_name("airlytics"), scratch_folder(spark, "warehouse"))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a relation."""
        return f"`{self.database}`.`{_validate_identifier(name)}`"

    def names(self) -> list[str]:
        """Return the sorted names of the published tables and views."""
        return sorted(self._records())

    def table(self, name: str) -> DataFrame:
        """Return a published table or view as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def sql(self, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
        """Run a SQL statement, which may use unqualified relation names and ``:name`` parameters.

        Views created this way are persisted with the tables. Temp views last as long as this object.
        """
        if not re.search(r"\bview\b", statement, re.IGNORECASE):
            return self._analyst.sql(statement, args)
        views_before = self._analyst_views()
        result_df = self._analyst.sql(statement, args)
        views_after = self._analyst_views()
        for name in dict(views_before.items() ^ views_after.items()):
            self._commit(name, {"locations": {}, "statement": views_after.get(name)})
        return result_df

    def run_script(self, script: str, args: dict[str, Any] | None = None) -> DataFrame:
        """Run semicolon-separated statements through :meth:`sql` and return the last result.

        If a statement fails, earlier ones are not rolled back and later ones are not run.
        """
        parts = re.findall(_STATEMENT, script, re.DOTALL)
        statements = [
            part
            for part in parts
            if re.sub(_COMMENT, "", part, flags=re.DOTALL).strip()
        ]
        if not statements:
            raise ValueError("The script has no statement.")
        return [self.sql(statement, args) for statement in statements][-1]

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        load_id: str | None = None,
    ) -> None:
        """Publish ``df`` as table ``name``, replacing both its data and its schema."""
        version = new_version_name()
        options = {**COMPACT_PARQUET, "parquet.block.row.count.limit": ROW_GROUP_ROWS}
        with unsorted_writes(df.sparkSession):
            writer = df.write.options(**options).partitionBy(*partition_by)
            writer.parquet(f"{self._folder_of(name)}/{version}")
        metadata = {
            "schema": df.schema.toNullable().toDDL(),
            "partition_by": list(partition_by),
        }
        self._publish(
            name, {"locations": {"all": version}, **metadata, "load_id": load_id}
        )

    def replace_view(self, name: str, query: str, load_id: str | None = None) -> None:
        """Publish ``query`` as a view. Use ``{database}`` as a placeholder for this database."""
        self._publish(name, {"locations": {}, "query": query, "load_id": load_id})

    def resume(self, name: str, load_id: str) -> bool:
        """Re-register ``name`` and return True if ``load_id`` published its current version."""
        _, record = self._log(name).latest()
        is_published = record is not None and record["load_id"] == load_id
        if is_published:
            self._register(name, record)
        return is_published

    @cached_property
    def _analyst(self) -> SparkSession:
        """A separate session for this database, so other threads keep their current database."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        session.catalog.setCurrentDatabase(self.database)
        return session

    def _analyst_views(self) -> dict[str, str]:
        """Map the name of each view created through SQL to the DDL that recreates it."""
        published_names = {
            name.lower()
            for name, record in self._records().items()
            if "load_id" in record
        }
        views_df = self.spark.sql(f"SHOW VIEWS IN `{self.database}`").filter(
            "NOT isTemporary"
        )
        statements = {}
        for name in {view.viewName for view in views_df.collect()} - published_names:
            ddl = self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[0]
            statements[name] = re.sub(
                r"\ACREATE VIEW \S+", f"CREATE VIEW `{name}`", ddl
            )
        return statements

    def _publish(self, name: str, record: dict[str, Any]) -> None:
        # Keep the previous version in the catalog, since a reader may have just resolved it.
        previous_record = self._log(name).latest()[1] or {}
        self._commit(
            name,
            {**record, "replaces": previous_record.get("locations", {}).get("all")},
        )
        self._register(name, record)
        if expired_version := previous_record.get("replaces"):
            # The table is external, so dropping it does not delete any files.
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self.qualified(f'{name}_{expired_version}')}"
            )

    def _commit(self, name: str, record: dict[str, Any]) -> None:
        self._log(name).commit(self._log(name).latest()[0] + 1, record)

    def _register(self, name: str, record: dict[str, Any]) -> None:
        if "statement" in record:
            self._analyst.sql(record["statement"])
            return
        if "query" in record:
            query = record["query"].replace("{database}", f"`{self.database}`")
        else:
            query = f"TABLE {self._version_table(name, record)}"
        # ALTER VIEW is a single catalog operation, whereas replacing a view drops and recreates it.
        command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.qualified(name))
            else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def _version_table(self, name: str, record: dict[str, Any]) -> str:
        """Register a table version in the catalog and return its qualified name."""
        version = record["locations"]["all"]
        table_name = self.qualified(f"{name}_{version}")
        partition_columns = ", ".join(
            f"`{column}`" for column in record["partition_by"]
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({record['schema']}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + f"LOCATION {_quote_sql_literal(f'{self._folder_of(name)}/{version}')}"
        )
        if partition_columns:
            self.spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
        return table_name

    def _restore_missing(self) -> None:
        """Register missing relations, retrying views whose dependencies are not yet restored."""
        table_exists = self.spark.catalog.tableExists
        records = self._records()
        missing = {
            name: records[name]
            for name in records
            if not table_exists(self.qualified(name))
        }
        while missing:
            errors = {}
            for name, record in missing.items():
                try:
                    self._register(name, record)
                except AnalysisException as error:
                    errors[name] = error.getMessage()
            if len(errors) == len(missing):
                log.warning("These relations cannot be restored: %s", errors)
                break
            missing = {name: missing[name] for name in errors}

    def _records(self) -> dict[str, dict[str, Any]]:
        """Return each relation's latest commit record, tables first, ignoring unrelated logs."""
        latest_records = {
            name: CommitLog(self.spark, f"{self.folder}/{name}").latest()[1] or {}
            for name in list_tables(self.spark, self.folder)
        }
        relations = [
            item
            for item in latest_records.items()
            if "load_id" in item[1] or item[1].get("statement")
        ]
        return dict(
            sorted(
                relations, key=lambda item: ("statement" in item[1], "query" in item[1])
            )
        )

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.spark, self._folder_of(name))

    def _folder_of(self, name: str) -> str:
        return f"{self.folder}/{_validate_identifier(name)}"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain catalog name: {name!r}")
    return name


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
