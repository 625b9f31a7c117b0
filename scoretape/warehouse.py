"""Managed tables in one catalog schema, written so that a failed job preserves existing data and can be rerun.

Plain file formats are not transactional, so such tables alternate between two directories, ``<table>.files/a`` and
``b``: new data is written to the inactive one, and the table location is switched once the write completes. A
completion marker in the directory allows recovery when the catalog does not persist tables between applications.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from scoretape.functions.names import quoted
from scoretape.markers import find_markers, list_files, set_marker
from scoretape.session import ScratchSpace, new_work_path, run_concurrently
from scoretape.sources.literals import create_literal_df

log = logging.getLogger(__name__)

_PLAIN_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_ALTERNATING_DIRS_PROPERTY = "scoretape.alternates_folders"
_COMPLETION_MARKER = "_complete"


class EmptyResultError(ValueError):
    """Raised when a refresh produces no rows. The existing table is left unchanged."""


class ColumnMismatchError(ValueError):
    """Raised when the schema of the new data does not match the existing table."""


class MissingTableError(LookupError):
    """Raised when an expected table is not listed in the catalog."""


@dataclass(frozen=True)
class Warehouse:
    """The catalog schema that a job writes to. Each table supports one writer at a time.

    ``schema`` is ``name`` or ``catalog.name``. ``location`` is only used when creating the schema.
    ``table_format`` is any table provider available on the cluster.
    """

    spark: SparkSession
    schema: str
    location: str | None = None
    table_format: str = "parquet"

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, data_dir: str) -> Warehouse:
        """Return a job-specific warehouse in shared storage. Reruns on the same input reuse its tables."""
        digest = hashlib.sha256(str(data_dir).encode()).hexdigest()[:8]
        return cls(spark, f"{job}_{digest}", new_work_path(spark, job))

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Warehouse:
        """Return a warehouse with a new, uniquely named schema in shared storage."""
        return cls(spark, f"{job}_{uuid.uuid4().hex[:12]}", new_work_path(spark, job))

    @property
    def quoted_schema(self) -> str:
        return ".".join(quoted(part) for part in self.schema.split("."))

    def qualified(self, table: str) -> str:
        return f"{self.quoted_schema}.{quoted(table)}"

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        location_clause = (
            f"LOCATION {_quote_sql_string(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.quoted_schema} {location_clause}"
        )

    def folder(self) -> str:
        """Return the schema's storage location from the catalog."""
        return unquote(self.spark.catalog.getDatabase(self.quoted_schema).locationUri)

    def schemas(self) -> list[str]:
        """List the names of all schemas in this schema's catalog."""
        catalog = self.schema.rpartition(".")[0]
        schemas_df = self.spark.sql(
            f"SHOW SCHEMAS IN {quoted(catalog)}" if catalog else "SHOW SCHEMAS"
        )
        return sorted(row[0] for row in schemas_df.collect())

    def tables(self) -> list[str]:
        """List the schema's table names, excluding temporary views."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.quoted_schema}")
        return sorted(
            row.tableName for row in tables_df.collect() if not row.isTemporary
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table in the schema."""
        tables = self.tables()
        counts = run_concurrently(
            self.spark, *(self.read(table).count for table in tables)
        )
        return create_literal_df(
            self.spark, zip(tables, counts), "table_name string, row_count bigint"
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def require_listed(self, table: str) -> None:
        if table.lower() not in map(str.lower, self.tables()):
            raise MissingTableError(f"schema {self.schema} does not list {table}")

    def read(self, table: str) -> DataFrame:
        """Read the table, refreshing cached metadata so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def partitions(self, table: str, partition_by: str) -> list | None:
        """Return the table's partition values, or None if the catalog does not track its partitions."""
        if (
            not self._is_plain()
            or self._describe(table).get("partition_provider") != "Catalog"
        ):
            return None
        partition_specs = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        values_df = create_literal_df(
            self.spark,
            ([unquote(row[0].partition("=")[2])] for row in partition_specs),
            "name string",
        )
        column_type = (
            self.spark.table(self.qualified(table))
            .select(quoted(partition_by))
            .schema[0]
            .dataType
        )
        return [
            row[0]
            for row in values_df.select(col("name").try_cast(column_type)).collect()
        ]

    def overwrite(
        self, table: str, df: DataFrame, allow_changed_columns: bool = False
    ) -> int:
        """Overwrite a table, creating it if needed, and return the number of rows written.

        ``df`` is evaluated once and may read from the table. The table is unchanged until ``df`` is fully computed,
        and stays unchanged if that fails or if the schemas differ and ``allow_changed_columns`` is false.
        """
        return self._replace(table, df, allow_changed_columns, allow_empty=True)

    def refresh(
        self, table: str, df: DataFrame, allow_changed_columns: bool = False
    ) -> int:
        """Like ``overwrite``, but raise ``EmptyResultError`` on empty input so that it cannot wipe the table."""
        return self._replace(table, df, allow_changed_columns, allow_empty=False)

    def overwrite_all(self, dfs_by_table: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several independent tables concurrently, and return their row counts."""
        self.create_schema()
        writes = [
            partial(self.overwrite, table, df) for table, df in dfs_by_table.items()
        ]
        return dict(zip(dfs_by_table, run_concurrently(self.spark, *writes)))

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df``, which must match the table's columns and order, and return the number of rows written."""
        return self._counted(
            table, df, lambda df: df.write.insertInto(self.qualified(table))
        )

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> int:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        A failure during the final commit can leave one of these partitions empty, so the caller must be able to
        retry the write. If ``df`` is derived from the partitions being replaced, use ``rewrite_partitions``.
        """
        df = df.select(
            *(quoted(name) for name in df.columns if name != partition_by), partition_by
        )
        self.ensure_table(table, df.schema, partition_by)
        return self._counted(table, df, partial(self._swap_partitions, table))

    def rewrite_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite partitions that may hold the only copy of the data in ``df``.

        ``df`` must use the table's column order. It is staged first so that ``finish_rewrite`` can resume on failure.
        """
        if not self._is_plain():
            self._swap_partitions(table, df)
            return
        staging_dir = f"{self._files(table)}/pending"
        df.write.parquet(staging_dir, mode="overwrite")
        set_marker(self.spark, f"{staging_dir}/{_COMPLETION_MARKER}", "1")
        self.finish_rewrite(table)

    def finish_rewrite(self, table: str) -> bool:
        """Commit the data staged by ``rewrite_partitions``, and return whether a rewrite was pending."""
        staging_dir = f"{self._files(table)}/pending"
        is_pending = self._is_plain() and bool(
            find_markers(
                self.spark, self._files(table), f"pending/{_COMPLETION_MARKER}"
            )
        )
        if is_pending:
            self._swap_partitions(
                table,
                self.spark.read.schema(self.read(table).schema).parquet(staging_dir),
            )
            set_marker(self.spark, f"{staging_dir}/{_COMPLETION_MARKER}", None)
        return is_pending

    def ensure_table(
        self, table: str, table_schema: StructType, partition_by: str | None = None
    ) -> bool:
        """Ensure that the table exists with the given schema, and return whether it is new and empty."""
        if not self.exists(table):
            self.create_schema()
            if partition_by:
                return self._register_partitioned(table, table_schema, partition_by)
            if not self._recover(table):
                self._register(table, table_schema)
                return True
        self._require_columns(
            table, self.spark.table(self.qualified(table)).schema, table_schema
        )
        return False

    def recover_tables(self) -> None:
        """Register the unpartitioned tables in the schema directory, which an in-memory catalog loses on restart.

        Partitioned tables are recovered by the next job that writes to them, as only it knows the partition type.
        """
        self.create_schema()
        markers = find_markers(
            self.spark, self.folder(), f"*.files/[ab]/{_COMPLETION_MARKER}"
        )
        stored_tables = {path.split("/")[-3].removesuffix(".files") for path in markers}
        for table in stored_tables - set(self.tables()):
            self._recover(table)

    def _replace(
        self, table: str, df: DataFrame, allow_changed_columns: bool, allow_empty: bool
    ) -> int:
        self.create_schema()
        exists = self.exists(table) or self._recover(table)
        existing_schema = (
            self.spark.table(self.qualified(table)).schema if exists else df.schema
        )
        if not allow_changed_columns:
            self._require_columns(table, existing_schema, df.schema)
        schema_unchanged = exists and _schemas_match(existing_schema, df.schema)
        metadata = self._describe(table) if exists and self._is_plain() else {}
        if self._is_plain() and (
            not exists
            or _ALTERNATING_DIRS_PROPERTY in metadata.get("table_properties", {})
        ):
            return self._switch_folders(
                table, df, metadata.get("location"), schema_unchanged, allow_empty
            )
        return self._overwrite_in_place(table, df, schema_unchanged, allow_empty)

    def _switch_folders(
        self,
        table: str,
        df: DataFrame,
        location: str | None,
        schema_unchanged: bool,
        allow_empty: bool,
    ) -> int:
        dir_names = "ab" if location and location.endswith(".files/a") else "ba"
        active_dir, inactive_dir = (
            f"{self._files(table)}/{name}" for name in dir_names
        )
        previous_versions = self._versions(table) if location else {}
        row_count = self._counted(
            table,
            df,
            lambda df: df.write.save(inactive_dir, self.table_format, "overwrite"),
        )
        self._require_rows(table, row_count or allow_empty)
        set_marker(
            self.spark,
            f"{inactive_dir}/{_COMPLETION_MARKER}",
            str(max(previous_versions.values(), default=0) + 1),
        )
        if location and not schema_unchanged:
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._register(table, df.schema, inactive_dir)
        if previous_versions:
            # Clear the old directory's marker so that recovery cannot restore the table after it is dropped.
            set_marker(self.spark, f"{active_dir}/{_COMPLETION_MARKER}", None)
        return row_count

    def _overwrite_in_place(
        self, table: str, df: DataFrame, schema_unchanged: bool, allow_empty: bool
    ) -> int:
        """Overwrite in place, for providers with atomic overwrites and for tables created and located externally."""
        with ScratchSpace(self.spark) as scratch:
            staged_df, metrics = scratch.store_and_measure(df, {"rows": count("*")})
            self._require_rows(table, metrics["rows"] or allow_empty)
            if schema_unchanged:
                staged_df.write.insertInto(self.qualified(table), overwrite=True)
            else:
                staged_df.write.saveAsTable(
                    self.qualified(table), self.table_format, "overwrite"
                )
            return metrics["rows"]

    def _require_rows(self, table: str, has_enough_rows: int | bool) -> None:
        if not has_enough_rows:
            raise EmptyResultError(
                f"refusing to overwrite {self.schema}.{table} with no rows"
            )

    def _is_plain(self) -> bool:
        return self.table_format.lower() in _PLAIN_FILE_FORMATS

    def _files(self, table: str) -> str:
        return f"{self.folder()}/{table.lower()}.files"

    def _describe(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            ).collect()[0][0]
        )

    def _versions(self, table: str) -> dict[str, int]:
        """Map each committed data directory to its version number. Only an interrupted switch leaves two."""
        markers = (
            find_markers(self.spark, self._files(table), f"[ab]/{_COMPLETION_MARKER}")
            if self._is_plain()
            else {}
        )
        return {
            path.removesuffix(f"/{_COMPLETION_MARKER}"): int(version)
            for path, version in markers.items()
        }

    def _recover(self, table: str) -> bool:
        """Register an unpartitioned table from its latest committed version, and return whether one exists."""
        versions = self._versions(table)
        if versions:
            latest_dir = max(versions, key=versions.get)
            self._register(
                table,
                self.spark.read.load(latest_dir, self.table_format).schema,
                latest_dir,
            )
        return bool(versions)

    def _register_partitioned(
        self, table: str, table_schema: StructType, partition_by: str
    ) -> bool:
        """Register a partitioned table, recover any partitions in storage, and return whether it is empty."""
        location = f"{self._files(table)}/partitions" if self._is_plain() else None
        has_rows = bool(
            location and list_files(self.spark, self._files(table), "partitions")
        )
        if has_rows:
            # Directory names do not record the partition column's type.
            inferred_schema = self.spark.read.load(location, self.table_format).schema
            fields = [
                table_schema[field.name] if field.name == partition_by else field
                for field in inferred_schema
            ]
            self._require_columns(table, StructType(fields), table_schema)
        self._register(table, table_schema, location, partition_by)
        if has_rows:
            self.spark.catalog.recoverPartitions(self.qualified(table))
        return not has_rows

    def _register(
        self,
        table: str,
        table_schema: StructType,
        location: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create the table, then set its location separately, as creating it with one would make it external."""
        layout_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})"
            if partition_by
            else f"TBLPROPERTIES ({_ALTERNATING_DIRS_PROPERTY} = true)"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({table_schema.toNullable().toDDL()}) "
            f"USING {self.table_format} {layout_clause}"
        )
        if location:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_sql_string(location)}"
            )

    def _require_columns(
        self, table: str, existing_schema: StructType, new_schema: StructType
    ) -> None:
        if not _schemas_match(existing_schema, new_schema):
            raise ColumnMismatchError(
                f"{self.schema}.{table} holds {existing_schema.simpleString()}, not {new_schema.simpleString()}"
            )

    def _swap_partitions(self, table: str, df: DataFrame) -> None:
        if self._is_plain():
            # Set the mode in SQL because ``insertInto`` ignores the writer option and would overwrite the whole table.
            target = (
                f"{self.qualified(table)} WITH ('partitionOverwriteMode' = 'dynamic')"
            )
            df.sparkSession.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
            )
        else:
            df.writeTo(self.qualified(table)).overwritePartitions()

    def _counted(
        self, table: str, df: DataFrame, write: Callable[[DataFrame], None]
    ) -> int:
        observation = Observation()
        write(df.observe(observation, count("*").alias("rows")))
        row_count = observation.get["rows"]
        log.info("wrote %d rows for %s.%s", row_count, self.schema, table)
        return row_count


def _schemas_match(existing_schema: StructType, new_schema: StructType) -> bool:
    return existing_schema.simpleString().lower() == new_schema.simpleString().lower()


def _quote_sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
