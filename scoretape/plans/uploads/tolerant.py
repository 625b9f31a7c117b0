"""Permissive import of CSV files with unknown schemas and varying numbers of cells per line."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from scoretape.functions.arrays import evaluate_once
from scoretape.functions.csv_text import (
    CELL_TYPES,
    CsvDialect,
    cell_or_null,
    infer_type_index,
)
from scoretape.functions.names import quoted, safe_name
from scoretape.plans.uploads.load import reload_table
from scoretape.session import run_concurrently
from scoretape.sources.uploads import Uploads, open_uploads, header_unreadable_reason
from scoretape.warehouse import Warehouse

log = logging.getLogger(__name__)

# The first columns of an imported table. They are prefixed with enough underscores to avoid name collisions.
LINEAGE_COLS = ("file_id", "file_name", "line_no", "line_shape")

_MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class ImportReport:
    """Row and error counts for an import. If ``loaded_rows`` is 0, the table was left unchanged."""

    loaded_rows: int
    short_lines: int
    long_lines: int
    rejected_files: int


def import_csv_permissive(
    input_dir: str,
    warehouse: Warehouse,
    table: str,
    dialect: CsvDialect = CsvDialect(),
    allow_changed_columns: bool = False,
) -> ImportReport:
    """Overwrite a table with all lines of a directory's CSV files, using the union of their header columns.

    Column names are sanitised and lowercased, and each column gets the narrowest type that fits all its values.
    Missing cells are null and extra cells are ignored. Files without a header, or with an empty or duplicate column
    name, are recorded in ``<table>_rejected_files``.
    """
    uploads = open_uploads(warehouse.spark, input_dir, "student_csv_files")
    header_names = transform(
        evaluate_once(col("header"), dialect.split), lambda name: lower(safe_name(name))
    )
    reject_reason = coalesce(
        header_unreadable_reason(), evaluate_once(header_names, _header_error_reason)
    )
    columns = _collect_column_names(
        uploads.headers().filter(reject_reason.isNull()).select(explode(header_names))
    )
    positions = evaluate_once(
        header_names,
        lambda header: transform(
            _string_array_literal(columns),
            lambda name: array_position(header, name) - 1,
        ),
    )
    lines_df = _align_cells_to_columns(
        uploads,
        reject_reason.isNull(),
        positions.cast("array<int>"),
        size(header_names),
        dialect,
    )

    prefix = "_"
    while any(prefix + name in columns for name in LINEAGE_COLS):
        prefix += "_"
    inferred_types = _infer_types_by_position(lines_df)
    typed_cols = [
        col("cells")[index].cast(inferred_types.get(index, "string")).alias(name)
        for index, name in enumerate(columns)
    ]
    observation = Observation()
    shape_metrics = (
        count_if(col("line_shape") == shape).alias(shape) for shape in ("short", "long")
    )
    output_df = lines_df.observe(observation, *shape_metrics).select(
        *(col(name).alias(prefix + name) for name in LINEAGE_COLS), *typed_cols
    )

    warehouse.create_schema()
    loaded_rows, rejected_files = run_concurrently(
        warehouse.spark,
        lambda: reload_table(warehouse, table, output_df, allow_changed_columns),
        lambda: warehouse.overwrite(
            f"{table}_rejected_files", uploads.rejected(reject_reason)
        ),
    )
    shape_counts = observation.get if loaded_rows else {"short": 0, "long": 0}
    report = ImportReport(
        loaded_rows, shape_counts["short"], shape_counts["long"], rejected_files
    )
    log.info("imported %s: %s", table, report)
    return report


def unpivot_imported_table(imported_df: DataFrame) -> DataFrame:
    """Unpivot a table written by ``import_csv_permissive`` to one row per non-null cell, as text or a number."""
    file_id, _, line_no, line_shape = (
        col(prefixed_name).alias(name)
        for prefixed_name, name in zip(imported_df.columns, LINEAGE_COLS)
    )
    cell_structs = []
    for name, dtype in imported_df.dtypes[len(LINEAGE_COLS) :]:
        value = col(quoted(name))
        null_value = lit(None)
        text, number = (value, null_value) if dtype == "string" else (null_value, value)
        value_cols = text.cast("string").alias("text_value"), number.cast(
            "double"
        ).alias("number_value")
        cell_structs.append(struct(lit(name), lit(dtype), *value_cols))
    cells_schema = "array<struct<column_name: string, column_type: string, text_value: string, number_value: double>>"
    unpivoted_df = imported_df.select(
        file_id, line_no, line_shape, inline(array(*cell_structs).cast(cells_schema))
    )
    non_null_df = unpivoted_df.filter(
        col("text_value").isNotNull() | col("number_value").isNotNull()
    )
    return non_null_df.select(
        "file_id",
        "line_no",
        "column_name",
        "line_shape",
        "column_type",
        "text_value",
        "number_value",
    )


def _header_error_reason(names: Column) -> Column:
    has_duplicates = size(array_distinct(names)) < size(names)
    return when(array_contains(names, ""), "empty_name").when(
        has_duplicates, "repeated_name"
    )


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")


def _collect_column_names(names: DataFrame) -> list[str]:
    distinct_names = names.distinct().take(_MAX_COLUMNS + 1)
    if len(distinct_names) > _MAX_COLUMNS:
        raise ValueError(
            f"the headers name over {_MAX_COLUMNS} columns; do the files have headers at all?"
        )
    return sorted(name for (name,) in distinct_names)


def _align_cells_to_columns(
    uploads: Uploads,
    file_filter: Column,
    positions: Column,
    header_width: Column,
    dialect: CsvDialect,
) -> DataFrame:
    """Return each line's lineage columns and its ``cells``, reordered to match the table's columns."""
    lines_df = uploads.data_lines(
        file_filter, file_name=col("file_name"), positions=positions, width=header_width
    )
    width_diff = size("own_cells") - col("width")
    line_shape = (
        when(width_diff < 0, "short").when(width_diff > 0, "long").otherwise("full")
    )
    aligned_cells = transform(
        "positions", lambda position: cell_or_null(col("own_cells"), position)
    )
    # explode() forces a single evaluation of the split, which the optimiser would otherwise repeat for every column.
    split_df = lines_df.withColumn(
        "own_cells", explode(array(dialect.split(col("line"))))
    )
    return split_df.withColumns({"line_shape": line_shape, "cells": aligned_cells})


def _infer_types_by_position(lines_df: DataFrame) -> dict[int, str]:
    """Map each column position to the narrowest type that fits its values. All-null columns are omitted."""
    cells_df = lines_df.select(posexplode("cells").alias("position", "cell")).filter(
        col("cell").isNotNull()
    )
    widest_types_df = cells_df.groupBy("position").agg(
        F.max(infer_type_index(col("cell")))
    )
    return {
        position: CELL_TYPES[type_index]
        for position, type_index in widest_types_df.collect()
    }


def csv_tolerant_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV uploads of any layout into one table with inferred types, and return its non-null cells."""
    warehouse = Warehouse.for_job(spark, "tolerant_import", data_dir)
    import_csv_permissive(data_dir, warehouse, "uploads", allow_changed_columns=True)
    return unpivot_imported_table(warehouse.read("uploads"))
