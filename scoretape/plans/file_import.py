"""Importing well-formed CSV or JSON Lines files into a managed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoretape.sources.files import read_csv, read_json
from scoretape.warehouse import Warehouse

READERS = {"csv": read_csv, "json": read_json}


def import_files(
    path: str,
    file_format: str,
    warehouse: Warehouse,
    table: str,
    schema: StructType | str | None = None,
    allow_changed_columns: bool = False,
    **options: str,
) -> DataFrame:
    """Overwrite the table with the files' rows, using normalised column names, and return it.

    Types are inferred if no ``schema`` is given. The table is left unchanged if the files are malformed or empty, or
    if their columns differ from the table's and ``allow_changed_columns`` is false. ``options`` are passed to the
    Spark reader.
    """
    warehouse.refresh(
        table,
        READERS[file_format](warehouse.spark, path, schema, **options),
        allow_changed_columns,
    )
    warehouse.require_listed(table)
    return warehouse.read(table)
