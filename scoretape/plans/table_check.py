"""SQL smoke check that a newly written table exists and is readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoretape.operators.sql_script import run_script
from scoretape.sources.datasets import read_dataset
from scoretape.warehouse import MissingTableError, Warehouse

LIST_AND_PREVIEW_SQL = """
-- The catalog must list the table; then a few rows show that it can be read.
SHOW TABLES IN {schema};
SELECT * FROM {table} LIMIT {rows:d};
"""


def check_table(warehouse: Warehouse, table: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, or raise ``MissingTableError`` if the schema does not list the table."""
    script = LIST_AND_PREVIEW_SQL.format(
        schema=warehouse.quoted_schema, table=warehouse.qualified(table), rows=limit
    )
    query_results = run_script(warehouse.spark, script)
    if not any(
        row.tableName.lower() == table.lower() and not row.isTemporary
        for row in next(query_results).collect()
    ):
        raise MissingTableError(f"schema {warehouse.schema} does not list {table}")
    return next(query_results)


def table_check_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exam results to a managed table, then list and preview it with a SQL script."""
    warehouse = Warehouse.for_job(spark, "table_check", data_dir)
    warehouse.create_schema()
    warehouse.overwrite("results", read_dataset(spark, data_dir, "student_results"))
    return check_table(warehouse, "results")
