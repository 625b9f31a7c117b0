"""Load uploaded exam results into managed tables. A failed or empty load preserves the existing rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, size, transform, when
from pyspark.sql.types import IntegralType, StructField, StructType, VariantType

from scoretape.functions.arrays import evaluate_once, array_duplicates
from scoretape.functions.csv_text import cell_or_null, split_cells, cast_cell
from scoretape.functions.json_text import variant_to_integer, parse_json_object
from scoretape.functions.names import clean_column_names
from scoretape.functions.numbers import count_true
from scoretape.operators.joins import require_unique_key
from scoretape.plans.students.columns import EDUCATION_LEVEL_COL, STUDENT_SCHEMA
from scoretape.plans.students.reports import rank_regions
from scoretape.session import ScratchSpace, run_concurrently
from scoretape.sources.datasets import SCHEMAS
from scoretape.sources.literals import create_literal_df
from scoretape.sources.uploads import Uploads, normalised_header_keys, open_uploads
from scoretape.warehouse import EmptyResultError, Warehouse

log = logging.getLogger(__name__)

STUDENT_TABLE = "students"
REJECTED_FILES_TABLE = "students_rejected_files"
COLLIDING_FILES_TABLE = "students_colliding_files"
LOAD_SUMMARY_TABLE = "students_load_summary"
BAD_LINES_TABLE = "students_bad_lines"

# Default lookup table: parental level of education, city, voivodeship and mean monthly salary in PLN.
POLISH_DEMOGRAPHICS = (
    ("master's degree", "Kraków", "Małopolskie", 11500),
    ("bachelor's degree", "Warsaw", "Mazowieckie", 10200),
    ("associate's degree", "Wrocław", "Dolnośląskie", 8800),
    ("some college", "Gdańsk", "Pomorskie", 7900),
    ("high school", "Poznań", "Wielkopolskie", 6400),
    ("some high school", "Łódź", "Łódzkie", 5200),
)


@dataclass(frozen=True)
class CsvLoadReport:
    """Row and error counts for a CSV load. If ``loaded_rows`` is 0, the table was left unchanged."""

    loaded_rows: int
    rejected_files: int
    unparsable_cells: int


def typed_student_columns() -> list[Column]:
    """Return expressions that cast the raw string columns to the types in the student schema."""
    return [
        cast_cell(col(field.name), field.dataType).alias(field.name)
        for field in STUDENT_SCHEMA
    ]


def reload_table(
    warehouse: Warehouse, table: str, df: DataFrame, allow_changed_columns: bool = False
) -> int:
    """Overwrite a table and return the row count. Empty input keeps existing rows, or creates the table if missing."""
    try:
        return warehouse.refresh(table, df, allow_changed_columns)
    except EmptyResultError:
        log.warning("the files hold no rows to load; %s is left as it was", table)
        if not warehouse.exists(table):
            warehouse.overwrite(
                table, create_literal_df(warehouse.spark, [], df.schema)
            )
        return 0


def load_csv(
    uploads: Uploads, warehouse: Warehouse, audit: Warehouse | None = None
) -> CsvLoadReport:
    """Overwrite the student table with the CSV files that have exactly the expected header.

    Unparsable numeric cells are set to null and counted, and their rows are kept. The rejected files
    and the returned report are also written to the ``audit`` schema, if one is given.
    """
    scan = uploads.read_csv(STUDENT_SCHEMA)
    typed_cols = typed_student_columns()
    unparsable_count = count_true(
        col(name).isNotNull() & cell.isNull()
        for name, cell in zip(STUDENT_SCHEMA.names, typed_cols)
    )
    observation = Observation()
    students_df = scan.cells.select(*typed_cols, unparsable_count.alias("unparsable"))
    students_df = students_df.observe(
        observation, F.sum("unparsable").alias("cells")
    ).drop("unparsable")

    warehouse.create_schema()
    loaded_rows, rejected_files = run_concurrently(
        warehouse.spark,
        lambda: reload_table(warehouse, STUDENT_TABLE, students_df),
        lambda: (
            audit.overwrite(REJECTED_FILES_TABLE, scan.rejected)
            if audit
            else scan.rejected.count()
        ),
    )
    warehouse.require_listed(STUDENT_TABLE)
    report = CsvLoadReport(
        loaded_rows, rejected_files, observation.get["cells"] if loaded_rows else 0
    )
    if audit:
        summary_schema = (
            "loaded_rows bigint, rejected_files bigint, unparsable_cells bigint"
        )
        audit.overwrite(
            LOAD_SUMMARY_TABLE,
            create_literal_df(audit.spark, [astuple(report)], summary_schema),
        )
    log.info("loaded CSV uploads: %s", report)
    return report


def reload_sequentially(runs: Sequence[Uploads], warehouse: Warehouse) -> DataFrame:
    """Load each set of uploads in order, continuing after failures, and return table statistics after each run.

    The ``reason`` column explains why a run left the table unchanged.
    """
    warehouse.ensure_table(STUDENT_TABLE, STUDENT_SCHEMA)
    results = []
    for run_no, uploads in enumerate(runs, 1):
        try:
            report = load_csv(uploads, warehouse)
            reason = (
                None
                if report.loaded_rows
                else f"no rows to load; {report.rejected_files} files were rejected"
            )
        except (PySparkException, Py4JJavaError) as error:
            reason = f"broke off: {str(error).splitlines()[0]}"
        if reason:
            log.warning("run %d replaced nothing: %s", run_no, reason)
        table_stats = (
            warehouse.read(STUDENT_TABLE).agg(count("*"), F.sum("math_score")).first()
        )
        results.append((run_no, reason is None, *table_stats, reason))
    result_schema = "run_no int, replaced boolean, row_count bigint, math_total bigint, reason string"
    return create_literal_df(warehouse.spark, results, result_schema)


def _write_students_and_rejects(
    warehouse: Warehouse,
    students_df: DataFrame,
    rejects_table: str,
    rejected_df: DataFrame,
) -> dict[str, int]:
    warehouse.create_schema()
    row_counts = run_concurrently(
        warehouse.spark,
        lambda: reload_table(warehouse, STUDENT_TABLE, students_df),
        lambda: warehouse.overwrite(rejects_table, rejected_df),
    )
    return dict(zip((STUDENT_TABLE, rejects_table), row_counts))


def load_csv_by_name(uploads: Uploads, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the student table with CSV files of any layout, matching their columns by name.

    A file with duplicate normalised column names is rejected and recorded with those names. Column positions are
    resolved once per file, so all layouts are read in one scan. Returns the number of rows written per table.
    """
    duplicate_names = array_duplicates(normalised_header_keys())
    expected_names = lit(STUDENT_SCHEMA.names)
    positions = evaluate_once(
        normalised_header_keys(),
        lambda keys: transform(
            expected_names, lambda name: array_position(keys, name) - 1
        ),
    )
    lines_df = uploads.data_lines(
        size(duplicate_names) == 0, positions=positions.cast("array<int>")
    )
    cell_cols = {
        name: cell_or_null(col("cells"), col("positions")[index])
        for index, name in enumerate(STUDENT_SCHEMA.names)
    }
    students_df = lines_df.withColumn("cells", split_cells(col("line"))).withColumns(
        cell_cols
    )
    headers_df = uploads.headers().select(
        "file_id", "file_name", duplicate_names.alias("colliding_names")
    )
    rejected_df = headers_df.filter(size("colliding_names") > 0)
    return _write_students_and_rejects(
        warehouse,
        students_df.select("file_id", *typed_student_columns()),
        COLLIDING_FILES_TABLE,
        rejected_df,
    )


def load_json(uploads: Uploads, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the student table with the lines that are JSON objects, and quarantine the other lines.

    Source keys use spaces instead of underscores. Invalid integer values are set to null, and their rows are kept.
    Returns the number of rows written per table.
    """
    integer_types = {
        field.name: field.dataType
        for field in STUDENT_SCHEMA
        if isinstance(field.dataType, IntegralType)
    }
    source_schema = StructType(
        [
            StructField(
                field.name.replace("_", " "),
                VariantType() if field.name in integer_types else field.dataType,
            )
            for field in STUDENT_SCHEMA
        ]
    )
    parsed_df = uploads.lines().withColumn(
        "record", parse_json_object(col("line"), source_schema)
    )
    flattened_df = parsed_df.withColumn(
        "line", when(col("record").isNull(), col("line"))
    ).select("*", "record.*")
    integer_cols = {
        name: variant_to_integer(col(name), data_type)
        for name, data_type in integer_types.items()
    }
    with ScratchSpace(warehouse.spark) as scratch:
        staged_df = scratch.store(
            clean_column_names(flattened_df.drop("record")).withColumns(integer_cols)
        )
        students_df = staged_df.filter(col("line").isNull()).select(
            STUDENT_SCHEMA.names
        )
        bad_lines_df = staged_df.filter(col("line").isNotNull()).drop(
            *STUDENT_SCHEMA.names
        )
        return _write_students_and_rejects(
            warehouse, students_df, BAD_LINES_TABLE, bad_lines_df
        )


def build_report_from_uploads(
    input_dir: str, warehouse: Warehouse, demographics: Sequence[tuple]
) -> DataFrame:
    """Run the student job end to end: load a directory's CSV uploads, then rank regions from the student table.

    ``demographics`` holds rows of education level, city, voivodeship and salary. A duplicate education level
    fails the job before anything is written.
    """
    lookup_df = create_literal_df(
        warehouse.spark, demographics, SCHEMAS["parent_demographics"]
    )
    require_unique_key(lookup_df, EDUCATION_LEVEL_COL)
    load_csv(open_uploads(warehouse.spark, input_dir, "student_csv_files"), warehouse)
    return rank_regions(warehouse.read(STUDENT_TABLE), lookup_df)


def students_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV uploads into the student table, record rejected files, and return the table."""
    warehouse = Warehouse.for_job(spark, "csv_load", data_dir)
    load_csv(
        open_uploads(spark, data_dir, "student_csv_files"), warehouse, audit=warehouse
    )
    return warehouse.read(STUDENT_TABLE)


def students_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON-lines uploads into the student table, quarantine malformed lines, and return the table."""
    warehouse = Warehouse.for_job(spark, "json_load", data_dir)
    load_json(open_uploads(spark, data_dir, "student_json_files"), warehouse)
    return warehouse.read(STUDENT_TABLE)


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union CSV uploads with reordered, missing or extra columns into one table, and return it."""
    warehouse = Warehouse.for_job(spark, "csv_by_name", data_dir)
    load_csv_by_name(open_uploads(spark, data_dir, "student_csv_files"), warehouse)
    return warehouse.read(STUDENT_TABLE)


def students_csv_to_regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV uploads into the student table and build the regional report with the default lookup table."""
    return build_report_from_uploads(
        data_dir,
        Warehouse.for_job(spark, "upload_report", data_dir),
        POLISH_DEMOGRAPHICS,
    )
