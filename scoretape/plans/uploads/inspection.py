"""Pre-load inspection of uploaded files: column names, types, malformed lines, duplicate files and JSON keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType

from scoretape.functions.arrays import array_duplicates
from scoretape.functions.csv_text import (
    CELL_TYPES,
    infer_type_index,
    split_cells,
    cast_cell,
)
from scoretape.functions.json_text import (
    is_json_object,
    decode_member_key,
    parse_tagged_members,
    json_value_type,
)
from scoretape.functions.names import clean_name, safe_name, spaces_to_underscores
from scoretape.operators.joins import join_dimension
from scoretape.plans.students.columns import SCORE_COLS
from scoretape.session import materialize
from scoretape.sources.uploads import (
    Uploads,
    header_cells,
    normalised_header_keys,
    open_uploads,
)


def clean_headers(uploads: Uploads) -> DataFrame:
    """Return the raw, clean and safe name of each column in each file, and flag safe names that collide."""
    duplicate_names = array_duplicates(
        transform("names", lambda name: lower(safe_name(name)))
    )
    headers = (
        uploads.headers()
        .select("file_id", header_cells().alias("names"))
        .withColumn("repeats", duplicate_names)
    )
    cells = headers.select(
        "file_id", "repeats", posexplode("names").alias("position", "raw_name")
    )
    raw_name = col("raw_name")
    return cells.select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        raw_name,
        clean_name(raw_name).alias("clean_name"),
        safe_name(raw_name).alias("safe_name"),
        array_contains("repeats", lower(safe_name(raw_name))).alias("clashes"),
    )


def infer_column_types(uploads: Uploads) -> DataFrame:
    """Count the non-empty cells per file and column, and infer the narrowest type that fits them all."""
    header_names = posexplode(header_cells()).alias("position", "raw_name")
    cells = posexplode(split_cells(col("line"))).alias("position", "cell")
    column_stats = (
        uploads.data_lines()
        .select("file_id", cells)
        .filter(col("cell") != "")
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("filled_cells"),
            F.max(infer_type_index(col("cell"))).alias("widest"),
        )
    )
    return (
        uploads.headers()
        .select("file_id", header_names)
        .join(column_stats, ["file_id", "position"], "left")
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            spaces_to_underscores(col("raw_name")).alias("column_name"),
            zeroifnull("filled_cells").alias("filled_cells"),
            coalesce(get(lit(list(CELL_TYPES)), "widest"), lit("string")).alias(
                "inferred_type"
            ),
        )
    )


def audit_files(uploads: Uploads) -> DataFrame:
    """Report each file's dimensions, short and long lines, unparsable scores, and any earlier upload it duplicates.

    Duplicates are detected by digest, which avoids shuffling file contents.
    """
    header_width = array_size(normalised_header_keys()).alias("header_cells")
    file_metadata = uploads.headers().select(
        "file_id", "school_id", "uploaded_at", "digest", header_width
    )
    count_cols = [
        "header_cells",
        "data_lines",
        "short_lines",
        "long_lines",
        "bad_scores",
    ]
    file_stats = materialize(
        file_metadata.join(_count_line_errors(uploads), "file_id", "left").fillna(
            0, count_cols
        )
    )

    originals = (
        file_stats.filter(col("data_lines") > 0)
        .groupBy("digest")
        .agg(
            min_by("file_id", struct("uploaded_at", "file_id")).alias("original"),
            count("*").alias("uploads"),
        )
        .filter(col("uploads") > 1)
        .drop("uploads")
    )
    copy_of = nullif("original", "file_id").alias("copy_of")
    joined = join_dimension(
        file_stats, originals, ["digest"], "left", spread_by=["file_id"]
    )
    return joined.select("file_id", "school_id", *count_cols, copy_of)


def _count_line_errors(uploads: Uploads) -> DataFrame:
    score_positions = array_compact(
        transform(
            normalised_header_keys(),
            lambda name, pos: when(name.isin(*SCORE_COLS), pos),
        )
    )
    lines = uploads.data_lines(
        width=size(normalised_header_keys()), scored=score_positions
    )
    lines = lines.withColumn("cells", split_cells(col("line")))
    scores = transform("scored", lambda pos: get("cells", pos))
    unparsable_scores = F.filter(
        scores, lambda cell: (cell != "") & cast_cell(cell, IntegerType()).isNull()
    )
    line_errors = lines.select(
        "file_id",
        (size("cells") - col("width")).alias("surplus"),
        size(unparsable_scores).alias("bad_scores"),
    )
    return line_errors.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        count_if(col("surplus") < 0).alias("short_lines"),
        count_if(col("surplus") > 0).alias("long_lines"),
        F.sum("bad_scores").alias("bad_scores"),
    )


def list_json_fields(uploads: Uploads) -> DataFrame:
    """Count the valid lines and the files in which each top-level key and value type occurs."""
    line = col("line")
    members = (
        uploads.lines()
        .filter(is_json_object(line))
        .select("file_id", inline(parse_tagged_members(line)))
    )
    counts_per_file = members.groupBy(
        "file_id", "key", json_value_type(col("value")).alias("kind")
    ).count()
    field_name = decode_member_key(col("key"))
    return counts_per_file.groupBy(
        field_name.alias("field_name"),
        "kind",
        spaces_to_underscores(field_name).alias("clean_name"),
    ).agg(F.sum("count").alias("line_count"), count("*").alias("file_count"))


def csv_header_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each uploaded column name to a valid table column name and flag the resulting collisions."""
    return clean_headers(open_uploads(spark, data_dir, "student_csv_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV upload's column types, to identify files that would load with an unexpected schema."""
    return infer_column_types(open_uploads(spark, data_dir, "student_csv_files"))


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV uploads for issues to report to the sender: malformed lines, unparsable scores and duplicate files."""
    return audit_files(open_uploads(spark, data_dir, "student_csv_files"))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed schema of the JSON uploads: each key, its value types and their frequencies."""
    return list_json_fields(open_uploads(spark, data_dir, "student_json_files"))
