"""Sources for uploaded text files, stored either as table rows or as files in a directory.

Both sources share one interface and parser, so every job works with either. For a directory source, ``file_name``
is the file path, ``file_id`` is a hash of the path, and the modification time is used as the upload time.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scoretape.functions.arrays import evaluate_once
from scoretape.functions.csv_text import cell_or_null, split_cells
from scoretape.functions.names import normalize_header
from scoretape.functions.text import first_non_blank_line, is_filled, split_lines
from scoretape.operators.joins import join_dimension
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.session import ScratchSpace
from scoretape.sources.datasets import FILES_PER_BATCH, read_dataset
from scoretape.sources.literals import create_literal_df

log = logging.getLogger(__name__)

LINES_PER_BLOCK = 2_000

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LISTING_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, is_hidden boolean"


@dataclass(frozen=True)
class CsvScan:
    """CSV read result: ``cells`` has one row of strings per accepted data line, ``rejected`` one per rejected file."""

    cells: DataFrame
    rejected: DataFrame


class Uploads(ABC):
    """A set of uploaded files. Blank lines are skipped, and each file's first non-blank line is its header."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return one row per file: ``file_id``, ``school_id``, ``file_name``, ``uploaded_at``, a nullable ``header``,
        a content ``digest``, and ``is_hidden``, which is true if Spark skips the file because of its name.
        """

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every ``line``, including headers, with its ``file_id`` and, for directory sources, ``file_name``."""

    @abstractmethod
    def data_lines(
        self, file_filter: Column | bool = True, **file_cols: Column
    ) -> DataFrame:
        """Return ``file_id``, 1-based ``line_no`` and ``line`` for the data lines of files matching ``file_filter``.

        ``file_filter`` and the extra columns in ``file_cols`` are expressions over ``headers``, evaluated once per file.
        """

    def rejected(self, reason: Column) -> DataFrame:
        """Return the files for which ``reason``, an expression over ``headers``, is not null."""
        with_reason = self.headers().select(
            "file_id", "file_name", "header", reason.alias("reason")
        )
        return with_reason.filter(col("reason").isNotNull())

    def read_csv(self, schema: StructType) -> CsvScan:
        """Read the files whose header matches the schema's column names and order, and reject the rest."""
        expected_header = lit([name.lower() for name in schema.names])
        reason = coalesce(
            header_unreadable_reason(),
            when(normalised_header_keys() != expected_header, "unexpected_header"),
        )
        lines = self.data_lines(reason.isNull()).select(
            "file_id", split_cells(col("line")).alias("cells")
        )
        cells = (
            cell_or_null(col("cells"), lit(index)).alias(name)
            for index, name in enumerate(schema.names)
        )
        return CsvScan(lines.select("file_id", *cells), self.rejected(reason))


@dataclass(frozen=True)
class UploadTable(Uploads):
    """Uploads stored as table rows with ``file_id``, ``file_name`` and ``file_text``."""

    files: DataFrame

    def headers(self) -> DataFrame:
        return self._described().drop("file_text")

    def lines(self) -> DataFrame:
        return _explode_lines(self.files.select("file_id", "file_text")).drop("line_no")

    def data_lines(
        self, file_filter: Column | bool = True, **file_cols: Column
    ) -> DataFrame:
        selected_files = (
            self._described().filter(lit(file_filter)).withColumns(file_cols)
        )
        return _explode_lines(
            selected_files.select("file_id", *file_cols, "file_text")
        ).filter(col("line_no") > 0)

    def _described(self) -> DataFrame:
        text = col("file_text")
        return self.files.withColumns(
            {
                "header": first_non_blank_line(text),
                "digest": sha2(text, 256),
                "is_hidden": lit(False),
            }
        )


@dataclass(frozen=True)
class UploadFolder(Uploads):
    """Uploads stored in a directory, read line by line so that large files are split across tasks.

    ``listing`` has one row per file, and ``scan`` has one row per line with the file's ``_metadata``. Numbered
    lines are materialized in ``scratch``.
    """

    listing: DataFrame
    scan: DataFrame
    scratch: ScratchSpace

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> UploadFolder:
        """Create a source from all files under ``path``, including subdirectories."""
        readable_files = _select_file_metadata(
            spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        )
        listing = readable_files.union(
            create_literal_df(spark, _list_skipped_files(path), _LISTING_SCHEMA)
        )
        return cls(
            listing,
            spark.read.text(path, **_TEXT_OPTIONS).select("_metadata", "value"),
            ScratchSpace(spark),
        )

    @classmethod
    def of_batch(cls, scan: DataFrame, scratch: ScratchSpace) -> UploadFolder:
        """Create a source from one micro-batch of ``stream_upload_folder``."""
        return cls(_select_file_metadata(scan).distinct(), scan, scratch)

    def headers(self) -> DataFrame:
        numbered_lines = self._numbered_lines
        checksums = (
            bit_xor(xxhash64(lit(seed), "line_no", "line")) for seed in range(2)
        )
        header = F.max(when(col("line_no") == 0, col("line")))
        file_summaries = numbered_lines.groupBy("file_id").agg(
            header.alias("header"), array(*checksums).alias("checksums")
        )
        files = self.listing.withColumn("file_id", xxhash64("file_path")).join(
            file_summaries, "file_id", "left"
        )
        return files.select(
            "file_id",
            lit(None).cast("bigint").alias("school_id"),
            col("file_path").alias("file_name"),
            col("file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
            "header",
            struct("file_size", "checksums").cast("string").alias("digest"),
            "is_hidden",
        )

    def lines(self) -> DataFrame:
        return self._filled_lines().drop("block")

    def data_lines(
        self, file_filter: Column | bool = True, **file_cols: Column
    ) -> DataFrame:
        selected_files = (
            self.headers()
            .filter(lit(file_filter))
            .withColumns(file_cols)
            .select("file_id", *file_cols)
        )
        body_lines = self._numbered_lines.filter(col("line_no") > 0)
        return join_dimension(
            body_lines,
            self.scratch.store(selected_files),
            ["file_id"],
            spread_by=["line_no"],
        )

    def _filled_lines(self) -> DataFrame:
        lines = self.scan.select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            when(col("value").endswith("\r"), left("value", length("value") - 1))
            .otherwise(col("value"))
            .alias("line"),
        )
        return lines.filter(is_filled(col("line")))

    @cached_property
    def _numbered_lines(self) -> DataFrame:
        """Number the lines in a single file scan: each task numbers its own, then per-block offsets are joined back."""
        with_position = (
            self._filled_lines()
            .drop("file_name")
            .withColumn("position", monotonically_increasing_id())
        )
        lines = self.scratch.store(with_position)
        blocks = lines.groupBy("file_id", "block").agg(
            count("*").alias("size"), F.min("position").alias("first")
        )
        preceding_count = F.sum("size").over(
            Window.partitionBy("file_id").orderBy("block")
        ) - col("size")
        offsets = self.scratch.store(
            blocks.select(
                "file_id", "block", (preceding_count - col("first")).alias("shift")
            )
        )
        with_offset = join_dimension(
            lines, offsets, ["file_id", "block"], spread_by=["position"]
        )
        return with_offset.select(
            "file_id", (col("position") + col("shift")).alias("line_no"), "line"
        )


def open_uploads(spark: SparkSession, input_dir: str, dataset: str) -> Uploads:
    """Open the named Parquet dataset in ``input_dir``, falling back to the directory's raw files if it is missing."""
    try:
        files = read_dataset(spark, input_dir, dataset)
        # Spark Connect resolves the path lazily, so access the columns to force the check.
        return UploadTable(files.select(files.columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return UploadFolder.at(spark, input_dir)


def stream_upload_folder(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of files arriving in a directory. Pass each micro-batch to ``UploadFolder.of_batch``."""
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch)
    return reader.text(directory, **_TEXT_OPTIONS).select("_metadata", "value")


def header_unreadable_reason() -> Column:
    """Return why a file in ``Uploads.headers`` has no readable header, or null if it has one."""
    return when(col("is_hidden"), "hidden_name").when(
        col("header").isNull(), "no_header"
    )


def header_cells() -> Column:
    """Return the header cells of a file in ``Uploads.headers``, or null if it has no header."""
    return evaluate_once(col("header"), split_cells)


def normalised_header_keys() -> Column:
    """Return the header cells, normalized for comparison with schema column names."""
    return evaluate_once(normalize_header(col("header")), split_cells)


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per non-blank ``line``, with a 0-based ``line_no``.

    Lines are shuffled in blocks so that a very large file can be parsed by many tasks.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    block_starts = sequence(
        lit(1), greatest(array_size("lines"), lit(1)), lit(LINES_PER_BLOCK)
    )
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK)
    )
    split_df = files.select(
        *passthrough_cols,
        F.filter(split_lines(col("file_text")), is_filled).alias("lines"),
    )
    blocks_df = split_df.select(
        *passthrough_cols, posexplode(blocks).alias("block_no", "block")
    )
    lines = repartition_if_few_files(
        blocks_df, "file_id", "block_no", scan=files
    ).select("*", posexplode("block").alias("at", "line"))
    line_no = col("block_no").cast("bigint") * LINES_PER_BLOCK + col("at")
    return lines.select(*passthrough_cols, line_no.alias("line_no"), "line")


def _select_file_metadata(scan: DataFrame) -> DataFrame:
    metadata_cols = (
        col("_metadata")[name].alias(name)
        for name in ("file_path", "file_size", "file_modification_time")
    )
    return scan.select(*metadata_cols, lit(False).alias("is_hidden"))


def _list_skipped_files(path: str) -> list[tuple]:
    """List the zero-byte and hidden files that Spark's readers silently skip.

    Hadoop's ``.crc`` checksums and ``_SUCCESS`` markers are excluded because they are not uploads.
    """
    try:
        is_local = urlsplit(path).scheme in ("", "file")
        filesystem, root = (
            (fs.LocalFileSystem(), path.removeprefix("file:"))
            if is_local
            else fs.FileSystem.from_uri(path)
        )
        root_info = filesystem.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
    except (OSError, ValueError) as error:
        log.warning(
            "empty and hidden files in %s cannot be listed, and go unrecorded: %s",
            path,
            error,
        )
        return []
    skipped_files = []
    for entry in entries:
        is_hidden = any(
            part.startswith(("_", "."))
            for part in entry.path.removeprefix(root_info.path).split("/")
        )
        is_hadoop_metadata = entry.base_name == "_SUCCESS" or entry.extension == "crc"
        if entry.is_file and (is_hidden or entry.size == 0) and not is_hadoop_metadata:
            skipped_files.append((entry.path, entry.size, entry.mtime, is_hidden))
    return skipped_files
