"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979), in pure Spark SQL.

A bucket holds the documents that share a hash prefix. It splits on the next bit only if it is too large, so a growing
corpus changes only the shards that overflow. The directory is paged: the first page is indexed by the leading bits of
the hash, and deeper pages exist only for slots that are still too large. Each page is built in a single pass over the
document sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from scoretape.llm.tables import (
    input_row,
    create_scratch,
    text_or_empty,
    restore_input_columns,
)
from scoretape.operators.joins import broadcast_if_small, estimate_row_bytes

DEFAULT_SHARD_BYTES = 32 * 2**20
SHARD_COLUMNS = ["shard", "local_depth", "shard_bytes"]

_HASH_BITS = 60
_PAGE_BITS = 12


@dataclass(frozen=True)
class DirectoryPage:
    """``slots`` maps a ``depth``-bit hash prefix (``slot``) to a ``bucket``, or to null to defer to the next page."""

    depth: int
    slots: DataFrame

    def look_up(self, df: DataFrame) -> DataFrame:
        """Left-join this page's ``bucket`` onto ``df`` by the prefix of its ``hash`` column."""
        return (
            df.withColumn("slot", _hash_prefix(lit(self.depth)))
            .join(self.slots, "slot", "left")
            .drop("slot")
        )


def document_hash() -> Column:
    """Return a document's 60-bit sharding hash. It includes the text so that null and duplicate ids do not cause skew."""
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), text_or_empty()), 64 - _HASH_BITS
    )


def build_directory(
    docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES
) -> list[DirectoryPage]:
    """Build the pages of the smallest directory whose buckets hold at most ``max_bytes`` of text or cannot be split."""
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    pages = []
    with create_scratch(docs.sparkSession) as scratch:
        unassigned = docs.select(
            document_hash().alias("hash"), octet_length(text_or_empty()).alias("size")
        )
        for max_depth in range(_PAGE_BITS, _HASH_BITS + 1, _PAGE_BITS):
            unassigned = scratch.store(unassigned)
            page, is_last = _build_directory_page(unassigned, max_depth, max_bytes)
            pages.append(page)
            if is_last:
                break
            unassigned = (
                page.look_up(unassigned).filter(col("bucket").isNull()).drop("bucket")
            )
    return pages


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Add ``shard``, and that shard's ``local_depth`` and ``shard_bytes``, to every row of ``docs``.

    In binary, a shard id is a 1 followed by its ``local_depth`` hash bits. Sizes are UTF-8 bytes of text, and null
    text counts as zero. Only unsplittable buckets may exceed the limit: a single oversized document, or rows with
    the same id and text. These get their own shard. The added columns overwrite input columns with the same names.
    """
    root_page, *deeper_pages = build_directory(docs, max_bytes)
    df = root_page.look_up(docs.select(input_row(), document_hash().alias("hash")))
    for page in deeper_pages:
        df = page.look_up(df.withColumnRenamed("bucket", "above"))
        df = df.withColumn("bucket", coalesce("above", "bucket")).drop("above")
    return restore_input_columns(df.select("*", "bucket.*"), SHARD_COLUMNS)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to ``<path>/shard=<id>``, and read them back. ``path`` must not exist yet."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .to(sharded.schema.toNullable())
    )


def _hash_prefix(n_bits: Column, hash_column: str = "hash") -> Column:
    return call_function("shiftrightunsigned", col(hash_column), _HASH_BITS - n_bits)


def _build_directory_page(
    doc_sizes: DataFrame, max_depth: int, max_bytes: int
) -> tuple[DirectoryPage, bool]:
    """Split buckets bit by bit up to ``max_depth``. Return the page and whether all of its buckets are final."""
    prefix_stats = doc_sizes.groupBy(_hash_prefix(lit(max_depth))).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("hash"),
        F.max("hash").alias("last_hash"),
    )
    depth = explode(sequence(lit(max_depth - _PAGE_BITS), lit(max_depth))).alias(
        "local_depth"
    )
    shard_id = expr("shiftleft(1L, local_depth)") + _hash_prefix(col("local_depth"))
    candidates = prefix_stats.select("size", "hash", "last_hash", depth).withColumn(
        "shard", shard_id
    )

    # A bucket on this page spans at most 2 ** _PAGE_BITS prefixes. Each maps to its shallowest bucket that need not split.
    shard_window = Window.partitionBy("shard")
    has_single_hash = F.min("hash").over(shard_window) == F.max("last_hash").over(
        shard_window
    )
    candidates = candidates.withColumns(
        {
            "shard_bytes": F.sum("size").over(shard_window),
            "is_one_hash": has_single_hash,
        }
    )
    is_final = (col("shard_bytes") <= max_bytes) | col("is_one_hash")
    assignments = candidates.groupBy("hash").agg(
        F.min(when(is_final, struct(*SHARD_COLUMNS))).alias("bucket")
    )

    scratch = create_scratch(doc_sizes.sparkSession)
    metrics = {
        "open": count_if(col("bucket").isNull()),
        "depth": F.max("bucket.local_depth"),
    }
    assignments, stats = scratch.store_and_measure(assignments, metrics)
    page_depth = max_depth if stats["open"] else stats["depth"] or 0
    slots = assignments.select(
        _hash_prefix(lit(page_depth)).alias("slot"), "bucket"
    ).distinct()
    slots, slot_stats = scratch.store_and_measure(
        slots, {"size": F.sum(estimate_row_bytes(slots.columns))}
    )
    return (
        DirectoryPage(page_depth, broadcast_if_small(slots, slot_stats["size"] or 0)),
        not stats["open"],
    )
