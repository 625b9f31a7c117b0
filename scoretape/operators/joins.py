"""Many-to-one dimension joins that handle any dimension size and skewed join keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scoretape.session import materialize

_HASH_TABLE_BYTES_PER_ROW = 64
_SMALL_LOOKUP_ROWS = 1_000
# Hot keys are hashed into this many slots, which bounds the broadcast size regardless of the number of hot keys.
_HOT_KEY_SLOTS = 2**19
# Hot keys cannot be detected up front in a stream, so every key gets this many salt buckets.
_STREAM_PARTS = 16


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has duplicate keys, which would multiply rows in a join."""


@dataclass(frozen=True)
class JoinLimits:
    """Thresholds for choosing a join strategy. Dimensions up to ``broadcast_bytes`` are broadcast.

    For larger dimensions, keys with more than ``rows_per_part`` rows are salted into buckets of that size.
    """

    broadcast_bytes: int = 64 * 2**20
    rows_per_part: int = 200_000


DEFAULT_LIMITS = JoinLimits()


@dataclass(frozen=True)
class DimensionJoin:
    """A reusable strategy for joining a given DataFrame to a dimension of known size."""

    keys: Sequence[str]
    is_small: bool
    hot_slots: DataFrame | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        size_bytes: int,
        limits: JoinLimits = DEFAULT_LIMITS,
    ) -> Self:
        """Choose a join strategy, counting rows per key if the dimension is too large to broadcast.

        ``size_bytes`` is the sum of ``estimate_row_bytes`` over the dimension.
        """
        if size_bytes <= limits.broadcast_bytes or rows.isStreaming:
            return cls(keys, size_bytes <= limits.broadcast_bytes)
        bucket_counts = rows.groupBy(*keys).agg(
            ceil(count("*") / limits.rows_per_part).alias("_parts")
        )
        hot_slots = (
            bucket_counts.filter(col("_parts") > 1)
            .groupBy(_slot(keys))
            .agg(F.max("_parts").alias("_parts"))
        )
        return cls(keys, False, materialize(hot_slots))

    def __call__(
        self,
        rows: DataFrame,
        dimension: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run a broadcast join, or a salted join that replicates each hot key's dimension row per salt bucket."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a dimension cannot be joined with {how!r}")
        if self.is_small:
            return rows.join(broadcast(dimension), list(self.keys), how)
        row_salt = pmod(xxhash64(*(spread_by or rows.columns)), "_parts")
        all_salts = explode(sequence(lit(0), col("_parts") - 1))
        salted_df = self._salted(rows, row_salt)
        replicated_df = self._salted(dimension, all_salts)
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot_slots is None:
            df = df.withColumn("_parts", lit(_STREAM_PARTS).cast("bigint"))
        else:
            df = df.select("*", _slot(self.keys)).join(
                broadcast(self.hot_slots), "_slot", "left"
            )
        return (
            df.fillna(1, ["_parts"]).withColumn("_salt", salt).drop("_slot", "_parts")
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join a manually maintained lookup table after validating that its key is unique."""
    return DimensionJoin.plan(rows, [key], require_unique_key(lookup, key), limits)(
        rows, lookup, how
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a dimension that is known to have one row per key.

    The dimension's size is estimated first, so it should be cheap to read twice. If it is too large to broadcast,
    hot keys are salted by a hash of the ``spread_by`` columns (all columns by default).
    """
    return DimensionJoin.plan(rows, keys, _estimate_size_bytes(dimension), limits)(
        rows, dimension, how, spread_by
    )


def broadcast_if_small(
    df: DataFrame, size_bytes: int, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add a broadcast hint if ``size_bytes``, the sum of ``estimate_row_bytes``, is within the limit.

    Intended for joins without hot keys.
    """
    return broadcast(df) if size_bytes <= limits.broadcast_bytes else df


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the broadcast size in bytes of one row of the given columns."""
    return octet_length(struct(*columns).cast("string")) + _HASH_TABLE_BYTES_PER_ROW


def require_unique_key(lookup: DataFrame, key: str) -> int:
    """Raise if the lookup has duplicate keys; otherwise return its size in bytes, estimated in the same pass.

    Small lookups, the common case, are validated without a shuffle.
    """
    row_sizes = lookup.select(
        col(key).alias("key"), estimate_row_bytes(lookup.columns).alias("size")
    )
    head = row_sizes.take(_SMALL_LOOKUP_ROWS + 1)
    if len(head) <= _SMALL_LOOKUP_ROWS:
        counts = Counter(row.key for row in head if row.key is not None)
        size_bytes = sum(row.size for row in head)
        duplicate_key = min(
            (value for value in counts if counts[value] > 1), default=None
        )
    else:
        key_stats = row_sizes.groupBy("key").agg(
            count("key").alias("uses"), F.sum("size").alias("size")
        )
        size_bytes, duplicate_key = key_stats.agg(
            F.sum("size"), F.min(when(col("uses") > 1, col("key")))
        ).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(f"the lookup repeats the {key} {duplicate_key!r}")
    return size_bytes


def _estimate_size_bytes(dimension: DataFrame) -> int:
    return dimension.agg(F.sum(estimate_row_bytes(dimension.columns))).first()[0] or 0


def _slot(keys: Sequence[str]) -> Column:
    """Hash the join keys to a slot, casting to string so that equal int and bigint keys get the same slot."""
    return pmod(
        xxhash64(*(col(key).cast("string") for key in keys)), lit(_HOT_KEY_SLOTS)
    ).alias("_slot")
