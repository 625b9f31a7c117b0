"""Approximate nearest-neighbour search for each series' most correlated peer, without an all-pairs comparison.

Series are centred and normalised to unit vectors, so their dot products are correlations. Each locality-sensitive
hash (LSH) table assigns a vector to a cell (hash bucket) by its closest random direction (Andoni et al., "Practical
and Optimal LSH for Angular Distance", 2015), and each vector is matched to the best peer in its cell. One linear
scan computes the exact best correlations for a fixed-size audit sample, and tables are added until the target recall
is reached on that sample. The audit only measures recall: all peers come from the LSH search, at any input size.

Each hash table shuffles every series, so vectors are quantised to sketches of one byte per day. Correlations are
recomputed from the full vectors only for the selected pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from scoretape.operators.joins import join_dimension
from scoretape.operators.versions import latest_per_key
from scoretape.session import materialize, materialize_with_metrics
from scoretape.sources.literals import create_literal_df

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "id string, peer string, correlation double"
# The search is considered stalled once this multiple of the expected table count fails to improve recall.
_MAX_STALLED_PASSES = 3
_MAX_CELLS_PER_DIGIT = 512
_INT8_MAX = 127


class StalledSearchError(RuntimeError):
    """Raised when adding hash tables stops improving recall before the target is reached."""


@dataclass(frozen=True)
class PeerSearchConfig:
    """Tuning parameters for the peer search.

    The search stops once a fraction ``recall`` of the ``audit_size`` sampled series have a peer within ``slack`` of
    their best correlation. Cells hold about ``min(cell_size, 4 * sqrt(series count))`` series, and cells larger than
    twice ``cell_size`` are split. At most ``tables_per_pass`` copies of each series are shuffled between audits.
    """

    slack: float = 0.1
    recall: float = 0.95
    audit_size: int = 512
    cell_size: int = 1024
    tables_per_pass: int = 8


def find_most_correlated(
    df: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    min_days: int,
    config: PeerSearchConfig = PeerSearchConfig(),
) -> DataFrame:
    """Return a ``peer`` for each string ``key``, with the exact Pearson ``correlation`` of their daily series.

    ``df`` must have at most one finite value per key and day. Each series spans all days in the input, with missing
    days filled with 0. Constant series and series with fewer than ``min_days`` rows are excluded.
    """
    metrics = {"count": count("*"), "first": F.min("id"), "last": F.max("id")}
    vectors, stats = materialize_with_metrics(
        _build_unit_vectors(df, key, date_col, value_col, min_days), metrics
    )
    if stats["count"] < 2:
        return create_literal_df(df.sparkSession, [], _MATCH_SCHEMA).withColumnRenamed(
            "id", key
        )
    audit_sample = (
        vectors.orderBy(xxhash64("id"), "id").limit(config.audit_size).toArrow()
    )
    matches = _search_until_target_recall(vectors, stats["count"], audit_sample, config)
    # Fall back to an arbitrary peer for the rare series that never shared a cell with another.
    fallback_peer = when(col("id") == stats["first"], stats["last"]).otherwise(
        stats["first"]
    )
    pairs = vectors.join(matches.select("id", "peer"), "id", "left").withColumn(
        "peer", coalesce("peer", fallback_peer)
    )
    return _with_exact_correlation(pairs, vectors).withColumnRenamed("id", key)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return latest_per_key(matches, ["id"], ["correlation", "peer"])


def _build_unit_vectors(
    df: DataFrame, key: str, date_col: str, value_col: str, min_days: int
) -> DataFrame:
    """Return the ``id`` and centred unit ``vector`` of each valid series.

    The per-series lists and the collected list of days are bounded by the number of calendar days.
    """
    point = struct(unix_date(date_col).alias("day"), col(value_col).alias("value"))
    series = materialize(
        df.groupBy(col(key).alias("id")).agg(collect_list(point).alias("points"))
    )
    days = np.sort(series.select(explode("points.day")).distinct().toArrow()[0])

    def standardise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["points"].flatten()
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["points"].value_lengths()
            )
            dense = np.zeros((batch.num_rows, len(days)))
            dense[row_indices, np.searchsorted(days, points.field("day"))] = (
                points.field("value")
            )
            is_valid = np.isfinite(dense).all(axis=1) & (
                dense.min(axis=1) < dense.max(axis=1)
            )
            centred = dense[is_valid] - dense[is_valid].mean(axis=1, keepdims=True)
            centred /= np.abs(centred).max(axis=1, keepdims=True)
            centred /= np.linalg.norm(centred, axis=1, keepdims=True)
            vectors = pa.FixedSizeListArray.from_arrays(
                centred.ravel(), len(days)
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                {"id": batch["id"].filter(is_valid), "vector": vectors}
            )

    eligible_series = series.filter(size("points") >= min_days)
    return eligible_series.mapInArrow(standardise, "id string, vector array<double>")


def _compute_exact_best_correlations(
    vectors: DataFrame, audit_sample: pa.Table
) -> DataFrame:
    """Return each sampled series' ``id`` and its ``best`` correlation with any other series."""
    sample_ids = audit_sample["id"].combine_chunks()
    sample_vectors = np.stack(audit_sample["vector"].to_numpy())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1)
                @ sample_vectors.T
            )
            self_index = pc.index_in(batch["id"], sample_ids).fill_null(-1).to_numpy()
            scores[self_index >= 0, self_index[self_index >= 0]] = -np.inf
            yield pa.record_batch({"id": sample_ids, "best": scores.max(axis=0)})

    return (
        vectors.mapInArrow(score_batches, "id string, best double")
        .groupBy("id")
        .agg(F.max("best").alias("best"))
    )


def _search_until_target_recall(
    vectors: DataFrame,
    series_count: int,
    audit_sample: pa.Table,
    config: PeerSearchConfig,
) -> DataFrame:
    """Add a fixed number of hash tables per pass until the audit sample reaches the target recall.

    The loop terminates because the hit count must keep increasing and is bounded by the sample size.
    """
    cell_count = math.ceil(
        series_count / min(config.cell_size, 4 * math.sqrt(series_count))
    )
    # Two series with correlation 0.5 collide in a given table with a probability of about 1 / cbrt(cell_count).
    expected_tables = math.ceil(3 * math.cbrt(cell_count))
    table_ids = range(min(expected_tables, config.tables_per_pass))
    stall_limit = math.ceil(_MAX_STALLED_PASSES * expected_tables / len(table_ids))
    centroid = np.stack(audit_sample["vector"].to_numpy()).mean(axis=0)
    ground_truth = broadcast(
        materialize(_compute_exact_best_correlations(vectors, audit_sample))
    )
    best_matches, hits = None, []
    while len(hits) <= stall_limit or hits[-1] > hits[-1 - stall_limit]:
        matches = _match_within_cells(
            _hash_into_cells(vectors, centroid, cell_count, table_ids), config.cell_size
        )
        audit_df = _select_best_matches(
            matches if best_matches is None else matches.unionByName(best_matches)
        ).join(ground_truth, "id", "left")
        is_hit = col("correlation") >= col("best") - config.slack
        best_matches, audit_stats = materialize_with_metrics(
            audit_df, {"hits": count_if(is_hit)}, matches.columns
        )
        hits.append(audit_stats["hits"])
        log.info(
            "%d hash tables find a good peer for %d of %d audited series",
            table_ids.stop,
            hits[-1],
            len(audit_sample),
        )
        if hits[-1] >= config.recall * len(audit_sample):
            return best_matches
        table_ids = range(table_ids.stop, table_ids.stop + len(table_ids))
    raise StalledSearchError(
        f"recall stays at {hits[-1] / len(audit_sample):.2f}; allow larger cells or more slack"
    )


def _hash_into_cells(
    vectors: DataFrame, centroid: np.ndarray, cell_count: int, table_ids: range
) -> DataFrame:
    """Return one row per vector and hash table, with its int8 ``sketch`` and its ``cell``.

    The centroid is subtracted first, because a trend common to all series would skew them into a few cells. For
    large cell counts, the cell ID concatenates several hash digits, each from its own small set of random directions.
    """
    num_digits = max(1, math.ceil(math.log(cell_count, _MAX_CELLS_PER_DIGIT)))
    base = math.ceil(cell_count ** (1 / num_digits))
    num_directions = math.ceil(base / 2)

    def assign_cells(matrix: np.ndarray) -> pa.Array:
        centred = (matrix - centroid).astype(np.float32)
        cells = np.tile(np.array(table_ids), (len(matrix), 1))
        for column, table_id in enumerate(table_ids):
            for directions in np.random.default_rng(table_id).standard_normal(
                (num_digits, len(centroid), num_directions), np.float32
            ):
                projections = centred @ (
                    directions / np.linalg.norm(directions, axis=0)
                )
                cells[:, column] = cells[:, column] * base + np.hstack(
                    [projections, -projections]
                )[:, :base].argmax(axis=1)
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), len(table_ids)).cast(
            pa.list_(pa.int64())
        )

    def sketch_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1)
            quantised = np.rint(
                matrix * _INT8_MAX / np.abs(matrix).max(axis=1, keepdims=True)
            ).astype(np.int8)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "sketch": list(map(bytes, quantised)),
                    "cell": assign_cells(matrix),
                }
            )

    hashed_df = vectors.mapInArrow(
        sketch_and_hash, "id string, sketch binary, cell array<bigint>"
    )
    return hashed_df.withColumn("cell", explode("cell"))


def _match_within_cells(hashed_df: DataFrame, cell_size: int) -> DataFrame:
    """Find each series' best peer within its cell by sketch similarity, salting oversized cells first."""
    bucket_counts = hashed_df.groupBy("cell").agg(
        ceil(count("*") / cell_size).alias("parts")
    )
    oversized_cells = materialize(bucket_counts.filter(col("parts") > 2))
    salt = pmod(xxhash64("id", "cell"), coalesce("parts", lit(1)))
    salted_df = join_dimension(
        hashed_df, oversized_cells, ["cell"], "left", spread_by=["id"]
    ).withColumn("part", salt)

    def find_best_peers(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        quantised = np.frombuffer(
            b"".join(members["sketch"].to_numpy()), np.int8
        ).reshape(members.num_rows, -1)
        sketches = quantised.astype(np.float32)
        sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
        scores = sketches @ sketches.T
        np.fill_diagonal(scores, -np.inf)
        peers = members["id"].take(scores.argmax(axis=1))
        return pa.table(
            {
                "id": members["id"],
                "peer": peers,
                "correlation": scores.max(axis=1).astype(float),
            }
        )

    return (
        salted_df.drop("parts")
        .groupBy("cell", "part")
        .applyInArrow(find_best_peers, _MATCH_SCHEMA)
        .filter(col("id") != col("peer"))
    )


def _with_exact_correlation(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each pair's exact correlation from the full vectors.

    The join on ``peer`` is not skewed, because a peer can only be selected by members of its own few cells.
    """
    joined_df = pairs.join(vectors.toDF("peer", "peer_vector"), "peer")
    dot_product = aggregate(
        zip_with("vector", "peer_vector", lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return joined_df.select("id", "peer", dot_product.alias("correlation"))
