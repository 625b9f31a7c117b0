"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

Signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022).

No stage materializes all pairs in a bucket. Documents with identical shingle sets are deduplicated before the search.
Each bucket member is compared with the bucket's pivot (its smallest id), which resolves most buckets. In buckets that
still span several clusters, members with too little overlap with other clusters are pruned by counting shingles. The
rest are compared in tiles of bounded size, which emit only the edges that merge clusters.

Hot buckets, sets and shingles are pre-aggregated. Each aggregate is materialized before it is joined back, because
Spark can only then split the skewed side of the join across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from scoretape.llm.components import connected_components
from scoretape.llm.tables import create_scratch, text_or_empty
from scoretape.llm.tasks import map_batches
from scoretape.llm.words import (
    iter_text_groups,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    shingle_hashes,
)
from scoretape.operators.joins import broadcast_if_small, estimate_row_bytes
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.session import ScratchSpace

# Shingle hashes are reduced modulo this size for signatures only; verification uses the full hashes.
_HASH_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``:
    by default 3e-6 at 0.8 and 4e-13 at 0.9. Each side of a comparison tile holds about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 100_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.tile_shingles) < 1:
            raise ValueError("shingles, bands and tiles must have a size of at least 1")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def links(self, intersection_size, left_size, right_size):
        """Return whether two sets meet the Jaccard threshold. Accepts NumPy arrays or Spark columns."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )


class CirculantMinHash:
    """C-MinHash: one permutation shuffles the input, and circular shifts of a second act as the hash functions."""

    def __init__(
        self, num_hashes: int, seed: int, universe: int = _HASH_UNIVERSE_SIZE
    ) -> None:
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(universe).astype(np.int32)
        self.ranks = rng.permutation(universe).astype(np.int32)
        self._turned = sliding_window_view(
            np.resize(self.ranks, universe + num_hashes - 1), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature, whose element ``k`` is the minimum of ``ranks[(scatter[shingle] + k) % universe]``."""
        positions = self.scatter[shingles % len(self.scatter)]
        min_ranks = np.full(self._turned.shape[1], len(self.ranks), np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                self._turned[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks


def cluster_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the shingle size yields
    one shingle. ``component_id`` is the smallest id in the document's connected component, and ``kept`` flags the
    document with that id. Every match is verified against the full sets of 64-bit shingle hashes.

    Null or blank texts have no shingles and match nothing. Rows with the same id are treated as one document and
    share a cluster. Rows with a null id are not clustered and are always kept. Other columns are ignored.
    """
    texts_df = repartition_if_few_files(
        docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    with create_scratch(docs_df.sparkSession) as scratch:
        sketches_df = scratch.store(_compute_sketches(texts_df, config))
        is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        fingerprint_groups = sketches_df.filter(is_eligible).groupBy("fingerprint")
        unique_docs_df = scratch.store(
            fingerprint_groups.agg(
                F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
            )
        )
        clusters_df = _find_clusters(texts_df, unique_docs_df, config, scratch)
        fingerprint_clusters_df = _relabel_components(
            unique_docs_df.select("fingerprint", col("doc_id").alias("component")),
            clusters_df,
        )
        clustered_df = sketches_df.filter(is_eligible).join(
            scratch.store(fingerprint_clusters_df), "fingerprint"
        )
        ineligible_df = sketches_df.filter(~is_eligible).withColumn(
            "component", col("doc_id")
        )
        result_df = _materialize_clusters(clustered_df.unionByName(ineligible_df))
        return _merge_clusters_by_id(result_df, scratch)


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster from ``cluster_near_duplicates``, plus all rows with a null id."""
    scratch = create_scratch(docs_df.sparkSession)
    clusters_df = cluster_near_duplicates(docs_df, config).filter(
        col("doc_id").isNotNull()
    )
    id_stats_df = clusters_df.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("copies")
    )
    metric_exprs = {
        "size": F.sum(estimate_row_bytes(["doc_id"])),
        "repeated": count_if("kept"),
    }
    duplicate_ids_df, metrics = scratch.store_and_measure(
        id_stats_df.filter(~col("kept") | (col("copies") > 1)), metric_exprs
    )

    def filter_by_ids(ids_df: DataFrame, join_type: str) -> DataFrame:
        ids_df = broadcast_if_small(ids_df.select("doc_id"), metrics["size"] or 0)
        return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], join_type)

    deduplicated_df = filter_by_ids(duplicate_ids_df, "left_anti")
    if metrics["repeated"]:
        deduplicated_df = deduplicated_df.union(
            filter_by_ids(duplicate_ids_df.filter("kept"), "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated_df


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's distinct shingle count, shingle set fingerprint and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = None
        for batch in batches:
            minhash = minhash or CirculantMinHash(
                config.bands * config.band_rows, config.seed
            )
            for row_slice, group in iter_text_groups(batch["text"]):
                shingle_sets = _distinct_shingles(group, config)
                signatures = np.array(
                    [minhash.signature(shingles) for shingles in shingle_sets],
                    np.uint64,
                )
                buckets = np.arange(1, config.bands + 1, dtype=np.uint64)
                for band_row in np.split(signatures, config.band_rows, axis=1):
                    buckets = mix64(buckets) + band_row
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": _to_list_array(list(buckets)),
                }
                yield pa.record_batch(columns)

    return map_batches(
        texts_df,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
        sketch_batches,
    )


def _compute_shingle_sets(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, group in iter_text_groups(batch["text"]):
                shingle_sets = _to_list_array(_distinct_shingles(group, config))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "shingles": shingle_sets}
                )

    return map_batches(texts_df, "doc_id long, shingles array<long>", shingle_batches)


def _distinct_shingles(
    texts: list[bytes], config: SimilarityConfig
) -> list[np.ndarray]:
    sorted_hashes = map(np.sort, shingle_hashes(texts, config.shingle_words))
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _find_clusters(
    texts_df: DataFrame,
    unique_docs_df: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``node`` and ``component`` for each document in ``unique_docs_df`` that has a near-duplicate."""
    doc_buckets_df = unique_docs_df.select("doc_id", explode("buckets").alias("bucket"))
    pivots_df = (
        doc_buckets_df.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("n"))
        .filter("n > 1")
    )
    members_df = scratch.store(doc_buckets_df.join(scratch.store(pivots_df), "bucket"))

    ids_df, metrics = scratch.store_and_measure(
        members_df.select("doc_id").distinct(),
        {"size": F.sum(estimate_row_bytes(["doc_id"]))},
    )
    candidate_texts_df = texts_df.join(
        broadcast_if_small(ids_df, metrics["size"] or 0), "doc_id", "left_semi"
    )
    shingle_sets_df = scratch.store(
        _compute_shingle_sets(candidate_texts_df.distinct(), config)
    )

    clusters_df = connected_components(
        _find_pivot_edges(members_df, shingle_sets_df, config), scratch
    )
    # Skip buckets with two members: the pivot comparison already covered their only pair.
    labelled_df = _relabel_components(
        members_df.filter("n > 2").select(
            "bucket", "doc_id", col("doc_id").alias("component")
        ),
        clusters_df,
    )
    unresolved_df = scratch.store(
        _filter_multi_cluster_buckets(labelled_df, scratch).drop("circle")
    )
    pruned_df = _filter_multi_cluster_buckets(
        unresolved_df.join(
            _prune_candidates_by_overlap(
                unresolved_df, shingle_sets_df, config, scratch
            ),
            "doc_id",
        ),
        scratch,
    )
    merged_df = connected_components(
        _find_cross_cluster_edges(pruned_df, shingle_sets_df, config, scratch), scratch
    )
    return _relabel_components(clusters_df, merged_df).unionByName(merged_df).distinct()


def _relabel_components(df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Remap ``component`` through the node-to-component mapping ``clusters_df``, keeping unmatched values."""
    joined_df = df.join(
        clusters_df.selectExpr("node AS component", "component AS moved"),
        "component",
        "left",
    )
    return joined_df.withColumn("component", coalesce("moved", "component")).drop(
        "moved"
    )


def _find_pivot_edges(
    members_df: DataFrame, shingle_sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs_df = members_df.select("doc_id", "pivot").filter("doc_id != pivot").distinct()
    joined_df = pairs_df.join(shingle_sets_df, "doc_id").join(
        shingle_sets_df.toDF("pivot", "pivot_shingles"), "pivot"
    )
    set_columns = [
        array_intersect("shingles", "pivot_shingles"),
        "shingles",
        "pivot_shingles",
    ]
    return joined_df.filter(
        config.links(*(size(column).cast("long") for column in set_columns))
    ).select("doc_id", "pivot")


def _filter_multi_cluster_buckets(
    members_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Keep members of buckets that span several clusters, adding the bucket's smallest cluster id as ``circle``."""
    members_df = scratch.store(members_df)
    bounds_df = members_df.groupBy("bucket").agg(
        F.min("component").alias("circle"), F.max("component").alias("last")
    )
    return members_df.join(
        scratch.store(bounds_df.filter("circle < last").drop("last")), "bucket"
    )


def _prune_candidates_by_overlap(
    candidates_df: DataFrame,
    shingle_sets_df: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep candidates that share enough shingles with all other clusters combined to possibly match one of them.

    This prunes documents that collided in a bucket only because of common boilerplate.
    """
    labelled_df = shingle_sets_df.join(
        candidates_df.select("doc_id", "component").distinct(), "doc_id"
    )
    sized_df = labelled_df.withColumn("size", size("shingles").cast("long"))
    shingles_df = sized_df.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    is_cross_cluster = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles_df = scratch.store(
        shingles_df.groupBy("shingle")
        .agg(is_cross_cluster)
        .filter("crosses")
        .select("shingle")
    )
    shared_by_doc = shingles_df.join(
        shared_shingles_df, "shingle", "left_semi"
    ).groupBy("doc_id")
    overlap_df = shared_by_doc.agg(
        count("*").alias("shared"), F.min("size").alias("size")
    )
    return overlap_df.filter(
        100 * col("shared") >= config.min_percent * col("size")
    ).drop("shared")


def _find_cross_cluster_edges(
    candidates_df: DataFrame,
    shingle_sets_df: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find edges between clusters by comparing each ``circle`` group with its members outside the largest cluster."""
    members_df = scratch.store(candidates_df.drop("bucket").distinct())
    cluster_sizes_df = members_df.groupBy("circle", "component").agg(
        F.sum("size").alias("size")
    )
    grids_df = cluster_sizes_df.groupBy("circle").agg(
        max_by("component", struct("size", "component")).alias("largest"),
        ceil((F.sum("size") - F.max("size")) / config.tile_shingles).alias("height"),
        ceil(F.sum("size") / config.tile_shingles).alias("width"),
    )
    grid_members_df = members_df.join(scratch.store(grids_df), "circle")

    def assign_tiles(
        df: DataFrame, is_probe: bool, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        hashed_index = pmod(xxhash64("doc_id"), col(hash_axis)).alias(hash_axis)
        replicated_index = explode(sequence(lit(0), col(replicate_axis) - 1)).alias(
            replicate_axis
        )
        return df.select(
            "circle",
            "doc_id",
            "component",
            lit(is_probe).alias("is_probe"),
            hashed_index,
            replicated_index,
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config)

    probes_df = assign_tiles(
        grid_members_df.filter("component != largest"), True, "height", "width"
    )
    tiles_df = probes_df.unionByName(
        assign_tiles(grid_members_df, False, "width", "height")
    ).join(shingle_sets_df, "doc_id")
    return tiles_df.groupBy("circle", "height", "width").applyInArrow(
        compare_tile, "one long, other long"
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Count each probe's overlap with all targets using an inverted index, and return the edges that merge clusters."""
    is_probe = tile["is_probe"].to_numpy()
    shingle_sets = tile["shingles"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    targets = np.flatnonzero(~is_probe)
    index_keys = np.concatenate([np.empty(0, np.int64), *shingle_sets[targets]])
    sort_order = np.argsort(index_keys)
    index_keys, postings = (
        index_keys[sort_order],
        np.repeat(targets, sizes[targets])[sort_order],
    )
    edges = []
    for probe in np.flatnonzero(is_probe):
        starts, ends = (
            np.searchsorted(index_keys, shingle_sets[probe], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(shingle_sets)
        )
        matched_labels = np.setdiff1d(
            labels[config.links(overlaps, sizes[probe], sizes)], labels[probe]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})


def _materialize_clusters(df: DataFrame) -> DataFrame:
    is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
    result_df = df.select(
        "doc_id", "n_shingles", col("component").alias("component_id"), is_kept
    )
    return create_scratch(df.sparkSession).store(result_df)


def _merge_clusters_by_id(result_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge the clusters of rows that have the same id but different texts."""
    labelled_df = result_df.withColumnRenamed("component_id", "component")
    bounds_df = labelled_df.groupBy("doc_id").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    conflicting_ids_df = bounds_df.filter("first < last")
    if not conflicting_ids_df.count():
        return result_df
    edges_df = labelled_df.join(scratch.store(conflicting_ids_df), "doc_id").select(
        "component", "first"
    )
    return _materialize_clusters(
        _relabel_components(labelled_df, connected_components(edges_df, scratch))
    )
