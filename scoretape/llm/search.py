"""Exact top-k inner-product search using cover trees over both the queries and the data.

The traversal follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). Queries and data are randomly
partitioned into blocks, so that heavily duplicated vectors cannot cause skew. Each block's tree is built once and
serialized into one compact row. A task keeps a data tree in memory and streams query trees against it, and a window
function merges the top matches for each query.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from scoretape.llm.tables import create_scratch
from scoretape.llm.tasks import map_batches
from scoretape.llm.words import concat_ranges
from scoretape.session import get_shuffle_partitions

# Covering radii shrink by at least this factor per level. High-dimensional distances vary so little that the
# textbook factor of 2 would make every point a child of the root.
_RADIUS_SHRINK_FACTOR = 1.15
_DATA_LEAF_SIZE = 32
_QUERY_LEAF_SIZE = 64

# Bounds are widened by this fraction of the largest possible score, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_SCORE_BATCH_SIZE = 2**21


def quantize(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` element-wise; return null if any result is null, non-finite or overflows 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    # Spark orders NaN above every number, so this check rejects it too.
    in_range = forall(scaled, lambda x: F.abs(x) < float(2**63))
    return when(in_range, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    query_block: int = 8_192,
    data_block: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantize``. Ties go to the smaller id,
    and a query never matches rows with its own id. Rows with a null id or vector are dropped, and shorter vectors
    are zero-padded. Duplicate data rows count as separate matches, while queries are deduplicated by id, keeping
    the greatest vector. Scores saturate at 64 bits, and other columns are ignored. A task holds about
    ``query_block`` query vectors and ``data_block`` data vectors in memory.
    """
    if min(k, query_block, data_block) < 1:
        raise ValueError("k and the block sizes must be at least 1")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    query_trees, n_query_blocks = _build_trees(
        unique_queries, query_block, _QUERY_LEAF_SIZE
    )
    data_trees, n_data_blocks = _build_trees(
        _filter_valid_vectors(data), data_block, _DATA_LEAF_SIZE
    )

    # A lane groups a data tree with the query trees that probe it. Data trees are replicated only to fill idle tasks.
    n_partitions = get_shuffle_partitions(data.sparkSession)
    block = col("block")
    n_replicas = min(n_query_blocks, math.ceil(n_partitions / n_data_blocks))
    n_lanes = n_data_blocks * n_replicas
    data_lanes = sequence(block * n_replicas, (block + 1) * n_replicas - 1)
    query_lanes = sequence(block % n_replicas, lit(n_lanes - 1), lit(n_replicas))
    build_side = data_trees.select(
        explode(data_lanes).alias("lane"), lit(False).alias("is_query"), "tree"
    )
    probe_side = query_trees.select(explode(query_lanes), lit(True), "tree")
    lanes = (
        build_side.union(probe_side)
        .repartitionById(min(n_partitions, n_lanes), "lane")
        .sortWithinPartitions("lane", "is_query")
    )

    matches = map_batches(
        lanes, "query_id long, vec_id long, score long", _search_lanes, k
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. The ``members`` of node ``n`` lie within ``radius[n]`` of the point ``centre[n]``.

    Node 0 is the root. The ``n_children[n]`` nodes starting at ``first_child[n]`` partition the members of node
    ``n``. The first child shares its parent's centre, and the distance between sibling centres exceeds their radii.
    The members of every node are contiguous in ``order``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    first_member: np.ndarray
    n_members: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf: int) -> CoverTree:
        """Build a tree. A node with at most ``leaf`` points, or only identical points, gets one child per point."""
        points = vectors.astype(np.float64)
        order = np.arange(len(vectors))
        nodes, splits = [(0, 0, len(vectors))], []
        for centre, start, size in nodes:
            radius, children = (
                _split_node(points, centre, order[start : start + size], leaf)
                if size > 1
                else (0.0, [])
            )
            splits.append((radius, len(nodes), len(children)))
            for child_centre, members in children:
                nodes.append((child_centre, start, len(members)))
                order[start : start + len(members)] = members
                start += len(members)
        return cls(
            ids, vectors, order, *map(np.array, chain(zip(*nodes), zip(*splits)))
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> CoverTree:
        with np.load(io.BytesIO(serialized)) as arrays:
            return cls(
                *(
                    array.astype(np.result_type(array, np.int64))
                    for array in arrays.values()
                )
            )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *(_downcast_integers(getattr(self, field.name)) for field in fields(self)),
        )
        return buffer.getvalue()

    @cached_property
    def points(self) -> np.ndarray:
        return self.vectors.astype(np.float64)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.points, axis=1)

    def members(self, nodes: np.ndarray | int) -> np.ndarray:
        nodes = np.atleast_1d(nodes)
        return self.order[
            concat_ranges(self.first_member[nodes], self.n_members[nodes])
        ]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


class DualTreeSearch:
    """Find each query's top ``k`` ``scores`` and their data ``rows``, best first; ``n_scored`` counts the pairs
    evaluated. Data rows must be sorted by id, because ties go to the earlier row.
    """

    def __init__(self, query_tree: CoverTree, tree: CoverTree, k: int) -> None:
        self._query_tree, self._tree = query_tree, tree
        # Dimensions present on only one side would be multiplied by zero padding, so skip them.
        self._width = min(query_tree.vectors.shape[1], tree.vectors.shape[1])
        self.scores = np.full((len(query_tree.ids), k), _NO_SCORE)
        self.rows = np.zeros_like(self.scores)
        self.n_scored = 0
        self._traverse()

    def matches(self) -> pa.RecordBatch:
        filled = np.nonzero(self.scores > _NO_SCORE)
        ids = {
            "query_id": self._query_tree.ids[filled[0]],
            "vec_id": self._tree.ids[self.rows[filled]],
        }
        return pa.record_batch(ids | {"score": self.scores[filled]})

    def _traverse(self) -> None:
        """Visit each query node with its unpruned data nodes, whose centres have already been scored."""
        query_tree = self._query_tree
        tree = self._tree
        root = np.array([0])
        self._offer(query_tree.members(0), tree.centre[root])
        stack = [(0, root[tree.n_children[root] > 0])]
        while stack:
            query_node, data_nodes = stack.pop()
            query_rows = query_tree.members(query_node)
            query_radius = query_tree.radius[query_node]
            [bounds] = self._bounds(
                query_tree.centre[[query_node]], query_radius, data_nodes
            )
            data_nodes = data_nodes[bounds >= self.scores[query_rows, -1].min()]
            is_wider = tree.radius[data_nodes] >= query_radius
            if len(query_rows) <= _QUERY_LEAF_SIZE:
                self._finish(query_rows, data_nodes)
            elif is_wider.any():
                stack.append((query_node, self._open(query_rows, data_nodes, is_wider)))
            elif len(data_nodes):
                children = query_tree.children(np.array([query_node]))
                is_small = query_tree.n_members[children] <= _QUERY_LEAF_SIZE
                stack += [(child, data_nodes) for child in children[~is_small]]
                # In high dimensions most children are tiny, so batch siblings to amortize fetching data nodes.
                sibling_rows = query_tree.members(children[is_small])
                for start in range(0, len(sibling_rows), _QUERY_LEAF_SIZE):
                    self._finish(
                        sibling_rows[start : start + _QUERY_LEAF_SIZE], data_nodes
                    )

    def _finish(self, query_rows: np.ndarray, data_nodes: np.ndarray) -> None:
        """Descend the data tree best-first for a small batch of queries, treating each as a zero-radius node."""
        while len(data_nodes):
            margins = (
                self._bounds(query_rows, 0.0, data_nodes) - self.scores[query_rows, -1:]
            ).max(axis=0)
            data_nodes = data_nodes[margins >= 0]
            margins = margins[margins >= 0]
            if len(data_nodes):
                data_nodes = self._open(
                    query_rows, data_nodes, margins >= np.median(margins)
                )

    def _open(
        self, query_rows: np.ndarray, data_nodes: np.ndarray, expand_mask: np.ndarray
    ) -> np.ndarray:
        """Expand the selected data nodes, score their new child centres, and return the nodes with unscored points."""
        tree = self._tree
        expanded = data_nodes[expand_mask]
        self._offer(
            query_rows,
            tree.centre[
                concat_ranges(
                    tree.first_child[expanded] + 1, tree.n_children[expanded] - 1
                )
            ],
        )
        children = tree.children(expanded)
        return np.concatenate(
            [data_nodes[~expand_mask], children[tree.n_children[children] > 0]]
        )

    def _bounds(
        self, query_rows: np.ndarray, query_radius: float, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return upper bounds on the score between points within ``query_radius`` of each query and each data node."""
        centres = self._tree.centre[data_nodes]
        radii = self._tree.radius[data_nodes]
        max_query_norms = self._query_tree.norms[query_rows, None] + query_radius
        centre_norms = self._tree.norms[centres]
        slack = query_radius * centre_norms + max_query_norms * (
            radii + _BOUND_TOLERANCE * (centre_norms + radii)
        )
        return np.maximum(self._products(query_rows, centres) + slack, _NO_SCORE)

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        return (
            self._query_tree.points[query_rows, : self._width]
            @ self._tree.points[data_rows, : self._width].T
        )

    def _exact_scores(
        self, query_rows: np.ndarray, data_rows: np.ndarray
    ) -> np.ndarray:
        """Compute inner products in the fastest dtype that cannot round or overflow for these vectors."""
        score_bound = (
            self._query_tree.norms[query_rows].max() * self._tree.norms[data_rows].max()
        )
        if score_bound < 2**52:
            return self._products(query_rows, data_rows).astype(np.int64)
        dtype = np.int64 if score_bound < 2**62 else object
        queries = self._query_tree.vectors[query_rows, : self._width]
        data = self._tree.vectors[data_rows, : self._width]
        return (
            (queries.astype(dtype) @ data.astype(dtype).T)
            .clip(_NO_SCORE + 1, ~_NO_SCORE)
            .astype(np.int64)
        )

    def _offer(self, query_rows: np.ndarray, candidates: np.ndarray) -> None:
        """Score candidate data rows against a batch of queries, and merge them into each query's top-k results."""
        k = self.scores.shape[1]
        for data_rows in np.array_split(
            candidates, math.ceil(len(query_rows) * len(candidates) / _SCORE_BATCH_SIZE)
        ):
            scores = self._exact_scores(query_rows, data_rows)
            scores[
                self._query_tree.ids[query_rows, None] == self._tree.ids[data_rows]
            ] = _NO_SCORE
            self.n_scored += scores.size
            query_idx, data_idx = np.nonzero(scores >= self.scores[query_rows, -1:])
            all_query_idx = np.concatenate(
                [np.repeat(np.arange(len(query_rows)), k), query_idx]
            )
            all_scores = np.concatenate(
                [self.scores[query_rows].ravel(), scores[query_idx, data_idx]]
            )
            all_rows = np.concatenate(
                [self.rows[query_rows].ravel(), data_rows[data_idx]]
            )
            order = np.lexsort((all_rows, ~all_scores, all_query_idx))
            top_k = order[
                np.searchsorted(all_query_idx[order], np.arange(len(query_rows)))[
                    :, None
                ]
                + np.arange(k)
            ]
            self.scores[query_rows], self.rows[query_rows] = (
                all_scores[top_k],
                all_rows[top_k],
            )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # The generator blocks filter pushdown, which would evaluate a derived vector column a second time.
    columns = struct("vec_id", "vector").cast(
        "struct<vec_id: long, vector: array<long>>"
    )
    return df.select(inline(F.array(columns))).dropna()


def _build_trees(df: DataFrame, block_size: int, leaf: int) -> tuple[DataFrame, int]:
    """Return a serialized ``tree`` per ``block`` of about ``block_size`` rows, and the block count (including empty ones)."""

    def build_block_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        tree = CoverTree.build(
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"].combine_chunks()),
            leaf,
        )
        return pa.table({"block": table["block"][:1], "tree": [tree.to_bytes()]})

    # Materialize the random salt with each row, so that a retried task assigns the row to the same block.
    salted = df.withColumn("draw", xxhash64(monotonically_increasing_id()))
    materialized, stats = create_scratch(df.sparkSession).store_and_measure(
        salted, {"rows": count("*")}
    )
    n_blocks = max(1, math.ceil(stats["rows"] / block_size))
    assigned = materialized.select(
        pmod("draw", lit(n_blocks)).cast("int").alias("block"), "vec_id", "vector"
    )
    return (
        assigned.groupBy("block").applyInArrow(
            build_block_tree, "block int, tree binary"
        ),
        n_blocks,
    )


def _search_lanes(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for _, lane_rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("lane")
    ):
        first_row = next(lane_rows)
        if not first_row["is_query"]:
            tree = CoverTree.from_bytes(first_row["tree"])
            for query_row in lane_rows:
                yield DualTreeSearch(
                    CoverTree.from_bytes(query_row["tree"]), tree, k
                ).matches()


def _split_node(
    points: np.ndarray, centre: int, members: np.ndarray, leaf: int
) -> tuple[float, list[tuple[int, np.ndarray]]]:
    """Return a node's radius and children, adding centres by farthest-first traversal until all points are covered."""
    offsets = points[members] - points[centre]
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    radius = math.sqrt(sq_norms.max())
    if len(members) <= leaf or radius == 0:
        return radius, [
            (point, np.array([point]))
            for point in [centre, *members[members != centre].tolist()]
        ]
    centres = [centre]
    nearest = np.zeros(len(members), int)
    min_sq_dists = sq_norms.copy()
    while (
        min_sq_dists[farthest := min_sq_dists.argmax()]
        > (radius / _RADIUS_SHRINK_FACTOR) ** 2
    ):
        new_sq_dists = sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        nearest[new_sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
        centres.append(members[farthest])
    clusters = np.split(
        members[np.argsort(nearest, kind="stable")],
        np.cumsum(np.bincount(nearest))[:-1],
    )
    return radius, list(zip(centres, clusters))


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        list_array.flatten().fill_null(0).to_numpy()
    )
    return vectors


def _downcast_integers(array: np.ndarray) -> np.ndarray:
    """Downcast an integer array to the smallest signed dtype that holds all its values."""
    if array.dtype.kind != "i":
        return array
    return array.astype(
        np.min_scalar_type(min(array.min(initial=0), ~array.max(initial=0)))
    )
