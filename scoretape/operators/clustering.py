"""Weighted k-means that starts from a given cluster assignment and runs until convergence is verified."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from scoretape.functions.names import quoted
from scoretape.session import cached

log = logging.getLogger(__name__)

Centres = dict[int, dict[str, float]]


def fit_kmeans(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    grid_cols: Sequence[Column],
    initial_assignment: Column,
    n_clusters: int,
    tolerance: float = 0.005,
    max_iterations: int = 500,
) -> Column:
    """Cluster points weighted by their ``weight`` column, and return an expression for each point's cluster.

    Clusters are numbered from 1, ordered by the sum of their centre's coordinates. The fraction of the total weight
    that is closer to another cluster's mean than to its own is at most ``tolerance``, and the squared error never
    exceeds that of ``initial_assignment``, whose labels start at 0. Spark's built-in k-means accepts no initial
    assignment and offers neither guarantee. Each iteration is one aggregation to at most ``n_clusters`` squared rows.
    A warm start on the cells of ``grid_cols``, which must define a small, fixed number of cells, saves most iterations.
    """
    with cached(points_df):
        centres = _fit_centres_on_grid(
            points_df, feature_cols, grid_cols, initial_assignment, max_iterations
        )
        if not centres:
            return lit(None).cast("int")
        assignment = _nearest_centre(centres).label
        means, _ = _reassign_points(points_df, feature_cols, assignment, assignment)
        for iteration in range(max_iterations):
            centres = _reseed_empty_clusters(points_df, feature_cols, means, n_clusters)
            new_assignment = _nearest_centre(centres).label
            new_means, reassigned_fraction = _reassign_points(
                points_df, feature_cols, assignment, new_assignment
            )
            if reassigned_fraction <= tolerance and centres == means:
                log.info("the clusters settled after %d steps", iteration)
                sorted_labels = sorted(
                    means, key=lambda label: sum(means[label].values())
                )
                return array_position(lit(sorted_labels), assignment).cast("int")
            assignment, means = new_assignment, new_means
    raise RuntimeError(f"the clusters did not settle in {max_iterations} steps")


def _fit_centres_on_grid(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    grid_cols: Sequence[Column],
    initial_assignment: Column,
    max_iterations: int,
) -> Centres:
    """Refine the initial assignment on the driver by reassigning whole grid cells, which never increases the error."""
    cells = (
        points_df.groupBy(*grid_cols, initial_assignment)
        .agg(*_weighted_sums(feature_cols))
        .collect()
    )
    if not cells:
        return {}
    cell_stats = np.array(sorted(map(tuple, cells)), dtype=float)[:, len(grid_cols) :]
    labels, weights, sums = cell_stats[:, 0], cell_stats[:, 1:2], cell_stats[:, 2:]
    for _ in range(max_iterations):
        means = np.array(
            [
                sums[labels == label].sum(0) / weights[labels == label].sum()
                for label in np.unique(labels)
            ]
        )
        new_labels = np.linalg.norm((sums / weights)[:, None] - means, axis=2).argmin(
            axis=1
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return {
        label: dict(zip(feature_cols, mean))
        for label, mean in enumerate(means.tolist())
    }


def _weighted_sums(feature_cols: Sequence[str]) -> list[Column]:
    return [
        F.sum("weight"),
        *(F.sum(col("weight") * col(feature)) for feature in feature_cols),
    ]


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's ``label``."""
    # Use a SQL string, because building the expression through the Column API would take longer than an iteration.
    candidates = []
    for label, centre in centres.items():
        deltas = [
            f"({quoted(feature)} - {coordinate!r}D)"
            for feature, coordinate in centre.items()
        ]
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        candidates.append(f"struct({distance} AS distance, {label} AS label)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reassign_points(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    old_assignment: Column,
    new_assignment: Column,
) -> tuple[Centres, float]:
    """Return the cluster means under ``new_assignment`` and the fraction of the total weight that changes cluster."""
    transitions = (
        points_df.groupBy(old_assignment.alias("before"), new_assignment.alias("after"))
        .agg(*_weighted_sums(feature_cols))
        .collect()
    )
    totals = defaultdict(lambda: np.zeros(1 + len(feature_cols)))
    reassigned_weight = 0.0
    for old_label, new_label, *weighted_sums in transitions:
        totals[new_label] += weighted_sums
        reassigned_weight += weighted_sums[0] if old_label != new_label else 0
    means = {
        label: dict(zip(feature_cols, (sums[1:] / sums[0]).tolist()))
        for label, sums in sorted(totals.items())
    }
    return means, reassigned_weight / (sum(sums[0] for sums in totals.values()) or 1)


def _reseed_empty_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], means: Centres, n_clusters: int
) -> Centres:
    """Reseed each empty cluster at the point farthest from its nearest centre, unless all points lie on a centre."""
    centres = dict(means)
    for label in sorted(set(range(n_clusters)) - set(means)):
        distance = _nearest_centre(centres).distance
        farthest_point = (
            points_df.filter(distance > 0)
            .orderBy(distance.desc(), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if farthest_point is None:
            break
        centres[label] = {
            feature: float(farthest_point[feature]) for feature in feature_cols
        }
    return centres
