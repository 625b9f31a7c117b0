"""Estimation of group effects, controlling for a category that is unevenly distributed across groups.

The model is ``value = level[category] + effect[group]``, fitted by least squares with a ridge penalty on
the effects. Given the levels, each effect is its group's residual sum divided by ``size + shrinkage``. Substituting
this back gives a linear system in the levels alone, regardless of the number of groups. The system is solved with a
distributed conjugate gradient method, storing each vector in a DataFrame with one row per category.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, md5

from scoretape.operators.joins import DimensionJoin, estimate_row_bytes
from scoretape.session import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1_000
# Estimated broadcast size of a category's digest and its four solver values.
_BYTES_PER_CATEGORY = 160


def estimate_group_effects(
    df: DataFrame,
    group_col: str,
    category_col: str,
    value_col: str,
    shrinkage: float,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return one row per group with its ``size``, ``mean`` and ``effect``, and the ``overall_mean`` of all rows.

    The group and value columns must not contain nulls; a null category is treated as a separate category. The solver
    iterates until the relative residual of the linear system is at most ``tolerance``.
    """
    if shrinkage <= 0:
        raise ValueError("without a positive shrinkage the effects are not unique")
    # Categories may be free text, so hash them to fixed-length join keys.
    category_key = coalesce(md5(col(category_col).cast("string")), lit(""))
    cells_df = materialize(
        df.groupBy(group_col, category_col)
        .agg(count("*").alias("n"), F.sum(value_col).cast("double").alias("total"))
        .select(
            col(group_col).alias("group"), category_key.alias("category"), "n", "total"
        )
    )
    groups_df = cells_df.groupBy("group").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    group_bytes, row_count, value_sum = groups_df.agg(
        F.sum(estimate_row_bytes(groups_df.columns)), F.sum("n"), F.sum("total")
    ).first()
    fitted_df = _fit_category_levels(
        cells_df,
        DimensionJoin.plan(cells_df, ["group"], group_bytes or 0),
        shrinkage,
        tolerance,
    )
    return fitted_df.groupBy(col("group").alias(group_col)).agg(
        F.sum("n").alias("size"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        (
            F.sum(col("total") - col("n") * col("level")) / (F.sum("n") + shrinkage)
        ).alias("effect"),
        lit(value_sum / row_count if row_count else 0.0).alias("overall_mean"),
    )


def _fit_category_levels(
    cells_df: DataFrame,
    join_on_group: DimensionJoin,
    shrinkage: float,
    tolerance: float,
) -> DataFrame:
    """Add each cell's category ``level``. Each iteration is a single write that also collects the sums it needs."""
    n, size, level, residual, direction, matvec = map(
        col, ("n", "size", "level", "residual", "direction", "image")
    )

    def partial_out_group_effects(
        df: DataFrame, amount: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Subtract the group effects from ``amount`` and sum the remainder per category as ``image``."""
        effects_df = df.groupBy("group").agg(
            (F.sum(amount) / (F.sum(n) + shrinkage)).alias("effect")
        )
        agg_exprs = [
            F.sum(n).alias("size"),
            F.sum(amount - n * col("effect")).alias("image"),
        ]
        return (
            join_on_group(df, effects_df)
            .groupBy("category")
            .agg(*agg_exprs, *(first(name).alias(name) for name in passthrough_cols))
        )

    def preconditioned_dot(left: Column, right: Column) -> Column:
        """Return the dot product, dividing by category size as a diagonal preconditioner."""
        return F.sum(left * right / size)

    rhs_df = partial_out_group_effects(cells_df, col("total"))
    state_df, metrics = materialize_with_metrics(
        rhs_df, {"error": preconditioned_dot(matvec, matvec), "categories": count("*")}
    )
    join_on_category = DimensionJoin.plan(
        cells_df, ["category"], metrics["categories"] * _BYTES_PER_CATEGORY
    )
    vectors = {"level": lit(0.0), "residual": matvec, "direction": matvec / size}
    error = metrics["error"] or 0.0
    target_error = error * tolerance**2
    metric_exprs = {
        "error": preconditioned_dot(residual, residual),
        "along": F.sum(direction * matvec),
        "mixed": preconditioned_dot(residual, matvec),
        "images": preconditioned_dot(matvec, matvec),
    }
    for iteration in range(_MAX_ITERATIONS):
        joined_df = join_on_category(
            cells_df,
            state_df.select(
                "category", *(vector.alias(name) for name, vector in vectors.items())
            ),
        )
        if error <= target_error:
            log.info("the levels met the tolerance after %d steps", iteration)
            return joined_df
        state_df, metrics = materialize_with_metrics(
            partial_out_group_effects(joined_df, n * direction, *vectors), metric_exprs
        )
        alpha = (
            metrics["error"] / metrics["along"]
            if metrics["error"] > target_error
            else 0.0
        )
        error = (
            metrics["error"]
            - 2 * alpha * metrics["mixed"]
            + alpha**2 * metrics["images"]
        )
        new_residual = residual - alpha * matvec
        beta = error / metrics["error"] if alpha else 0.0
        vectors = {
            "level": level + alpha * direction,
            "residual": new_residual,
            "direction": new_residual / size + beta * direction,
        }
    raise RuntimeError(
        f"the levels did not meet the tolerance in {_MAX_ITERATIONS} steps"
    )
