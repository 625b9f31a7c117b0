"""Linear and logistic regression on numeric and free-text categorical features, fitted by backfitting.

Each category value has its own effect, stored in a table that is joined to the input, so feature cardinality is
unlimited. Effects are L2-regularised, which shrinks those of rare values most strongly towards zero.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    first,
    greatest,
    least,
    lit,
    try_divide,
    xxhash64,
)

from scoretape.functions.numbers import total
from scoretape.operators.joins import DimensionJoin, estimate_row_bytes
from scoretape.session import materialize_with_metrics

log = logging.getLogger(__name__)

# Newton steps in log-odds are clipped because they overshoot when far from the optimum.
_MAX_LOGISTIC_STEP = 2.0


@dataclass(frozen=True)
class Evaluation:
    """Predictions for held-out rows, and their error metrics by name."""

    predictions: DataFrame
    errors: Mapping[str, float | None]


@dataclass(frozen=True)
class CategoryEffects:
    """Fitted effects for one categorical feature.

    ``table`` maps each ``value`` (a hash of ``category``) to its ``effect``; ``size`` is its estimated size in bytes.
    """

    category: Column
    table: DataFrame
    size: int


@dataclass(frozen=True)
class RegressionModel:
    """A ``linear`` predictor plus one effect per categorical feature. Unseen values have zero effect."""

    linear: Column
    logistic: bool = False
    effects: Mapping[str, CategoryEffects] = field(default_factory=dict)

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Return ``df`` with the prediction added as ``prediction_col``."""
        return self.explain(df, prediction_col).drop(*self.effects)

    def explain(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Return ``df`` with the prediction and one effect column per categorical feature."""
        columns = df.columns
        for effect_col, category_effects in self.effects.items():
            keyed_df = df.withColumn(
                "_value", _hash_category(category_effects.category)
            )
            join = DimensionJoin.plan(keyed_df, ["_value"], category_effects.size)
            df = (
                join(
                    keyed_df, category_effects.table.toDF("_value", effect_col), "left"
                )
                .drop("_value")
                .fillna(0.0, [effect_col])
            )
        score = total([self.linear, *map(col, self.effects)])
        return df.select(
            *columns,
            *self.effects,
            (1 / (1 + exp(-score)) if self.logistic else score).alias(prediction_col),
        )


def fit_model(
    train_df: DataFrame,
    numeric_features: Sequence[Column] = (),
    categories: Sequence[Column] = (),
    logistic: bool = False,
    fallback: float = 0.0,
    shrinkage: float = 5.0,
    num_iterations: int = 2,
) -> RegressionModel:
    """Fit a model to rows with ``label`` and ``weight`` columns. Materialize ``train_df``, as it is read repeatedly.

    Numeric features must not be null; a null category is treated as a distinct value. Rows with identical features
    may be pre-aggregated, with their mean label and their count as the weight. Each iteration takes a Newton step for
    each category's effects in turn, with an L2 penalty of strength ``shrinkage``, and then one for the coefficients.
    If the training data is empty, the model predicts ``fallback``.
    """
    mean_label = train_df.agg(
        try_divide(F.sum(col("label") * col("weight")), F.sum("weight"))
    ).first()[0]
    if mean_label is None or (logistic and mean_label in (0, 1)):
        return RegressionModel(
            lit(float(fallback if mean_label is None else mean_label))
        )
    features = [lit(1.0), *(feature.cast("double") for feature in numeric_features)]
    coefficients = np.array(
        [
            np.log(mean_label / (1 - mean_label)) if logistic else mean_label,
            *[0.0] * len(numeric_features),
        ]
    )
    model = RegressionModel(_linear_predictor(features, coefficients), logistic)

    def update_coefficients(model: RegressionModel) -> RegressionModel:
        coefficients[:] += _compute_slope_step(model, train_df, features)
        return replace(model, linear=_linear_predictor(features, coefficients))

    if numeric_features:
        model = update_coefficients(model)
    for _ in range(num_iterations if categories else 0):
        for index, category in enumerate(categories):
            effect_col = f"_effect_{index}"
            model = replace(
                model,
                effects={
                    **model.effects,
                    effect_col: _refit_effects(
                        model, train_df, effect_col, category, shrinkage
                    ),
                },
            )
        model = update_coefficients(model)
    return model


def evaluate(
    model_name: str,
    predictions: DataFrame,
    error_metrics: Mapping[str, Column],
    keep: Sequence[str] = ("*",),
) -> Evaluation:
    """Materialize the predictions' ``keep`` columns, computing ``error_metrics`` in the same pass and logging them."""
    evaluation = Evaluation(*materialize_with_metrics(predictions, error_metrics, keep))
    log.info("%s on held-out rows: %s", model_name, evaluation.errors)
    return evaluation


def _hash_category(category: Column) -> Column:
    """Hash category values to 64 bits, since they may be free text. Null hashes to a non-null value."""
    return xxhash64(category)


def _linear_predictor(features: Sequence[Column], coefficients: np.ndarray) -> Column:
    return total(
        feature * coefficient
        for feature, coefficient in zip(features, coefficients.tolist())
    )


def _with_derivatives(model: RegressionModel, train_df: DataFrame) -> DataFrame:
    """Add the negative gradient (``_pull``) and second derivative (``_curvature``) of each row's loss."""
    fitted, weight = col("_fitted"), col("weight")
    curvature = weight * fitted * (1 - fitted) if model.logistic else weight
    derivatives = {"_pull": weight * (col("label") - fitted), "_curvature": curvature}
    return model.explain(train_df, "_fitted").withColumns(derivatives)


def _compute_slope_step(
    model: RegressionModel, train_df: DataFrame, features: Sequence[Column]
) -> np.ndarray:
    neg_gradient = array(*(F.sum(col("_pull") * feature) for feature in features))
    hessian = array(
        *(F.sum(col("_curvature") * x_i * x_j) for x_i in features for x_j in features)
    )
    neg_gradient, hessian = (
        _with_derivatives(model, train_df).agg(neg_gradient, hessian).first()
    )
    step = np.linalg.lstsq(
        np.reshape(hessian, (len(features), -1)), neg_gradient, rcond=1e-12
    )[0]
    return (
        step.clip(-_MAX_LOGISTIC_STEP, _MAX_LOGISTIC_STEP) if model.logistic else step
    )


def _refit_effects(
    model: RegressionModel,
    train_df: DataFrame,
    effect_col: str,
    category: Column,
    shrinkage: float,
) -> CategoryEffects:
    current_effect = first(effect_col) if effect_col in model.effects else lit(0.0)
    step = (F.sum("_pull") - shrinkage * current_effect) / (
        F.sum("_curvature") + shrinkage
    )
    if model.logistic:
        step = greatest(least(step, lit(_MAX_LOGISTIC_STEP)), lit(-_MAX_LOGISTIC_STEP))
    grouped = _with_derivatives(model, train_df).groupBy(
        _hash_category(category).alias("value")
    )
    effects = grouped.agg((current_effect + step).alias("effect"))
    table, stats = materialize_with_metrics(
        effects, {"size": F.sum(estimate_row_bytes(effects.columns))}
    )
    return CategoryEffects(category, table, stats["size"])
