"""Math score prediction models, trained on earlier uploads only and evaluated on a time-based holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from scoretape.functions.dates import start_of_day
from scoretape.functions.text import normalize_label
from scoretape.operators.joins import join_dimension
from scoretape.operators.regression import (
    Evaluation,
    RegressionModel,
    evaluate,
    fit_model,
)
from scoretape.plans.students.columns import (
    HIGH_SCORE_THRESHOLD,
    MAX_SCORE,
    LABEL_COLS,
    MIN_SCORE,
    SCORE_COLS,
    deduplicate_records,
    is_valid_score,
    valid_score,
)
from scoretape.session import materialize
from scoretape.sources.datasets import read_dataset

HOLDOUT_START_DATE = date(2024, 5, 1)


def _split_by_upload_date(
    results: DataFrame, held_out_from: date, *columns: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Split results into deduplicated training records with a valid math score, and all holdout rows.

    Holdout rows keep their duplicates, which are cheaper to drop once the label columns are reduced to a prediction.
    """
    is_holdout = col("uploaded_at") >= start_of_day(held_out_from)
    train = results.filter(~is_holdout & is_valid_score("math_score"))
    return deduplicate_records(train, *columns), results.filter(is_holdout).select(
        "record_id", *columns
    )


def _fit_math_model(examples: DataFrame) -> RegressionModel:
    """A linear model of its own for each pattern of known reading and writing scores, so none is imputed."""
    reading = col("reading_score")
    writing = col("writing_score")
    null_pattern = 2 * reading.isNull().cast("int") + writing.isNull().cast("int")
    score_features = [
        zeroifnull(when(other_score.isNull() == other_is_null, score))
        for score, other_score in ((reading, writing), (writing, reading))
        for other_is_null in (False, True)
    ]
    categorical_features = [
        struct(null_pattern, normalize_label(col(name))) for name in LABEL_COLS
    ]
    return fit_model(
        examples,
        [*score_features, *(null_pattern == mask for mask in (1, 2, 3))],
        categorical_features,
        fallback=MAX_SCORE / 2,
    )


def predict_math_scores(results: DataFrame, held_out_from: date) -> Evaluation:
    """Predict each holdout record's math score from its label columns and other two scores, and report ``rmse``."""
    train, holdout = _split_by_upload_date(
        results,
        held_out_from,
        *LABEL_COLS,
        *(valid_score(s).alias(s) for s in SCORE_COLS),
    )
    examples = train.groupBy(*LABEL_COLS, "reading_score", "writing_score").agg(
        avg("math_score").alias("label"), count("*").alias("weight")
    )
    holdout = _fit_math_model(materialize(examples)).predict(holdout, "fitted")
    clipped_score = greatest(least("fitted", lit(MAX_SCORE)), lit(MIN_SCORE))
    predictions = deduplicate_records(
        holdout,
        col("math_score").alias("actual_math"),
        clipped_score.alias("predicted_math"),
    )
    error = col("predicted_math") - col("actual_math")
    return evaluate(
        "math score model",
        predictions,
        {"rmse": sqrt(avg(error * error)), "mae": avg(F.abs(error))},
    )


def predict_high_scorers(
    results: DataFrame, held_out_from: date, prior_weight: float = 50.0
) -> Evaluation:
    """Predict each holdout record's probability of a high math score, and report the ``brier`` score.

    Only the label columns are used as features. A logistic regression on their normalized values gives a prior for
    each segment (combination of labels). For segments seen in training, the estimate shifts from the prior to the
    observed high-scorer rate as the record count outgrows ``prior_weight``, which captures interaction effects.
    """
    is_high_scorer = (valid_score("math_score") > HIGH_SCORE_THRESHOLD).alias(
        "high_scorer"
    )
    train, holdout = _split_by_upload_date(
        results, held_out_from, *LABEL_COLS, is_high_scorer
    )
    high_scorer_rate = avg(col("high_scorer").cast("int"))
    segments = materialize(
        train.groupBy(*LABEL_COLS).agg(
            high_scorer_rate.alias("label"), count("*").alias("weight")
        )
    )
    categorical_features = [normalize_label(col(name)) for name in LABEL_COLS]
    model = fit_model(
        segments, categories=categorical_features, logistic=True, fallback=0.5
    )
    prior = col("prior")
    smoothed_rate = (col("weight") * col("label") + prior_weight * prior) / (
        col("weight") + prior_weight
    )

    # Use a struct as the join key so that null labels match each other.
    segment_key = struct(*LABEL_COLS).alias("background")
    segment_stats = segments.select(segment_key, "label", "weight")
    holdout = model.predict(holdout, "prior")
    joined = join_dimension(
        holdout.select("*", segment_key),
        segment_stats,
        ["background"],
        "left",
        spread_by=["record_id"],
    )
    predictions = deduplicate_records(
        joined, "high_scorer", coalesce(smoothed_rate, prior).alias("probability")
    )
    error = col("probability") - col("high_scorer").cast("int")
    return evaluate("high scorer model", predictions, {"brier": avg(error * error)})


def math_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict math scores for results uploaded since May 2024, including those with a missing math score."""
    return predict_math_scores(
        read_dataset(spark, data_dir, "student_results"), HOLDOUT_START_DATE
    ).predictions


def high_scorer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a math score above 80 from background alone, for results uploaded since May 2024."""
    return predict_high_scorers(
        read_dataset(spark, data_dir, "student_results"), HOLDOUT_START_DATE
    ).predictions
