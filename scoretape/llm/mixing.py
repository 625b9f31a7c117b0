"""Mix data sources to target weights by Poisson resampling, using only Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from scoretape.llm.tables import (
    INPUT_ROW,
    input_row,
    create_scratch,
    text_or_empty,
    restore_input_columns,
)
from scoretape.operators.joins import join_dimension
from scoretape.session import get_shuffle_partitions

_UNIFORM_BITS = 53
_TASK_BYTES = 128 * 2**20

# Truncate the distribution this many times (stddev + 1) from the mean; the tails are below 53-bit sampling resolution.
_POISSON_TAIL_STDDEVS = 10


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample and shuffle ``docs_df`` so that each source contributes its target proportion of the text.

    Proportions are ``weights`` normalized over the sources present; sources without a weight are dropped. The default
    weight is ``size ** (1 / temperature)``. The expected output size is ``epochs`` times the input size. Each
    document's repeat count is Poisson distributed with its source's ``rate`` as the mean. The ``copy`` column numbers
    the repeats from 1, and the output is sorted by ``shuffle_key``. Random values are derived by hashing the seed and
    the document, so task retries produce the same rows.

    A document's size is its UTF-8 byte length (zero for null text) plus one for a separator. A null source is treated
    as a separate source, and rows with the same id and text get the same random values. The added columns overwrite
    input columns of the same name. If ``annotate`` is false, no columns are added.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not 0 <= weight < math.inf for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    spark = docs_df.sparkSession
    rates_df, total_bytes = _compute_sampling_rates(
        docs_df, weights, temperature, epochs
    )
    doc_hash = xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty())
    keyed_df = docs_df.select(
        input_row(), _source_join_key().alias("source"), doc_hash.alias("draw")
    )
    keyed_df = join_dimension(
        keyed_df,
        create_scratch(spark).store(build_poisson_tables(rates_df)),
        ["source"],
        spread_by=["draw"],
    )

    counts_df = keyed_df.select(
        INPUT_ROW,
        "draw",
        "rate",
        poisson_quantile(_hash_to_uniform(col("draw"))).alias("copies"),
    )
    copy_numbers = when(col("copies") > 0, sequence(lit(1), col("copies")))
    resampled_df = counts_df.withColumn("copy", explode(copy_numbers))
    resampled_df = resampled_df.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("draw", "copy"))
    )

    # Keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(epochs * total_bytes / _TASK_BYTES)
    )
    partitioned_df = resampled_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    added_columns = ["rate", "copy", "shuffle_key"] if annotate else []
    return restore_input_columns(
        partitioned_df.sortWithinPartitions("shuffle_key"), added_columns
    )


def build_poisson_tables(rates_df: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table for each ``source`` and positive ``rate``.

    ``cumulative`` holds the CDF values for counts starting at ``fewest``. Ratios of consecutive probabilities are
    accumulated in log space to stay numerically stable at large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = _POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    bounds_df = rates_df.withColumn(
        "fewest", greatest(floor(rate - half_width), lit(0))
    )
    counts_df = bounds_df.withColumn(
        "count", explode(sequence("fewest", ceil(rate + half_width)))
    )
    source_window = Window.partitionBy("source")
    log_ratio = when(count > col("fewest"), log(rate / count)).otherwise(0.0)
    mass_df = counts_df.withColumn(
        "mass", exp(F.sum(log_ratio).over(source_window.orderBy(count)))
    )
    cdf_df = mass_df.withColumn(
        "share",
        F.sum("mass").over(source_window.orderBy(count))
        / F.sum("mass").over(source_window),
    )
    return cdf_df.groupBy("source", "rate", "fewest").agg(
        sort_array(collect_list("share")).alias("cumulative")
    )


def poisson_quantile(uniform: Column) -> Column:
    """Return the smallest count whose CDF exceeds ``uniform``. Requires the columns from ``build_poisson_tables``."""
    return col("fewest") + size(F.filter("cumulative", lambda cdf: cdf <= uniform))


def _compute_sampling_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> tuple[DataFrame, int]:
    """Return each source's expected number of copies per document, and the total input size in bytes."""
    sizes_df = docs_df.groupBy(_source_join_key().alias("source")).agg(
        F.sum(octet_length(text_or_empty()) + 1).alias("size")
    )
    if weights is None:
        weight = F.pow("size", lit(1 / temperature))
    else:
        join_keys = ["" if source is None else f"={source}" for source in weights]
        weight_map = map_from_arrays(
            lit(join_keys).cast("array<string>"),
            lit([float(w) for w in weights.values()]),
        )
        weight = try_element_at(weight_map, "source").cast("double")
    metric_exprs = {"size": F.sum("size"), "weight": F.sum("weight")}
    sizes_df, totals = create_scratch(docs_df.sparkSession).store_and_measure(
        sizes_df.withColumn("weight", weight), metric_exprs
    )
    total_bytes = totals["size"] or 0
    # Round to single precision to mask floating-point differences caused by the summation order of the weights.
    rate = (
        col("weight") * (epochs * total_bytes / (totals["weight"] or 1)) / col("size")
    ).cast("float")
    return (
        sizes_df.select("source", rate.cast("double").alias("rate")).filter("rate > 0"),
        total_bytes,
    )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _hash_to_uniform(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 64 - _UNIFORM_BITS) / float(2**_UNIFORM_BITS)
