"""Exponential moving averages (EMAs), whose recurrence cannot be expressed with window functions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType


def with_exponential_averages(
    df: DataFrame, key: str, order_col: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add one EMA column of ``value_col`` per span, with smoothing factor ``2 / (span + 1)``.

    Spark sorts each key's rows and streams them through Python in Arrow batches. Only the last average is
    carried between batches, so a full series never has to fit in memory. Values must be finite.
    """
    columns, spans = df.columns, dict(spans)

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_averages = dict.fromkeys(spans, 0.0)
        for batch in batches:
            # Prepend the previous batch's last average as series 0, which continues until the first new key.
            series_ids = np.cumsum(np.append(False, batch["_is_first"]))
            result = batch.select(columns)
            for name, span in spans.items():
                values = pd.Series(np.append(last_averages[name], batch[value_col]))
                averages = (
                    values.groupby(series_ids)
                    .ewm(span=span, adjust=False)
                    .mean()
                    .to_numpy()
                )
                last_averages[name] = averages[-1]
                result = result.append_column(name, pa.array(averages[1:]))
            yield result

    is_first = row_number().over(Window.partitionBy(key).orderBy(order_col)) == 1
    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in spans)]
    )
    return (
        df.withColumn("_is_first", is_first)
        .sortWithinPartitions(key, order_col)
        .mapInArrow(compute_emas, schema)
    )
