"""Read arbitrary CSV or JSON-lines files into DataFrames with sanitised column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, when
from pyspark.sql.types import StructType

from scoretape.functions.json_text import STRICT_JSON_OPTIONS
from scoretape.functions.names import clean_column_names, quoted
from scoretape.session import scoped_settings

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_PATTERNS_BY_TYPE = {
    "date": _ISO_DATE_PATTERN + r"\z",
    "timestamp_ntz": _ISO_DATE_PATTERN + r"[T ][0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,6})?\z",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files that share a header. Without a schema, types are inferred at the cost of a second pass.

    A mismatched header or a malformed line fails the job rather than loading wrong values. ``options`` are passed
    to Spark's CSV reader. Timestamps without a time zone are inferred as ``timestamp_ntz``, not in the session zone.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    ).options(**options)
    if schema is None:
        with scoped_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
            schema = reader.csv(path, inferSchema=True).schema
    return clean_column_names(reader.csv(path, schema=schema), safe=True)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read JSON-lines files. Without a schema, keys and types are inferred at the cost of two more passes.

    A malformed line fails the job. ``options`` are passed to Spark's JSON reader.
    """
    reader = spark.read.options(mode="FAILFAST", **STRICT_JSON_OPTIONS).options(
        **options
    )
    df = clean_column_names(reader.json(path, schema=schema), safe=True)
    return _cast_iso_date_columns(df) if schema is None else df


def _cast_iso_date_columns(df: DataFrame) -> DataFrame:
    """Cast string columns holding only ISO dates, or only zoneless ISO timestamps, since JSON has no date types."""
    candidates = [
        (name, target_type)
        for name, dtype in df.dtypes
        if dtype == "string"
        for target_type in _ISO_PATTERNS_BY_TYPE
    ]
    if not candidates:
        return df
    string_cols = {name: col(quoted(name)) for name, _ in candidates}
    cast_checks = [
        string_cols[name].rlike(_ISO_PATTERNS_BY_TYPE[target_type])
        & string_cols[name].try_cast(target_type).isNotNull()
        for name, target_type in candidates
    ]
    all_castable_aggs = [
        bool_and(when(string_cols[name].isNotNull(), check))
        for (name, _), check in zip(candidates, cast_checks)
    ]
    results = zip(candidates, df.agg(*all_castable_aggs).first())
    return df.withColumns(
        {
            name: string_cols[name].cast(target_type)
            for (name, target_type), is_castable in results
            if is_castable
        }
    )
