"""Replay a stored dataset through a streaming job to backfill its tables or test checkpoint recovery."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from scoretape.session import new_work_path
from scoretape.sources.datasets import stream_parquet
from scoretape.streaming.runner import StreamRunner
from scoretape.warehouse import Warehouse

StreamJob = Callable[[DataFrame, StreamRunner], StreamingQuery]


def replay_as_stream(
    source_df: DataFrame,
    job: StreamJob,
    warehouse: Warehouse,
    batches_per_run: Sequence[int] = (1, 2),
) -> None:
    """Write the rows of a Parquet scan to a landing directory in shared storage and run the job over those files.

    The job stops after each run's batches, and the next run resumes from the checkpoint alone. Rows are assigned to
    batches by hashing their file path and row index, which gives evenly sized batches without a shuffle.
    """
    spark = source_df.sparkSession
    landing_dir = new_work_path(spark, "landing")
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    batched_df = source_df.withColumn("delivery", pmod(row_hash, sum(batches_per_run)))
    for run, (start, end) in enumerate(
        pairwise(accumulate(batches_per_run, initial=0))
    ):
        run_dir = f"{landing_dir}/run-{run}"
        batched_df.filter(col("delivery").between(start, end - 1)).write.parquet(
            run_dir, partitionBy="delivery"
        )
        file_count = len(
            spark.read.schema(source_df.schema).parquet(run_dir).inputFiles()
        )
        stream_df = stream_parquet(
            spark,
            landing_dir,
            source_df.schema,
            max(1, math.ceil(file_count / (end - start))),
        )
        job(stream_df, StreamRunner(warehouse)).awaitTermination()
