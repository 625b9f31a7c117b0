import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from scoretape import Warehouse
from scoretape.functions.names import ColumnNameCollisionError, clean_column_names
from scoretape.operators.effects import estimate_group_effects
from scoretape.operators.joins import (
    DimensionJoin,
    DuplicateKeyError,
    JoinLimits,
    join_dimension,
    join_lookup,
)
from scoretape.operators.regression import fit_model
from scoretape.operators.reshape import union_by_name, drop_all_missing
from scoretape.operators.smoothing import with_exponential_averages
from scoretape.operators.versions import MergeReport, VersionedTable
from scoretape.session import ScratchSpace, scoped_settings
from scoretape.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, rows

NO_BROADCAST = JoinLimits(broadcast_bytes=0, rows_per_part=500)


def test_clean_column_names_sanitizes_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id", "id")
    assert clean_column_names(df.toDF("a b", " c\t", "d.e (f)")).columns == [
        "a_b",
        "_c",
        "d.e_(f)",
    ]
    assert clean_column_names(df.toDF("a,b", "c=d;e", "{f}"), safe=True).columns == [
        "a_b",
        "c_d_e",
        "_f_",
    ]
    with pytest.raises(ColumnNameCollisionError, match="A_b"):
        clean_column_names(df.toDF("a b", "A_b", "c"))


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = create_literal_df(spark, [(1, "x")], "a int, b string")
    second_df = create_literal_df(spark, [(2.5, 3)], "c double, a int")
    assert rows(union_by_name([first_df, second_df, first_df])) == [
        (1, "x", None),
        (1, "x", None),
        (3, None, 2.5),
    ]


def test_nan_counts_as_missing(spark):
    df = create_literal_df(
        spark,
        [(1, np.nan, None), (2, np.nan, 0), (3, None, None)],
        "k int, x double, n int",
    )
    assert rows(drop_all_missing(df, ["x", "n"])) == [(2, None, 0)]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 99 != 0, col("id") % 1000)
    return spark.range(40_000).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_dimension_join_matches_plain_join(skewed, dimension, how):
    joined_df = join_dimension(skewed, dimension, ["key"], how, limits=NO_BROADCAST)
    assert rows(joined_df) == rows(skewed.join(dimension, "key", how))
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_hot_key_is_spread_across_partitions(spark, skewed, dimension):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(skewed, dimension, ["key"], limits=NO_BROADCAST)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salting_scales_to_many_hot_keys(spark):
    fact_df = spark.range(96_000).selectExpr("id", "int(id % 12000) AS key")
    join = DimensionJoin.plan(
        fact_df, ["key"], 1, JoinLimits(broadcast_bytes=0, rows_per_part=1)
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join(fact_df, spark.range(12_000).toDF("key")).select(
            "key", spark_partition_id().alias("task")
        )
        tasks_by_key = joined_df.toPandas().groupby("key").task
    assert (
        list(tasks_by_key.size()) == [8] * 12_000
        and (tasks_by_key.nunique() > 1).mean() > 0.99
    )


def test_stream_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, skewed, dimension, tmp_path
):
    skewed.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(skewed.schema).parquet(f"{tmp_path}/in")
    joined_df = join_lookup(stream_df, dimension, "key", limits=NO_BROADCAST)
    writer = joined_df.withColumn("task", spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        writer.start(
            f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination()
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(output_df.drop("task")) == rows(skewed.join(dimension, "key"))
    assert output_df.where("key = 0").select("task").distinct().count() > 4


def test_join_lookup_broadcasts_small_table_and_rejects_duplicate_keys(
    skewed, dimension
):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, dimension, "key")
    )
    with pytest.raises(DuplicateKeyError, match="key 7"):
        join_lookup(skewed, dimension.union(dimension.where("key = 7")), "key")


@pytest.fixture
def versioned(warehouse):
    return VersionedTable(warehouse, "things", ["key"], ["version"], "part")


def versions(spark, records):
    return create_literal_df(
        spark, records, "key int, version int, value string"
    ).withColumn("part", col("key") % 3)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, versioned):
    assert versioned.merge(
        versions(spark, [(0, 1, "a"), (1, 1, "b"), (2, 5, "c")])
    ) == MergeReport(3, 0)
    files_before = set(versioned.read().inputFiles())

    batch_df = versions(
        spark, [(0, 2, None), (3, 1, "d"), (3, 1, "d"), (2, 4, "stale")]
    )
    assert versioned.merge(batch_df) == MergeReport(inserted=1, replaced=1)
    files_after = set(versioned.read().inputFiles())
    assert all("part=0" in file for file in files_before ^ files_after)

    assert versioned.merge(batch_df) == MergeReport(0, 0)
    assert set(versioned.read().inputFiles()) == files_after
    assert rows(versioned.read()) == [
        (0, 2, None),
        (1, 1, "b"),
        (2, 5, "c"),
        (3, 1, "d"),
    ]


def test_small_batch_does_not_shuffle_or_rewrite_large_history(
    spark, warehouse, monkeypatch
):
    def make_batch(ids_df, version):
        return ids_df.selectExpr(
            "id AS key", f"{version} AS version", "pmod(id, 20) AS day"
        )

    def spy(scratch, df):
        plans.append(get_physical_plan(df))
        return store(scratch, df)

    history = VersionedTable(warehouse, "history", ["key"], ["version"], "day")
    plans = []
    store = ScratchSpace.store
    history.merge(make_batch(spark.range(200_000), 1))
    files_before = set(history.read().inputFiles())
    monkeypatch.setattr(ScratchSpace, "store", spy)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert history.merge(make_batch(spark.range(-9, 1), 2)) == MergeReport(
            inserted=9, replaced=1
        )
    [join_plan] = [plan for plan in plans if ".history" in plan]
    assert (
        "BroadcastHashJoin" in join_plan
        and "Exchange hashpartitioning" not in join_plan
    )
    assert {
        file.split("/")[-2] for file in files_before - set(history.read().inputFiles())
    } == {"day=0"}
    assert history.read().count() == 200_009


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that merges write to the warehouse, in call order."""
    written_dfs = []

    def make_spy(write_method):
        def spy(warehouse, table, df):
            written_dfs.append(df)
            return write_method(warehouse, table, df)

        return spy

    for method_name in ("append", "rewrite_partitions"):
        monkeypatch.setattr(
            Warehouse, method_name, make_spy(getattr(Warehouse, method_name))
        )
    return written_dfs


def test_merge_writes_avoid_range_partition_sampling(spark, versioned, written):
    versioned.merge(versions(spark, [(0, 1, "a")]))
    assert versioned.merge(versions(spark, [(0, 2, "b"), (1, 1, "c")])) == MergeReport(
        inserted=1, replaced=1
    )
    assert len(written) == 3 and not any(
        "rangepartitioning" in get_physical_plan(df) for df in written
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, versioned):
    scaled_down_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb"}
    with scoped_settings(
        spark,
        scaled_down_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        versioned.merge(
            spark.range(40_000).selectExpr(
                "id AS key", "1 AS version", "int(id < 10) AS part"
            )
        )
    rows_per_file = [
        row["count"]
        for row in versioned.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 40_000 and max(rows_per_file) < 10_000


def test_merge_skips_join_for_rows_in_new_partitions(spark, versioned, monkeypatch):
    def spy(keys_df, size):
        joined_keys.update(rows(keys_df.select("key")))
        return keys_df

    joined_keys = set()
    versioned.merge(versions(spark, [(0, 1, "a")]))
    monkeypatch.setattr("scoretape.operators.versions.broadcast_if_small", spy)
    assert versioned.merge(
        versions(spark, [(key, 2, "b") for key in range(5)])
    ) == MergeReport(4, 1)
    assert joined_keys == {(0,), (3,)}
    assert rows(versioned.read()) == [(key, 2, "b") for key in range(5)]


@pytest.mark.parametrize(
    ("kind", "parts", "is_listed"),
    [
        ("string", ["a/b=c", "1+1 %41", "zż"], True),
        ("date", [date(1600, 1, 2)], True),
        ("int", [-1, 1], False),
    ],
)
def test_merge_is_idempotent_for_any_partition_value(
    spark, versioned, monkeypatch, kind, parts, is_listed
):
    if not is_listed:
        monkeypatch.setattr(Warehouse, "_describe", lambda warehouse, table: {})
    batch_df = create_literal_df(
        spark, enumerate(parts), f"key int, part {kind}"
    ).withColumn("version", lit(1))
    assert [versioned.merge(batch_df) for _ in range(2)] == [
        MergeReport(len(parts), 0),
        MergeReport(0, 0),
    ]


def test_null_key_matches_no_existing_row_without_quarantine(spark, versioned):
    versioned.merge(versions(spark, [(None, 1, "a"), (None, 2, "b"), (0, None, "c")]))
    assert versioned.merge(
        versions(spark, [(None, 3, None), (0, None, "d"), (1, None, "")])
    ) == MergeReport(2, 0)
    assert rows(versioned.read()) == [
        (None, 2, "b"),
        (None, 3, None),
        (0, None, "c"),
        (1, None, ""),
    ]


def test_merge_interrupted_during_partition_swap_loses_no_rows(
    spark, versioned, monkeypatch
):
    def truncate_partition_and_interrupt(warehouse, table, df):
        spark.sql(f"TRUNCATE TABLE {warehouse.qualified(table)} PARTITION (part = 0)")
        raise KeyboardInterrupt

    versioned.merge(versions(spark, [(0, 1, "a"), (3, 1, "b"), (1, 1, "c")]))
    batch_df = versions(spark, [(0, 2, "new"), (2, 1, "d")])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_swap_partitions", truncate_partition_and_interrupt)
        versioned.merge(batch_df)
    assert rows(versioned.read()) == [(0, 2, "new"), (1, 1, "c"), (3, 1, "b")]
    assert versioned.merge(batch_df) == MergeReport(inserted=1, replaced=0)


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_result_is_independent_of_batch_boundaries(spark, versioned, seed):
    records = [
        (key, version, f"{key}.{version}")
        for key in range(12)
        for version in range(key % 4 + 1)
    ] * 2
    random.Random(seed).shuffle(records)
    for batch in ([], records[:7], records[30:], records[7:30]):
        versioned.merge(versions(spark, batch))
    assert rows(versioned.read()) == [
        (key, key % 4, f"{key}.{key % 4}") for key in range(12)
    ]


@pytest.mark.parametrize("batch_size", [1, 4, 10_000])
def test_exponential_averages_carry_state_across_arrow_batches(spark, batch_size):
    rng = random.Random(3)
    expected = []
    for key, length in {"": 1, "a": 9, "b": 1, "c": 30, "d": 4}.items():
        for step in range(length):
            value = rng.uniform(1, 100)
            average = value if step == 0 else 0.4 * value + 0.6 * expected[-1][3]
            expected.append((key, step, value, average))
    series_df = create_literal_df(
        spark,
        [row[:3] for row in reversed(expected)],
        "key string, step int, value double",
    )
    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        smoothed = rows(
            with_exponential_averages(series_df, "key", "step", "value", {"average": 4})
        )
    assert smoothed == [pytest.approx(row) for row in expected]


def test_group_effects_match_dense_ridge_regression(spark):
    rng = np.random.default_rng(5)
    groups = np.minimum(rng.integers(0, 18, 900), 11)
    categories = np.minimum((groups + rng.integers(0, 5, 900)) // 3, 4)
    values = 3 * groups - 7 * categories + rng.integers(0, 50, 900)
    category_names = [None, "", "a", "b", "c"]
    observations = [
        (int(g), category_names[c], int(v))
        for g, c, v in zip(groups, categories, values)
    ]

    design = np.hstack([np.eye(12)[groups], np.eye(5)[categories]])
    expected = np.linalg.solve(
        design.T @ design + np.diag([10.0] * 12 + [0.0] * 5), design.T @ values
    )[:12]

    df = create_literal_df(spark, observations, "school int, level string, score int")
    fitted = (
        estimate_group_effects(df, "school", "level", "score", 10.0)
        .orderBy("school")
        .collect()
    )
    assert [row.effect for row in fitted] == pytest.approx(expected, abs=1e-8)
    assert fitted[0].overall_mean == pytest.approx(values.mean())


def test_high_cardinality_category_gets_one_effect_per_value(spark):
    value = nullif(floor(col("id") / 2), lit(0)).cast("string").alias("value")
    label = (floor(col("id") / 2) % 41 + 3 * (col("id") % 2)).alias("label")
    train_df = spark.range(10_000).select(
        value, (col("id") % 2).alias("x"), label, lit(1_000).alias("weight")
    )
    model = fit_model(train_df, [col("x")], [col("value")])
    assert (
        model.predict(train_df, "fitted")
        .agg(F.max(F.abs(col("fitted") - col("label"))))
        .first()[0]
        < 0.1
    )
    unseen_df = create_literal_df(spark, [("unseen", 0)], "value string, x bigint")
    assert model.predict(unseen_df, "fitted").first().fitted == pytest.approx(
        20, abs=0.1
    )
