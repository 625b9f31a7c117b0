from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from scoretape import Warehouse, session
from scoretape.operators.sql_script import run_script, split_statements
from scoretape.plans.table_check import check_table, table_check_sql
from scoretape.sources.datasets import read_dataset
from scoretape.warehouse import ColumnMismatchError, EmptyResultError, MissingTableError
from tests.helpers import get_physical_plan, rows


def test_overwrite_replaces_rows_and_returns_row_count(spark, warehouse):
    assert warehouse.overwrite("numbers", spark.range(5)) == 5
    assert warehouse.overwrite("numbers", spark.range(2)) == 2
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]
    assert spark.catalog.getTable(warehouse.qualified("numbers")).tableType == "MANAGED"
    assert warehouse.overwrite("numbers", spark.range(0)) == 0
    assert rows(warehouse.read("numbers")) == []


def test_rejected_overwrites_leave_table_unchanged(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(2))
    with pytest.raises(EmptyResultError):
        warehouse.refresh("numbers", spark.range(0))
    for mismatched_df in (
        spark.range(3).toDF("other"),
        spark.range(3).select(col("id").cast("string")),
    ):
        with pytest.raises(ColumnMismatchError):
            warehouse.overwrite("numbers", mismatched_df)
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]


@pytest.mark.parametrize("write", [Warehouse.overwrite, Warehouse.refresh])
@pytest.mark.parametrize("made_elsewhere", [False, True])
def test_write_is_atomic_and_can_read_from_target_table(
    spark, warehouse, write, made_elsewhere
):
    warehouse.create_schema()
    if made_elsewhere:
        spark.range(1).write.saveAsTable(warehouse.qualified("numbers"))
    write(warehouse, "numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up fault"):
        write(
            warehouse,
            "numbers",
            spark.range(9).filter(assert_true(col("id") < 8, "made-up fault").isNull()),
        )
    assert rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    assert write(warehouse, "numbers", warehouse.read("numbers").filter("id > 0")) == 2
    assert rows(warehouse.read("numbers")) == [(1,), (2,)]


def test_refresh_evaluates_input_once(spark, warehouse, tmp_path):
    def record_evaluation(batches):
        (tmp_path / str(len(list(tmp_path.iterdir())))).touch()
        yield from batches

    for run_count in (1, 2):
        warehouse.refresh(
            "numbers", spark.range(0, 3, 1, 1).mapInArrow(record_evaluation, "id long")
        )
        assert len(list(tmp_path.iterdir())) == run_count


def test_refresh_applies_schema_change_when_allowed(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(1).selectExpr("int(id) AS id"))
    warehouse.refresh(
        "numbers", spark.range(2**40, 2**40 + 1), allow_changed_columns=True
    )
    assert rows(warehouse.read("numbers")) == [(2**40,)]


def test_recover_tables_skips_uncommitted_writes_and_dropped_tables(spark, warehouse):
    for size in (1, 2, 3):
        warehouse.overwrite_all(
            {"kept": spark.range(size), "dropped": spark.range(size)}
        )
    with pytest.raises(EmptyResultError):
        warehouse.refresh("kept", spark.range(0))
    spark.sql(f"DROP TABLE {warehouse.qualified('dropped')}")
    restarted = replace(warehouse, schema=f"{warehouse.schema}_restarted")
    restarted.recover_tables()
    assert rows(restarted.row_counts()) == [("kept", 3)]
    assert spark.catalog.getTable(restarted.qualified("kept")).tableType == "MANAGED"


def test_replace_partitions_preserves_other_partitions_and_can_read_from_target(
    spark, warehouse
):
    warehouse.replace_partitions(
        "numbers", spark.range(4).withColumn("part", col("id") % 2), "part"
    )
    odd_df = warehouse.read("numbers").filter("part = 1")
    warehouse.replace_partitions(
        "numbers", odd_df.withColumn("id", col("id") * 10), "part"
    )
    assert rows(warehouse.read("numbers")) == [(0, 0), (2, 0), (10, 1), (30, 1)]


def test_replace_partitions_preserves_other_partitions_of_externally_created_table(
    spark, warehouse
):
    warehouse.create_schema()
    spark.range(2).withColumn("part", col("id")).write.saveAsTable(
        warehouse.qualified("numbers"), partitionBy="part"
    )
    assert (
        warehouse.replace_partitions(
            "numbers", spark.range(7, 8).withColumn("part", col("id") - 6), "part"
        )
        == 1
    )
    assert rows(warehouse.read("numbers")) == [(0, 0), (7, 1)]


def test_table_listing_excludes_temp_views(spark, warehouse):
    spark.range(1).createOrReplaceTempView("passing_view")
    warehouse.create_schema()
    warehouse.create_schema()
    assert warehouse.schema in warehouse.schemas()
    assert warehouse.overwrite_all({"a": spark.range(1), "b": spark.range(3)}) == {
        "a": 1,
        "b": 3,
    }
    assert rows(warehouse.row_counts()) == [("a", 1), ("b", 3)]
    with pytest.raises(MissingTableError):
        warehouse.require_listed("passing_view")


def test_supports_catalog_qualified_schema_and_custom_table_format(spark, warehouse):
    orc_warehouse = replace(
        warehouse, schema=f"spark_catalog.{warehouse.schema}", table_format="orc"
    )
    orc_warehouse.overwrite("numbers", spark.range(2))
    assert warehouse.schema in orc_warehouse.schemas()
    assert check_table(orc_warehouse, "numbers").count() == 2
    assert all(
        file.endswith(".orc") for file in orc_warehouse.read("numbers").inputFiles()
    )


def test_write_recovers_tables_missing_from_catalog(spark, warehouse):
    warehouse.overwrite("whole", spark.range(5))
    warehouse.replace_partitions(
        "parted", spark.range(2).withColumn("part", col("id")), "part"
    )

    after_restart = replace(
        Warehouse.fresh(spark, "restarted"), location=warehouse.location
    )
    with pytest.raises(ColumnMismatchError):
        after_restart.overwrite("whole", spark.range(1).toDF("other"))
    after_restart.overwrite("whole", spark.range(1))
    after_restart.replace_partitions(
        "parted", spark.range(7, 8).withColumn("part", col("id") - 6), "part"
    )
    assert rows(after_restart.read("whole")) == [(0,)]
    assert rows(after_restart.read("parted")) == [(0, 0), (7, 1)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_deletes_its_files_on_exit(spark):
    materialized_df = session.materialize(spark.range(2))
    with session.ScratchSpace(spark) as scratch:
        files = [
            Path(urlparse(file).path)
            for file in scratch.store(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 2


def test_join_does_not_shuffle_bucketed_side(spark):
    with session.ScratchSpace(spark) as scratch:
        joined_df = scratch.store_bucketed(spark.range(20), "id", 8).join(
            spark.range(5, 50).hint("merge"), "id"
        )
        assert len(joined_df.collect()) == 15
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("bucketed_")
    ]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_local_temp_dir_raises_for_cluster_master(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session._get_local_temp_dir(master)


def test_scoped_settings_are_restored_on_exit(spark):
    with session.scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.scoretape.made_up": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.scoretape.made_up", None) is None


def test_split_statements_ignores_semicolons_in_quotes_and_comments(spark):
    script = "SELECT ';', 'it\\'s;' AS `a;b`; -- it's a remark; no more\n SELECT /* ; */ :n;; -- the end"
    assert len(split_statements(script)) == 2
    assert [rows(result) for result in run_script(spark, script, {"n": 7})] == [
        [(";", "it's;")],
        [(7,)],
    ]


@pytest.mark.parametrize(
    ("data", "expected_rows"), [("sf0.001", 10), ("awkward", 10), ("empty", 0)]
)
def test_table_check_previews_stored_rows(spark, data_dirs, data, expected_rows):
    preview_df = table_check_sql(spark, data_dirs[data])
    assert preview_df.count() == expected_rows
    assert preview_df.exceptAll(
        read_dataset(spark, data_dirs[data], "student_results")
    ).isEmpty()


def test_table_check_raises_for_missing_table(warehouse):
    warehouse.create_schema()
    with pytest.raises(MissingTableError):
        check_table(warehouse, "absent")
