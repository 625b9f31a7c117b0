from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from scoretape import Warehouse
from scoretape.functions.csv_text import CsvDialect
from scoretape.operators.joins import DuplicateKeyError
from scoretape.plans.file_import import import_files
from scoretape.plans.uploads import inspection, load, tolerant
from scoretape.session import scoped_settings
from scoretape.sources.files import read_csv, read_json
from scoretape.sources.uploads import UploadFolder, UploadTable
from scoretape.warehouse import ColumnMismatchError
from tests.awkward import HEADER, make_file_records
from tests.helpers import make_dataset_df, rows, run_sql, write_datasets

# Synthetic test uploads, including malformed ones.
CSV_TEXTS = [
    f"{HEADER}\n1,female,packed,high school,none,absent,72.5,70\n2,male,,high school,none,,60,70",
    "name,score\nx,1",
    " \n",
    f"{HEADER},Gender,MATH_SCORE,gender\n3,male",
]


def make_csv_files_df(spark, texts):
    return make_dataset_df(spark, "student_csv_files", make_file_records(texts))


def write_files(folder, texts):
    for number, text in enumerate(texts):
        path = Path(folder, f"school {number % 3}", f"wyniki końcowe {number}.txt")
        path.parent.mkdir(exist_ok=True)
        path.write_bytes((text or "").encode())
    return str(folder)


def test_csv_load_audits_rejected_input_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        report = load.load_csv(
            UploadTable(make_csv_files_df(spark, CSV_TEXTS)), warehouse, audit=warehouse
        )
        assert report == load.CsvLoadReport(
            loaded_rows=2, rejected_files=3, unparsable_cells=2
        )
        assert rows(warehouse.read(load.LOAD_SUMMARY_TABLE)) == [(2, 3, 2)]
        assert rows(warehouse.read(load.STUDENT_TABLE)) == [
            (1, "female", "packed", "high school", "none", None, None, 70),
            (2, "male", None, "high school", "none", None, 60, 70),
        ]
    rejected = rows(
        warehouse.read(load.REJECTED_FILES_TABLE).select("file_id", "reason")
    )
    assert rejected == [
        (1, "unexpected_header"),
        (2, "no_header"),
        (3, "unexpected_header"),
    ]


def test_csv_load_from_folder_returns_same_report(spark, warehouse, tmp_path):
    report = load.load_csv(
        UploadFolder.at(spark, write_files(tmp_path, CSV_TEXTS)), warehouse
    )
    assert report == load.CsvLoadReport(
        loaded_rows=2, rejected_files=3, unparsable_cells=2
    )
    assert warehouse.tables() == [load.STUDENT_TABLE]


@pytest.mark.parametrize(
    ("query", "files"),
    [
        (load.students_csv_load, "student_csv_files"),
        (load.students_json_load, "student_json_files"),
    ],
)
def test_load_of_files_split_across_partitions_matches_table_source(
    spark, data_dirs, tmp_path, query, files
):
    texts = run_sql(data_dirs["sf0.01"], f"SELECT file_text FROM {files}")[
        0
    ].to_pylist()
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        from_folder = rows(query(spark, write_files(tmp_path, texts)))
    assert max(len(text or "") for text in texts) > 20_000
    assert from_folder == rows(query(spark, data_dirs["sf0.01"]))


@pytest.mark.parametrize(
    "query",
    [
        inspection.csv_header_cleaning,
        inspection.csv_type_inference,
        inspection.csv_upload_audit,
    ],
)
def test_inspection_matches_for_folder_and_table_sources(
    spark, tmp_path_factory, query
):
    folder = write_files(
        tmp_path_factory.mktemp("files"),
        ["\N{BYTE ORDER MARK}" + text for text in CSV_TEXTS],
    )
    table = write_datasets(
        tmp_path_factory.mktemp("table"),
        {"student_csv_files": make_file_records(CSV_TEXTS)},
    )
    from_folder, from_table = (
        rows(query(spark, source).drop("file_id", "school_id"))
        for source in (folder, table)
    )
    assert from_folder == from_table


def test_rejected_file_lists_colliding_column_names(spark, warehouse):
    row_counts = load.load_csv_by_name(
        UploadTable(make_csv_files_df(spark, CSV_TEXTS)), warehouse
    )
    assert row_counts == {load.STUDENT_TABLE: 3, load.COLLIDING_FILES_TABLE: 1}
    [rejected] = warehouse.read(load.COLLIDING_FILES_TABLE).collect()
    assert (rejected.file_id, rejected.colliding_names) == (3, ["gender", "math_score"])


def test_invalid_json_records_are_quarantined_with_raw_text(spark, warehouse):
    # Synthetic lines that are not valid JSON objects.
    bad_lines = [
        "17",
        "[]",
        '{"math score": 1',
        '{"math score": NaN}',
        '{"math score": 1,}',
        '{"math score": 1} x',
    ]
    bad_lines.append('{"student id":1},{"end of text":"!"}] junk')
    load.load_json(
        UploadTable(
            make_csv_files_df(
                spark, ["\n".join([*bad_lines, " ", '{"math score": 5}'])]
            )
        ),
        warehouse,
    )
    assert rows(warehouse.read(load.BAD_LINES_TABLE)) == [
        (0, line) for line in sorted(bad_lines)
    ]
    assert rows(warehouse.read(load.STUDENT_TABLE).select("math_score")) == [(5,)]


def test_duplicate_lookup_key_raises_before_any_write(spark, tmp_path):
    folder = write_files(tmp_path, CSV_TEXTS)
    warehouse = Warehouse.fresh(spark, "report")
    lookup = [("high school", "Łęki", "Dolne", 5000)]
    with pytest.raises(DuplicateKeyError, match="high school"):
        load.build_report_from_uploads(folder, warehouse, lookup * 2)
    assert not warehouse.exists(load.STUDENT_TABLE)
    assert rows(load.build_report_from_uploads(folder, warehouse, lookup)) == [
        ("Dolne", "Łęki", None, 5000.0, 0)
    ]


def test_read_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('math score,"note (free)"\n7,"a ""b"", c"\n')
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("math_score", "int"), ("note__free_", "string")]
    assert rows(inferred_df) == rows(
        read_csv(spark, str(tmp_path), "`math score` bigint, `note (free)` string")
    )
    assert rows(inferred_df) == [(7, 'a "b", c')]


def test_read_json_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"math score": 7, "gender": "male"}\n')
    assert read_json(spark, str(tmp_path)).dtypes == [
        ("gender", "string"),
        ("math_score", "bigint"),
    ]
    assert rows(read_json(spark, str(tmp_path), "`math score` int")) == [(7,)]


def test_importing_malformed_file_leaves_table_unchanged(warehouse, tmp_path):
    (tmp_path / "good.csv").write_text("math score\n7\n")
    (tmp_path / "bad.csv").write_text("math score\n8\n9,10\n")
    assert import_files(
        str(tmp_path / "good.csv"), "csv", warehouse, "scores"
    ).dtypes == [("math_score", "int")]
    with pytest.raises(Exception, match="bad.csv"):
        import_files(str(tmp_path / "bad.csv"), "csv", warehouse, "scores")
    assert rows(warehouse.read("scores")) == [(7,)]


def test_every_file_in_folder_is_loaded_or_rejected(spark, warehouse, tmp_path):
    files = {
        "good.csv": CSV_TEXTS[0],
        "empty.csv": "",
        "_hidden.csv": CSV_TEXTS[0],
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert (
        load.load_csv(
            UploadFolder.at(spark, str(tmp_path)), warehouse, audit=warehouse
        ).loaded_rows
        == 2
    )
    rejected = {
        Path(row.file_name).name: row.reason
        for row in warehouse.read(load.REJECTED_FILES_TABLE).collect()
    }
    assert rejected == {"empty.csv": "no_header", "_hidden.csv": "hidden_name"}
    assert inspection.csv_upload_audit(spark, str(tmp_path)).count() == 3


def test_csv_parsing_is_independent_of_line_length_and_source(spark, tmp_path):
    lines = ['1,a""b,"open,x,y,1,2,3', '2,"a""b" c,"\0",\r,y,1,2,3']
    texts = [
        "\n".join([HEADER, *(line + ",surplus" * extra_cells for line in lines)])
        for extra_cells in (0, 30_000)
    ]
    sources = UploadTable(make_csv_files_df(spark, texts)), UploadFolder.at(
        spark, write_files(tmp_path, texts)
    )
    from_table, from_folder = (
        rows(source.read_csv(load.STUDENT_SCHEMA).cells.drop("file_id"))
        for source in sources
    )
    assert (
        from_table == from_folder
        and len(from_table) == 4
        and from_table[::2] == from_table[1::2]
    )


def test_failed_or_empty_load_preserves_existing_rows(spark, warehouse):
    files_df = make_csv_files_df(spark, [CSV_TEXTS[0]] * 20).repartition(4)
    failing_col = when(col("file_id") == 19, raise_error("made-up fault")).otherwise(
        col("file_text")
    )
    batches = [
        files_df.filter("file_id = 0"),
        files_df.withColumn("file_text", failing_col),
        make_csv_files_df(spark, CSV_TEXTS[1:]),
        files_df,
    ]
    outcomes = rows(
        load.reload_sequentially(list(map(UploadTable, batches)), warehouse)
    )
    assert [outcome[1:3] for outcome in outcomes] == [
        (True, 2),
        (False, 2),
        (False, 2),
        (True, 40),
    ]
    assert (
        outcomes[1][4].startswith("broke off")
        and outcomes[2][4] == "no rows to load; 3 files were rejected"
    )


def test_permissive_import_matches_hand_computed_results(warehouse, tmp_path):
    folder = write_files(
        tmp_path,
        [
            "A b;_line_no\n1;'x;y'\n\n2\n",
            "c;a B\r\n1.5;3;surplus",
            "a;A\n1;2",
            "a;\n1",
            "",
        ],
    )
    report = tolerant.import_csv_permissive(
        folder, warehouse, "imported", CsvDialect(sep=";", quote="'")
    )
    assert report == tolerant.ImportReport(
        loaded_rows=3, short_lines=1, long_lines=1, rejected_files=3
    )
    imported_df = warehouse.read("imported").drop("__file_id", "__file_name")
    assert imported_df.dtypes[2:] == [
        ("_line_no", "string"),
        ("a_b", "int"),
        ("c", "double"),
    ]
    assert rows(imported_df) == [
        (1, "full", "x;y", 1, None),
        (1, "long", None, 3, 1.5),
        (2, "short", None, 2, None),
    ]
    reasons = rows(warehouse.read("imported_rejected_files").select("reason"))
    assert reasons == [("empty_name",), ("no_header",), ("repeated_name",)]
    with pytest.raises(ColumnMismatchError):
        tolerant.import_csv_permissive(folder, warehouse, "imported")


def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    folder = write_files(
        tmp_path,
        ["\n" * 9_000 + "number\n" + "".join(f"{i}\n \n" for i in range(1, 5_001))],
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        uploads = UploadFolder.at(spark, folder)
        assert uploads.lines().select(spark_partition_id()).distinct().count() > 5
        assert rows(uploads.data_lines().select("line_no", "line")) == [
            (i, str(i)) for i in range(1, 5_001)
        ]


def test_date_and_timestamp_inference_ignores_session_time_zone(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "at,day,id,note\n2024-03-31T02:30:00.000001,2024-01-02,5000000000,2024-13-45\n"
    )
    (tmp_path / "a.json").write_text(
        '{"at": "2024-03-31T02:30:00.000001", "day": "2024-01-02", "id": 5000000000, "note": "2024-13-45"}'
    )
    expected = [
        (
            datetime(2024, 3, 31, 2, 30, 0, 1),
            date(2024, 1, 2),
            5_000_000_000,
            "2024-13-45",
        )
    ]
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Europe/Warsaw"}):
        assert (
            rows(read_csv(spark, f"{tmp_path}/a.csv"))
            == rows(read_json(spark, f"{tmp_path}/a.json"))
            == expected
        )
