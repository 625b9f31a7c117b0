"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa

from scoretape.sources.literals import create_literal_df
from tests.helpers import rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "input_row words n_words kept rejected_by score passages shard hash size slot bucket copy rate draw shuffle_key "
    "version removed_spans removed_bytes ids block component component_id fingerprint label position part verdict"
).split() + ["a.b c"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "two  words\n",
    "ŻÓŁW żółw 😀 a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c\x1fd\x85e",
    "nul\0inside nul\0",
    "x" * 5_000,
    "x" * 4_999 + "y",
    "a a a a a a a a a",
]


def make_random_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def documents(spark, texts):
    return create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_colliding_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def assert_input_columns_preserved(result_df, replaced_cols):
    """Assert that each colliding column appears once and is unchanged, unless listed in `replaced_cols`."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {name for name in COLLIDING_COLUMN_NAMES if row[name] != "own"} == set(
        replaced_cols
    ) & set(COLLIDING_COLUMN_NAMES)


def run_sql(data_dir, sql):
    with duckdb.connect() as db:
        for name in ("documents", "labels", "conversations", "embeddings"):
            db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(db.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        zip(*expected.to_pydict().values())
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def collect_by_doc_id(df, column):
    return dict(rows(df.select("doc_id", column)))
