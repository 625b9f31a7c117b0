import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit

from scoretape.llm import queries
from scoretape.llm.mixing import mix_sources, poisson_quantile, build_poisson_tables
from scoretape.session import scoped_settings
from scoretape.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, rows
from tests.llm import corpus

SOURCED_DOCUMENT_SCHEMA = f"{corpus.DOCUMENT_SCHEMA}, source string"


@pytest.fixture
def docs(spark):
    sources = ["web"] * 9_000 + ["books"] * 1_000 + [None] * 250 + [""] * 250
    return create_literal_df(
        spark,
        [(doc_id, "made up", source) for doc_id, source in enumerate(sources)],
        SOURCED_DOCUMENT_SCHEMA,
    )


def poisson_pmf(count, rate):
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


def test_poisson_quantile_matches_cumulative_pmf(spark):
    def reference_quantile(rate, uniform):
        count, cdf = 0, poisson_pmf(0, rate)
        while cdf <= uniform:
            count += 1
            cdf += poisson_pmf(count, rate)
        return count

    rates = [1e-9, 0.3, 1.0, 7.5, 900.0, 20_000.0]
    uniforms = [1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999]
    tables_df = build_poisson_tables(
        create_literal_df(
            spark, [(str(rate), rate) for rate in rates], "source string, rate double"
        )
    )
    actual_df = tables_df.withColumn("u", explode(lit(uniforms))).select(
        "rate", "u", poisson_quantile(col("u"))
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (rate, u, reference_quantile(rate, u)) for rate in rates for u in uniforms
    ]


def test_poisson_sampling_matches_source_weights(docs):
    mixed_rows = mix_sources(
        docs, {"web": 5, "books": 3, None: 2, "absent": 9}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 10_500, "books": 6_300, None: 4_200}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == "web")
    expected = {
        count: 9_000 * poisson_pmf(count, 10_500 / 9_000) for count in (1, 2, 3)
    }
    assert {
        count: Counter(copy_counts.values())[count] for count in expected
    } == pytest.approx(expected, rel=0.1)
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)


def test_default_weights_scale_with_square_root_of_source_size(docs):
    rates = dict(mix_sources(docs).select("source", "rate").distinct().collect())
    assert (
        rates["books"] / rates["web"] == pytest.approx(3) and rates[None] == rates[""]
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, docs):
    mixed_df = mix_sources(docs)
    mixed_rows = mixed_df.collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert (
        sum(
            row.doc_id == next_row.doc_id
            for row, next_row in zip(mixed_rows, mixed_rows[1:])
        )
        < 10
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(docs.repartition(5)).collect() == mixed_rows
    assert mix_sources(docs, seed=1).collect() != mixed_rows
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_handles_edge_case_inputs(spark):
    assert (
        mix_sources(create_literal_df(spark, [], SOURCED_DOCUMENT_SCHEMA)).collect()
        == []
    )
    entries = [
        (None, None, None),
        (1, "", None),
        (1, "", None),
        (2, "x" * 1_000_000, None),
    ]
    mixed_df = mix_sources(
        corpus.with_colliding_columns(
            create_literal_df(spark, entries, SOURCED_DOCUMENT_SCHEMA)
        ),
        epochs=12,
    )
    copy_counts = dict(rows(mixed_df.groupBy("doc_id").count()))
    assert copy_counts.keys() == {None, 1, 2} and copy_counts[1] % 2 == 0
    corpus.assert_input_columns_preserved(mixed_df, ["rate", "copy", "shuffle_key"])
    assert (
        mix_sources(
            create_literal_df(spark, entries, SOURCED_DOCUMENT_SCHEMA), weights={}
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(mixed_df, {"web": -1})


def test_query_samples_about_one_epoch(spark, data_dirs):
    assert queries.source_mixture(spark, data_dirs["sf0.01"]).count() == pytest.approx(
        1_000, rel=0.15
    )
