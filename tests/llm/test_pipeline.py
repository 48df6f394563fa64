"""End-to-end tests for the corpus pipeline, and parity tests for queries with a SQL equivalent."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarn.llm import equivalent_sql, queries
from tarn.llm.corpus import SCHEMAS, read_table
from tarn.sources.files import create_dataframe
from tarn.workspace import materialize_to_parquet
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    index_by_id,
    replace_words,
    random_words,
)


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_dataframe(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, definition, tmp_path):
    texts = {n: " ".join(random_words(n, 150)) for n in range(40)}
    # Synthetic low-quality text, duplicates, benchmark contamination and an email address.
    texts |= {n: "!! ".join(random_words(n, 80)).upper() for n in range(40, 60)}
    texts |= {60: texts[1], 61: " ".join(replace_words(random_words(2, 150), [75]))}
    texts |= {
        62: " ".join(random_words(62, 99) + random_words(500, 20)),
        63: texts[3][:200] + " ann@host.example",
    }
    texts |= {64: None, 65: " ".join(random_words(65, 30_000))}
    rows = [
        (n, text, None, None, None)
        for n, text in [*texts.items(), (5, texts[5]), (None, "no id")]
    ]
    labels = [(n, int(not 40 <= n < 60), None) for n in range(5, 55)]
    benchmark = [(1, " ".join(random_words(500, 20)))]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, labels=labels, benchmark=benchmark
    )

    docs_df = read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(1))
    )
    input_dtypes, expected_ids = docs_df.dtypes, texts.keys() - {64}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 60), [60, 61], [62], [], []]
    ):
        docs_df, expected_ids = materialize_to_parquet(
            stage(spark, docs_df, data_dir), name
        ), expected_ids - set(dropped_ids)
        assert index_by_id(docs_df).keys() - {64} == expected_ids
        assert name == "tokens" or docs_df.dtypes == input_dtypes
    rows_by_id = index_by_id(docs_df)
    assert rows_by_id[63].text.endswith(" <EMAIL>") and rows_by_id[63].n_tokens == len(
        rows_by_id[63].ids
    )
    assert all(rows_by_id[n].text == texts[n] for n in expected_ids - {63})


def test_empty_corpus_produces_empty_output(spark, definition, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, equivalent_sql.JACCARD_COMPONENTS_SQL),
        (queries.exact_top_k, equivalent_sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["jaccard_join", "exact_top_k"],
)
def test_queries_match_equivalent_sql(spark, medium_data, query, sql):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
    expected = conn.sql(sql)
    actual_df = query(spark, medium_data)
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())
