"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.llm import quality, queries
from tarn.llm.corpus import read_table
from tarn.sources.files import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    random_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_updates_match_hand_computed_values():
    optimiser = quality.Ftrl(alpha=1, beta=1, l1=0.2, l2=0.5)
    state = np.zeros((2, 3))
    optimiser.learn(state, np.array([0, 2]), np.array([1.0, 0.2]), 1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert optimiser.weights(state) == pytest.approx([0.15, 0, 0])
    optimiser.learn(state, np.array([0]), np.array([1.0]), 0)
    assert state[:, 0] == pytest.approx([0.002323, 0.538831], abs=1e-6)


def test_high_accuracy_on_held_out_documents(spark, medium_data):
    scores_df = queries.quality_scores(spark, medium_data).where("held_out")
    labeled_df = scores_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracy, positive_rate = labeled_df.agg(
        F.avg(is_correct), F.avg("quality")
    ).first()
    assert accuracy > max(0.93, positive_rate)


def test_sharded_training_detects_low_quality_text_with_unseen_words(spark):
    # Synthetic low-quality data: every third text is uppercase with exclamation marks.
    texts = {
        n: (
            " ".join(random_words(n, 40))
            if n % 3
            else "!! ".join(random_words(n, 40)).upper()
        )
        for n in range(150)
    }
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
        (1, 1),
    ]
    weights = quality.train(
        make_documents_df(spark, texts),
        create_dataframe(spark, labels, LABEL_SCHEMA),
        shard_examples=40,
    )
    filtered_df = quality.drop_low_quality(make_documents_df(spark, texts), weights)
    assert index_by_id(filtered_df).keys() == {n for n in texts if n % 3}
    assert filtered_df.columns == make_documents_df(spark, texts).columns

    null_id_df = make_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    edge_case_rows = quality.score(null_id_df, weights).collect()
    assert len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )


def test_empty_labels_give_neutral_scores_and_drop_no_rows(spark):
    docs_df = make_documents_df(spark, {1: "text", 2: None})
    weights = quality.train(docs_df, create_dataframe(spark, [], LABEL_SCHEMA))
    assert {row.score for row in quality.score(docs_df, weights).collect()} == {0.5}
    assert quality.drop_low_quality(docs_df, weights).count() == 2
    assert quality.score(make_documents_df(spark, {}), weights).isEmpty()
