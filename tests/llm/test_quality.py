"""Tests for the quality classifier. The spam texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedbook.llm import random_indexing
from deedbook.llm.learning import bounded_sample
from deedbook.llm.quality import Network, QualityClassifier, fit_temperature
from deedbook.llm.queries import in_fold, quality_scores, read_table
from deedbook.llm.random_indexing import WordVectors, add_contexts
from deedbook.llm.texts import Words
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples


def contexts(*texts):
    context_vectors = np.zeros((512, 16), np.int64)
    add_contexts(context_vectors, Words.split(pa.array(texts)))
    return context_vectors


def test_context_vectors_sum_adjacent_words_within_each_text():
    assert contexts("a b").any() and not contexts("a", "b", "").any()
    assert (
        contexts(" a b\nc ", "d a")
        == contexts("a b") + contexts("b c") + contexts("a d")
    ).all()


def test_context_vectors_are_aggregated_across_partitions(spark):
    texts = [generate_text(seed, 50) for seed in range(40)]
    vectors = WordVectors.learn(
        make_documents_df(spark, enumerate(texts)).repartition(5),
        rows=512,
        dimensions=16,
    )
    expected = contexts(*texts)
    assert vectors.contexts * np.linalg.norm(
        expected, axis=1, keepdims=True
    ) == pytest.approx(expected, abs=1e-4)


def test_chunked_pooling_matches_single_pass(monkeypatch):
    vectors = WordVectors(np.zeros((64, 16), np.float32))
    texts = pa.array([generate_text(1, 101)])
    expected = vectors.pool(texts)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 10)
    assert vectors.pool(texts) == pytest.approx(expected, abs=1e-6)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).uniform(-1, 1, (3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = Network.fit(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_tuples(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), 100, "id")
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100


def test_scores_all_rows_including_edge_cases(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60) if doc_id % 3 else "BUY!!! $$$ " * (doc_id + 5),
        )
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    labels_df = with_clashing_columns(
        make_df(spark, "doc_id long, quality int", labels)
    )
    scores = collect_tuples(
        QualityClassifier.fit(docs_df, labels_df).score(docs_df), "doc_id", "score"
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in rows + make_edge_case_rows()
    ]
    assert all((score > 0.5) == (doc_id % 3 > 0) for doc_id, score in scores[60:90])
    assert [score for _, score in scores[90:93]] == [0, 0, 0] and all(
        0 < score < 1 for _, score in scores[93:]
    )

    untrained = QualityClassifier.fit(docs_df.limit(0), labels_df.limit(0))
    assert set(collect_tuples(untrained.score(docs_df), "score")) == {(0,), (0.5,)}
    assert collect_tuples(untrained.score(docs_df.limit(0))) == []


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample, tmp_path):
    labels_df = read_table(spark, sample, "labels")
    scores = collect_tuples(quality_scores(spark, sample))
    true_labels = dict(collect_tuples(labels_df, "doc_id", "quality"))
    correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert len(correct) > 50 and np.mean(correct) >= 0.97

    flipped_label = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_df = read_table(spark, sample, "documents").select("doc_id", "text")
    text_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = dict(
        collect_tuples(quality_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        {doc_id: score for doc_id, _, score, _ in scores}, abs=1e-6
    )
