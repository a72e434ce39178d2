"""Test language-model scores against SQL and Python reference implementations, and on held-out texts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedbook.definitions import get_definition
from deedbook.llm.lm_scoring import Alphabet, score_documents
from deedbook.llm.queries import WORD_VOCABULARY, language_model_scores
from deedbook.llm.vocabulary import Vocabulary
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    vocabulary_path,
)
from tests.support import assert_same_rows, records, collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_path(WORD_VOCABULARY))


def test_scores_all_rows_and_ranks_in_distribution_text_higher(spark, vocabulary):
    words = generate_text("held out", 300).split()
    rng = random.Random(1)
    # The second synthetic text is the first with the letters of each word shuffled.
    held_out = [
        (1000, " ".join(words)),
        (1001, " ".join("".join(rng.sample(word, len(word))) for word in words)),
    ]
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 200).title()) for doc_id in range(50)),
        *held_out,
        (1002, "É\x0bA\x1fb"),
    ]
    options = {"tokens_per_replica": 20_000, "max_frequent_words": 50}
    scored_rows = collect_tuples(
        score_documents(
            make_documents_df(spark, rows),
            F.col("doc_id") < 1000,
            vocabulary,
            **options,
        )
    )

    tokenized_docs = [
        (
            doc_id,
            doc_id is None or doc_id >= 1000,
            [*(text or "").encode().lower().split(), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, is_held_out, tokens in tokenized_docs
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            round(
                sum(
                    log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                    for token in tokens
                ),
                3,
            ),
        )
        for doc_id, is_held_out, tokens in tokenized_docs
    ]
    assert Counter((row[:5], round(row[5], 3)) for row in scored_rows) == Counter(
        expected
    )
    scores = {row[0]: row[6] for row in scored_rows}
    assert (
        all(-np.inf < score < 0 for score in scores.values())
        and scores[1000] > 0.6 * scores[1001]
    )


def test_training_scores_are_independent_of_held_out_text_and_partitioning(
    spark, vocabulary
):
    def compute_training_scores(held_out_text, num_partitions):
        docs_df = make_documents_df(
            spark,
            [
                *((doc_id, generate_text(doc_id, 80)) for doc_id in range(30)),
                (99, held_out_text),
            ],
        )
        scored_df = score_documents(
            docs_df.repartition(num_partitions),
            F.col("doc_id") < 99,
            vocabulary,
            tokens_per_replica=999,
        )
        return dict(collect_tuples(scored_df.where("doc_id < 99"), "doc_id", "score"))

    assert compute_training_scores("one text", 1) == pytest.approx(
        compute_training_scores(generate_text(1, 900, "de"), 4), rel=1e-6
    )


def test_handles_empty_training_set_and_empty_input(spark, vocabulary):
    ((*counts, base_score, score),) = collect_tuples(
        score_documents(
            make_documents_df(spark, [(1, "a b")]), F.lit(False), vocabulary
        )
    )
    assert (counts, base_score) == ([1, True, 3, 0, 0], pytest.approx(0))
    assert score == pytest.approx(-3 * log10(vocabulary.size), rel=0.05)
    assert (
        collect_tuples(
            score_documents(make_documents_df(spark, []), F.lit(True), vocabulary)
        )
        == []
    )


def test_subword_probabilities_sum_to_one_per_symbol():
    alphabet = Alphabet.from_counts(np.random.default_rng(1).poisson(2, 9000), texts=5)
    assert np.bincount(alphabet.symbol_of_id, 10**alphabet.log10_share_of_id)[
        1:
    ] == pytest.approx(1)


@pytest.mark.usefixtures("vocabulary")
def test_baseline_scores_match_reference_sql(spark, sample):
    expected = run_corpus_sql(sample, get_definition("word_frequency_scores"))
    assert_same_rows(
        records(language_model_scores(spark, sample).drop("score")), expected
    )


@pytest.mark.usefixtures("vocabulary")
def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, large_sample):
    held_out_df = language_model_scores(spark, large_sample).where("held_out")
    model_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert model_score > baseline_score
