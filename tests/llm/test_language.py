"""Test language identification on synthetic languages and held-out sample documents."""

import numpy as np
import pytest

from deedbook.llm.language import LanguageIdentifier
from deedbook.llm.queries import language_predictions, read_table
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples


def make_labelled_df(spark, rows):
    return with_clashing_columns(make_df(spark, "text string, lang string", rows))


def identify_languages(identifier, docs_df):
    return collect_tuples(identifier.identify(docs_df).select("language.*"))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 80, lang), lang)
        for lang, count in zip(SYLLABLES, (600, 30, 30))
        for seed in range(count)
    ]
    edge_case_rows = [
        (None, "en"),
        ("", "de"),
        ("123", "digits"),
        ("unlabelled", None),
        *rows[:1] * 300,
    ]
    return LanguageIdentifier.fit(
        make_labelled_df(spark, rows + edge_case_rows), max_examples=150, steps=120
    )


def test_identifies_all_languages_despite_class_imbalance(spark, identifier):
    expected = [*SYLLABLES] * 20
    predictions = identify_languages(
        identifier,
        make_documents_df(
            spark,
            [(0, generate_text(-n, 15, lang)) for n, lang in enumerate(expected, 999)],
        ),
    )
    assert identifier.languages == sorted(SYLLABLES)
    assert [lang for lang, _ in predictions] == expected and min(
        score for _, score in predictions
    ) > 0.8


def test_mixed_language_text_gets_majority_language_and_span_labels(spark, identifier):
    english_text = generate_text(1, 2000, "en") + " "
    german_text = generate_text(2, 4000, "de")
    mixed_df = make_documents_df(spark, [(1, english_text + german_text), (2, None)])
    num_bytes = len((english_text + german_text).encode())
    assert identify_languages(identifier, mixed_df)[0] == (
        "de",
        pytest.approx(1 - len(english_text) / num_bytes, abs=0.03),
    )

    (spans,), (null_text_spans,) = collect_tuples(
        identifier.label_spans(mixed_df), "spans"
    )
    labels = [span["lang"] for span in spans for _ in range(span["start"], span["end"])]
    assert null_text_spans == [] and len(labels) == num_bytes
    assert (
        np.mean(
            np.array(labels)
            == np.where(np.arange(num_bytes) < len(english_text), "en", "de")
        )
        > 0.98
    )


def test_edge_case_rows_get_a_language_or_undetermined(spark, identifier):
    predictions = identify_languages(
        identifier, make_documents_df(spark, [(0, "12 + 3 🏠"), *make_edge_case_rows()])
    )
    assert (
        len(predictions) == len(make_edge_case_rows()) + 1
        and predictions[:4] == [("und", 0)] * 4
        and predictions[4][0] == "en"
    )
    assert all(
        lang in SYLLABLES and 1 / 3 <= score <= 1 for lang, score in predictions[4:]
    )
    assert identify_languages(identifier, make_documents_df(spark, [])) == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("a", "only")], ("only", 1))]
)
def test_fits_with_fewer_than_two_languages(spark, rows, expected):
    assert identify_languages(
        LanguageIdentifier.fit(make_labelled_df(spark, rows)),
        make_documents_df(spark, [(1, "text")]),
    ) == [expected]


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample):
    true_labels = dict(
        collect_tuples(read_table(spark, sample, "documents"), "doc_id", "lang")
    )
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, _ in collect_tuples(
            language_predictions(spark, sample)
        )
        if held_out
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98
