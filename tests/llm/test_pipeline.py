"""Tests for each stage of the corpus pipeline. The spam texts are synthetic."""

import pytest

import corpus_pipeline
from deedbook.llm.queries import BYTE_VOCABULARY
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    vocabulary_path,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples


def write_corpus(spark, corpus_dir, rows, labels):
    vocabulary_path(BYTE_VOCABULARY)
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_filters_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [
        (doc_id, generate_text(doc_id, 120, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 50)
    ]
    spam = [(doc_id, "BUY!!! $$$ " * (doc_id - 90), "en") for doc_id in range(100, 130)]
    numeric = [
        (doc_id, " ".join(str(doc_id * n) for n in range(120)), None)
        for doc_id in range(200, 220)
    ]
    duplicates = [(300, *clean[0][1:]), (301, clean[1][1] + " more", None), clean[2]]
    edge_cases = [(*row, None) for row in make_edge_case_rows(6000)]
    labels = [
        (doc_id, int(not 100 <= doc_id < 130)) for doc_id in range(220) if doc_id % 5
    ]
    docs_df = write_corpus(
        spark, tmp_path, clean + spam + numeric + duplicates + edge_cases, labels
    )
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, df, corpus_dir):
            assert df.columns == docs_df.columns and set(collect_tuples(df)) <= set(
                collect_tuples(docs_df)
            )
            stage_inputs.append(
                sorted(
                    doc_id
                    for (doc_id,) in collect_tuples(
                        df.where("doc_id >= 0 OR doc_id <= -8"), "doc_id"
                    )
                )
            )
            return stage(spark, df, corpus_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert stage_inputs[1:] == [
        sorted(row[0] for row in rows)
        for rows in (clean + numeric + duplicates, clean + duplicates, clean)
    ]
    assert {
        doc_id for (doc_id,) in collect_tuples(pieces_df.where("doc_id >= 0"), "doc_id")
    } == set(range(100))


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_null_corpus_returns_no_sequences(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
