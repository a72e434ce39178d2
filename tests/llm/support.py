"""Synthetic corpora and the edge-case rows that every operator must handle."""

import os
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedbook.llm.vocabulary import tokenizer_file
from tests.support import make_df

SYLLABLES = {
    "en": "the and ing er ed th wh ly sh ea".split(),
    "de": "der und sch ung keit ä ü ß pf tz".split(),
    "ru": "про ст ова ние ско ль жи щу ый тя".split(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key row node class digest ids score label count content language spans sketch place copies stream point tie"
    " bytes first shard slot vector places a b word held_out document copy"
).split()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows(long_text_words=60_000):
    """Return rows covering null, empty and very long texts, a duplicate row, an ID with two texts, and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        generate_text("long", long_text_words),
        "x" * 100_000,
        "é🏠\x00\xa0日本語",
    ]
    duplicate_row = (-20, generate_text("repeated", 30))
    return [
        *enumerate(texts, -10),
        duplicate_row,
        duplicate_row,
        (-20, generate_text("other", 30)),
        (None, generate_text("nameless", 30)),
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def vocabulary_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return tokenizer_file(name)


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query)).to_pylist()
