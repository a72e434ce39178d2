"""Build training sequences from raw documents: filter by quality and language, deduplicate, and pack.

Every stage has the signature ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm.language import LanguageIdentifier
from deedbook.llm.near_duplicates import drop_near_duplicates
from deedbook.llm.packing import explode_pieces, pack_documents
from deedbook.llm.quality import QualityClassifier
from deedbook.llm.queries import BYTE_VOCABULARY, MIN_QUALITY, read_table
from deedbook.llm.vocabulary import Vocabulary, tokenizer_file
from deedbook.sources.scratch import materialize

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY``, including those with null or empty text.

    The classifier is trained on the ``labels`` table in ``sf_dir``. Remaining rows, including
    duplicates, are returned unchanged with all their columns.
    """
    classifier = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    scored_df = classifier.score(_wrap_in_struct(docs), text="document.text")
    return scored_df.where(F.col("score") >= MIN_QUALITY).select("document.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where no language reaches ``MIN_LANGUAGE_SCORE``, such as null text or text without letters.

    The identifier is trained on the documents with a non-null ``lang``. Remaining rows, including
    duplicates, are returned unchanged with all their columns.
    """
    identified_df = LanguageIdentifier.fit(docs).identify(
        _wrap_in_struct(docs), text="document.text"
    )
    return identified_df.where(F.col("language.score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with its token ids and position.

    Null or empty text produces only the end-of-text token.
    """
    return explode_pieces(
        pack_documents(docs, Vocabulary(tokenizer_file(BYTE_VOCABULARY)))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Every stage returns an empty DataFrame for empty input.
    """
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that a score column can't overwrite an input column of the same name."""
    return docs.select(F.struct("*").alias("document"))
