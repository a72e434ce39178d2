"""Jobs that run each operator with production settings. Call as ``job(spark, folder)`` on a folder of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm.bpe import decode_documents, encode_documents
from deedbook.llm.extraction import extract_main_text, label_by_markup, learn_weights
from deedbook.llm.language import LanguageIdentifier
from deedbook.llm.lm_scoring import score_documents
from deedbook.llm.near_duplicates import find_duplicate_clusters
from deedbook.llm.neighbours import CurveIndex
from deedbook.llm.packing import explode_pieces, pack_documents
from deedbook.llm.quality import QualityClassifier
from deedbook.llm.sharding import assign_shards
from deedbook.llm.top_k import quantize, top_k
from deedbook.llm.vectors import select_valid_vectors
from deedbook.llm.vocabulary import Vocabulary, tokenizer_file
from deedbook.sources.scratch import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
MIN_QUALITY = 0.7
SHARDS = 8
NEIGHBOURS, QUERY_STRIDE = 20, 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``pages``, ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``. Folds are assigned by the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using weights trained on pages with article markup."""
    pages = read_table(spark, folder, "pages")
    extracted_df = extract_main_text(pages, learn_weights(label_by_markup(pages)))
    return extracted_df.select(
        "page_id",
        "url",
        "content.text",
        F.length("content.text").cast("long").alias("n_chars"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    scored_df = QualityClassifier.fit(
        docs, read_table(spark, folder, "labels").where(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and attention models, with a 20% holdout."""
    docs = read_table(spark, folder, "documents")
    return score_documents(
        docs, ~in_fold(1, 5), Vocabulary(tokenizer_file(WORD_VOCABULARY))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    sequences = pack_documents(
        read_table(spark, folder, "documents"),
        Vocabulary(tokenizer_file(BYTE_VOCABULARY)),
    )
    ids_crc32 = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size.

    The k-d tree splits on length, line count and bytes per character. All three are derived from the
    text, so identical texts share a shard unless keeping them together would skew the shard sizes.
    """
    text = F.coalesce("text", F.lit(""))
    num_bytes = F.octet_length(text).cast("long") + 1
    num_chars = F.length(text) + 1
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        num_bytes.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.log(num_chars).alias("length"),
        F.log1p(F.regexp_count(text, F.lit("\n"))).alias("lines"),
        (num_bytes / num_chars).alias("bytes_per_char"),
    )
    sharded_df = assign_shards(
        metadata_df,
        ["length", "lines", "bytes_per_char"],
        shards=SHARDS,
        group="text_crc32",
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum document id."""
    return find_duplicate_clusters(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary(tokenizer_file(WORD_VOCABULARY))
    decoded_df = decode_documents(
        encode_documents(read_table(spark, folder, "documents"), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 20 other embeddings by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors = materialize(
        quantize(select_valid_vectors(read_table(spark, folder, "embeddings")), 64)
    )
    return top_k(
        vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding, with windows calibrated to 97% recall."""
    index = CurveIndex.build(
        select_valid_vectors(read_table(spark, folder, "embeddings"))
    )
    return index.search(F.col("vec_id") % QUERY_STRIDE == 0, NEIGHBOURS)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions_df = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    lang_pred = F.col("language.lang").alias("lang_pred")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "language.score"
    )
