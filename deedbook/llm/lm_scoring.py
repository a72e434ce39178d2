"""Score documents with a self-attention model over subword ids, trained on the corpus itself.

Training uses parallel stochastic gradient descent (Zinkevich et al., 2010). The training documents are
hash-partitioned into shards, and a short warm-up on one shard provides shared initial weights. Each replica
then trains for one epoch on its own shard and the weights are averaged, so every training token is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.attention import BOUNDARY, AttentionModel, Windows
from deedbook.llm.learning import TABLE_BLOCK_SCHEMA, sum_tables, table_to_blocks
from deedbook.llm.ragged import Ragged
from deedbook.llm.texts import (
    map_text_batches,
    row_slices,
    to_struct_array,
    sanitize_text,
)
from deedbook.llm.unigrams import PARTIAL_SCORE_SCHEMA, WordCounts, lowercase_words
from deedbook.llm.vocabulary import Vocabulary
from deedbook.sources.scratch import materialize

_RARE, _SYMBOLS = BOUNDARY + 1, 4096
_WARM_UP_STEPS = 1000
# Weights are quantized to multiples of this value before averaging, so summation order doesn't affect the result.
_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class Alphabet:
    """Mapping from subword ids to model symbols.

    Each frequent subword has its own symbol. The rest share one, whose probability is split by their counts.
    """

    symbol_of_id: np.ndarray
    log10_share_of_id: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_counts(cls, id_counts: np.ndarray, texts: int) -> "Alphabet":
        frequent_ids = np.argsort(-id_counts, kind="stable")[
            : min(_SYMBOLS - _RARE - 1, np.count_nonzero(id_counts))
        ]
        symbols = np.full(len(id_counts), _RARE, np.uint16)
        symbols[frequent_ids] = _RARE + 1 + np.arange(len(frequent_ids))
        symbol_counts = np.bincount(symbols, id_counts + 0.5)
        symbol_counts[BOUNDARY] = texts
        return cls(
            symbols, np.log10((id_counts + 0.5) / symbol_counts[symbols]), symbol_counts
        )

    def spell(self, ids: Ragged) -> Ragged:
        return ids.holding(self.symbol_of_id.take(ids.values))

    def log10_probabilities(self, model: AttentionModel, ids: Ragged) -> np.ndarray:
        symbols = self.spell(ids)
        rare_ids = ids.where(symbols.values == _RARE)
        return (
            model.log10_probabilities(symbols)
            + rare_ids.holding(self.log10_share_of_id[rare_ids.values]).sums()
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    vocabulary: Vocabulary,
    *,
    tokens_per_replica: int = 3_000_000,
    max_frequent_words: int = 500_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Each text is tokenized into ASCII-lowercased words followed by an end token. Returns ``key``,
    ``held_out``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from the unigram baseline and
    ``score`` from the attention model.

    A null or empty text has only the end token. Without training rows, the subword distribution is
    roughly uniform. Null and duplicate keys are allowed; duplicate rows are each counted and returned.
    Other columns are ignored.
    """
    held_out = ~F.coalesce(is_training, F.lit(False))
    input_df = docs.select(
        F.col(key).alias("key"),
        held_out.alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    word_counts = WordCounts.gather(input_df.where("NOT held_out"), max_frequent_words)
    frequent = word_counts.frequent
    id_dtype = np.min_scalar_type(vocabulary.size)

    def encode_words(words: pa.Array) -> pa.Array:
        subwords = vocabulary.encode(pc.utf8_replace_slice(words, 0, 0, " "))
        return subwords.holding(subwords.values.astype(id_dtype)).to_lists()

    # Frequent words appear in most batches, so encode them once up front.
    frequent_ids = [
        encode_words(frequent.words[row_slice])
        for row_slice in row_slices(frequent.words)
    ]

    def encode_texts(texts: pa.Array) -> pa.Array:
        words = lowercase_words(texts)
        frequent_indices = frequent.places_of(words)
        is_rare = frequent_indices < 0
        subwords = pa.concat_arrays(
            [*frequent_ids, encode_words(words.distinct.filter(is_rare))]
        )
        word_indices = np.where(
            is_rare, len(frequent.words) + np.cumsum(is_rare) - 1, frequent_indices
        )
        ids = words.numbers.expand(Ragged.from_lists(subwords.take(word_indices)))
        return to_struct_array(
            **frequent.partial_scores(words, frequent_indices), ids=ids.to_bytes()
        )

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield table_to_blocks(
                np.bincount(
                    Ragged.from_bytes(batch["ids"], id_dtype).values,
                    minlength=vocabulary.size,
                )
            )

    tokenized_df = input_df.withColumn(
        "text",
        map_text_batches(
            encode_texts, F.col("text"), f"struct<{PARTIAL_SCORE_SCHEMA}, ids binary>"
        ),
    )
    encoded_df = materialize(
        tokenized_df.select(
            F.monotonically_increasing_id().alias("row"), "key", "held_out", "text.*"
        )
    )
    train_df = encoded_df.where("NOT held_out").select("key", "ids")
    id_counts = sum_tables(
        train_df.select("ids").mapInArrow(count_ids, TABLE_BLOCK_SCHEMA),
        vocabulary.size,
    )
    alphabet = Alphabet.from_counts(id_counts, frequent.ends)
    model = AttentionModel.untrained(alphabet.counts)
    if num_replicas := ceil((id_counts.sum() + frequent.ends) / tokens_per_replica):
        model = _train(model, alphabet, train_df, id_dtype, num_replicas)

    def score_batch(ids: pa.Array) -> pa.Array:
        return pa.array(
            alphabet.log10_probabilities(model, Ragged.from_bytes(ids, id_dtype))
        )

    scored_df = word_counts.complete(
        encoded_df.withColumn(
            "score", map_text_batches(score_batch, F.col("ids"), "double")
        ),
        "row",
    )
    train_tokens = F.lit(word_counts.tokens).cast("long").alias("train_tokens")
    output_columns = (
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return scored_df.select(*output_columns)


def _train(
    model: AttentionModel,
    alphabet: Alphabet,
    docs: DataFrame,
    id_dtype: np.dtype,
    num_replicas: int,
) -> AttentionModel:
    def build_windows(shard: pa.Table) -> Windows:
        return Windows.over(
            alphabet.spell(
                Ragged.from_bytes(shard["ids"].combine_chunks().sort(), id_dtype)
            )
        )

    def train_and_average(
        initial_model: AttentionModel, shards_df: DataFrame, **train_kwargs
    ) -> AttentionModel:
        def train_replica(shard: pa.Table) -> pa.Table:
            weights = initial_model.trained(
                build_windows(shard), **train_kwargs
            ).flattened()
            return pa.Table.from_batches(
                [table_to_blocks(np.append(np.rint(weights / _RESOLUTION), 1))]
            )

        blocks_df = shards_df.groupBy("replica").applyInArrow(
            train_replica, TABLE_BLOCK_SCHEMA
        )
        sums = sum_tables(blocks_df, len(initial_model.flattened()) + 1)
        return initial_model.with_values(sums[:-1] * _RESOLUTION / sums[-1])

    sharded_df = docs.select(
        F.pmod(F.xxhash64("ids", "key"), num_replicas).alias("replica"), "ids"
    )
    first_shard_df = sharded_df.where(
        F.col("replica") == sharded_df.agg(F.min("replica")).scalar()
    )
    warm_start_model = train_and_average(
        model, first_shard_df, batch=256, rate=0.12, steps=_WARM_UP_STEPS
    )
    return train_and_average(warm_start_model, sharded_df, batch=1536, rate=0.06)
