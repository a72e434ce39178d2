"""Tests that sequence packing preserves all tokens, needs little padding and follows the sum-of-squares heuristic."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedbook.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    explode_pieces,
    pack_documents,
)
from deedbook.llm.queries import BYTE_VOCABULARY, packed_pieces, read_table
from deedbook.llm.vocabulary import Vocabulary
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    vocabulary_path,
)
from tests.support import records, collect_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(1), SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, size):
        return (
            level_counts
            - Counter([level])
            + Counter([level + size] if level + size < 12 else [])
        )

    for size in rng.choices([1, 3, 5, 7, 7, 8, 12], k=600):
        candidates = [
            level for level in range(13 - size) if level_counts[level] or not level
        ]
        best_level = min(
            reversed(candidates),
            key=lambda level: sum(
                count**2 for count in simulate_placement(level, size).values()
            ),
        )
        assert packer.best_level(size) == best_level
        assert bool(packer.place(Piece(0, 0, size, np.zeros(size)))) == (
            best_level + size == 12
        )
        level_counts = simulate_placement(best_level, size)
    assert max(level_counts.values()) > 1


def test_each_token_is_packed_exactly_once(spark, ids_of):
    vocabulary = Vocabulary(vocabulary_path(BYTE_VOCABULARY))
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300)),
    ]
    pieces = records(
        explode_pieces(
            pack_documents(
                make_documents_df(spark, rows).repartition(3), vocabulary, capacity=64
            )
        )
    )

    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 64 and sum(length < 64 - 8 for length in lengths) <= 3
    assert (
        collect_tuples(pack_documents(make_documents_df(spark, []), vocabulary)) == []
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    vocabulary = Vocabulary(vocabulary_path(BYTE_VOCABULARY))
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(80)]
    packings = [
        collect_tuples(
            pack_documents(
                make_documents_df(spark, ordered_rows).coalesce(1), vocabulary
            )
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert packings[0] == packings[1]


def test_job_packs_sample_with_low_padding(spark, sample, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in collect_tuples(
            read_table(spark, sample, "documents"), "doc_id", "text"
        )
    }
    pieces = records(packed_pieces(spark, sample))
    for piece in pieces:
        expected_ids = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        >= 0.997 * 1024 * len(lengths)
    )
