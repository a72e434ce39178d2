"""Test BPE encoding and decoding with the tokenizers library as the reference. The garbled texts are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedbook.llm import bpe
from deedbook.llm.bpe import (
    EncodedSpan,
    merge_encoded_leaves,
    decode_documents,
    encode_documents,
    bisect_text,
)
from deedbook.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    read_table,
    token_digests,
)
from deedbook.llm.ragged import Ragged
from deedbook.llm.vocabulary import Vocabulary
from tests.llm.support import make_documents_df, make_edge_case_rows, vocabulary_path
from tests.support import make_df, collect_tuples

FRAGMENTS = [
    *"ab .,'!<|>1\n\t\r\x00\x0b\x1c\x85\xa0\u2003\u3000ÉéßİΣσ\u0301\u0323\u037e\u2019\u2014\ud55c\u1161\u8a9e🏠",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        " The",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
        "a" * 70,
        "!" * 40,
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def both(request):
    path = vocabulary_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150)
@given(texts=st.lists(TEXTS, max_size=20))
def test_encode_and_decode_match_reference(both, texts):
    vocabulary, reference = both
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [encode_with_library(reference, text) for text in texts]
    assert encoded.to_lists().to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_tokenization_of_common_characters_matches_reference(both):
    vocabulary, reference = both
    characters = map(chr, [*range(0x600), *range(0x2000, 0x2070)])
    texts = [
        f"{char} a{char}b {char}{char} 1{char}. {char}\n {char}'s"
        for char in characters
    ]
    assert vocabulary.encode(pa.array(texts)).to_lists().to_pylist() == [
        encode_with_library(reference, text) for text in texts
    ]


@pytest.mark.parametrize("leaf_chars, first_reach", [(7, 2), (300, 16), (900, 128)])
def test_merged_leaves_match_full_encoding_for_any_split(
    both, monkeypatch, leaf_chars, first_reach
):
    monkeypatch.setattr(bpe, "_FIRST_REACH", first_reach)
    (vocabulary, reference), rng = both, random.Random(leaf_chars)
    texts = [
        *("".join(rng.choices(FRAGMENTS, k=400)) for _ in range(12)),
        "".join(rng.choices("etaoinsh", k=2501)),
        "<|endoftext|>" * 151,
        *(
            f"e{pattern * 2003}\u0301 end"
            for pattern in ("a", "ab", " ", "\n", "!", "'s", "0", "\u0323")
        ),
    ]
    leaves = [bisect_text(text, leaf_chars) for text in texts]
    encoded_leaves = [
        list(map(EncodedSpan, chunks, vocabulary.encode(pa.array(chunks))))
        for chunks in leaves
    ]
    assert [
        ids.tolist() for ids in merge_encoded_leaves(encoded_leaves, vocabulary)
    ] == [encode_with_library(reference, text) for text in texts]


def test_encodes_and_decodes_edge_case_rows(spark, both):
    vocabulary, reference = both
    rows = [*make_edge_case_rows(), (1, "é" * 50), (2, "é" * 101)]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), vocabulary, leaf_chars=100
    )
    actual = [
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in collect_tuples(
            decode_documents(encoded_df, vocabulary)
        )
    ]
    expected = [
        (doc_id, tuple(encode_with_library(reference, text))) for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )
    assert (
        collect_tuples(
            decode_documents(
                encode_documents(make_documents_df(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark, both):
    vocabulary, reference = both
    df = make_df(
        spark,
        "ids array<bigint>, text int",
        [(None, 1), ([], 2), ([None, -1, 300, 2**40], 3)],
    )
    assert collect_tuples(decode_documents(df, vocabulary), "text") == [
        ("",),
        ("",),
        (reference.decode([300]),),
    ]
    incomplete_utf8_ids = Ragged(np.array([127]), np.array([0, 1]))
    assert vocabulary.decode(incomplete_utf8_ids).to_pylist() == [
        reference.decode([127])
    ]


def test_replaces_invalid_utf8_bytes(spark, both):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_tuples(encode_documents(invalid_utf8_df, both[0])) == [
        (1, encode_with_library(both[1], "a\ufffdb"))
    ]


def test_token_digests_match_reference(spark, sample):
    reference = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        ids = encode_with_library(reference, text)
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert sorted(collect_tuples(token_digests(spark, sample))) == sorted(expected)
