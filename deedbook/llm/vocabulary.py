"""Batch tokenization with a pretrained byte-pair encoding (BPE) vocabulary."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from deedbook.llm.ragged import Ragged, lengths_to_offsets, positions_in_runs

# The two standard pre-tokenizer patterns: one keeps each word's leading space, the other drops whitespace.
_SPLIT_KEEP_WHITESPACE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPLIT_DROP_WHITESPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Anything but ASCII, Latin, Greek, Cyrillic and common punctuation, which are stable across Unicode versions.
_UNCOMMON_CHARACTER = r"[^\t\n\r\x20-\x7e\x{a1}-\x{52f}\x{2010}-\x{2027}]"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Cap the chunk length, because the longest word determines the number of merge passes for a batch.
_MAX_BATCHED_BYTES = 64
_NO_MERGE = np.iinfo(np.uint32).max


def tokenizer_file(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class Vocabulary:
    """A byte-level BPE tokenizer that loads a ``tokenizers`` file and matches that library's ids and decoded text.

    Each batch is split at guaranteed word boundaries, and each distinct chunk is encoded once. Merges are
    vectorized in NumPy; long chunks, uncommon scripts and added tokens fall back to the library.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        model = spec["model"]
        byte_chars = _bytes_to_unicode()
        self._pattern = regex.compile(_split_pattern(spec))
        self._normalizer = Tokenizer.from_str(self._definition).normalizer
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._unusual = "|".join(
            [_UNCOMMON_CHARACTER, *(rf"\Q{token}\E" for token in added_tokens)]
        )
        unchanged_letters = [
            char
            for char in map(chr, range(0x530))
            if char.isalpha() and self._split(char) == [char]
        ]
        self._single_word = f"^ ?[{''.join(unchanged_letters)}]+$"

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_chars], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        tokens = sorted(vocab | added_tokens, key=(vocab | added_tokens).get)
        self.size = len(tokens)
        if spec["decoder"]:
            char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
            tokens = [
                (
                    token.encode()
                    if token in added_tokens
                    else bytes(map(char_to_byte.get, token))
                )
                for token in tokens
            ]
        self._spellings = pa.array(tokens, pa.binary())
        self._separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, without adding special tokens, truncating or padding."""
        chunks, offsets = _split_into_chunks(Ragged.from_bytes(texts))
        dict_encoded = chunks.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.large_string())
        is_long = pc.greater(pc.binary_length(distinct), _MAX_BATCHED_BYTES)
        needs_fallback = pc.or_(
            is_long, pc.match_substring_regex(distinct, self._unusual)
        )
        routes = np.select(
            [needs_fallback, pc.match_substring_regex(distinct, self._single_word)],
            [0, 1],
            2,
        ).astype(np.int8)
        encoders = self._encode_singly, self._encode_words, self._split_and_encode
        encoded_parts = [
            encoder(distinct.filter(routes == route))
            for route, encoder in enumerate(encoders)
        ]

        inverse_order = np.empty(len(distinct), np.int64)
        inverse_order[np.argsort(routes, kind="stable")] = np.arange(len(distinct))
        chunk_token_ids = Ragged.from_lists(pa.concat_arrays(encoded_parts))
        return Ragged(
            inverse_order.take(dict_encoded.indices.to_numpy()), offsets
        ).expand(chunk_token_ids)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each id sequence to text, including special tokens. Null and unknown ids are skipped."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        tokens = pa.ListArray.from_arrays(
            valid_ids.offsets, self._spellings.take(valid_ids.values.astype(np.int32))
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_singly(self, chunks: pa.Array) -> pa.Array:
        ids = [
            self._library.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, chunks: pa.Array) -> pa.Array:
        words = (
            chunks
            if self._pattern.pattern == _SPLIT_KEEP_WHITESPACE
            else pc.ascii_ltrim_whitespace(chunks)
        )
        return self._merge(Ragged.from_bytes(words)).to_lists()

    def _split_and_encode(self, chunks: pa.Array) -> pa.Array:
        words, counts = [], []
        for chunk_words in map(self._split, chunks.to_numpy(zero_copy_only=False)):
            words += chunk_words
            counts.append(len(chunk_words))
        ids = self._merge(Ragged.from_bytes(pa.array(words, pa.large_string())))
        return Ragged(ids.values, ids.offsets[lengths_to_offsets(counts)]).to_lists()

    def _split(self, text: str) -> list[str]:
        return self._pattern.findall(
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges. Each pass merges the lowest-rank pairs of every unfinished word, left to right."""
        last_byte_indices = words.offsets[1:] - 1
        lengths = words.lengths
        symbols = self._byte_ids[words.values]
        symbols[last_byte_indices] = self._last_byte_ids[
            words.values[last_byte_indices]
        ]
        # Track the symbol positions of unfinished words, and the merge rank of the pair starting at each.
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_rank_per_word = np.minimum.reduceat(ranks, offsets[:-1])
            min_rank_per_symbol = np.repeat(min_rank_per_word, lengths)
            is_active = min_rank_per_symbol != _NO_MERGE
            merge_indices = np.flatnonzero(is_active & (ranks == min_rank_per_symbol))
            merge_indices = merge_indices[
                positions_in_runs(merge_indices - np.arange(len(merge_indices))) & 1
                == 0
            ]

            symbols[positions[merge_indices]] = self._merged[ranks[merge_indices]]
            symbols[positions[merge_indices + 1]] = -1
            is_active[merge_indices + 1] = False
            is_changed = np.zeros(len(positions), bool)
            is_changed[merge_indices] = is_changed[merge_indices - 1] = True

            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[
                min_rank_per_word != _NO_MERGE
            ]
            active_indices = np.flatnonzero(is_active)
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(is_changed[active_indices[:-1]])
            ranks[stale_indices] = self._ranks(
                symbols[positions[stale_indices]], symbols[positions[stale_indices + 1]]
            )
        return words.holding(symbols).where(symbols >= 0)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its token character: itself if visible, otherwise a code point from U+0100 upward."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _split_pattern(spec: dict) -> str:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    match spec["model"]["type"], pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case "BPE", [
            {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        ]:
            return _SPLIT_KEEP_WHITESPACE
        case "BPE", [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if (
            pattern == _SPLIT_DROP_WHITESPACE
        ):
            return pattern
    raise ValueError(
        "only byte-level BPE with one of the two common split patterns is supported"
    )


def _split_into_chunks(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace runs, and between an ASCII letter and a comma or period.

    Returns the chunks and the offset of each text's first chunk.
    """
    data = texts.values
    before, after = data[:-1], data[1:]
    starts_space = (before > ord(" ")) & (
        (after == ord(" ")) | (after == ord("\n")) | (after == ord("\t"))
    )
    starts_space[1:] &= ~(
        (before[1:] >= 0x80)
        & np.logical_or.reduce([data[:-2] == x for x in _WIDE_SPACE_BYTES])
    )
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = starts_space | is_letter & (
        (after == ord(",")) | (after == ord("."))
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_bytes(), np.searchsorted(
        boundaries, texts.offsets
    )
