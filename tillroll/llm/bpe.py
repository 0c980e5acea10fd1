"""Byte-level BPE encoding and decoding with a given vocabulary, using a two-tier lookup.

A regex splits the text into pre-tokens. Those that match a vocabulary entry are resolved by a
minimal perfect hash. The rest are merged from their bytes, using a linked list of parts and a heap
of adjacent pairs ordered by rank. This takes O(n log n) time for any length, and a few hundred
bytes of memory per byte of the pre-token being merged.

Character classes come from the installed `regex` package. Recently added Unicode characters may be
split differently by tokenizers that do not support them yet, but they still decode losslessly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from tillroll.llm.blocks import to_bytes_array, make_block_udf, get_bytes_and_offsets
from tillroll.llm.columns import sanitize_text
from tillroll.llm.perfect_hash import PerfectHash

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The split pattern that the public 50,000-token byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 2**19
_MAX_CACHED_PIECE_LENGTH = 64


class Tokenizer:
    """Byte-level BPE tokenizer without special tokens. A token's rank is also its id."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._pattern = regex.compile(pattern)
        self._ranks = dict(ranks)
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._whole = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @classmethod
    def load(
        cls, filename: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a `.tiktoken` file from a local `folder`, which defaults to `$TOKENIZER_DIR`."""
        with open(
            os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename), "rb"
        ) as vocab_file:
            pairs = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as an array of token ids. Null or empty text produces an empty array."""
        return make_block_udf(self._encoder, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null input or an unknown id produces null."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        ids_col = col(ids) if isinstance(ids, str) else ids
        return arrow_udf(decode_batch, "binary")(ids_col.cast("array<int>"))

    def round_trip(self, text: Column | str = "text", packed: bool = False) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded` bytes.

        If `packed` is set, `ids` is a binary value of little-endian 32-bit integers, the format
        that trainers read, instead of an array.
        """

        def make_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
            encode = self._encoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                fields = [_pack_token_ids(ids) if packed else ids, self._decode(ids)]
                return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

            return encode_and_decode

        schema = f"ids {'binary' if packed else 'array<int>'}, decoded binary"
        return make_block_udf(make_round_trip_fn, schema)(sanitize_text(text))

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        cache: dict[bytes, tuple[int, ...]] = {}

        def merge_and_cache(piece: bytes) -> tuple[int, ...]:
            ids = merge_bytes(piece, self._ranks)
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                if len(cache) >= _PIECE_CACHE_SIZE:
                    cache.clear()
                cache[piece] = ids
            return ids

        def encode(texts: pa.Array) -> pa.Array:
            pre_tokens = [self._pattern.findall(text) for text in texts.to_pylist()]
            pieces = pa.array(pre_tokens, pa.list_(pa.string()))
            dict_encoded = pieces.values.dictionary_encode()
            vocab_indices = self._whole.find(dict_encoded.dictionary)
            oov_pieces = to_bytes_array(
                dict_encoded.dictionary.filter(vocab_indices < 0)
            )
            merged_ids = [
                cache.get(piece) or merge_and_cache(piece) for piece in oov_pieces
            ]

            lengths = np.ones(len(vocab_indices), np.int32)
            lengths[vocab_indices < 0] = np.fromiter(map(len, merged_ids), np.int32)
            ids = np.repeat(self._ids[vocab_indices], lengths)
            ids[np.repeat(vocab_indices < 0, lengths)] = np.fromiter(
                chain.from_iterable(merged_ids), np.int32
            )
            ids_by_piece = pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), ids)
            ordered_ids = ids_by_piece.take(dict_encoded.indices)
            return pa.ListArray.from_arrays(
                ordered_ids.offsets.take(pieces.offsets), ordered_ids.values
            )

        return encode

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        list_offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        unknown_cumsum = np.append(
            0, tokens.is_null().to_numpy(zero_copy_only=False).cumsum()
        )
        data, offsets = get_bytes_and_offsets(tokens)
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False) | (
            np.diff(unknown_cumsum[list_offsets]) > 0
        )
        return _build_binary_array(data, offsets[list_offsets], is_null)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Apply all BPE merges to `piece`, lowest rank and then leftmost first, and return the token ids."""
    size, get_rank = len(piece), ranks.get
    # Doubly linked list of parts, indexed by start offset. A next pointer of 0 marks a removed part.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return tuple(
        [
            ranks[piece[start : next_start[start]]]
            for start in range(size)
            if next_start[start]
        ]
    )


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    data = id_lists.values.to_numpy().astype("<u4").view(np.uint8)
    return _build_binary_array(
        data, 4 * id_lists.offsets.to_numpy(), np.zeros(len(id_lists), bool)
    )


def _build_binary_array(
    data: np.ndarray, offsets: np.ndarray, is_null: np.ndarray
) -> pa.Array:
    validity_bitmap = np.packbits(~is_null, bitorder="little")
    buffers = [
        pa.py_buffer(array)
        for array in (validity_bitmap, offsets.astype(np.int32), data)
    ]
    return pa.Array.from_buffers(pa.binary(), len(is_null), buffers)
