"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits the text into pre-tokens. A minimal perfect hash resolves those already in the vocabulary. The
rest are merged from a linked list of their bytes, using a min-heap to select the lowest-ranked pair, so a
pre-token of any length n takes O(n log n) time.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.numbers import as_column
from zonepulse.llm.arrays import to_list_array
from zonepulse.llm.perfect_hash import PerfectHash
from zonepulse.llm.texts import PieceCache, map_texts

# Pre-tokenization regex for the byte-level vocabularies with 50,000 merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class ByteBpe:
    """Byte-level BPE tokenizer whose token ids are merge ranks. The vocabulary must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        slot_order = np.argsort(self._hash.slots(tokens))
        self._slot_tokens = pa.array(tokens, pa.binary()).take(slot_order)
        self._slot_ids = np.array(list(ranks.values()), np.int32)[slot_order]

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an int array of token ids. Null and empty texts produce an empty array.

        There are no special tokens. Invalid UTF-8 bytes are encoded like punctuation, so encoding is lossless.
        """
        return map_texts(
            text, partial(self._encode_block, PieceCache(self._resolve)), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        def decode_batch(batch: pa.Array) -> pa.Array:
            return self._decode_lists(batch)

        return F.arrow_udf(decode_batch, "binary")(as_column(ids).cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single Python worker, returning a struct of token ``ids`` and ``decoded`` bytes."""
        cache = PieceCache(self._resolve)

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = self._encode_block(cache, texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_lists(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )

    def _encode_block(self, cache: PieceCache, texts: list[bytes]) -> pa.Array:
        pre_tokens = [
            self._pattern.findall(
                text.decode(errors="surrogateescape"), concurrent=False
            )
            for text in texts
        ]
        ids = [b"".join(parts) for parts in cache.look_up(pre_tokens)]
        return to_list_array(
            np.frombuffer(b"".join(ids), np.int32), [len(packed) // 4 for packed in ids]
        )

    def _decode_lists(self, ids: pa.Array) -> pa.Array:
        tokens = self._slot_tokens.take(
            pc.index_in(ids.flatten(), pa.array(self._slot_ids))
        )
        texts = pc.binary_join(
            to_list_array(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()),
            b"",
        )
        return pc.if_else(ids.is_valid(), texts, None)

    def _resolve(self, pre_tokens: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each pre-token as packed 32-bit integers."""
        pieces = [
            pre_token.encode(errors="surrogateescape") for pre_token in pre_tokens
        ]
        slots = self._hash.slots(pieces)
        in_vocab = pc.equal(
            self._slot_tokens.take(slots), pa.array(pieces, pa.binary())
        ).to_numpy(zero_copy_only=False)
        for piece, is_token, token_id in zip(
            pieces, in_vocab.tolist(), self._slot_ids[slots].tolist()
        ):
            yield array("i", [token_id] if is_token else self._merge(piece)).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges, lowest rank first and leftmost on ties, until no adjacent pair forms a token."""
        get_rank, size = self._ranks.get, len(piece)
        # Nodes are indexed by start offset. `next_pos` holds a node's end offset, or a tombstone once it is merged away.
        tombstone = size + 1
        next_pos = [*range(1, size + 1), tombstone, tombstone]
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if next_pos[mid := next_pos[start]] != end:
                continue
            next_pos[start], next_pos[mid], prev_pos[end] = end, tombstone, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids
