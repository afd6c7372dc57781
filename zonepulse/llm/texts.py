"""Arrow UDF helpers for processing texts in size-bounded blocks, with vectorised word splitting."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.numbers import as_column
from zonepulse.llm.arrays import lengths_to_offsets, mix64, concat_ranges

# Word delimiters: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_SPACE = ord(" ")


def text_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("string").cast("binary"), F.lit(b""))


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch of texts into blocks of about 1 MiB. A single text is never split, even if it is larger."""
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES)[
            :-1
        ]
        // _BLOCK_BYTES
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a block of complete texts and must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch):
                yield func(batch[block].to_pylist())

    return F.arrow_udf(process_batches, return_type)(text_bytes(text))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ``WHITE_SPACE``, returning 0 for null."""
    return map_texts(text, lambda texts: pa.array(Words.split(texts).counts), "long")


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, stored in order as spans of ``data``. ``counts`` holds each text's word count."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        """Split on the separator bytes. In ``data``, separators become spaces and each word has one on both sides."""
        joined = b" ".join([b"", *texts, b" " * 8]).translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        data = np.frombuffer(joined, np.uint8)
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        first_word_indices = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, boundaries[1::2] - starts, np.diff(first_word_indices))

    def bytes_at(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read one to eight bytes at each position, packed into an unsigned 64-bit integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[positions] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(self.bytes_at(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = self.bytes_at(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(tail_chunks) + offsets.astype(np.uint64))
        )
        return mix64(hashes)


class PieceCache:
    """Caches ``compute`` results per text piece so that a task does not recompute frequent words.

    The cache is cleared once it exceeds ``capacity`` entries. Eviction does not affect results.
    """

    def __init__(self, compute: Callable[[list], Iterable], capacity: int = 400_000):
        self._compute = compute
        self._capacity = capacity
        self._known: dict = {}

    def look_up(self, documents: Sequence[Sequence[Hashable]]) -> list[Iterator]:
        """Return an iterator of piece values for each document, computing any cache misses."""
        if len(self._known) > self._capacity:
            self._known = {}
        cache_misses = list(set(chain.from_iterable(documents)).difference(self._known))
        self._known.update(zip(cache_misses, self._compute(cache_misses), strict=True))
        return [map(self._known.__getitem__, pieces) for pieces in documents]
