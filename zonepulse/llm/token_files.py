"""Store a tokenized corpus in binary shard files that support random access to individual tokens.

A shard is a sequence of little-endian 64-bit words: ``MAGIC``, the section count, the length of each section in
words, and the section data. The sections hold the non-null document ids (documents with null ids come last), the
documents' token offsets within the shard, the width and count of each level of the directly addressable codes,
and then each level's chunks, continuation bitmap and rank directory.

The Parquet table ``manifest`` lists the shards and their global token offsets. It is written last, so orphaned
shards, such as those left by a lost executor, are never read.
"""

import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.folders import Folder
from zonepulse.llm.addressable_codes import WORD, AddressableCodes, Level
from zonepulse.llm.arrays import lengths_to_offsets, to_list_array
from zonepulse.llm.library_encoder import LibraryEncoder
from zonepulse.llm.texts import block_slices, text_bytes
from zonepulse.parallel.running import with_running_aggregates, total
from zonepulse.session import get_shuffle_partitions
from zonepulse.workspace import materialize

MAGIC = b"ZPDAC001"
SHARD_TOKENS = 1 << 21

_SHARDS_SCHEMA = "part long, number long, file string, n_docs long, n_tokens long"


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. Document ``n`` spans the token range ``[bounds[n], bounds[n + 1])``."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    tokens: AddressableCodes

    def write(self, uri: str) -> None:
        levels = self.tokens.levels
        sections = [
            self.doc_ids,
            self.bounds,
            np.array([(level.width, level.count) for level in levels]).ravel(),
        ]
        sections += [
            words
            for level in levels
            for words in (level.chunks, level.bitmap, level.ranks)
        ]
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as out:
            out.write(MAGIC)
            for words in (np.array([len(sections), *map(len, sections)]), *sections):
                out.write(words.astype(WORD).tobytes())

    @classmethod
    def open(cls, uri: str) -> "Shard":
        """Open a shard. Local files are memory-mapped and read on demand; remote files are read in full."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{uri} is not a token shard.")
            words = np.frombuffer(file.read_buffer(), WORD)
        body_start = 1 + int(words[0])
        offsets = body_start + lengths_to_offsets(words[1:body_start].astype(np.int64))
        if offsets[-1] != len(words):
            raise ValueError(f"{uri} is incomplete.")
        doc_ids, bounds, shapes, *level_data = (
            words[start:end] for start, end in pairwise(offsets)
        )
        levels = [
            Level(*shape, *level_data[3 * n : 3 * n + 3])
            for n, shape in enumerate(shapes.reshape(-1, 2).tolist())
        ]
        return cls(doc_ids.view("<i8"), bounds.view("<i8"), AddressableCodes(levels))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full text without special tokens, append ``end_id``, and write shards sorted by document id.

    ``folder`` must not exist yet, and must be an absolute path or URI that PyArrow can open from every executor.
    A shard is closed once it reaches ``shard_tokens`` tokens; documents are never split across shards.

    Null or empty texts encode to just ``end_id``. Null ids sort last. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    output_folder = Folder(docs.sparkSession, folder)
    if output_folder.exists():
        raise FileExistsError(f"{folder} is already there.")
    encoder = LibraryEncoder(tokenizer_file, end_id)
    output_folder.create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _iter_shards(_encode_batches(batches, encoder), shard_tokens)
        ):
            filename = (
                f"shard-{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.dac"
            )
            shard.write(f"{folder}/{filename}")
            stats = {"n_docs": len(shard.bounds) - 1, "n_tokens": len(shard.tokens)}
            yield pa.RecordBatch.from_pylist(
                [
                    {"part": partition_id, "number": shard_index, "file": filename}
                    | stats
                ]
            )

    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(
        sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA), "shards"
    )
    offsets_df = with_running_aggregates(
        shards_df, [], ["part", "number"], end=total("n_tokens")
    )
    manifest_df = offsets_df.select(
        "file", (F.col("end") - F.col("n_tokens")).alias("start"), "n_docs", "n_tokens"
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the document's global token offset. The checksum is computed over the decoded token ids, as
    little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard.open(f"{folder}/{entry['file']}")
            ids, lengths = shard.tokens.decode().astype("<u4", copy=False), np.diff(
                shard.bounds
            )
            columns = {
                "doc_id": pa.array(
                    shard.doc_ids.tolist()
                    + [None] * (len(lengths) - len(shard.doc_ids)),
                    pa.int64(),
                ),
                "start": entry["start"] + shard.bounds[:-1],
                "n_tokens": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(shard.bounds.tolist())
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(ids.astype(np.int64), lengths)}
                    if with_ids
                    else {}
                )
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return manifest_df.repartition(get_shuffle_partitions(spark), "start").mapInArrow(
        read_shards, schema
    )


class TokenReader:
    """Random access to a stored corpus from any process, such as a training loop's data loader."""

    def __init__(self, folder: str):
        filesystem, path = fs.FileSystem.from_uri(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=filesystem).sort_by("start")
        self._files = [
            f"{folder}/{filename}" for filename in manifest["file"].to_pylist()
        ]
        self._bounds = lengths_to_offsets(manifest["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the token ids at the given global positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must be from 0 to {len(self) - 1}.")
        shard_indices = np.searchsorted(self._bounds, positions, "right") - 1
        ids = np.empty(len(positions), np.uint32)
        for shard_index in np.unique(shard_indices):
            mask = shard_indices == shard_index
            ids[mask] = Shard.open(self._files[shard_index]).tokens.take(
                positions[mask] - self._bounds[shard_index]
            )
        return ids


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each document's id and packed token ids."""
    for batch in batches:
        for block in block_slices(batch["text"]):
            yield from zip(
                batch["doc_id"][block].to_pylist(),
                encoder.encode(batch["text"][block].to_pylist()),
            )


def _iter_shards(
    documents: Iterator[tuple[int | None, bytes]], shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids = []
        lengths = []
        token_buffer = bytearray()
        for doc_id, packed_ids in documents:
            doc_ids += [] if doc_id is None else [doc_id]
            lengths.append(len(packed_ids) // 4)
            token_buffer += packed_ids
            if len(token_buffer) >= 4 * shard_tokens:
                break
        if not lengths:
            return
        codes = AddressableCodes.encode(np.frombuffer(token_buffer, np.uint32))
        yield Shard(np.array(doc_ids, np.int64), lengths_to_offsets(lengths), codes)
