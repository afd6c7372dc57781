"""Exact deduplication using deterministic block ids, without relying on hashes to decide document equality.

Texts are split into fixed-size blocks, which are sorted to assign integer content ids. Adjacent ids are paired,
and the pairs are assigned ids in the same way, until each document is reduced to one id. That id and the number
of levels needed form the document's identity. The text is shuffled once; each further level shuffles two
integers per pair, with half as many pairs as the previous level.
"""

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.naming import assign_content_ids
from zonepulse.llm.steps import salted_shuffle_join, pack_row_struct, stored
from zonepulse.llm.texts import map_texts
from zonepulse.parallel.joins import join_null_safe
from zonepulse.workspace import materialize

BLOCK_BYTES = 4096

# The digest is only used to distinguish the blocks of rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "digest"]


@stored
def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose texts are equal after ASCII lowercasing, marking each group's largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the SHA-256 ``digest`` of the
    normalized text, and the group's ``identity``, which is only valid within this result.

    Null and empty texts form one group. Null ids rank lowest. Duplicate rows each count towards ``group_size``
    and get the same ``kept`` value. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    identities = materialize(
        _compute_content_ids(_split_into_blocks(texts, block_bytes)), "identities"
    )
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(F.col("group_size") > 1), "groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_shuffle_join(
        identities, duplicate_groups, ["identity"], ["doc_id"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        "identity",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one row per ``exact_duplicates`` group, with all its columns. Repeated rows are also deduplicated."""

    def build_join_key(doc_id: Column, digest: Column) -> Column:
        return F.concat(
            digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
        )

    dedup_results = exact_duplicates(docs, id_column, text_column)
    keys_to_keep = (
        dedup_results.filter("kept")
        .select(build_join_key(F.col("doc_id"), F.col("digest")).alias("key"))
        .distinct()
    )
    keyed_docs = pack_row_struct(
        docs,
        key=build_join_key(
            F.col(id_column), map_texts(text_column, _digests, "binary")
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("row")[text_column])
    )
    return (
        keyed_docs.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(keys_to_keep, "key")
        .select("row.*")
    )


def _digests(texts: list[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(text.lower()).digest() for text in texts])


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its ``content``, ``position`` and the document's ``last`` block position.

    An empty text produces one block.
    """

    # Split in Python because SQL's substring would copy a long text once per block.
    def split_batch(batch: list[bytes]) -> pa.Array:
        lowercased = map(bytes.lower, batch)
        blocks = [
            [text[i : i + block_bytes] for i in range(0, len(text) or 1, block_bytes)]
            for text in lowercased
        ]
        last_positions = pa.array(
            [len(doc_blocks) - 1 for doc_blocks in blocks], pa.int32()
        )
        return pa.StructArray.from_arrays(
            [_digests(batch), last_positions, pa.array(blocks)],
            ["digest", "last", "blocks"],
        )

    blocks_struct = map_texts(
        "text", split_batch, "struct<digest: binary, last: int, blocks: array<binary>>"
    )
    with_blocks = texts.select("doc_id", blocks_struct.alias("cut")).select(
        "doc_id", "cut.*"
    )
    return with_blocks.select(
        *_DOCUMENT_KEY,
        "last",
        F.posexplode_outer("blocks").alias("position", "content")
    )


def _concat_adjacent_pairs(block_ids: DataFrame) -> DataFrame:
    """Concatenate each pair of adjacent block ids into one ``content`` value. An unpaired last id is used alone."""

    def get_hex_id(parity: int) -> Column:
        block_id = F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        return F.lpad(F.hex(block_id), 16, "0")

    parent_positions = [
        F.shiftright(column, 1).alias(column) for column in ("last", "position")
    ]
    return block_ids.groupBy(*_DOCUMENT_KEY, *parent_positions).agg(
        F.unhex(F.concat_ws("", get_hex_id(0), get_hex_id(1))).alias("content")
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Compute the ``identity`` of each document row from its blocks."""
    salt_columns = ["doc_id", "position"]
    levels = [assign_content_ids(blocks, salt_columns)]
    for _ in range((levels[0].agg(F.max("last")).first()[0] or 0).bit_length()):
        levels.append(
            assign_content_ids(
                _concat_adjacent_pairs(levels[-1].filter("last > 0")), salt_columns
            )
        )

    # Positions are 32-bit integers, so there are at most 32 levels.
    single_block_ids, *multi_block_ids = (
        block_ids.filter("last = 0").select(
            *_DOCUMENT_KEY, (F.col("name") * 32 + level).alias("identity")
        )
        for level, block_ids in enumerate(levels)
    )
    if not multi_block_ids:
        return single_block_ids
    # Pairing collapses duplicate rows, so join back to their first blocks to restore them.
    multi_block_docs = (
        levels[0].filter("last > 0 AND position = 0").select(_DOCUMENT_KEY)
    )
    return single_block_ids.union(
        join_null_safe(
            multi_block_docs, reduce(DataFrame.union, multi_block_ids), _DOCUMENT_KEY
        )
    )
