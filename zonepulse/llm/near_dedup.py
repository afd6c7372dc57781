"""Near-duplicate detection using MinHash LSH, odd sketches, and exact Jaccard similarity on shingle sets.

1. Compute each document's band keys and odd sketch in a single scan.
2. Treat documents that share a band key as candidates, filter the pairs by the Hamming distance between their
   sketches, and cluster the matches. Up to this point, only keys and sketches are shuffled.
3. Co-locate each cluster's texts, and verify the pairs that pass the sketch filter on their full shingle sets.
"""

from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.arrays import lengths_to_offsets
from zonepulse.llm.components import connected_components
from zonepulse.llm.group_links import BLOCK_BYTES, Test, link_within_groups
from zonepulse.llm.minhash import SKETCH_TYPE, Sketcher
from zonepulse.llm.steps import salted_shuffle_join, pack_row_struct, stored
from zonepulse.llm.texts import map_texts, text_bytes
from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize


@stored
def near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the sketcher's threshold and find their connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``kept`` (whether that is the row's own id). Ids must be integers. The threshold is inclusive.

    Rows with a null id, null text or no words are never linked and are kept. Rows with the same id, including
    duplicate rows, belong to the same component. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text")
    )
    sketched_df = texts.select(
        "id", map_texts("text", sketcher.sketch, SKETCH_TYPE).alias("sketch")
    )
    sketches = materialize(sketched_df.select("id", "sketch.*"), "sketches")

    memberships = _bucket_memberships(sketches)
    centralities = memberships.groupBy("id").agg(F.sum("size").alias("centrality"))
    candidates = materialize(
        sketches.select("id", "odd").join(centralities, "id").distinct(), "candidates"
    )
    buckets = materialize(memberships.drop("size").join(candidates, "id"), "buckets")
    sketch_filter_factory = partial(_build_sketch_filter, sketcher.most_odd_bits())
    clusters = connected_components(
        link_within_groups(buckets, sketch_filter_factory, block_bytes)
    )

    cluster_members = materialize(
        candidates.join(clusters.withColumnRenamed("component", "group"), "id"),
        "suspects",
    )
    cluster_texts = materialize(
        look_up(texts.dropna(subset="id"), cluster_members, ["id"], ["text"]),
        "suspect-texts",
    )
    jaccard_filter_factory = partial(
        _build_jaccard_filter, sketcher, sketcher.most_odd_bits()
    )
    components = connected_components(
        link_within_groups(cluster_texts, jaccard_filter_factory, block_bytes)
    )

    component_id = F.coalesce("component", "id")
    return salted_shuffle_join(
        sketches.select("id", "n_shingles"), components, ["id"], ["n_shingles"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows ``near_duplicates`` keeps, with all columns. Rows sharing an id are kept or dropped together."""
    duplicates = (
        near_duplicates(docs, sketcher, id_column, text_column)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    packed_df = pack_row_struct(
        docs,
        doc_id=F.col(id_column).cast("long"),
        salt=F.octet_length(text_bytes(text_column)),
    )
    flagged_df = look_up(
        packed_df,
        materialize(duplicates.distinct(), "going"),
        ["doc_id"],
        ["salt"],
        "left",
    )
    return flagged_df.filter(F.col("kept").isNull()).select("row.*")


@stored
def _bucket_memberships(sketches: DataFrame) -> DataFrame:
    """Return the ``group``, ``size`` and member ``id`` rows for each LSH bucket with multiple documents.

    Duplicates share many band keys, so buckets with identical members are deduplicated.
    """
    band_keys = sketches.dropna(subset="id").select(
        "id", F.explode("bands").alias("group")
    )
    checksums = F.sum(F.hash("id")), F.bit_xor(F.xxhash64("id"))
    fingerprint = F.struct(
        F.min("id").alias("low"), F.max("id").alias("high"), *checksums
    )
    buckets = band_keys.groupBy("group").agg(
        F.count("*").alias("size"), fingerprint.alias("members")
    )
    distinct_buckets = (
        buckets.filter("members.low < members.high")
        .groupBy("members", "size")
        .agg(F.min("group").alias("group"))
    )
    return look_up(
        band_keys,
        materialize(distinct_buckets.drop("members"), "shared-keys"),
        ["group"],
        ["id"],
    ).distinct()


def _build_sketch_filter(most_odd_bits: int, rows: pa.RecordBatch) -> Test:
    """Build a filter that keeps pairs whose odd sketches are within Hamming distance ``most_odd_bits``."""
    sketches = np.frombuffer(
        b"".join(rows["odd"].to_numpy(zero_copy_only=False)), np.uint64
    ).reshape(len(rows), -1)

    def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            sketches.take(candidates, axis=0) ^ sketches[row]
        ).sum(axis=1)
        return candidates[hamming_distances <= most_odd_bits]

    return filter_candidates


def _build_jaccard_filter(
    sketcher: Sketcher, most_odd_bits: int, rows: pa.RecordBatch
) -> Test:
    """Build a filter that keeps pairs that pass the sketch filter and meet the exact Jaccard threshold."""
    sketch_filter = _build_sketch_filter(most_odd_bits, rows)
    threshold = Fraction(str(sketcher.threshold))
    shingle_to_id: dict[bytes, int] = {}

    @cache
    def get_shingle_ids(row: int) -> np.ndarray:
        shingles = sketcher.shingle_set(rows["text"][row].as_py())
        return np.array(
            [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in shingles
            ],
            np.intp,
        )

    def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates := sketch_filter(row, candidates)):
            return candidates
        row_shingles = get_shingle_ids(int(row))
        candidate_shingles = list(map(get_shingle_ids, candidates.tolist()))
        is_in_row = np.zeros(len(shingle_to_id), bool)
        is_in_row[row_shingles] = True
        sizes = np.fromiter(map(len, candidate_shingles), np.int64)
        unmatched_positions = np.flatnonzero(
            ~is_in_row.take(np.concatenate(candidate_shingles))
        )
        overlaps = sizes - np.diff(
            np.searchsorted(unmatched_positions, lengths_to_offsets(sizes))
        )
        meets_threshold = (
            overlaps * threshold.denominator
            >= (len(row_shingles) + sizes - overlaps) * threshold.numerator
        )
        return candidates[meets_threshold & (overlaps > 0)]

    return filter_candidates
