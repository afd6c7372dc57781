"""Size-bounded sampling of labelled texts for classifier training."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.texts import text_bytes
from zonepulse.parallel.ordering import latest_per_key
from zonepulse.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class LabelledSample:
    """Shuffled negative (0) and positive (1) texts, with the log odds of the positive class over all labelled rows."""

    negatives: list[bytes]
    positives: list[bytes]
    prior: float


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample whole texts by id hash, up to ``max_rows`` rows and ``max_bytes`` total bytes per label.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are
    ignored, and 1 takes precedence if an id has both. Texts are deduplicated by id, and those larger than
    ``max_bytes // 8`` are excluded.
    """
    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    labels_by_doc = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
    )
    matched_labels = labels_by_doc.agg(F.max("label").alias("label")).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        labelled = materialize(
            matched_labels.withColumn("draw", F.xxhash64("doc_id")), "labelled"
        )
        counts = dict(labelled.groupBy("label").count().collect())
        neg_ids, pos_ids = (
            labelled.filter(F.col("label") == label).orderBy("draw").limit(max_rows)
            for label in (0, 1)
        )
        sampled = texts.filter(F.length("text") <= max_bytes // 8).join(
            F.broadcast(neg_ids.union(pos_ids)), "doc_id"
        )
        cumulative_bytes = F.sum(F.length("text")).over(
            Window.partitionBy("label").orderBy("draw")
        )
        deduplicated = latest_per_key(sampled, ["doc_id"], ["text"]).withColumn(
            "so_far", cumulative_bytes
        )
        rows = (
            deduplicated.filter(F.col("so_far") <= max_bytes)
            .select("draw", "label", "text")
            .collect()
        )
    negatives, positives = (
        [bytes(text) for _, label, text in sorted(rows) if label == target]
        for target in (0, 1)
    )
    return LabelledSample(
        negatives, positives, math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    )
