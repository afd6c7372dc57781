"""Test block-based exact deduplication against a reference implementation that groups by full text."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, collect_sorted_tuples
from zonepulse.llm import exact_dedup, naming
from zonepulse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    results = Counter()
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        results.update(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(text).digest(),
            )
            for doc_id in ids
        )
    return results


@pytest.mark.parametrize("colliding", [False, True])
def test_content_ids_map_one_to_one_to_contents_across_partitions(
    splitting_spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            naming, "_sort_hash", lambda: F.length("content").cast("long") % 2
        )
    rng = random.Random(0)
    texts = [rng.choice(("", "a", *["hot"] * 9, "hot\0", "z")) for _ in range(200)]
    docs = create_documents_df(splitting_spark, enumerate(texts)).withColumn(
        "content", F.col("text").cast("binary")
    )
    text_id_pairs = collect_sorted_tuples(
        naming.assign_content_ids(docs, ["doc_id"]), "text", "name"
    )
    assert len(text_id_pairs) == len(texts)
    assert (
        len(set(text_id_pairs))
        == len(set(texts))
        == len({content_id for _, content_id in text_id_pairs})
    )


def test_digest_collisions_do_not_merge_distinct_texts_with_shared_blocks(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "_digests", lambda texts: pa.array([b"all collide"] * len(texts))
    )
    rng = random.Random(1)
    rows = list(
        enumerate("".join(rng.choices("aAab", k=rng.randrange(11))) for _ in range(300))
    )
    actual = collect_sorted_tuples(
        exact_duplicates(create_documents_df(splitting_spark, rows), block_bytes=2)
    )
    assert [result[:4] for result in actual] == sorted(
        result[:4] for result in reference_exact_dedup(rows)
    )


def test_edge_case_rows_match_reference(spark):
    long_text = "Long text. " * 30_000
    rows = [
        *make_edge_case_rows(),
        (20, long_text),
        (21, long_text.upper()),
        (22, f"{long_text}!"),
        (22, f"{long_text}!"),
        (23, "É"),
        (24, "é"),
    ]
    actual_df = exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), block_bytes=200_000
    )
    assert Counter(
        collect_sorted_tuples(actual_df.drop("identity"))
    ) == reference_exact_dedup(rows)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (1, "other"),
        (3, None),
        (4, ""),
        (None, "same"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = collect_dicts(drop_exact_duplicates(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [rows[n] for n in (1, 3, 5, 7)]
    )
    assert all(
        list(row) == docs.columns and row["key"] == "theirs" for row in deduplicated
    )
