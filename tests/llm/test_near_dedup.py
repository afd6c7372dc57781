"""Test sketches, similarity edges and connected components against a brute-force pairwise comparison."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import collect_by_key, create_df, collect_sorted_tuples
from zonepulse.llm import group_links
from zonepulse.llm.components import connected_components
from zonepulse.llm.minhash import Sketcher
from zonepulse.llm.near_dedup import drop_near_duplicates, near_duplicates
from zonepulse.schemas import LONG, build_schema

pytestmark = pytest.mark.side_by_side


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def shingles(text: str, width: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(original)), num_edits)
    return [
        f"new{rng.random()}" if position in positions else word
        for position, word in enumerate(original)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate variants near the threshold, a chain of small edits, exact duplicates, and texts sharing a passage."""
    rng = random.Random(3)
    base = words(rng, 120)
    chain = [words(rng, 100)]
    passage = words(rng, 50)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(90)]
        + chain
        + [words(rng, 30)] * 30
    )
    texts += [passage + words(rng, rng.randrange(12)) for _ in range(40)] + [
        words(rng, n) for n in range(12)
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("either_spark", "block_bytes"),
    [("spark", group_links.BLOCK_BYTES), ("splitting_spark", 8000)],
    indirect=["either_spark"],
)
def test_components_match_brute_force_reference(either_spark, block_bytes):
    texts = generate_near_duplicates()
    shingle_sets = [shingles(text, 3) for text in texts]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    expected = [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]
    docs = create_documents_df(either_spark, enumerate(texts))
    assert (
        collect_sorted_tuples(
            near_duplicates(docs, Sketcher(3, 0.85), block_bytes=block_bytes)
        )
        == expected
    )


def test_deduplicates_edge_case_rows_and_pair_at_exact_threshold(spark):
    long_text = generate_text(1, 100_000)
    letters = " ".join("abcdefghijklmn")
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (6, long_text),
        (8, letters),
        (10, letters[:-8]),
    ]
    retained_rows += [
        (None, long_text),
        (11, "twice"),
        (11, "twice"),
        (12, "words two"),
    ]
    dropped_rows = [
        (5, "two\tWORDS"),
        (5, "two\tWORDS"),
        (7, f"{long_text} and more"),
        (9, letters[4:]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, retained_rows + dropped_rows)
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        with_conflicting_columns(create_documents_df(spark, retained_rows))
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.text("aAb \n\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_counts_are_exact(texts, width):
    sketcher = Sketcher(width, 0.99, samples=16)
    encoded = [text.encode() for text in texts]
    expected = [len(shingles(text, width)) for text in texts]
    assert sketcher.sketch(encoded).field("n_shingles").to_pylist() == expected
    assert [len(sketcher.shingle_set(text)) for text in encoded] == expected


def test_odd_sketches_estimate_high_similarity_without_false_negatives_at_threshold():
    sketcher = Sketcher(1, 0.85)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 185))
        for pair in range(500)
        for start in (0, 15)
    ]
    sketches = sketcher.sketch([text.encode() for text in texts]).to_pylist()
    pairs = list(zip(sketches[::2], sketches[1::2]))
    hamming_distances = np.array(
        [
            (int.from_bytes(a["odd"]) ^ int.from_bytes(b["odd"])).bit_count()
            for a, b in pairs
        ]
    )
    estimates = sketcher.similarity(hamming_distances)
    assert (
        estimates.mean() == pytest.approx(0.85, abs=0.005) and estimates.std() < 0.025
    )
    assert (
        hamming_distances.max() <= sketcher.most_odd_bits() < 0.3 * sketcher.sketch_bits
    )
    assert all(set(a["bands"]) & set(b["bands"]) for a, b in pairs)


def test_duplicate_group_requires_one_comparison_per_member():
    compared = []
    labels = group_links._merge_labels(
        np.arange(5000),
        lambda row, candidates: compared.extend(candidates) or candidates,
    )
    assert not labels.any() and len(compared) == 4999


def test_long_path_is_contracted_to_fit_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(100, 140)]
        + [(200, 201), (201, 200), (7, 7)]
    )
    edges_df = create_df(
        spark, build_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    actual = collect_by_key(
        connected_components(edges_df, links_per_task=20), "id", "component"
    )
    assert actual == reference_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )


@pytest.mark.parametrize(
    "setting",
    [{"shingle_words": 0}, {"threshold": 0}, {"threshold": 0.01}, {"sketch_bits": 9}],
)
def test_rejects_invalid_sketcher_settings(setting):
    with pytest.raises(ValueError):
        Sketcher(**setting)
