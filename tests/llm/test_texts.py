"""Tests for repartitioning documents and splitting batches of text into words."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.rows import collect_sorted_tuples
from zonepulse.llm.steps import repartition_for_parallelism
from zonepulse.llm.texts import PieceCache, Words, word_count

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"abcdefgh", b"\0", b"\xff", b" ", b"\n", b"\x1c"])
    ).map(b"".join)
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = create_documents_df(spark, make_edge_case_rows()).select(
        "text", word_count("text").alias("words")
    )
    assert all(
        count == len((text or "").encode().split())
        for text, count in collect_sorted_tuples(counts_df)
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows()).coalesce(1)
    result_df = repartition_for_parallelism(docs_df)
    assert result_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert (
        collect_sorted_tuples(result_df) == collect_sorted_tuples(docs_df)
        and repartition_for_parallelism(result_df) is result_df
    )


def test_piece_cache_recomputes_only_after_exceeding_capacity():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or map(str.upper, pieces), capacity=2
    )
    actual = [
        list(map("".join, cache.look_up(batch)))
        for batch in (["aba"], ["b", "c"], ["a", ""])
    ]
    assert actual == [["ABA"], ["B", "C"], ["A", ""]]
    assert sorted(cache_misses) == ["a", "a", "b", "c"]
