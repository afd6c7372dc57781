"""Tests comparing BPE with tiktoken, and WordPiece counts with a reference tokenizer."""

import hashlib
from array import array
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, collect_sorted_tuples
from zonepulse.llm import queries
from zonepulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from zonepulse.llm.perfect_hash import PerfectHash
from zonepulse.llm.word_pieces import WordPieces

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
PIECES = st.text("abc", min_size=1, max_size=5).map(str.encode)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@settings(deadline=None)
@given(st.sets(st.binary(max_size=4), min_size=1, max_size=200).map(list))
def test_hash_is_minimal_and_perfect(keys):
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))
    assert 0 <= perfect_hash.slots([b"no such key"])[0] < len(keys)


@settings(deadline=None)
@given(
    st.lists(PIECES, unique=True, max_size=30), st.text("abc", min_size=1, max_size=60)
)
def test_bpe_merges_match_tiktoken_for_any_vocabulary(merged_tokens, word):
    ranks = {
        token: rank
        for rank, token in enumerate(dict.fromkeys(SINGLE_BYTES + merged_tokens))
    }
    (packed_ids,) = ByteBpe(ranks)._resolve([word])
    assert array("i", packed_ids).tolist() == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(word)


def test_document_encoding_matches_tiktoken_and_round_trips(
    either_spark, sample_dir, tokenizer_dir
):
    rows = make_edge_case_rows() + collect_sorted_tuples(
        queries.read_table(either_spark, sample_dir, "documents"), "doc_id", "text"
    )
    reference_encoding = build_tiktoken_encoding(
        read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    )

    def expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )

    encoded_df = queries.encode_documents(
        with_conflicting_columns(create_documents_df(either_spark, rows)),
        str(tokenizer_dir),
    )
    assert Counter(collect_sorted_tuples(encoded_df.drop("ids"))) == Counter(
        expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_invalid_utf8_round_trips_and_unknown_ids_decode_to_null(spark):
    codec = ByteBpe({token: rank for rank, token in enumerate(SINGLE_BYTES)})
    # The corrupted text is synthetic.
    invalid_utf8 = b"caf\xc3 \xff\xfe"
    assert collect_sorted_tuples(
        spark.range(1).select(codec.decode(codec.encode(F.lit(invalid_utf8))))
    ) == [(invalid_utf8,)]
    ids_df = spark.sql(
        "VALUES (array(104, 105)), (array()), (NULL), (array(104, NULL)), (array(256)), (array(-1))"
    )
    assert collect_sorted_tuples(ids_df.select(codec.decode("col1"))) == [
        (None,)
    ] * 4 + [(b"",), (b"hi",)]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        ByteBpe({b"a": 0})


def tokenize_longest_match(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> list[bytes]:
    pieces = []
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if pieces else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return []
        pieces.append(max(matches, key=len))
        word = word[len(pieces[-1]) :]
    return pieces


@settings(deadline=None, max_examples=500)
@given(
    st.sets(PIECES),
    st.sets(PIECES),
    st.sets(st.sampled_from([b"a", b"b", b"c"])),
    st.lists(PIECES, min_size=1),
)
def test_automaton_count_equals_longest_match_count(
    initial_pieces, continuation_pieces, letters, parts
):
    vocabulary = initial_pieces | letters, continuation_pieces | letters
    for word in (
        b"".join(parts),
        b"".join([*list(initial_pieces)[:1], *continuation_pieces])[:-1] or b"a",
    ):
        assert WordPieces(*vocabulary).pieces_in(word) == len(
            tokenize_longest_match(word, *vocabulary)
        )


def test_unknown_word_counts_as_one_token(spark):
    word_pieces = WordPieces.from_tokens(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    rows = [
        (1, "abcdz abcdx\nabcd"),
        (1, "abcdz abcdx\nabcd"),
        (2, None),
        (3, " "),
        (None, "a" + "b" * 500_000),
    ]
    counts_df = with_conflicting_columns(create_documents_df(spark, rows)).select(
        "doc_id", word_pieces.count("text").alias("counts")
    )
    expected = [
        (None, 1, 500_001, 0),
        (1, 3, 6, 1),
        (1, 3, 6, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert collect_sorted_tuples(counts_df, "doc_id", "counts.*") == expected


def test_vocabulary_with_byte_fallback_has_no_unknown_words(
    spark, sample_dir, tokenizer_dir
):
    word_pieces = WordPieces.from_sentencepiece(tokenizer_dir / "piece_bpe_32k.model")
    assert [
        word_pieces.pieces_in(word)
        for word in (b"information", b"information,", b"\xff\xfe")
    ] == [1, 2, 2]
    counts = collect_dicts(
        queries.word_piece_counts(spark, sample_dir, str(tokenizer_dir))
    )
    assert counts and all(
        row["n_unknown"] == 0 and row["n_tokens"] >= row["n_words"] for row in counts
    )
