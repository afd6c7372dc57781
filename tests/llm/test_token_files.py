"""Round-trip tests for directly addressable codes and the token shard files that use them."""

import json
import zlib
from array import array
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_dicts
from zonepulse.llm.addressable_codes import AddressableCodes
from zonepulse.llm.library_encoder import LibraryEncoder
from zonepulse.llm.token_files import (
    Shard,
    TokenReader,
    read_token_files,
    write_token_files,
)

VALUES = st.lists(
    st.one_of(st.integers(0, 9), st.integers(0, 70_000), st.integers(0, 2**32 - 1))
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return LibraryEncoder(tokenizer_file, end_id=2)


def expected_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(
    VALUES,
    st.integers(1, 150),
    st.sampled_from([None, [32], [8, 8, 8, 8], [1, 5, 13, 13]]),
)
def test_codes_support_full_decode_and_random_access(base_values, repeats, widths):
    values = np.array(base_values * repeats, np.uint32)
    codes = AddressableCodes.encode(values, widths)
    positions = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.take(positions), values[positions])


def test_zipf_distributed_ids_compress_below_16_bits_each():
    values = (np.random.default_rng(0).zipf(1.2, 100_000) % 50_000).astype(np.uint32)
    levels = AddressableCodes.encode(values).levels
    assert sum(
        level.chunks.nbytes + level.bitmap.nbytes + level.ranks.nbytes
        for level in levels
    ) < 1.3 * len(values)


def test_rejects_out_of_range_positions_and_values():
    with pytest.raises(IndexError):
        AddressableCodes.encode(np.array([1, 2])).take([2])
    with pytest.raises(ValueError):
        AddressableCodes.encode(np.array([256]), [4, 4])


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*" \n\t\x1c\x85\xa0 ​a1é.'s", "<|endoftext|>"])).map(
        "".join
    )
    | st.text()
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, text):
    assert array("I", *encoder.encode([text.encode()])).tolist() == expected_token_ids(
        tokenizer, text
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    tokenizer_file, tmp_path
):
    config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (config_path := tmp_path / "spaced.json").write_text(json.dumps(config))
    (packed_ids,) = LibraryEncoder(config_path, end_id=2).encode([b"one\ntwo"])
    assert array("I", packed_ids).tolist() == expected_token_ids(
        Tokenizer.from_file(str(config_path)), "one\ntwo"
    )


def test_token_files_contain_all_documents_ordered_by_doc_id(
    either_spark, tokenizer, tokenizer_file, tmp_path
):
    rows = make_edge_case_rows() + [(-n, generate_text(n, n)) for n in range(1, 60)]
    output_dir = f"{tmp_path}/tokens"
    docs_df = with_conflicting_columns(create_documents_df(either_spark, rows))
    write_token_files(docs_df, output_dir, tokenizer_file, end_id=2, shard_tokens=500)
    # Simulate an orphaned partial shard from a lost executor.
    (tmp_path / "tokens/shard-000000-0000-lost.dac").write_bytes(b"ZPDAC001")

    actual = sorted(
        collect_dicts(read_token_files(either_spark, output_dir)),
        key=lambda row: row["start"],
    )
    expected = Counter(
        (doc_id, *expected_token_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in actual) == expected
    assert [row["doc_id"] for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(len(row["ids"]) for row in actual)
    )
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in actual
    )

    corpus = np.concatenate([row["ids"] for row in actual])
    reader = TokenReader(output_dir)
    positions = [
        *range(3000),
        *np.random.default_rng(0).integers(len(corpus), size=500),
        len(corpus) - 1,
    ]
    assert len(reader) == len(corpus) and np.array_equal(
        reader.take(positions), corpus[positions]
    )


def test_empty_corpus_is_readable_and_overwrite_is_rejected(
    spark, tokenizer_file, tmp_path
):
    output_dir = f"{tmp_path}/tokens"
    write_token_files(
        create_documents_df(spark, []), output_dir, tokenizer_file, end_id=2
    )
    assert (
        read_token_files(spark, output_dir).isEmpty()
        and len(TokenReader(output_dir)) == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), output_dir, tokenizer_file, end_id=2
        )


def test_rejects_truncated_shard(tmp_path):
    shard_path = tmp_path / "shard.dac"
    Shard(
        np.array([1]), np.array([0, 3]), AddressableCodes.encode(np.array([5, 6, 2]))
    ).write(str(shard_path))
    shard_path.write_bytes(shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="incomplete"):
        Shard.open(str(shard_path))
