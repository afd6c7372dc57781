"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html import unescape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, collect_sorted_tuples
from zonepulse.llm import queries
from zonepulse.llm.__main__ import main
from zonepulse.plans import get_equivalent_sql
from zonepulse.workspace import materialize

pytestmark = pytest.mark.side_by_side

EXPECTED_SCHEMAS = {
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.exact_duplicate_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.byte_bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.word_piece_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_file_index: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,ids:array<int>",
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_dir) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, f"{name}.parquet")).empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_corpus):
    # Run the queries concurrently because small jobs leave most cores idle.
    with ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(query, spark, empty_corpus)
            for query in reversed(EXPECTED_SCHEMAS)
        }
    for query, future in futures.items():
        assert (
            future.result()
            .schema.simpleString()
            .startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
        )
        assert future.result().isEmpty()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.exact_duplicate_groups]
)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(conn.sql(get_equivalent_sql(query)))
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("label", "folds", "held_out"), [("quality", 4, 2), ("toxic", 3, 1)]
)
def test_training_labels_exclude_held_out_fold(
    spark, sample_dir, label, folds, held_out
):
    training_ids = collect_sorted_tuples(
        queries.training_labels(spark, sample_dir, label), "doc_id"
    )
    assert {
        zlib.crc32(str(doc_id).encode()) % folds for (doc_id,) in training_ids
    } == set(range(folds)) - {held_out}


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["page_texts", "--data", sample_dir, "--out", f"{tmp_path}/texts"])
    texts_df = spark.read.parquet(f"{tmp_path}/texts")
    pages = collect_dicts(
        texts_df.join(
            queries.read_table(spark, sample_dir, "pages"), ["page_id", "url"]
        )
    )
    assert len(pages) == pq.read_metadata(Path(sample_dir, "pages.parquet")).num_rows
    for page in pages:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        assert page["text"] == "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert page["n_chars"] == len(page["text"])


def test_each_pipeline_stage_outputs_expected_documents(spark, data_root):
    # The toxic text is synthetic, built from words that the sample labels mark as toxic.
    text = generate_text(1, 300)
    toxic_text = f"{generate_text(2, 30)} you stupid idiot, you worthless moron"
    rows = [
        *make_edge_case_rows(),
        (20, toxic_text, "a"),
        (21, text, "a"),
        (22, text.upper(), "a"),
        (23, f"{text} more", "b"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(data_root / "sf0.1")), name)
        id_counts[name] = Counter(
            row["doc_id"] for row in collect_dicts(docs_df.select("doc_id"))
        )

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter([20])
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([0, 3, 21])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([23])
    assert (
        id_counts["mixing"][22] == 2
        and id_counts["mixing"] <= id_counts["near_dedup"] + id_counts["near_dedup"]
    )
    assert id_counts["byte_bpe"] == id_counts["mixing"]
