"""Build a tokenized training mix from raw documents: ``python corpus_pipeline.py TABLES OUT``.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is materialized as Parquet and read back as the next stage's input, so completed stages are not recomputed after
an executor failure. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import queries
from zonepulse.llm.exact_dedup import drop_exact_duplicates
from zonepulse.llm.minhash import Sketcher
from zonepulse.llm.mixing import plan_mix, repeat_rows
from zonepulse.llm.near_dedup import drop_near_duplicates
from zonepulse.llm.steps import pack_row_struct
from zonepulse.llm.texts import word_count
from zonepulse.llm.toxicity import drop_toxic, fit_toxicity
from zonepulse.session import build_session
from zonepulse.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Empty texts are kept."""
    labels = queries.training_labels(spark, sf_dir, "toxic")
    model = fit_toxicity(queries.read_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(docs, model, queries.DECISION_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity >= 0.8). Empty texts are kept."""
    return drop_near_duplicates(docs, Sketcher(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default source weights. Null counts as a source, and empty texts have size zero."""
    sized_df = pack_row_struct(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    plan = plan_mix(
        sized_df,
        queries.default_source_weights(docs),
        queries.MIX_SHARE,
        queries.MIX_MAX_COPIES,
    )
    return repeat_rows(plan).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, with digests of the ids and decoded text. Null or empty text yields no ids."""
    return queries.encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents and return one row per document copy in the mix."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the result as Parquet")
    args = parser.parse_args()
    run(build_session("zonepulse corpus pipeline"), args.tables).write.parquet(args.out)
