"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to an entire table.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``. Vocabulary files
are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
Per-document queries preserve duplicate rows and null ids, and return no rows for an empty table.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import vantage_trees
from zonepulse.llm.byte_bpe import ByteBpe, read_ranks
from zonepulse.llm.exact_dedup import exact_duplicates
from zonepulse.llm.html_extraction import extract_text
from zonepulse.llm.labelled import assign_fold
from zonepulse.llm.minhash import Sketcher
from zonepulse.llm.mixing import plan_mix
from zonepulse.llm.near_dedup import near_duplicates
from zonepulse.llm.quality import fit_quality
from zonepulse.llm.steps import repartition_for_parallelism
from zonepulse.llm.texts import word_count
from zonepulse.llm.token_files import read_token_files, write_token_files
from zonepulse.llm.toxicity import fit_toxicity
from zonepulse.llm.word_pieces import WordPieces
from zonepulse.parallel.running import count, with_running_aggregates
from zonepulse.workspace import materialize, new_scratch_path

DECISION_THRESHOLD = 0.7
PRUNING_FACTOR = 1.5
END_OF_DOCUMENT = 2

# Default mix settings: the weights assigned round-robin to sorted sources, the output size relative to the
# corpus, and the maximum copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_COPIES = 2

# Maps each label to its number of folds and the index of the fold held out from training.
_HOLDOUT_FOLDS = {"quality": (4, 2), "toxic": (3, 1)}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    return near_duplicates(docs, Sketcher(shingle_words=3, threshold=0.85))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the id of the document to keep."""
    groups_df = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = vantage_trees.build_index(embeddings)
    return vantage_trees.search(
        index,
        embeddings.filter(F.col("vec_id") % 100 == 0),
        k=10,
        factor=PRUNING_FACTOR,
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode_documents(
        repartition_for_parallelism(read_table(spark, data_dir, "documents")),
        tokenizer_dir,
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default source mix."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sized"
    )
    plan_df = plan_mix(
        doc_sizes, default_source_weights(doc_sizes), MIX_SHARE, MIX_MAX_COPIES
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in code points."""
    extracted_df = extract_text(
        repartition_for_parallelism(read_table(spark, data_dir, "pages")).select(
            "page_id", "url", "html"
        )
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, tokens and unknown words per document using greedy longest-match WordPiece tokenization."""
    tokenizer = WordPieces.from_sentencepiece(
        _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", tokenizer.count("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, "quality", model.score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained without the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _predict_labels(docs, "toxic", model.score("text"))


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the given column of ``labels``, excluding its holdout fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label))
        .select("doc_id", F.col(label).alias("label"))
    )


def default_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``MIX_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    ranked_df = with_running_aggregates(
        sources, [], ["is_null", "source"], place=count()
    )
    weight_index = ((F.col("place") - 1) % len(MIX_WEIGHTS)).cast("int")
    return ranked_df.select(
        "source", F.get(F.lit(list(MIX_WEIGHTS)), weight_index).alias("weight")
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, ``n_tokens``, digests of the ids and decoded bytes, and ``ids``."""
    tokenizer = ByteBpe(
        read_ranks(_get_vocabulary_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    )
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> Path:
    if not (vocabulary_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return Path(vocabulary_dir, name)


def _is_held_out(label: str) -> Column:
    num_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return assign_fold(F.col("doc_id"), num_folds).eqNullSafe(holdout_fold)


def _predict_labels(docs: DataFrame, label: str, score: Column) -> DataFrame:
    scored_df = repartition_for_parallelism(docs).select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
