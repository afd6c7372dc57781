"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df
from zonepulse.schemas import INT, LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING, source=STRING)
LABEL_SCHEMA = build_schema(doc_id=LONG, label=INT)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's   they'll\n\n  we'VE 12345 6,7 ",
    "Ünïcödé ÉCOLE école 日本語 😀‍😀 é",
    "no break   thin  　wide\x85next \x1c\x1d sep\x1f",
    "nul\x00byte <|endoftext|> ###%%% �",
    "x" * 3000,
)

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id row key name content part rank position last digest identity group tile label weight size draw salt kept "
    "component repeat host wrapper vector width shard block score ids counts sketch"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate words from random syllables, with a skewed frequency distribution."""
    syllables = "ka lo mi ter on sha vu ne pi ro da ful".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3))))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(random.Random(seed), count))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return create_df(
        spark, DOCUMENT_SCHEMA, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(
        spark, LABEL_SCHEMA, [dict(zip(LABEL_SCHEMA.names, row)) for row in rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``INTERNAL_COLUMN_NAMES`` missing from ``df``, plus one with a dotted name."""
    names = [name for name in (*INTERNAL_COLUMN_NAMES, "a.b") if name not in df.columns]
    return df.select("*", *[F.lit("theirs").alias(name) for name in names])


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts, and a null id."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (3, "a"),
        (4, "another text"),
        (None, "no id"),
    ]
