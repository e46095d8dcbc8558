"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "É é 中文 😀\x00 \x1c x",
    "12 34 !?",
]

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = [
    "score",
    "fingerprint",
    "component_id",
    "n_words",
    "shard",
    "start",
    "spans",
    "row",
    "cell",
    "unit",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split ``text`` on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("th", "er", "on", "an", "re", "ing", "st", "ly"),
) -> str:
    """Generate ``num_words`` random, space-separated words from ``syllables``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and extra columns to test name collisions."""
    return _create_corpus_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of ``vec_id``, ``embedding``, ``label`` and extra columns to test name collisions."""
    return _create_corpus_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def _create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra")))
    )
