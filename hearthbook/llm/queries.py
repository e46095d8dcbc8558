"""Queries that run each operator on a corpus folder with its production settings.

A folder contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Texts and token
ids are reported as digests, so two runs can be compared row by row without transferring the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import bpe
from hearthbook.llm.embedding_dedup import find_embedding_duplicates
from hearthbook.llm.language import fit_languages
from hearthbook.llm.linear import LinearModel
from hearthbook.llm.multi_index import nearest_neighbours
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.pitman_yor import fit_pitman_yor
from hearthbook.llm.quality import fit_quality
from hearthbook.llm.simhash import find_near_duplicates
from hearthbook.llm.substrings import remove_repeats
from hearthbook.llm.toxicity import fit_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning by its first (id) column if it has too few partitions to use all cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``. Folds are assigned solely by a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return its token count and digests."""
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    round_trip_df = read_table(spark, folder, "documents").select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate component (Hamming distance <= 2)."""
    components = find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality classifier trained on labels from two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _predict_held_out(docs, model, held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on labels from three quarters of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _predict_held_out(docs, model, held_out, TOXICITY_THRESHOLD)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document chunk."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    packed_df = pack_documents(
        read_table(spark, folder, "documents"), tokenizer_path, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeat_removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_languages(docs.filter(~held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity threshold 0.98) and near-duplicate component."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 7)
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = F.lit(model.totals.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _predict_held_out(
    docs: DataFrame, model: LinearModel, held_out: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
