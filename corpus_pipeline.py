"""From raw documents to packed training sequences: filter, deduplicate, tokenise and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns,
including arbitrary extra columns and their nulls.

Texts are never truncated. The first stage drops null and empty texts. If passed directly to a later
stage, such a text is scored by the model's bias, treated as a duplicate of all other empty texts,
left unchanged or packed as a single end token, depending on the stage. Deduplication keeps the
smallest id, and score thresholds are inclusive. Rows that share an id are kept or dropped together,
and rows with a null id are filtered but neither deduplicated nor packed. Empty input produces no
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.language import fit_languages
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.quality import fit_quality
from hearthbook.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_THRESHOLD,
    WORD_TOKENIZER,
    in_fold,
    read_table,
    resolve_tokenizer_path,
)
from hearthbook.llm.simhash import drop_near_duplicates
from hearthbook.llm.substrings import remove_repeats
from hearthbook.sources.storage import prepare_job_folder, scratch_space

# Below this score, no single language accounts for enough of the text.
MIN_LANGUAGE_CONFIDENCE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, an unknown script, or no confident match to a corpus language.

    If no document has a language label, fall back to keeping every document that contains a letter.
    """
    model = fit_languages(docs.filter(~in_fold(2, 4)))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_CONFIDENCE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels and drop documents that score below the threshold."""
    model = fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    )
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left empty."""
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("document")), window=50
    )
    is_modified = F.col("n_removed") > 0
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_docs = deduplicated.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(
        F.when(is_modified, updated_doc).otherwise(F.col("document")).alias("document")
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 2,048-token sequences, with ids and a checksum per segment."""
    segments = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID, capacity=2048
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_first_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage is written to ``<output>/<stage>.parquet``, by default under ``spark.checkpoint.dir``,
    and read back by the next. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    job_folder = prepare_job_folder(spark, output, "corpus_pipeline", sf_dir)
    for name, stage in STAGES:
        with scratch_space(spark):
            stage_path = job_folder.create(
                f"{name}.parquet",
                lambda path: stage(spark, docs, sf_dir).write.parquet(path),
            )
        docs = spark.read.parquet(stage_path)
    return docs
