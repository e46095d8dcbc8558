"""Tests for the corpus queries and pipeline, run on the sample corpus with production settings."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hearthbook.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def table(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet")


def read_column_by_doc_id(folder, name, column):
    columns = table(folder, name).to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(spark, small_book):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    )
    expected = []
    for doc_id, text in read_column_by_doc_id(small_book, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert sorted(queries.token_digests(spark, small_book).collect()) == sorted(
        expected
    )


def test_repeat_removal_matches_reference_sql(spark, small_book):
    connection = connect()
    connection.register("documents", table(small_book, "documents"))
    expected = connection.execute(queries_sql.REPEAT_REMOVAL_DIGESTS).fetchall()
    assert sorted(
        queries.repeat_removal_digests(spark, small_book).collect()
    ) == sorted(expected)
    assert any(n_removed for _, _, n_removed, _ in expected)


@pytest.mark.parametrize(
    ("query", "answer", "name", "column", "fold", "folds", "accuracy"),
    [
        (queries.quality_scores, "predicted", "labels", "quality", 1, 3, 0.98),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 2, 4, 0.92),
        (queries.language_predictions, "lang_pred", "documents", "lang", 2, 4, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, medium_book, query, answer, name, column, fold, folds, accuracy
):
    rows = query(spark, medium_book).collect()
    labels = read_column_by_doc_id(medium_book, name, column)
    assert len(rows) == len(table(medium_book, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row[answer] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= accuracy


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_book
):
    held_out = (
        queries.language_model_scores(spark, medium_book).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_pipeline_applies_every_stage(spark, small_book, tmp_path):
    docs = table(small_book, "documents")
    quality_labels = read_column_by_doc_id(small_book, "labels", "quality")
    high_quality_docs = [
        row
        for row in docs.to_pylist()
        if quality_labels.get(row["doc_id"]) == 1 and row["lang"] == "en"
    ]
    source_doc = max(high_quality_docs, key=lambda row: row["n_chars"])
    words = source_doc["text"].split()
    unique_text = " ".join(words[::-1])
    injected = {
        1000: source_doc["text"],
        1001: f"{unique_text} {' '.join(words[10:90])}",
        **dict(enumerate(EDGE_CASE_TEXTS[:3], 1002)),
    }
    injected[1005] = generate_text(1, 80, ("ст", "но", "ва", "ли"))
    rows = [
        *docs.to_pylist(),
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected.items()),
    ]
    corpus = pa.Table.from_pylist([*rows, rows[-1]], docs.schema)
    for conflicting_column in ("n_removed", "document", "score"):
        corpus = corpus.append_column(
            conflicting_column, pa.repeat("extra", len(corpus))
        )
    pq.write_table(corpus, tmp_path / "documents.parquet")
    pq.write_table(table(small_book, "labels"), tmp_path / "labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    after_language, after_quality, after_near_dedup, after_substring_dedup = (
        read_column_by_doc_id(tmp_path / "out", name, "text") for name in stage_names
    )
    assert all(
        table(tmp_path / "out", name).schema.names == corpus.schema.names
        for name in stage_names
    )
    assert set(injected) & set(after_language) == {1000, 1001} and len(
        after_language
    ) >= len(docs)
    assert all(
        (doc_id in after_quality) == bool(label)
        for doc_id, label in quality_labels.items()
    )
    assert (
        1000 in after_quality
        and 1000 not in after_near_dedup
        and after_near_dedup[1001] == injected[1001]
    )
    assert after_substring_dedup[1001] == unique_text and read_column_by_doc_id(
        tmp_path / "out", stage_names[-1], "n_chars"
    )[1001] == len(unique_text)
    assert {piece.doc_id for piece in pieces} == set(after_substring_dedup)


def test_pipeline_handles_empty_corpus(spark, small_book, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(table(small_book, name)[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_book):
    docs = documents(
        spark,
        [
            (1, ""),
            (2, None),
            (3, "three more words"),
            (3, "three more words"),
            (None, "no id"),
        ],
    )
    docs = docs.withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_book)
        assert name == "packing" or result.dtypes == docs.dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(result.select("doc_id"))
        ]
    assert ids_by_stage["language_id"] == [None, 3, 3] and ids_by_stage[
        "near_dedup"
    ] == [None, 1, 3, 3]
    assert ids_by_stage["substring_dedup"] == [None, 1, 2, 3, 3] and ids_by_stage[
        "packing"
    ] == [1, 2, 3, 3]
    assert (1 in ids_by_stage["quality"]) == (2 in ids_by_stage["quality"])


def test_language_filter_keeps_non_blank_texts_when_corpus_is_unlabelled(
    spark, small_book
):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, small_book)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [3, 4, 5]


def test_queries_handle_single_empty_document(spark, small_book, tmp_path):
    docs = pa.Table.from_pylist(
        [{"doc_id": 7, "text": "", "lang": "en"}], table(small_book, "documents").schema
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    empty_digest, folder = sha256(""), str(tmp_path)
    assert queries.token_digests(spark, folder).collect() == [
        (7, 0, empty_digest, empty_digest)
    ]
    assert queries.simhash_components(spark, folder).collect() == [(7, "0" * 16, 7)]
    assert queries.repeat_removal_digests(spark, folder).collect() == [
        (7, 0, 0, empty_digest)
    ]
    assert queries.language_predictions(spark, folder).drop("held_out").collect() == [
        (7, "und", 0)
    ]
    pieces = queries.packed_pieces(spark, folder).drop("sequence_id")
    assert pieces.collect() == [(7, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0)]
