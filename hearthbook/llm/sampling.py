"""Size-bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup


class Sample(NamedTuple):
    """Untruncated ``texts``, their ``labels``, and the population row count for each sampled label."""

    texts: pa.Array
    labels: list
    population: dict


def draw_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a roughly class-balanced sample of untruncated texts, capped at ``max_rows`` and ``max_bytes`` in total.

    ``texts`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. Sampling uses a hash
    of the id, so it is independent of partitioning. Null labels and null or empty texts are excluded,
    and ids are deduplicated by taking the maximum text and label. Selection shuffles only ids and
    sizes; the selected ids (at most ``max_rows``) are then broadcast to fetch their texts.
    """
    valid_labels = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    label_counts = valid_labels.groupBy("label").agg(F.count("*").alias("total"))
    text_sizes = (
        texts.groupBy("doc_id")
        .agg(F.max(F.octet_length("text")).alias("size"))
        .filter(F.col("size") > 0)
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * F.col(
        "total"
    )
    candidates = (
        lookup(valid_labels.join(text_sizes, "doc_id"), label_counts, "label")
        .orderBy(sort_key, "doc_id")
        .limit(max_rows)
    )

    label_by_id = {}
    population = {}
    remaining_bytes = max_bytes
    for row in candidates.collect():
        if row.size <= remaining_bytes:
            label_by_id[row.doc_id], population[row.label] = row.label, row.total
            remaining_bytes -= row.size
    sampled_ids = texts.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(list(label_by_id), pa.int64())})
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    table = sampled_texts.toArrow().sort_by("doc_id")
    return Sample(
        table["text"].combine_chunks(),
        [label_by_id[doc_id] for doc_id in table["doc_id"].to_pylist()],
        population,
    )
