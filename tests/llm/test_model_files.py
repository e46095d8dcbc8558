"""Saved models score as they did when they were fitted."""

import pytest
from pyspark.errors import AnalysisException

from hearthbook.llm.language import fit_languages, load_languages
from hearthbook.llm.model_files import load_arrays, save_arrays
from hearthbook.llm.pitman_yor import Sampler, fit_pitman_yor, load_pitman_yor
from hearthbook.llm.quality import fit_quality, load_quality
from hearthbook.llm.toxicity import fit_toxicity, load_toxicity
from hearthbook.sources.storage import scratch_space
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two kinds, which their ``mark`` and ``lang`` tell apart."""
    texts = [
        generate_text(seed, 20, ("ña", "os")) if seed % 2 else generate_text(seed, 20)
        for seed in range(40)
    ]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])).coalesce(1)
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    docs.selectExpr(
        "*", "doc_id % 2 AS mark", "if(doc_id % 2 = 0, 'aa', 'bb') AS lang"
    ).write.parquet(path)
    return path


def test_saved_classifiers_give_a_stream_the_same_scores(spark, folder, tmp_path):
    def scored(rows, languages, quality, toxicity):
        verdicts = (
            languages.identify("text"),
            quality.score("text"),
            toxicity.score("text"),
        )
        return rows.select("doc_id", *verdicts).toDF(
            "doc_id", "language", "quality", "toxicity"
        )

    docs = spark.read.parquet(folder)
    fitted = (
        fit_languages(docs, steps=5),
        fit_quality(docs, docs, "mark"),
        fit_toxicity(docs, docs, "mark"),
    )
    loaded = []
    for model, load in zip(fitted, (load_languages, load_quality, load_toxicity)):
        model.save(spark, tmp_path / load.__name__)
        loaded.append(load(spark, tmp_path / load.__name__))

    stream = scored(
        spark.readStream.schema(docs.schema).parquet(folder), *loaded
    ).writeStream
    stream.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    expected = sorted(scored(docs, *fitted).collect())
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == expected
    assert (
        expected[0].quality < expected[1].quality
        and expected[0].toxicity < expected[1].toxicity
    )


def test_a_saved_language_model_outlasts_the_tables_of_its_fit(spark, folder, tmp_path):
    docs = spark.read.parquet(folder)
    with scratch_space(spark):
        fitted = fit_pitman_yor(
            docs, Sampler(burn_in=0, samples=1, seed=7), shard_bytes=2000
        )
        fitted.save(spark, tmp_path / "model")
        expected = sorted(fitted.score(docs).collect())
    loaded = load_pitman_yor(spark, tmp_path / "model")
    assert (loaded.sampler, loaded.totals) == (
        fitted.sampler,
        fitted.totals,
    ) and loaded.shards > 1
    assert sorted(loaded.score(docs).collect()) == expected


def test_a_model_is_neither_overwritten_nor_taken_for_another_kind(
    spark, folder, tmp_path
):
    save_arrays(spark, tmp_path / "model", "first", weights=[1, 2])
    with pytest.raises(AnalysisException, match="already exists"):
        save_arrays(spark, tmp_path / "model", "first", weights=[3])
    for path in (tmp_path / "model", folder):
        with pytest.raises(ValueError, match="no model of the kind"):
            load_quality(spark, path)
    assert load_arrays(spark, tmp_path / "model", "first")["weights"].tolist() == [1, 2]
