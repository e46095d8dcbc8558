"""Tests for the quality, toxicity and language classifiers, covering optimisers, sampling and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthbook.llm.frames import select_id_and_text
from hearthbook.llm.gru import PAD, BiGru
from hearthbook.llm.language import LanguageModel, fit_languages
from hearthbook.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
)
from hearthbook.llm.sampling import draw_sample
from hearthbook.llm.toxicity import Ftrl, fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df

OTHER_SYLLABLES = ("ción", "ña", "os", "que", "lla", "do")


def applied(spark, column, texts):
    rows = documents(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def create_labeled_docs(spark, texts):
    """Create documents labelled by index parity, including a duplicate row and null IDs, texts and labels."""
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, "no id"),
            (-1, None),
            (-2, "no label"),
        ],
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(-1, len(texts))] + [
        (0, 0),
        (None, 1),
        (-2, None),
    ]
    return docs_df, create_df(spark, label_rows, doc_id="bigint", mark="int")


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts_df = select_id_and_text(
        documents(spark, [(doc_id, f"{doc_id:10}") for doc_id in range(1000)]),
        "doc_id",
        "text",
    )
    labels_df = texts_df.select("doc_id", (F.col("doc_id") < 100).alias("label"))
    sample = draw_sample(texts_df, labels_df, max_rows=80, max_bytes=10_000)
    assert (
        len(sample.texts) == 80
        and 25 < sum(sample.labels) < 55
        and sample.population == {True: 100, False: 900}
    )
    assert [int(text) < 100 for text in sample.texts.to_pylist()] == sample.labels
    assert (
        draw_sample(texts_df.repartition(5), labels_df, max_rows=500, max_bytes=809)
        == sample
    )


def test_log_count_ratios_and_max_margin_solution():
    examples = [np.array([0]), np.array([1])]
    is_positive = np.array([True, False])
    ratios = log_count_ratios(examples, is_positive, 2)
    assert ratios == pytest.approx([np.log(2), -np.log(2)])
    weights, bias = dual_coordinate_descent(
        examples, is_positive, ratios, cost=100, tolerance=1e-6, max_epochs=500
    )
    assert [*weights * ratios, bias] == pytest.approx([1, -1, 0], abs=1e-4)
    weights, _ = dual_coordinate_descent(examples, is_positive, ratios, cost=0.1)
    assert weights == pytest.approx(0.1 * abs(ratios))


def test_ftrl_matches_published_update_rule():
    # One gradient of -0.5 gives z = -0.5 and n = 0.25, so w = (0.5 - l1) / ((beta + 0.5) / alpha + l2).
    learner = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    features, weights, bias = learner.fit([np.array([3])], np.array([True]), 5)
    assert features.tolist() == [3] and [*weights, bias] == pytest.approx([0.4, 0.5])


def test_quality_model_separates_held_out_clean_and_corrupted_text(spark):
    # Synthetic text, deliberately corrupted for this test.
    def generate_corrupted_text(seed):
        text = generate_text(seed, 60)
        return [
            text.upper().replace(" ", "!! "),
            text.replace(" ", "### "),
            f"{generate_text(seed, 1)} " * 60,
        ][seed % 3]

    model = fit_quality(
        *create_labeled_docs(
            spark,
            [
                generate_text(seed, 60) if seed % 2 else generate_corrupted_text(seed)
                for seed in range(120)
            ],
        ),
        "mark",
    )
    scores = applied(
        spark,
        model.score("text"),
        [
            generate_text(500, 60),
            generate_text(501, 150_000),
            *map(generate_corrupted_text, range(600, 603)),
        ],
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False, False]
    edge_case_scores = applied(spark, model.score("text"), EDGE_CASE_TEXTS)
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1] == edge_case_scores[2]
    )


def test_toxicity_model_is_sparse_and_detects_insults_at_end_of_long_texts(spark):
    # Synthetic insults, invented for this test.
    insults = ["grobnik", "flurbs"]
    texts = [
        f"{generate_text(seed, 60)} {insults[seed // 2 % 2] * (seed % 2)}"
        for seed in range(400)
    ]
    model = fit_toxicity(*create_labeled_docs(spark, texts), "mark")
    clean_text = f"{generate_text(900, 60)} " * 3000
    scores = applied(
        spark,
        model.score("text"),
        [
            clean_text,
            clean_text + "GROBNIK!",
            f"flurbses {generate_text(901, 60)}",
            *EDGE_CASE_TEXTS,
        ],
    )
    assert [score >= 0.3 for score in scores[:3]] == [False, True, True] and len(
        model.weights
    ) < 200
    assert all(0 <= score <= 1 for score in scores) and scores[3] == scores[4]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BiGru(*(weights.astype(float) for weights in BiGru.random(3, 4, rng)))
    windows = rng.integers(0, 5, (7, 4)).astype(np.uint8)
    labels = np.array([0, 2, 1, 2])
    windows[4:, 1] = PAD

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(4)][windows != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.standard_normal(weights.shape) * (weights != 0)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
    assert network.probabilities(windows)[:4, :, 1] == pytest.approx(
        network.probabilities(windows[:4])[:, :, 1]
    )


def test_language_predictions_are_pooled_over_full_text(spark):
    texts = [
        (
            generate_text(seed, 40, OTHER_SYLLABLES)
            if seed % 2
            else generate_text(seed, 40)
        )
        for seed in range(40)
    ]
    docs_df, labels_df = create_labeled_docs(spark, texts)
    train_df = docs_df.join(labels_df, "doc_id", "left").withColumn(
        "lang", F.get(F.array(F.lit("aa"), F.lit("bb")), "mark")
    )
    model = fit_languages(train_df, steps=60)
    mixed_text = (
        f"{generate_text(97, 5000)} {generate_text(98, 100_000, OTHER_SYLLABLES)}"
    )
    predictions = applied(
        spark,
        model.identify("text"),
        [generate_text(99, 5).upper(), mixed_text, *EDGE_CASE_TEXTS],
    )
    assert [prediction.lang for prediction in predictions[:2]] == [
        "aa",
        "bb",
    ] and 0.8 < predictions[1].score < 0.98
    assert [prediction == ("und", 0) for prediction in predictions[2:]] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]

    prefix = generate_text(95, 100)
    suffix = generate_text(96, 100, OTHER_SYLLABLES)
    null_text_spans, spans = applied(
        spark, model.spans("text"), [None, prefix + suffix]
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert (
        null_text_spans == []
        and np.mean(
            np.array(labels) == ["aa"] * len(prefix) + ["bb"] * len(suffix.encode())
        )
        > 0.9
    )


def test_unseen_script_scores_low_and_digits_do_not_dilute_short_text_score(spark):
    syllables = {
        "aa": ("th", "er", "ing", "st"),
        "bb": OTHER_SYLLABLES,
        "cc": ("ος", "και", "το", "μα"),
    }
    labels = list(syllables) * 10
    texts = [
        f"{generate_text(seed, 40, syllables[lang])} {7 ** (30 + seed)}"
        for seed, lang in enumerate(labels)
    ]
    model = LanguageModel.learn(pa.array(texts), labels, units=12, steps=100)
    known_script_texts = [
        f"{generate_text(50, 3, OTHER_SYLLABLES)} {3**120}",
        generate_text(51, 20, syllables["cc"]),
    ]
    unseen_script_texts = [
        generate_text(52, 30, ("ст", "но", "ва", "ли")),
        generate_text(53, 30, "中文语言的是"),
    ]
    predictions = applied(
        spark, model.identify("text"), known_script_texts + unseen_script_texts
    )
    assert [prediction.lang for prediction in predictions[:2]] == [
        "bb",
        "cc",
    ] and predictions[0].score > 0.5
    assert all(
        prediction.lang in syllables and prediction.score < 0.1
        for prediction in predictions[2:]
    )
    (spans,) = applied(
        spark,
        model.spans("text"),
        [f"{known_script_texts[1]} {unseen_script_texts[1]}"],
    )
    assert (spans[0].lang, spans[-1].lang) == ("cc", "und")


def test_empty_training_set_yields_default_predictions(spark):
    docs_df = documents(spark, []).withColumns(
        {"lang": F.lit("aa"), "quality": F.lit(1), "toxic": F.lit(1)}
    )
    score_cols = fit_quality(docs_df, docs_df).score("text"), fit_toxicity(
        docs_df, docs_df
    ).score("text")
    language_model = fit_languages(docs_df)
    predictions_col = F.struct(
        *score_cols, language_model.identify("text"), language_model.spans("text")
    )
    assert applied(spark, predictions_col, ["some words"]) == [
        (0.5, 0.5, ("und", 0), [])
    ]
    assert docs_df.select(predictions_col).collect() == []
