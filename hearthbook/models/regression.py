"""Generalised linear models fitted on Spark, stored as readable tables and scored with SQL expressions.

Insurers must be able to explain a rating, so a model consists of one weight per numeric feature and
a table with one effect per level of each categorical feature. Fitting alternates between Spark ML
for the weights and a grouped aggregate for the effects, so categorical features can have any
cardinality. Scoring never drops a row: missing numeric values are imputed with the training median,
outliers are clipped to the training range, and unseen levels have zero effect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from enum import Enum

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_divide
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.sources.book import create_literal_df
from hearthbook.sources.storage import Folder, materialise

# L2 regularisation strength, expressed as a number of pseudo-observations. Only matters for small samples.
_SHRINKAGE_ROWS = 3.0
_MAX_SCORE = 40.0

_COEFFICIENT_SCHEMA = "family string, input string, low double, high double, centre double, scale double, weight double"
_LEVEL_SCHEMA = "input string, level string, rows bigint, effect double"
_EVALUATION_SCHEMA = "measure string, test_rows bigint, model double, baseline double"


class ModelFamily(Enum):
    """The type of target a model predicts, mapped to its GLM family."""

    RATE = "poisson"
    AMOUNT = "gaussian"
    CHANCE = "binomial"


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model that predicts ``label`` from the features. Amounts are log-transformed.

    For a rate, ``label`` is a count and ``exposure`` names the column with the time at risk.
    Level effects are shrunk toward zero by ``credibility`` pseudo-observations (events, for a rate).
    """

    family: ModelFamily
    label: str
    prediction: str
    numbers: Sequence[str]
    categories: Sequence[str]
    exposure: str | None = None
    credibility: float = 10.0


@dataclass(frozen=True)
class Coefficient:
    """The weight of a numeric feature, a categorical effect (no ``scale``) or the intercept (no ``input``)."""

    input: str | None = None
    low: float | None = None
    high: float | None = None
    centre: float | None = None
    scale: float | None = None
    weight: float = 0.0

    def value(self) -> Column:
        """Return the feature expression that the weight multiplies."""
        if self.input is None:
            return F.lit(1.0)
        if self.scale is None:
            return F.col(_effect_column(self.input))
        imputed = F.coalesce(_finite_or_null(self.input), F.lit(self.centre))
        return (
            F.least(F.greatest(imputed, F.lit(self.low)), F.lit(self.high))
            - self.centre
        ) / self.scale


@dataclass(frozen=True)
class Model:
    """A fitted model. ``levels`` holds the training row count and ``effect`` per ``input`` and ``level``."""

    family: ModelFamily
    terms: Sequence[Coefficient]
    levels: DataFrame

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column`` with the predicted rate per unit of exposure, typical amount or probability."""
        categories = [
            term.input for term in self.terms if term.input and term.scale is None
        ]
        scored = _with_effects(df, self.levels, categories).withColumn(
            output_column, _inverse_link(self.family, _score(self.terms))
        )
        return scored.select(*dict.fromkeys([*df.columns, output_column]))

    def save(self, folder: Folder) -> None:
        """Write the ``model_levels`` table first and the ``model`` table last."""
        folder.write("model_levels", self.levels)
        rows = [(self.family.name, *astuple(term)) for term in self.terms]
        folder.write(
            "model", create_literal_df(folder.spark, rows, _COEFFICIENT_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> Model:
        """Load the model saved in a job's ``output`` folder for scoring new rows."""
        folder = Folder(spark, output)
        rows = folder.read("model", _COEFFICIENT_SCHEMA).collect()
        levels = folder.read("model_levels", _LEVEL_SCHEMA)
        return cls(
            ModelFamily[rows[0].family], [Coefficient(*row[1:]) for row in rows], levels
        )


def held_out(id_column: str, fraction: float = 0.2) -> Column:
    """Return a deterministic, hash-based predicate that assigns about ``fraction`` of ids to the test set."""
    return F.xxhash64(id_column) < int(-(2**63) + fraction * 2**64)


def fit(train_df: DataFrame, spec: ModelSpec, num_iterations: int = 2) -> Model:
    """Fit the numeric weights and then each categorical feature's effects, ``num_iterations`` times.

    Returns an intercept-only model if the training data is empty or has no variation.
    """
    label = F.col(spec.label).cast("double")
    label = F.log(label) if spec.family is ModelFamily.AMOUNT else label
    exposure = F.col(spec.exposure) if spec.exposure else F.lit(1)
    summary = train_df.agg(
        F.count("*").alias("rows"),
        F.sum(label).alias("label_sum"),
        F.sum(exposure).alias("exposure"),
        (F.min(label) < F.max(label)).alias("varies"),
        *(
            F.percentile_approx(_finite_or_null(name), [0.001, 0.5, 0.999]).alias(name)
            for name in spec.numbers
        ),
    ).first()
    numeric_terms = [
        Coefficient(name, low, high, median, (high - low) / 4)
        for name in spec.numbers
        for low, median, high in [summary[name] or (0, 0, 0)]
        if low < high
    ]
    coefficients = [
        Coefficient(
            weight=_baseline_score(
                spec.family, summary.label_sum or 0.0, summary.exposure or 0
            )
        )
    ]
    empty_levels = create_literal_df(train_df.sparkSession, [], _LEVEL_SCHEMA)
    if not summary.varies:
        return Model(spec.family, coefficients, empty_levels)

    df = train_df.select(
        *{*spec.numbers, *spec.categories},
        label.alias("_label"),
        F.log(exposure).alias("_offset"),
    )
    levels: dict[str, DataFrame] = {}
    for _ in range(num_iterations if spec.categories else 1):
        if numeric_terms:
            coefficients = _fit_weights(
                _add_effects_to_offset(df, levels),
                numeric_terms,
                spec.family,
                _SHRINKAGE_ROWS / summary.rows,
            )
        for name in spec.categories:
            levels.pop(name, None)
            levels[name] = materialise(
                _fit_effects(
                    _add_effects_to_offset(df, levels), name, coefficients, spec
                )
            )
    categorical_terms = (Coefficient(name, weight=1.0) for name in spec.categories)
    return Model(
        spec.family,
        [*coefficients, *categorical_terms],
        union_by_name([empty_levels, *levels.values()]),
    )


def evaluate(predictions: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return one row comparing the model with a naive baseline on the ``is_test`` rows.

    Rates use Poisson deviance with a flat-rate baseline, amounts use mean absolute log error
    with a median baseline, and probabilities use the area under the ROC curve.
    """
    train_df = predictions.filter(~F.col("is_test"))
    test_df = predictions.filter("is_test")
    label = F.col(spec.label).cast("double")
    predicted = F.col(spec.prediction)
    if spec.family is ModelFamily.CHANCE:
        class_counts = dict(test_df.groupBy(spec.label).count().collect())
        scored = test_df.select(label.alias("label"), predicted.alias("rawPrediction"))
        auc = (
            BinaryClassificationEvaluator().evaluate(scored)
            if len(class_counts) == 2
            else None
        )
        row = ("area_under_roc", sum(class_counts.values()), auc, 0.5)
        return create_literal_df(predictions.sparkSession, [row], _EVALUATION_SCHEMA)
    if spec.family is ModelFamily.RATE:
        metric_name = "mean_poisson_deviance"
        loss_fn = _poisson_deviance
        baseline = train_df.agg(
            safe_divide(F.sum(label), F.sum(spec.exposure))
        ).scalar() * F.col(spec.exposure)
    else:
        metric_name = "mean_absolute_log_error"
        loss_fn = _absolute_log_error
        baseline = train_df.agg(F.percentile_approx(label, 0.5)).scalar()
    return test_df.withColumn("guess", baseline).agg(
        F.lit(metric_name).alias("measure"),
        F.count("*").alias("test_rows"),
        F.avg(loss_fn(label, predicted)).alias("model"),
        F.avg(loss_fn(label, F.col("guess"))).alias("baseline"),
    )


def learn(
    examples: DataFrame,
    spec: ModelSpec,
    folder: Folder,
    columns: Sequence[str],
    model_path: str | None = None,
) -> DataFrame:
    """Train on the labelled, non-test ``examples`` and return ``columns`` and a prediction for every row.

    Writes the ``model``, ``predictions`` and ``evaluation`` tables. If ``model_path`` points to the
    output folder of an earlier run, that model is loaded and training is skipped.
    """
    output_columns = list(dict.fromkeys([*columns, spec.label]))
    examples = materialise(
        examples.select(*output_columns, *spec.numbers, *spec.categories)
    )
    if model_path is None and not folder.has("model"):
        fit(
            examples.filter(~F.col("is_test") & F.col(spec.label).isNotNull()), spec
        ).save(folder)
    scored = Model.load(folder.spark, model_path or folder.path).score(
        examples, spec.prediction
    )
    predicted = F.col(spec.prediction) * (F.col(spec.exposure) if spec.exposure else 1)
    predictions = folder.write(
        "predictions", scored.select(*output_columns, predicted.alias(spec.prediction))
    )
    folder.write("evaluation", evaluate(predictions, spec))
    return predictions.select(*columns, spec.prediction)


def _score(terms: Sequence[Coefficient]) -> Column:
    return sum(term.value() * term.weight for term in terms)


def _inverse_link(family: ModelFamily, score: Column) -> Column:
    score = F.least(F.greatest(score, F.lit(-_MAX_SCORE)), F.lit(_MAX_SCORE))
    return 1 / (1 + F.exp(-score)) if family is ModelFamily.CHANCE else F.exp(score)


def _finite_or_null(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _effect_column(category: str) -> str:
    return f"_{category}_effect"


def _with_effects(
    df: DataFrame, levels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Add an effect column per category. The join key is wrapped in a struct to make the join null-safe."""
    for name in categories:
        effects = (
            levels.filter(F.col("input") == name)
            .select(F.struct("level"), "effect")
            .toDF("_level", "_effect")
        )
        df = lookup(
            df.withColumn(
                "_level", F.struct(F.col(name).cast("string").alias("level"))
            ),
            effects,
            "_level",
        )
        df = df.withColumn(
            _effect_column(name), F.coalesce("_effect", F.lit(0.0))
        ).drop("_level", "_effect")
    return df


def _add_effects_to_offset(df: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    """Add the effects in ``levels`` to ``_offset`` so they stay fixed while other terms are fitted."""
    for name, effects in levels.items():
        df = _with_effects(df, effects, [name])
    return df.withColumn(
        "_offset", sum(map(F.col, ["_offset", *map(_effect_column, levels)]))
    )


def _fit_weights(
    df: DataFrame,
    numeric_terms: Sequence[Coefficient],
    family: ModelFamily,
    reg_param: float,
) -> list[Coefficient]:
    features = array_to_vector(F.array(*(term.value() for term in numeric_terms)))
    train_df = df.select(
        features.alias("features"), F.col("_label").alias("label"), "_offset"
    )
    estimator = GeneralizedLinearRegression(
        family=family.value, offsetCol="_offset", regParam=reg_param, tol=1e-3
    )
    try:
        model = estimator.fit(train_df.persist())
    finally:
        train_df.unpersist()
    fitted_terms = (
        replace(term, weight=float(weight))
        for term, weight in zip(numeric_terms, model.coefficients)
    )
    return [Coefficient(weight=model.intercept), *fitted_terms]


def _fit_effects(
    df: DataFrame, category: str, coefficients: Sequence[Coefficient], spec: ModelSpec
) -> DataFrame:
    """Estimate each level's effect on the link scale from actual labels versus predictions without it.

    Shrinkage depends only on the level's own rows, so its effect isn't diluted as the dataset grows.
    """
    score = F.col("_score")
    count = F.count("*")
    actual = F.sum("_label")
    expected = F.sum(_inverse_link(spec.family, score))
    if spec.family is ModelFamily.AMOUNT:
        effect = (actual - F.sum(score)) / (count + spec.credibility)
    elif spec.family is ModelFamily.RATE:
        effect = F.log((actual + spec.credibility) / (expected + spec.credibility))
    else:
        smoothing = spec.credibility / count
        expected_negatives = F.sum(_inverse_link(spec.family, -score))
        effect = F.log(
            (actual / expected + smoothing)
            / ((count - actual) / expected_negatives + smoothing)
        )
    return (
        df.withColumn("_score", _score(coefficients) + F.col("_offset"))
        .groupBy(
            F.lit(category).alias("input"),
            F.col(category).cast("string").alias("level"),
        )
        .agg(count.alias("rows"), effect.alias("effect"))
    )


def _baseline_score(family: ModelFamily, label_sum: float, exposure: float) -> float:
    """Return the training mean on the link scale, with a pseudo-count of 0.5 to keep logarithms finite."""
    if family is ModelFamily.AMOUNT:
        return label_sum / max(exposure, 1)
    if family is ModelFamily.RATE:
        return math.log((label_sum + 0.5) / (exposure + 1))
    return math.log((label_sum + 0.5) / (exposure - label_sum + 0.5))


def _poisson_deviance(count: Column, expected: Column) -> Column:
    log_term = F.when(count > 0, count * F.log(safe_divide(count, expected))).otherwise(
        0.0
    )
    return 2 * (log_term - (count - expected))


def _absolute_log_error(amount: Column, predicted: Column) -> Column:
    return F.abs(F.log(amount) - F.log(predicted))
