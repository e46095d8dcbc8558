"""A multiplicative rating table, calibrated by the method of marginal totals (Bailey, 1963)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import coalesce_zero, safe_divide
from hearthbook.functions.text import normalize_text
from hearthbook.operators.joins import lookup
from hearthbook.plans.measures import house_experience
from hearthbook.plans.rating import is_near_river
from hearthbook.rules import VALUATION_DATE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise

# A level has converged when its expected claims are within either tolerance of its actual claims:
# relative (a fraction of actual claims) or absolute (a number of claims).
RELATIVE_TOLERANCE = 0.0009
ABSOLUTE_TOLERANCE = 0.045

# The number of recent iterations whose corrections a step can combine, and the line search step sizes.
_HISTORY_SIZE = 4
_STEP_SIZES = [0.5**exponent for exponent in range(12)]


def fit_relativities(
    cells: DataFrame, factors: Sequence[str], max_passes: int = 60
) -> DataFrame:
    """Add a fitted ``<factor>_relativity`` for each factor and the resulting ``expected_claims``.

    ``cells`` holds ``exposure_days`` and ``claim_count`` per combination of levels. Levels may be free
    text, so cells and levels stay distributed. Each iteration computes the correction that would
    balance each level independently. Applying these sequentially takes hundreds of iterations if one
    cell, such as a large estate's, dominates, so each step combines recent corrections using Newton's
    method on the Poisson likelihood. Raises ``ArithmeticError`` if not converged within ``max_passes``.
    """
    relativity_columns = {factor: f"{factor}_relativity" for factor in factors}
    expected = F.col("exposure_days") * prod(
        F.col(name) for name in relativity_columns.values()
    )
    tolerance = F.greatest(
        RELATIVE_TOLERANCE * F.col("actual"), F.lit(ABSOLUTE_TOLERANCE)
    )

    cells = materialise(cells)
    base_rate = cells.agg(
        coalesce_zero(
            safe_divide(F.sum("claim_count"), F.sum("exposure_days")), "double"
        )
    ).first()[0]
    cells = cells.withColumns(dict.fromkeys(relativity_columns.values(), F.lit(1.0)))
    cells = cells.withColumn(relativity_columns[factors[0]], F.lit(base_rate))
    corrections = {}
    for iteration in range(max_passes):
        by_level = cells.select("*", _levels(factors)).groupBy("factor", "factor_level")
        totals = materialise(
            by_level.agg(
                F.sum("claim_count").alias("actual"), F.sum(expected).alias("expected")
            )
        )
        if totals.filter(
            F.abs(F.col("expected") - F.col("actual")) > tolerance
        ).isEmpty():
            return cells.drop(*corrections).withColumn("expected_claims", expected)

        for factor, name in relativity_columns.items():
            cells = _with_correction(
                cells, totals, factor, name, f"_{factor}_{iteration}"
            )
            corrections[f"_{factor}_{iteration}"] = name
            if corrections.pop(
                expired_column := f"_{factor}_{iteration - _HISTORY_SIZE}", None
            ):
                cells = cells.drop(expired_column)
        cells = materialise(cells)
        log_updates = dict.fromkeys(relativity_columns.values(), F.lit(0.0))
        for correction, weight in zip(
            corrections, _newton_step(cells, list(corrections), expected)
        ):
            log_updates[corrections[correction]] += weight * F.col(correction)
        cells = cells.withColumns(
            {name: F.col(name) * F.exp(update) for name, update in log_updates.items()}
        )
    raise ArithmeticError(f"the levels are not in balance after {max_passes} passes")


def rating_relativities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Calibrate claims per insured day by condition, construction type and river proximity.

    Writes ``rating_table``, where a house's daily claim rate is the product of the relativities
    of its three levels, and returns actual and expected claims for each combination of levels.
    """
    factors = {
        "condition_level": F.col("condition_level"),
        "construction_type": normalize_text("construction_type"),
        "near_river": is_near_river(),
    }
    cells = (
        house_experience(SourceCatalog(spark, source), as_of)
        .groupBy(*(level.alias(name) for name, level in factors.items()))
        .agg(
            F.sum("exposure_days").alias("exposure_days"),
            F.sum("claim_count").alias("claim_count"),
        )
    )
    fitted_cells = fit_relativities(cells, list(factors))
    folder = prepare_job_folder(spark, output, "rating_relativities", source, as_of)
    folder.write("rating_table", fitted_cells.select(_levels(list(factors))).distinct())
    return fitted_cells.select(
        *factors, "exposure_days", "claim_count", "expected_claims"
    )


def _with_correction(
    cells: DataFrame,
    totals: DataFrame,
    factor: str,
    relativity_column: str,
    output_column: str,
) -> DataFrame:
    """Add each level's log(actual / expected claims) as ``output_column``. Levels without claims get zero relativity."""
    level_totals = totals.filter(F.col("factor") == factor).selectExpr(
        "struct(factor_level) level", "actual", "expected"
    )
    cells = cells.withColumn(
        "level", F.struct(F.col(factor).cast("string").alias("factor_level"))
    )
    columns = {
        output_column: coalesce_zero(
            F.log(safe_divide(F.col("actual"), F.col("expected"))), "double"
        ),
        relativity_column: F.when(
            F.col("actual") > 0, F.col(relativity_column)
        ).otherwise(0.0),
    }
    return (
        lookup(cells, level_totals, "level")
        .withColumns(columns)
        .drop(*level_totals.columns)
    )


def _newton_step(
    cells: DataFrame, corrections: Sequence[str], expected: Column
) -> list[float]:
    """Return the Newton weight for each correction, scaled by a line search that maximises the likelihood."""
    cells = cells.filter(expected > 0)
    claims = F.col("claim_count")
    num_corrections = len(corrections)
    gradient_terms = (F.sum((claims - expected) * F.col(name)) for name in corrections)
    pairs = combinations_with_replacement(map(F.col, corrections), 2)
    hessian_terms = (F.sum(expected * left * right) for left, right in pairs)
    sums = np.array(cells.agg(*gradient_terms, *hessian_terms).first())
    hessian = np.zeros((num_corrections, num_corrections))
    hessian[np.triu_indices(num_corrections)] = hessian.T[
        np.triu_indices(num_corrections)
    ] = sums[num_corrections:]
    scale = np.sqrt(np.diag(hessian)) + 1e-9
    weights = (
        np.linalg.lstsq(
            hessian / np.outer(scale, scale),
            sums[:num_corrections] / scale,
            rcond=1e-10,
        )[0]
        / scale
    )

    direction = sum(
        weight * F.col(name) for weight, name in zip(weights.tolist(), corrections)
    )
    candidate_steps = [step_size * F.col("_move") for step_size in _STEP_SIZES]
    gains = cells.withColumn("_move", direction).agg(
        *(F.sum(claims * step - expected * F.expm1(step)) for step in candidate_steps)
    )
    return (weights * _STEP_SIZES[np.argmax(gains.first())]).tolist()


def _levels(factors: Sequence[str]) -> Column:
    """Return a generator column that unpivots each cell into ``factor``, ``factor_level`` and ``relativity``."""
    levels = (
        F.struct(
            F.lit(factor).alias("factor"),
            F.col(factor).cast("string").alias("factor_level"),
            F.col(f"{factor}_relativity").alias("relativity"),
        )
        for factor in factors
    )
    return F.inline(F.array(*levels))
