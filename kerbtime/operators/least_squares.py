"""Exact least squares with a few shared terms and fixed effects for any number of groups.

    target = sum(coefficient * term) + effect of the row's group

Given the coefficients, a group's effect is its mean residual. Substituting this gives normal
equations in the shared terms alone (the Frisch-Waugh-Lovell theorem). Spark aggregates them, so
only a terms-by-terms matrix is collected to the driver and the group effects stay in a DataFrame.
"""

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, lit, posexplode, zip_with

from kerbtime.sources.scratch import checkpoint

# Eigenvalues of the scaled normal equations at or below this threshold are treated as zero.
_SINGULARITY_THRESHOLD = 1e-10


@dataclass(frozen=True)
class GroupedFit:
    """Fitted `coefficients` by term name, and `groups` with `row_count`, `total` and `effect`."""

    coefficients: dict[Hashable, float]
    groups: DataFrame


def fit_with_group_effects(
    totals_df: DataFrame,
    group_col: str,
    terms: Mapping[Hashable, Column],
    term_penalties: Mapping[Hashable, float] | None = None,
    group_penalty: Column | float = 0.0,
) -> GroupedFit:
    """Fit least squares with optional L2 penalties on the coefficients and group effects.

    Each row of `totals_df` represents `row_count` observations with the same group and term
    values, whose targets sum to `total`. The input is read twice. An infinite penalty forces a
    group's effect to 0. If terms are collinear, one of the equally good solutions is returned.
    """
    indices = range(len(terms))
    design = totals_df.select(
        group_col, "row_count", "total", array(*terms.values()).alias("x")
    )
    groups = checkpoint(
        design.groupBy(group_col)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total"),
            _array_of(f"sum(row_count * x[{i}])" for i in indices).alias("x"),
        )
        .withColumn("divisor", col("row_count") + group_penalty)
    )

    # Compute X'X and X'y, minus the part absorbed by the group effects.
    sums = design.groupBy("x").agg(
        F.sum("row_count").alias("weight"), F.sum("total").alias("total")
    )
    absorbed = groups.selectExpr(
        "x", "-1 / divisor AS weight", "-total / divisor AS total"
    )
    equations = (
        sums.unionByName(absorbed)
        .select("*", posexplode("x").alias("place", "value"))
        .filter(col("value") != 0)
        .groupBy("place")
        .agg(
            _array_of(f"sum(weight * value * x[{i}])" for i in indices).alias("left"),
            expr("sum(total * value)").alias("right"),
            expr("sum(greatest(weight, 0) * value * value)").alias("size"),
        )
        .collect()
    )
    solution = _solve(
        equations, [(term_penalties or {}).get(name, 0.0) for name in terms]
    )

    explained = aggregate(
        zip_with("x", lit(solution), lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    effect = (col("total") - explained) / col("divisor")
    return GroupedFit(
        dict(zip(terms, solution)),
        groups.select(group_col, "row_count", "total", effect.alias("effect")),
    )


def _array_of(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")


def _solve(equations: list[Row], penalties: list[float]) -> list[float]:
    lhs = np.diag(penalties)
    rhs = np.zeros(len(penalties))
    sum_squares = np.ones(len(penalties))
    for row in equations:
        lhs[row.place] += row.left
        rhs[row.place], sum_squares[row.place] = row.right, row.size
    scale = 1 / np.sqrt(sum_squares)
    scaled_lhs = lhs * np.outer(scale, scale)
    if any(penalties):
        return (
            scale * np.linalg.lstsq(scaled_lhs, scale * rhs, rcond=None)[0]
        ).tolist()
    eigenvalues, eigenvectors = np.linalg.eigh(scaled_lhs)
    is_nonzero = eigenvalues > _SINGULARITY_THRESHOLD
    eigenvectors = eigenvectors[:, is_nonzero]
    eigenvalues = eigenvalues[is_nonzero]
    return (
        scale * (eigenvectors @ (eigenvectors.T @ (scale * rhs) / eigenvalues))
    ).tolist()
