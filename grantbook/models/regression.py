"""Per-scheme linear regression of a commune's funding on its population, income and zoning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, log, when

from grantbook.feeds.context import Context
from grantbook.functions.numbers import or_zero, ratio, total
from grantbook.reports.communes import median_incomes, memberships, populations

MIN_OBSERVATIONS = 20

# If the determinant of their correlation matrix is below this, the predictors are collinear and no fit is unique.
_SINGULARITY_TOLERANCE = 1e-12


def fit_funding_regression(
    ledger: DataFrame, context: Context, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit an OLS regression per scheme of log funding on log population, log income and a zoning indicator.

    A single aggregation computes the covariances for all schemes, and Cramer's rule solves each 3 x 3 system.
    """
    funding_totals = ledger.groupBy("commune_code", "scheme").agg(
        total("amount").alias("amount")
    )
    observations = (
        funding_totals.filter(col("amount") > 0)
        .join(populations(context.finance), "commune_code")
        .join(median_incomes(context.income), "commune_code")
        .join(memberships(context.zoning), "commune_code", "left")
    )
    outcome = log("amount")
    predictors = {
        "population_slope": log("population"),
        "income_slope": log("median_income"),
        "zoning_effect": or_zero(col("zoned").cast("double")),
    }
    variables = [*predictors.values(), outcome]
    moments = observations.groupBy("scheme").agg(
        count("*").alias("communes"),
        *(avg(variable).alias(f"mean_{i}") for i, variable in enumerate(variables)),
        *(
            _covariance(variables[i], variables[j]).alias(f"cov_{i}_{j}")
            for j in range(4)
            for i in range(j + 1)
        ),
    )

    def covariance(i: int, j: int) -> Column:
        return col(f"cov_{min(i, j)}_{max(i, j)}")

    cov_matrix = [[covariance(i, j) for j in range(3)] for i in range(3)]
    outcome_covs = [covariance(i, 3) for i in range(3)]
    determinant = _determinant(cov_matrix)
    slopes = [
        _determinant([*cov_matrix[:i], outcome_covs, *cov_matrix[i + 1 :]])
        / determinant
        for i in range(3)
    ]
    is_full_rank = (
        ratio(determinant, covariance(0, 0) * covariance(1, 1) * covariance(2, 2))
        > _SINGULARITY_TOLERANCE
    )
    return moments.filter((col("communes") >= min_observations) & is_full_rank).select(
        "scheme",
        "communes",
        (
            col("mean_3")
            - sum(slope * col(f"mean_{i}") for i, slope in enumerate(slopes))
        ).alias("intercept"),
        *(slope.alias(name) for name, slope in zip(predictors, slopes)),
        ratio(
            sum(slope * cov for slope, cov in zip(slopes, outcome_covs)),
            covariance(3, 3),
        ).alias("r_squared"),
    )


def _covariance(x: Column, y: Column) -> Column:
    """Return the population covariance, or exactly 0 if either column is constant.

    Merging partial aggregates would otherwise leave a small floating-point error in the constant case.
    """
    return when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), covar_pop(x, y)
    ).otherwise(0.0)


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
