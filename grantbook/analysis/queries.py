"""Query entry points that run the analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.analysis import equity, history, schemes, subtotals
from grantbook.feeds.context import (
    clean_finance,
    get_latest_finance_year,
    read_finance,
    read_income,
    read_zoning,
)
from grantbook.feeds.green_fund import tidy_applications
from grantbook.feeds.ledger import GREEN_FUND_YEARS, read_green_fund
from grantbook.sources.tables import read_ledger, read_table


def prior_funding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each grant, summarize its commune's funding in earlier years."""
    return history.compute_prior_funding(read_ledger(spark, data_dir))


def screen_new_applications(
    spark: SparkSession, data_dir: str, year: int = GREEN_FUND_YEARS[-1]
) -> DataFrame:
    """For each green fund application in ``year``, summarize the applicant's prior funding."""
    applications = tidy_applications(read_green_fund(spark, data_dir, [year]))
    return history.compute_applicant_history(
        applications, read_ledger(spark, data_dir), year
    )


def commune_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's yearly funding, with missing years filled with zeros."""
    return history.compute_yearly_trend(read_ledger(spark, data_dir))


def unfunded_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communes with no funding in recent years."""
    return history.find_unfunded_communes(
        read_ledger(spark, data_dir), read_zoning(spark, data_dir)
    )


def own_versus_located_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commune's own grants with grants to other beneficiaries in its territory."""
    return equity.compare_own_and_located_funding(read_ledger(spark, data_dir))


def funding_by_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita funding for members and non-members of each priority programme."""
    zoning = read_zoning(spark, data_dir)
    finance = read_finance(spark, data_dir)
    return equity.aggregate_by_zoning(read_ledger(spark, data_dir), zoning, finance)


def funding_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita funding by decile of commune median income."""
    finance = read_finance(spark, data_dir)
    income = read_income(spark, data_dir)
    return equity.aggregate_by_income_decile(
        read_ledger(spark, data_dir), finance, income
    )


def size_band_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communes by per-capita funding within their size band."""
    return equity.rank_within_size_bands(
        read_ledger(spark, data_dir), read_finance(spark, data_dir)
    )


def funding_versus_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commune's own grants with its accounts for the latest fiscal year."""
    raw_finance = read_table(spark, data_dir, "commune_finance")
    year = get_latest_finance_year(raw_finance).first().fiscal_year
    return equity.compare_funding_to_finances(
        read_ledger(spark, data_dir), clean_finance(raw_finance), year
    )


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each scheme's funding is across beneficiaries."""
    return schemes.compute_concentration(read_ledger(spark, data_dir))


def scheme_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the beneficiaries shared by each pair of schemes in the same year."""
    return schemes.compute_scheme_overlap(read_ledger(spark, data_dir))


def green_fund_measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate green fund grants by measure, department and year."""
    return schemes.compute_measure_totals(read_ledger(spark, data_dir))


def funding_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals by department, scheme and year, with exact distinct counts and medians."""
    return subtotals.compute_exact_subtotals(read_ledger(spark, data_dir))


def approx_department_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grant amount quantiles by department, scheme and year."""
    return subtotals.estimate_quantiles(read_ledger(spark, data_dir))


def approx_distinct_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct beneficiary counts by department and year."""
    return subtotals.estimate_distinct_beneficiaries(read_ledger(spark, data_dir))
