"""Entry points that run the matching jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.green_fund import tidy_applications
from grantbook.feeds.ledger import read_green_fund, read_overrides
from grantbook.matching import linkage, organisations, projects
from grantbook.sources.tables import read_ledger, read_table


def beneficiary_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations that the name-based index splits across several names."""
    return organisations.find_name_variants(read_ledger(spark, data_dir))


def beneficiary_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names under which the name-based index merges different organisations."""
    return organisations.find_shared_names(read_ledger(spark, data_dir))


def misspelt_beneficiary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of beneficiary names that differ by a single typo."""
    return organisations.find_typo_pairs(read_ledger(spark, data_dir))


def resolve_beneficiary_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding per organisation across its changes of name and id."""
    return organisations.resolve_entities(read_ledger(spark, data_dir))


def link_unidentified_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely organisation for each grant that lacks a beneficiary id."""
    return linkage.link_unidentified_entries(read_ledger(spark, data_dir))


def cofunded_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that several schemes funded separately."""
    return projects.cofunded_projects(read_ledger(spark, data_dir))


def similar_projects_across_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that may have been reworded for a second scheme."""
    return projects.find_similar_projects(read_ledger(spark, data_dir))
