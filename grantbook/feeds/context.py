"""Commune reference data: priority programmes, financial accounts and household income.

These feeds are national and are not filtered to the ledger's scope. Commune codes are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lpad

from grantbook.functions.codes import fitted_code
from grantbook.functions.numbers import parse_money, parse_number, parse_year
from grantbook.functions.text import folded_words, trimmed, trimmed_or_empty
from grantbook.sources.tables import has_table, read_table
from grantbook.sources.warehouse import Warehouse

# Mappings from output column names to source column names.
_PROGRAMME_IDS = {
    "pvd": "id_pvd",
    "acv": "id_acv",
    "va": "id_va",
    "ti": "id_ti",
    "fs": "id_fs",
    "cite_edu": "id_cite",
}
_COMMUNE_FLAG_COLUMNS = {
    "rural": "rural",
    "mountain": "montagne",
    "tourist": "touristique",
}
_INCOME_COLUMNS = {
    "median_income": "revenu_median",
    "households": "nb_menages",
    "gini": "gini",
    "pension_share": "pct_retraites",
    "benefit_share": "pct_prestations",
    "activity_share": "pct_activite",
}


def clean_zoning(raw: DataFrame) -> DataFrame:
    """Derive a 0/1 flag per priority programme, set to 1 for any non-blank membership id."""
    flags = [
        (trimmed_or_empty(source) != "").cast("int").alias(name)
        for name, source in _PROGRAMME_IDS.items()
    ]
    valid_rows = raw.filter(col("insee_com").isNotNull())
    return valid_rows.select(fitted_code("insee_com").alias("commune_code"), *flags)


def get_official_names(raw_zoning: DataFrame) -> DataFrame:
    """Return the ``official_name`` and normalized ``folded_name`` of each zoning row that has a name."""
    names = raw_zoning.filter(col("insee_com").isNotNull()).select(
        fitted_code("insee_com").alias("commune_code"),
        trimmed("lib_com").alias("official_name"),
        folded_words("lib_com").alias("folded_name"),
    )
    return names.filter(col("folded_name") != "")


def get_latest_finance_year(raw: DataFrame) -> DataFrame:
    """Return a single row with the feed's latest ``fiscal_year``, which is null if no row has a year."""
    years = raw.select("exer").distinct()
    return years.agg(F.max(parse_year("exer")).alias("fiscal_year"))


def clean_finance(raw: DataFrame) -> DataFrame:
    """Return typed accounting rows for the feed's latest year. Communes that have not yet reported it are omitted."""
    is_latest = (
        trimmed("exer")
        == get_latest_finance_year(raw).select(lpad("fiscal_year", 4, "0")).scalar()
    )
    return raw.filter(col("com_code").isNotNull() & is_latest).select(
        fitted_code("com_code").alias("commune_code"),
        trimmed("reg_name").alias("region"),
        parse_number("ptot").alias("population"),
        trimmed("tranche_population").alias("size_band"),
        *(
            coalesce(source, lit("")).alias(name)
            for name, source in _COMMUNE_FLAG_COLUMNS.items()
        ),
        trimmed("agregat").alias("account_label"),
        parse_money("montant").alias("account_value"),
    )


def clean_income(raw: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, the commune code and six typed income indicators. Suppressed values become null."""
    indicators = [
        parse_number(source).alias(name) for name, source in _INCOME_COLUMNS.items()
    ]
    valid_rows = raw.filter(col("code_geo").isNotNull())
    return valid_rows.select(
        *keep, fitted_code("code_geo").alias("commune_code"), *indicators
    )


def read_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned zoning feed from a data directory or warehouse."""
    return _read_cleaned(spark, data_dir, "zoning", clean_zoning)


def read_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned finance feed from a data directory or warehouse."""
    return _read_cleaned(spark, data_dir, "finance", clean_finance)


def read_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned income feed from a data directory or warehouse."""
    return _read_cleaned(spark, data_dir, "income", clean_income)


def _read_cleaned(
    spark: SparkSession,
    data_dir: str,
    table: str,
    clean: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    feed = f"commune_{table}"
    warehouse = Warehouse(spark, data_dir)
    use_warehouse = not has_table(spark, data_dir, feed) and warehouse.has(table)
    return (
        warehouse.read(table)
        if use_warehouse
        else clean(read_table(spark, data_dir, feed))
    )


class Context(NamedTuple):
    """The three cleaned context tables."""

    zoning: DataFrame
    finance: DataFrame
    income: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Context:
        """Read the cleaned context feeds from a data directory or warehouse."""
        return cls(
            read_zoning(spark, data_dir),
            read_finance(spark, data_dir),
            read_income(spark, data_dir),
        )

    @classmethod
    def if_in_tables(cls, spark: SparkSession, data_dir: str) -> Context | None:
        """Like :meth:`from_tables`, but return None if none of the tables exist. Raise if only some exist."""
        if any(has_table(spark, data_dir, f"commune_{name}") for name in cls._fields):
            return cls.from_tables(spark, data_dir)
        return cls.if_in_warehouse(Warehouse(spark, data_dir))

    @classmethod
    def if_in_warehouse(cls, warehouse: Warehouse) -> Context | None:
        """Read the stored context tables, or return None if none exist. Raise if one is missing or partially written."""
        return (
            cls(*map(warehouse.read, cls._fields))
            if any(map(warehouse.has, cls._fields))
            else None
        )
