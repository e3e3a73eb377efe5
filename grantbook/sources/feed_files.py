"""CSV format definitions for each feed, and helpers to parse records from landed files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, regexp_count, when

from grantbook.feeds.green_fund import (
    FIRST_EDITION_YEAR,
    FIRST_EDITION_COLUMNS,
    LATER_EDITION_COLUMNS,
)
from grantbook.feeds.investment import has_invalid_number
from grantbook.functions.text import first_matching_label
from grantbook.schemas import (
    MALFORMED_LINES_SCHEMA,
    RAW_FINANCE_SCHEMA,
    RAW_GREEN_FUND_SCHEMA,
    RAW_INVESTMENT_SCHEMA,
    RAW_ZONING_SCHEMA,
    conform_to_schema,
)
from grantbook.sources.delimited import (
    COMMON_SEPARATORS,
    DelimitedFiles,
    FileFormat,
    ColumnLocator,
    locate_by_name,
    locate_by_predicates,
)
from grantbook.sources.landing import read_landing_folder
from grantbook.sources.tables import write_table

# String columns of a green-fund record, in output order.
GREEN_FUND_COLUMNS = (
    "numero_dossier_ds",
    "nom_region",
    "code_departement",
    "code_commune",
    "siren",
    "siret_beneficiaire",
    "beneficiary_name",
    "measure_name",
    "nom_du_projet",
    "montant_engage",
)


def _locators_by_name(names: Iterable[str]) -> dict[str, ColumnLocator]:
    return {name: locate_by_name(name) for name in names}


def _locator_by_edition(name: str) -> ColumnLocator:
    first_locator = locate_by_name(FIRST_EDITION_COLUMNS[name])
    later_locator = locate_by_name(LATER_EDITION_COLUMNS[name])
    return lambda headers: when(
        col("file_year") == FIRST_EDITION_YEAR, first_locator(headers)
    ).otherwise(later_locator(headers))


def _contains_all(header: Column, *keywords: str) -> Column:
    return reduce(
        lambda acc, keyword: acc & header.contains(keyword), keywords, lit(True)
    )


# Income file headers change with each edition, so columns are matched by keyword. '[disp]' marks
# disposable rather than declared income, and 'dont' a subtotal. U+0092 is an incorrectly decoded apostrophe.
_INCOME_LOCATORS = {
    "code_geo": locate_by_predicates(
        lambda h: _contains_all(h, "code", "géo"),
        lambda h: _contains_all(h, "code", "geo"),
    ),
    "revenu_median": locate_by_predicates(lambda h: h.rlike(r"\[disp\] m[ée]diane")),
    "nb_menages": locate_by_predicates(
        lambda h: h.rlike(r"\[disp\] nbre de m[ée]nages")
    ),
    "gini": locate_by_predicates(lambda h: _contains_all(h, "[disp]", "gini")),
    "pct_retraites": locate_by_predicates(
        lambda h: _contains_all(h, "[disp]", "pensions", "retraites")
    ),
    "pct_prestations": locate_by_predicates(
        lambda h: _contains_all(h, "[disp]", "prestations sociales")
    ),
    "pct_activite": locate_by_predicates(
        lambda h: _contains_all(h, "[disp]", "revenus d'activit")
        & ~_contains_all(h, "dont"),
        lambda h: _contains_all(h, "revenus d\x92activit")
        | (_contains_all(h, "[disp]", "activité") & ~_contains_all(h, "dont")),
    ),
}

_AGENCY_LOCATORS = {
    "date_convention": locate_by_name("dateConvention"),
    "id_beneficiaire": locate_by_name("idBeneficiaire"),
    "nom_beneficiaire": locate_by_name("nomBeneficiaire"),
    **_locators_by_name(["objet", "montant"]),
}

_GREEN_FUND_LOCATORS = {
    **_locators_by_name(RAW_GREEN_FUND_SCHEMA),
    **{name: _locator_by_edition(name) for name in FIRST_EDITION_COLUMNS},
}

INVESTMENT_FORMAT = FileFormat(
    "investment", (";",), _locators_by_name(RAW_INVESTMENT_SCHEMA)
)
GREEN_FUND_FORMAT = FileFormat("green_fund", (",",), _GREEN_FUND_LOCATORS)
AGENCY_FORMAT = FileFormat("agency", COMMON_SEPARATORS, _AGENCY_LOCATORS)
ZONING_FORMAT = FileFormat(
    "zoning", COMMON_SEPARATORS, _locators_by_name(RAW_ZONING_SCHEMA)
)
FINANCE_FORMAT = FileFormat("finance", (";",), _locators_by_name(RAW_FINANCE_SCHEMA))
INCOME_FORMAT = FileFormat("income", COMMON_SEPARATORS, _INCOME_LOCATORS)
ALL_FORMATS = (
    INVESTMENT_FORMAT,
    GREEN_FUND_FORMAT,
    AGENCY_FORMAT,
    ZONING_FORMAT,
    FINANCE_FORMAT,
    INCOME_FORMAT,
)


def parse_green_fund_records(files: DelimitedFiles) -> DataFrame:
    """Parse applications from all years into a common schema. No line is skipped, and nulls are filled with ''."""
    records = files.all_records(GREEN_FUND_FORMAT).fillna(
        "", list(GREEN_FUND_FORMAT.columns)
    )
    return records.withColumn("fiscal_year", col("file_year").cast("smallint"))


def read_green_fund_folder(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Read a landing folder with :func:`parse_green_fund_records` and add each record's ``line_count``.

    Lines of records with an unclosed quote are written to the table at ``quarantine_path`` instead.
    """
    files = DelimitedFiles(
        read_landing_folder(spark, folder), GREEN_FUND_FORMAT, multi_line=True
    )
    write_table(get_unclosed_quote_lines(files), quarantine_path)
    return parse_green_fund_records(files).withColumn(
        "line_count", regexp_count("line_text", lit("\n")) + 1
    )


def get_unclosed_quote_lines(files: DelimitedFiles) -> DataFrame:
    """Return the lines of records with an unclosed quote, using the same schema as :func:`malformed_lines`."""
    return conform_to_schema(
        files.unclosed.withColumn("reason", lit("unclosed_quote")),
        MALFORMED_LINES_SCHEMA,
    )


def get_latest_file_records(
    files: DelimitedFiles, file_format: FileFormat
) -> DataFrame:
    """Return the records from the feed's most recently landed file."""
    latest_file_id = (
        files.layouts()
        .filter(col("feed") == file_format.feed)
        .agg(F.max("file_id"))
        .first()[0]
    )
    return files.records(file_format).filter(col("file_id") == lit(latest_file_id))


def malformed_lines(files: DelimitedFiles) -> DataFrame:
    """Return the lines that the readers skip, each with a rejection ``reason``."""
    field_count_rules = {
        "too_few_fields": col("fields_found") < col("fields_expected"),
        "too_many_fields": col("fields_found") > col("fields_expected"),
    }
    checks = (
        (
            files.all_records(INVESTMENT_FORMAT),
            {**field_count_rules, "bad_number": has_invalid_number()},
        ),
        (
            files.split_lines(
                AGENCY_FORMAT, ZONING_FORMAT, FINANCE_FORMAT, INCOME_FORMAT
            ),
            field_count_rules,
        ),
    )
    investment_df, other_feeds_df = (
        lines.withColumn("reason", first_matching_label(rules))
        for lines, rules in checks
    )
    checked_df = investment_df.select(*MALFORMED_LINES_SCHEMA).union(
        other_feeds_df.select(*MALFORMED_LINES_SCHEMA)
    )
    return checked_df.filter(col("reason").isNotNull()).union(
        get_unclosed_quote_lines(files)
    )


def find_income_file_errors(files: DelimitedFiles) -> DataFrame:
    """Return the income files that produce no rows because the commune code column is missing."""
    missing_key_df = files.layouts().filter(
        array_contains("absent_columns", "code_geo")
    )
    return missing_key_df.select(
        "file_id", "file_name", lit("no header for the commune code").alias("error")
    )
