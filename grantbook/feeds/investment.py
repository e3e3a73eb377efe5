"""Yearly state investment grant feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, upper

from grantbook.functions.codes import (
    department_of,
    fitted_code,
    in_departments,
    normalised_department,
)
from grantbook.functions.numbers import (
    YEAR_PATTERN,
    number_pattern,
    parse_number,
    parse_smallint,
    parse_year,
)
from grantbook.functions.text import (
    first_matching_label,
    matches_pattern,
    trimmed,
    trimmed_or_empty,
)
from grantbook.rules import DEFAULT_RULES, INVESTMENT, Rules
from grantbook.schemas import MONEY_TYPE

DECIMAL_MARK = ","
_NUMBER_TYPES = {"cout_ht": MONEY_TYPE, "subvention": MONEY_TYPE, "taux": "double"}


def parse_numeric_columns() -> dict[str, Column]:
    """Return expressions that parse the year, cost, grant and rate, keyed by source column name."""
    parsed_columns = {
        name: parse_number(name, data_type, DECIMAL_MARK)
        for name, data_type in _NUMBER_TYPES.items()
    }
    return {"exercice": parse_year("exercice"), **parsed_columns}


def has_invalid_number() -> Column:
    """Check whether a raw row lacks a valid year, or has a cost, grant or rate that is neither blank nor numeric."""
    is_invalid = ~matches_pattern("exercice", YEAR_PATTERN).eqNullSafe(True)
    for name in _NUMBER_TYPES:
        is_invalid |= matches_pattern(
            name, f"(?:{number_pattern(DECIMAL_MARK)})?"
        ).eqNullSafe(False)
    return is_invalid


def assess_investment(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map every raw row to the ledger schema. Null, zero and negative grant amounts are considered valid."""
    parsed_columns = parse_numeric_columns()
    commune_code = fitted_code("beneficiaire_code_insee")
    drop_reason = first_matching_label(
        {
            "missing_commune": trimmed_or_empty("beneficiaire_code_insee") == "",
            "out_of_scope": ~in_departments(
                department_of(commune_code), rules.departments
            ),
            "bad_number": has_invalid_number(),
        }
    )
    return raw_df.withColumns(
        {
            "fiscal_year": parsed_columns["exercice"],
            "scheme": upper(trimmed("dispositif")),
            "programme": parse_smallint("programme"),
            "beneficiary_type": lower(trimmed("beneficiaire_type")),
            "beneficiary_id": trimmed("beneficiaire_siren"),
            "beneficiary_department": normalised_department("beneficiaire_dep"),
            "beneficiary_name": trimmed("beneficiaire_nom"),
            "commune_code": commune_code,
            "title": trimmed("intitule"),
            "project_cost": parsed_columns["cout_ht"],
            "amount": parsed_columns["subvention"],
            "rate": parsed_columns["taux"],
            "source_feed": lit(INVESTMENT),
            "drop_reason": drop_reason,
        }
    )
