"""Environment agency awards. The feed has no location field, so only awards to municipalities can be located."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring

from grantbook.functions.codes import (
    ID_LENGTH,
    extract_commune_code,
    department_of,
    in_departments,
    is_municipal_id,
)
from grantbook.functions.numbers import or_zero, parse_leading_date, parse_money
from grantbook.functions.text import first_matching_label, trimmed, trimmed_or_empty
from grantbook.rules import AGENCY, DEFAULT_RULES, Rules


def assess_agency(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map raw rows to the ledger schema with a ``drop_reason``, deriving the commune from the beneficiary id."""
    beneficiary_id = trimmed_or_empty("id_beneficiaire")
    commune_code = extract_commune_code(beneficiary_id, rules.agency_code_pieces)
    amount = parse_money("montant")
    year = F.year(parse_leading_date("date_convention"))
    drop_reason = first_matching_label(
        {
            "not_a_municipality": ~is_municipal_id(beneficiary_id),
            "out_of_scope": ~in_departments(
                department_of(commune_code), rules.departments
            ),
            "no_positive_amount": or_zero(amount) <= 0,
        }
    )
    return raw.withColumns(
        {
            "fiscal_year": coalesce(year, lit(rules.undated_award_year)).cast(
                "smallint"
            ),
            "scheme": lit(AGENCY),
            "beneficiary_type": lit("commune"),
            "beneficiary_id": substring(beneficiary_id, 1, ID_LENGTH),
            "beneficiary_department": department_of(commune_code),
            "beneficiary_name": trimmed("nom_beneficiaire"),
            "commune_code": commune_code,
            "title": trimmed("objet"),
            "amount": amount,
            "source_feed": lit(AGENCY),
            "drop_reason": drop_reason,
        }
    )
