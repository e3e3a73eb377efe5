"""Yearly green fund application feeds, whose locations often need manual overrides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from grantbook.functions.codes import (
    MISSING_CODES,
    department_of,
    in_departments,
    extract_organisation_id,
    organisation_type,
    zero_padded,
)
from grantbook.functions.numbers import or_zero, parse_typed_money
from grantbook.functions.text import first_matching_label, trimmed_or_empty
from grantbook.functions.titles import compose_title
from grantbook.operators.joins import LookupTable
from grantbook.rules import DEFAULT_RULES, GREEN_FUND, Rules

SCHEME = "FONDS VERT"

# The publisher renamed two columns after the first edition.
FIRST_EDITION_YEAR = 2023
FIRST_EDITION_COLUMNS = {
    "beneficiary_name": "nom_beneficiaire_principal",
    "measure_name": "nom_demarche_ds",
}
LATER_EDITION_COLUMNS = {
    "beneficiary_name": "raison_sociale_beneficiaire",
    "measure_name": "demarche",
}


def align_yearly_schema(raw_df: DataFrame, year: int) -> DataFrame:
    """Rename one year's raw columns to the common schema and add ``fiscal_year``."""
    column_mapping = (
        FIRST_EDITION_COLUMNS if year == FIRST_EDITION_YEAR else LATER_EDITION_COLUMNS
    )
    renamed_df = raw_df.withColumnsRenamed(
        {source: target for target, source in column_mapping.items()}
    )
    return renamed_df.withColumn("fiscal_year", lit(year).cast("smallint"))


def tidy_applications(aligned_df: DataFrame) -> DataFrame:
    """Add a trimmed or parsed column for every field. No rows are dropped, and null text becomes ''."""
    return aligned_df.withColumns(
        {
            "application_no": trimmed_or_empty("numero_dossier_ds"),
            "published_region": trimmed_or_empty("nom_region"),
            "published_department": trimmed_or_empty("code_departement"),
            "published_code": trimmed_or_empty("code_commune"),
            "beneficiary_id": extract_organisation_id("siren", "siret_beneficiaire"),
            "beneficiary_name": trimmed_or_empty("beneficiary_name"),
            "measure_name": trimmed_or_empty("measure_name"),
            "project_title": trimmed_or_empty("nom_du_projet"),
            "amount": parse_typed_money("montant_engage"),
        }
    )


def join_overrides(
    applications_df: DataFrame, overrides_df: DataFrame, needed: Column | None = None
) -> DataFrame:
    """Left join ``override_code`` onto the cleaned applications.

    If the overrides are too large to broadcast, rows where ``needed`` is false skip the shuffle and get null.
    """
    lookup = LookupTable(
        overrides_df.select(
            "application_no", col("commune_code").alias("override_code")
        )
    )
    if needed is None or lookup.is_small:
        return lookup.join_to(applications_df, ["application_no"])
    joined_df = lookup.join_to(applications_df.filter(needed), ["application_no"])
    return joined_df.unionByName(
        applications_df.filter(~needed), allowMissingColumns=True
    )


def is_in_region(rules: Rules) -> Column:
    """Check whether a cleaned application is published under the region or one of its departments."""
    in_scope = in_departments(col("published_department"), rules.departments)
    return in_scope | (col("published_region") == rules.region)


def is_eligible(rules: Rules) -> Column:
    """Check whether a cleaned application passes the region and amount filters, which overrides cannot affect."""
    return is_in_region(rules) & (col("amount") > 0)


def is_commune_code_missing() -> Column:
    """Check whether a cleaned application was published without a commune code."""
    return col("published_code").isin(*MISSING_CODES)


def resolve_commune_code(override_code: Column) -> Column:
    """Return a cleaned application's commune code. An override takes precedence even over a valid published code."""
    return zero_padded(coalesce(override_code, "published_code"))


def drop_reason(override_code: Column, rules: Rules) -> Column:
    """Return the reason a cleaned application is excluded, or null. Overrides cannot bypass the region filter."""
    return first_matching_label(
        {
            "outside_region": ~is_in_region(rules),
            "missing_commune": override_code.isNull() & is_commune_code_missing(),
            "out_of_scope": ~in_departments(
                department_of(resolve_commune_code(override_code)), rules.departments
            ),
            "no_positive_amount": or_zero("amount") <= 0,
        }
    )


def assess_green_fund(
    aligned_df: DataFrame, overrides_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map every raw row to the ledger schema, applying location overrides (at most one per application)."""
    return _to_assessed_rows(
        join_overrides(
            tidy_applications(aligned_df), overrides_df, needed=is_in_region(rules)
        ),
        rules,
    )


def assess_eligible(
    aligned_df: DataFrame, overrides_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`assess_green_fund`, but filter to eligible rows before the join. For jobs without audits."""
    return _to_assessed_rows(
        join_overrides(
            tidy_applications(aligned_df).filter(is_eligible(rules)), overrides_df
        ),
        rules,
    )


def _to_assessed_rows(applications_df: DataFrame, rules: Rules) -> DataFrame:
    override_code = col("override_code")
    return applications_df.withColumns(
        {
            "scheme": lit(SCHEME),
            "beneficiary_type": organisation_type(col("beneficiary_id")),
            "beneficiary_department": department_of(
                resolve_commune_code(override_code)
            ),
            "commune_code": resolve_commune_code(override_code),
            "title": compose_title("measure_name", "project_title", "beneficiary_name"),
            "source_feed": lit(GREEN_FUND),
            "drop_reason": drop_reason(override_code, rules),
        }
    )
