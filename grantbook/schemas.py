"""Explicit schemas for the input and stored tables, as mappings from column name to Spark SQL type.

Schema inference is never used because it would parse codes such as ``04070`` as numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


LEDGER_SCHEMA = {
    "fiscal_year": "smallint",
    "scheme": "string",
    "programme": "smallint",
    "beneficiary_type": "string",
    "beneficiary_id": "string",
    "beneficiary_department": "string",
    "beneficiary_name": "string",
    "commune_code": "string",
    "title": "string",
    "project_cost": MONEY_TYPE,
    "amount": MONEY_TYPE,
    "rate": "double",
    "source_feed": "string",
}
LEDGER_REQUIRED_COLUMNS = (
    "fiscal_year",
    "scheme",
    "beneficiary_department",
    "commune_code",
)
LEDGER_WITH_ID_SCHEMA = {"entry_id": "bigint", **LEDGER_SCHEMA}

ZONING_FLAGS = ("pvd", "acv", "va", "ti", "fs", "cite_edu")
INCOME_INDICATORS = (
    "median_income",
    "households",
    "gini",
    "pension_share",
    "benefit_share",
    "activity_share",
)

ZONING_SCHEMA = {"commune_code": "string", **dict.fromkeys(ZONING_FLAGS, "int")}
INCOME_SCHEMA = {"commune_code": "string", **dict.fromkeys(INCOME_INDICATORS, "double")}
FINANCE_SCHEMA = {
    **_string_columns("commune_code", "region"),
    "population": "double",
    **_string_columns("size_band", "rural", "mountain", "tourist", "account_label"),
    "account_value": MONEY_TYPE,
}

# Raw schemas use the publishers' original column names.
RAW_INVESTMENT_SCHEMA = _string_columns(
    "exercice",
    "dispositif",
    "programme",
    "beneficiaire_type",
    "beneficiaire_siren",
    "beneficiaire_dep",
    "beneficiaire_nom",
    "beneficiaire_code_insee",
    "intitule",
    "cout_ht",
    "subvention",
    "taux",
)
RAW_GREEN_FUND_SCHEMA = _string_columns(
    "numero_dossier_ds",
    "nom_region",
    "code_departement",
    "code_commune",
    "siren",
    "siret_beneficiaire",
    "nom_du_projet",
    "montant_engage",
)
RAW_AGENCY_SCHEMA = _string_columns(
    "date_convention", "id_beneficiaire", "nom_beneficiaire", "objet", "montant"
)
RAW_ZONING_SCHEMA = _string_columns(
    "insee_com", "lib_com", "id_pvd", "id_acv", "id_va", "id_ti", "id_fs", "id_cite"
)
RAW_FINANCE_SCHEMA = _string_columns(
    "exer",
    "com_code",
    "com_name",
    "dep_code",
    "reg_name",
    "tranche_population",
    "rural",
    "montagne",
    "touristique",
    "agregat",
    "montant",
    "ptot",
)
RAW_INCOME_SCHEMA = _string_columns(
    "code_geo",
    "libelle_geo",
    "revenu_median",
    "nb_menages",
    "gini",
    "pct_retraites",
    "pct_prestations",
    "pct_activite",
)

LANDED_LINES_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "file_name": "string",
    "feed": "string",
    "file_year": "int",
    "line_text": "string",
}
MALFORMED_LINES_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    **_string_columns("file_name", "feed", "reason"),
    "fields_expected": "int",
    "fields_found": "int",
    "line_text": "string",
}
UNREADABLE_FILES_SCHEMA = {"file_id": "bigint", **_string_columns("file_name", "error")}

INPUT_TABLE_SCHEMAS: dict[str, Schema] = {
    "funding_ledger": LEDGER_WITH_ID_SCHEMA,
    "investment_grants": {"file_year": "int", **RAW_INVESTMENT_SCHEMA},
    "green_fund_2023": {
        **RAW_GREEN_FUND_SCHEMA,
        **_string_columns("nom_beneficiaire_principal", "nom_demarche_ds"),
    },
    "green_fund_2024": {
        **RAW_GREEN_FUND_SCHEMA,
        **_string_columns("raison_sociale_beneficiaire", "demarche"),
    },
    "location_overrides": {
        "numero_dossier": "string",
        "layer": "int",
        "code_commune": "string",
    },
    "agency_aids": RAW_AGENCY_SCHEMA,
    "commune_zoning": RAW_ZONING_SCHEMA,
    "commune_finance": RAW_FINANCE_SCHEMA,
    "commune_income": RAW_INCOME_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order. Columns missing from ``df`` are null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).limit(0), schema)
