"""Reference parsers for landed lines, built on Python's csv and json modules, for validating the Spark readers."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from grantbook.schemas import (
    RAW_FINANCE_SCHEMA,
    RAW_GREEN_FUND_SCHEMA,
    RAW_INVESTMENT_SCHEMA,
    RAW_ZONING_SCHEMA,
)
from tests.support import Record, run_sql

DECLARED_SEPARATORS = {"investment": ";", "finance": ";", "green_fund": ","}
NUMERIC_COLUMNS = ("cout_ht", "subvention", "taux")
AGENCY_HEADERS = {
    "date_convention": "dateConvention",
    "id_beneficiaire": "idBeneficiaire",
    "nom_beneficiaire": "nomBeneficiaire",
    "objet": "objet",
    "montant": "montant",
}
DISPOSABLE_INCOME_PATTERN = r"(?=.*\[disp\])"
INCOME_PATTERNS = {
    "code_geo": ["(?=.*code).*géo", "(?=.*code).*geo"],
    "revenu_median": [r".*\[disp\] m[ée]diane"],
    "nb_menages": [r".*\[disp\] nbre de m[ée]nages"],
    "gini": [f"{DISPOSABLE_INCOME_PATTERN}.*gini"],
    "pct_retraites": [f"{DISPOSABLE_INCOME_PATTERN}(?=.*pensions).*retraites"],
    "pct_prestations": [f"{DISPOSABLE_INCOME_PATTERN}.*prestations sociales"],
    "pct_activite": [
        f"{DISPOSABLE_INCOME_PATTERN}(?!.*dont).*revenus d'activit",
        f".*revenus d\x92activit|{DISPOSABLE_INCOME_PATTERN}(?!.*dont).*activité",
    ],
}


class ReferenceFileReader:
    """Pure-Python reader for the landed files in a data directory."""

    def __init__(self, data_dir: str) -> None:
        lines = run_sql(
            data_dir, "SELECT * FROM landed_lines ORDER BY file_id, line_no"
        )
        self.files = [
            list(file) for _, file in groupby(lines, key=lambda line: line["file_id"])
        ]

    def split(self, feed: str) -> Iterator[Record]:
        """Yield each non-empty data line with its separator, field counts and values keyed by header."""
        for header_line, *data_lines in (
            file for file in self.files if file[0]["feed"] == feed
        ):
            header = header_line["line_text"].removeprefix("\N{BYTE ORDER MARK}")
            separator = max(
                DECLARED_SEPARATORS.get(feed, ",;\t|"),
                key=lambda candidate: len(_fields(header, candidate)),
            )
            for line in (line for line in data_lines if line["line_text"]):
                headers, fields = _fields(header, separator), _fields(
                    line["line_text"], separator
                )
                yield {
                    **line,
                    "field_separator": separator,
                    "fields_expected": len(headers),
                    "fields_found": len(fields),
                    "values": {
                        name: field or None for name, field in zip(headers, fields)
                    },
                }

    def well_formed(self, feed: str) -> list[Record]:
        return [line for line in self.split(feed) if _get_reject_reason(line) is None]

    def malformed(self) -> list[Record]:
        columns = ("file_name", "feed", "fields_expected", "fields_found", "line_text")
        lines = [
            line
            for feed in ("investment", "agency", "zoning", "finance", "income")
            for line in self.split(feed)
        ]
        return [
            {**_select_with_lineage(line, *columns), "reason": _get_reject_reason(line)}
            for line in lines
            if _get_reject_reason(line)
        ]

    def investment(self) -> list[Record]:
        rows = []
        for line in self.well_formed("investment"):
            row = {name: line["values"].get(name) for name in RAW_INVESTMENT_SCHEMA}
            cost, grant, rate = (
                (row[name] or "").strip().replace(",", ".") for name in NUMERIC_COLUMNS
            )
            numeric_values = {
                "cout_ht": _parse_amount(cost),
                "subvention": _parse_amount(grant),
                "taux": float(rate) if rate else None,
            }
            rows.append(
                {
                    **_select_with_lineage(line),
                    **row,
                    **numeric_values,
                    "exercice": int(row["exercice"]),
                }
            )
        return rows

    def green_fund(self) -> list[Record]:
        rows = []
        for line in self.split("green_fund"):
            is_2023_schema = line["file_year"] == 2023
            headers = {
                **{name: name for name in RAW_GREEN_FUND_SCHEMA},
                "beneficiary_name": (
                    "nom_beneficiaire_principal"
                    if is_2023_schema
                    else "raison_sociale_beneficiaire"
                ),
                "measure_name": "nom_demarche_ds" if is_2023_schema else "demarche",
            }
            values = {
                name: line["values"].get(header) or ""
                for name, header in headers.items()
            }
            rows.append(
                {
                    **_select_with_lineage(line),
                    "fiscal_year": line["file_year"],
                    **values,
                }
            )
        return rows

    def agency(self) -> list[Record]:
        return [
            _select_with_lineage(line, "field_separator")
            | {
                name: line["values"].get(header)
                for name, header in AGENCY_HEADERS.items()
            }
            for line in self.well_formed("agency")
        ]

    def raw_income(self) -> list[Record]:
        def get_first_matching_value(values, patterns):
            matching_headers = (
                name
                for pattern in patterns
                for name in values
                if re.match(pattern, name.lower())
            )
            return values.get(next(matching_headers, None))

        return [
            _select_with_lineage(line)
            | {
                name: get_first_matching_value(line["values"], patterns)
                for name, patterns in INCOME_PATTERNS.items()
            }
            for line in self.well_formed("income")
        ]

    def overrides(self) -> list[Record]:
        return [
            {
                "file_id": file[0]["file_id"],
                "file_year": file[0]["file_year"],
                "application_no": application_no,
                "commune_code": code,
            }
            for file in self.files
            if file[0]["feed"] == "overrides"
            for application_no, code in (
                parse_override_codes("\n".join(line["line_text"] for line in file))
                or {}
            ).items()
        ]

    def as_input_tables(self) -> dict[str, list[Record]]:
        """Return the records used by a rebuild, structured as the raw feed tables."""

        def filter_to_latest_file(feed, rows):
            latest_file_id = max(
                (file[0]["file_id"] for file in self.files if file[0]["feed"] == feed),
                default=None,
            )
            return [row for row in rows if row["file_id"] == latest_file_id]

        def get_raw_rows(feed, columns):
            return [
                line | {name: line["values"].get(name) for name in columns}
                for line in self.well_formed(feed)
            ]

        def get_green_fund_rows(year):
            return [
                line["values"]
                for line in self.split("green_fund")
                if line["file_year"] == year
            ]

        overrides = sorted(
            self.overrides(), key=lambda row: (row["file_year"], row["file_id"])
        )
        return {
            "investment_grants": get_raw_rows("investment", RAW_INVESTMENT_SCHEMA),
            "green_fund_2023": get_green_fund_rows(2023),
            "green_fund_2024": get_green_fund_rows(2024),
            "location_overrides": [
                {
                    "numero_dossier": row["application_no"],
                    "layer": layer,
                    "code_commune": row["commune_code"],
                }
                for layer, row in enumerate(overrides)
            ],
            "agency_aids": self.agency(),
            "commune_zoning": filter_to_latest_file(
                "zoning", get_raw_rows("zoning", RAW_ZONING_SCHEMA)
            ),
            "commune_finance": filter_to_latest_file(
                "finance", get_raw_rows("finance", RAW_FINANCE_SCHEMA)
            ),
            "commune_income": filter_to_latest_file("income", self.raw_income()),
        }


def parse_override_codes(document: str) -> dict[str, str] | None:
    """Map each top-level key to its string `code_commune`, or return None if the document is not a JSON object."""
    try:
        parsed = json.loads(document, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    codes = {
        key: entry.get("code_commune")
        for key, entry in parsed.items()
        if isinstance(entry, dict)
    }
    return {key: code for key, code in codes.items() if isinstance(code, str)}


def _fields(line: str, separator: str) -> list[str]:
    return next(csv.reader([line], delimiter=separator))


def _select_with_lineage(line: Record, *columns: str) -> Record:
    return {name: line[name] for name in ("file_id", "line_no", *columns)}


def _parse_amount(raw_amount: str) -> Decimal | None:
    return (
        Decimal(raw_amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if raw_amount
        else None
    )


def _get_reject_reason(line: Record) -> str | None:
    if line["fields_found"] != line["fields_expected"]:
        return (
            "too_few_fields"
            if line["fields_found"] < line["fields_expected"]
            else "too_many_fields"
        )
    year, *numbers = (
        (line["values"].get(name) or "").strip()
        for name in ("exercice", *NUMERIC_COLUMNS)
    )
    has_valid_numbers = re.fullmatch("[0-9]{4}", year) and all(
        re.fullmatch("(-?[0-9]{1,15}(,[0-9]+)?)?", n) for n in numbers
    )
    return (
        "bad_number" if line["feed"] == "investment" and not has_valid_numbers else None
    )
