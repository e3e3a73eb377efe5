"""Input tables sampled from small pools of edge-case values, so that ties, duplicates and nulls often coincide.

All names, ids, amounts and corrupted strings are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Mapping, Sequence
from random import Random

from tests.support import Record, landed

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{BYTE ORDER MARK}"

BLANKS = [None, "", " ", f"\t{NBSP}"]
CODES = ["13055"] * 8 + ["13042", "13005", "13001", "04070", "84007", "2A004", "75056"]
CODES += [f"05{number:03}" for number in range(1, 25)]
RAW_CODES = (
    CODES
    + BLANKS
    + ["4070", " 13042 ", "130550", "84000", "13200", "13201", "13216", "13217"]
)
RAW_CODES += ["NULL", "nan", "0"]
IDS = ["211300558"] * 5 + [
    "21130055800017",
    "211300058",
    " 210400701",
    "218400001",
    "241300553",
    "200054807",
]
IDS += BLANKS + ["221300015", "231300021", "301232000", "21130", "217500016"]
NAMES = ["Ville de MARSEILLE"] * 5 + [
    " Ville de MARSEILLE\t",
    "Ville de Marseile",
    "Ville de Marseilla",
]
NAMES += BLANKS + [
    "Saint-Éloi",
    f"Saint-E{ACUTE}loi",
    "SAINTE-ERVÉ",
    "Val d'Or",
    "CC du Pays Bleu",
    "CC du Pais Bleu",
]
NAMES += [
    "CC du Paysbleu",
    "Département du Lac",
    "Énergies 2000",
    "\N{EVERGREEN TREE} Forêts",
    "Ｚone",
]
TITLES = BLANKS + [
    "Rénovation de l'école du centre ancien",
    "RENOVATION DE L'ECOLE DU CENTRE ANCIEN",
    "Rénovation de l'école du centre ancien, lot 2",
    "Rénovation complète de l'école du centre ancien",
    "[Eau] Rénovation de l'école du centre ancien — Val d'Or",
    "[Eau et\nréseaux] Digue [nord] — A — B",
    "[] Digue",
    " [Eau] Digue",
    'Halle "neuve"; place, à Saint-Éloi-sur-Mer | est',
    "Pont de Val d'Or ",
    "[sans fin",
]
TYPES = BLANKS + [
    "commune",
    "commune",
    "epci",
    " epci ",
    "EPCI",
    "departement",
    "region",
    "autre",
]
AMOUNTS = [
    None,
    0,
    -5,
    "0.50",
    "1.50",
    "2.50",
    "-2.50",
    100,
    100,
    100,
    "100.49",
    120,
    150,
    "99.99",
    9_000_000,
]
DECIMAL_POINT_NUMBERS = BLANKS + [
    "0",
    "-3",
    "0.004",
    "0.005",
    "12.5",
    " 250 ",
    "250",
    "13.5",
    "1000.125",
    "7",
    "88.25",
]
DECIMAL_POINT_NUMBERS += [
    "1,5",
    "nan",
    "1e3",
    "12d",
    "+4",
    ".5",
    "5.",
    "1234567890123456",
    "s",
]
DECIMAL_COMMA_NUMBERS = (
    ["100", "0", "-7,5", " 12,345 ", "0,005", "0,25"] * 5
    + BLANKS
    + ["1.5", "1 000", "x"]
)
FREE_TEXT_AMOUNTS = (
    DECIMAL_POINT_NUMBERS
    + ["1 234,50", f"2{NBSP}000", "1.234,50", "300", "300", "41,5"] * 3
)
APPLICATION_NUMBERS = (
    [str(number) for number in range(100, 130)] + BLANKS + [" 101 ", "0100"]
)
DATES = BLANKS + [
    "2022-03-15",
    "2022-03-15T10:00:00",
    " 2024-02-29",
    "2023-02-29",
    "15/03/2022",
    "2022",
    "2022-3-5",
]
FLAGS = [None, "", "Oui", "non", " OUI ", "1", "0", "True", "false"]
LABELS = BLANKS + [
    "Epargne brute",
    " Épargne brute",
    "EPARGNE BRUTE",
    "Encours de dette net de l'épargne brute",
]
LABELS += [
    "Encours de dette",
    "Dépenses d'équipement brut",
    "Recettes de fonctionnement",
    "Frais",
]
SCHEMES = [
    ("DSIL", "DGCL"),
    ("DETR", "DGCL"),
    ("dsil", "DGCL"),
    ("FONDS VERT", "FONDS_VERT"),
    ("ADEME", "ADEME"),
]

LEDGER_POOLS = {
    "fiscal_year": [2016, 2018, 2021, 2022, 2023, 2023, 2024, 2024, 2026],
    "programme": [None, 119],
    "beneficiary_type": TYPES,
    "beneficiary_id": IDS,
    "beneficiary_department": ["13", "13", "04", "4", ""],
    "beneficiary_name": NAMES,
    "commune_code": CODES + ["13055"] * 8,
    "title": TITLES,
    "project_cost": AMOUNTS,
    "amount": AMOUNTS,
    "rate": [None, float("nan"), 0.0, 1.0, 0.25, 0.12345, 0.12355, -0.1, 40.0],
}
INVESTMENT_POOLS = {
    "file_year": [2022, 2023, 2024, 2024],
    "exercice": ["2022", "2023", " 2024", "2024"] * 3 + ["", "24", "2024.0"],
    "dispositif": ["detr", " DSIL ", "dpv", " "],
    "programme": BLANKS + ["119", "0362", "7.0", "-1", "40000"],
    "beneficiaire_type": TYPES,
    "beneficiaire_siren": IDS,
    "beneficiaire_dep": ["13", "4", "004", "971", "0", " 2A ", " "],
    "beneficiaire_nom": NAMES,
    "beneficiaire_code_insee": RAW_CODES,
    "intitule": TITLES,
    **dict.fromkeys(["cout_ht", "subvention", "taux"], DECIMAL_COMMA_NUMBERS),
}
GREEN_FUND_POOLS = {
    "numero_dossier_ds": APPLICATION_NUMBERS,
    "nom_region": [" Provence-Alpes-Côte d'Azur"] * 4
    + ["PROVENCE-ALPES-COTE D'AZUR", "Ailleurs", None],
    "code_departement": ["13", "05", " 05", "04", "4", "5", "75", "050", "", None],
    "code_commune": RAW_CODES + ["", "NULL"] * 4,
    "siren": IDS,
    "siret_beneficiaire": IDS,
    "nom_du_projet": TITLES,
    "montant_engage": FREE_TEXT_AMOUNTS,
}
MEASURES = BLANKS + ["Eau", " Voirie ", "Voirie"]
GREEN_FUND_2023_POOLS = {
    **GREEN_FUND_POOLS,
    "nom_beneficiaire_principal": NAMES,
    "nom_demarche_ds": MEASURES,
}
GREEN_FUND_2024_POOLS = {
    **GREEN_FUND_POOLS,
    "raison_sociale_beneficiaire": NAMES,
    "demarche": MEASURES,
}
AGENCY_POOLS = {
    "date_convention": DATES,
    "id_beneficiaire": IDS,
    "nom_beneficiaire": NAMES,
    "objet": TITLES,
    "montant": DECIMAL_POINT_NUMBERS,
}
ZONING_POOLS = {
    "insee_com": RAW_CODES,
    "lib_com": BLANKS
    + ["Saint-Éloi", "Saint-Eloi-sur-Mer", "Val d'Or", "Marseille", "Or", "Mars"],
    **dict.fromkeys(
        ["id_pvd", "id_acv", "id_va", "id_ti", "id_fs", "id_cite"],
        BLANKS * 3 + ["0", "x"],
    ),
}
FINANCE_POOLS = {
    "exer": ["2023", "2024", "2024", " 2024 ", "20250", "", None],
    "com_code": RAW_CODES,
    "reg_name": BLANKS + ["Sud", " Nord"],
    "tranche_population": BLANKS + ["1", "1", "10", " 2"],
    **dict.fromkeys(["rural", "montagne", "touristique"], FLAGS),
    "agregat": LABELS,
    "montant": DECIMAL_POINT_NUMBERS,
    "ptot": DECIMAL_POINT_NUMBERS,
}
INDICATOR_VALUES = [
    "0.2845",
    "0.2855",
    "12.35",
    "12.45",
    "20500.5",
    "20501.5",
    "310",
    "47.1",
    "3.3",
] * 12 + DECIMAL_POINT_NUMBERS
INCOME_HEADERS = {
    "code_geo": "Code géographique",
    "revenu_median": "[DISP] Médiane (€)",
    "nb_menages": "[Disp] nbre de menages",
    "gini": "Gini [DISP]",
    "pct_retraites": "[DISP] Part des pensions, retraites",
    "pct_prestations": "[DISP] Prestations sociales",
    "pct_activite": "[DISP] Part des revenus d'activité",
}
INCOME_POOLS = {
    **dict.fromkeys(INCOME_HEADERS, INDICATOR_VALUES),
    "code_geo": RAW_CODES,
}
AGENCY_HEADERS = {
    "date_convention": "dateConvention",
    "id_beneficiaire": "idBeneficiaire",
    "nom_beneficiaire": "nomBeneficiaire",
}
OVERRIDE_CODES = ["13055", "4070", "05001", "75056", "13201", "130550", " 13042"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = Random(seed)
    ledger = _sample_rows(rng, {**LEDGER_POOLS, "funder": SCHEMES}, 700)
    for entry_id, entry in zip(rng.sample(range(-50, 5000), len(ledger)), ledger):
        entry["entry_id"], (entry["scheme"], entry["source_feed"]) = (
            entry_id,
            entry["funder"],
        )
    overrides = [
        {
            "numero_dossier": number,
            "layer": layer,
            "code_commune": rng.choice(OVERRIDE_CODES),
        }
        for layer in (2022, 2023, 2024)
        for number in rng.sample(
            [number for number in APPLICATION_NUMBERS if number is not None] + ["999"],
            9,
        )
    ]
    return {
        "funding_ledger": ledger,
        "investment_grants": _sample_rows(rng, INVESTMENT_POOLS, 400),
        "green_fund_2023": _sample_rows(rng, GREEN_FUND_2023_POOLS, 200),
        "green_fund_2024": _sample_rows(rng, GREEN_FUND_2024_POOLS, 60),
        "location_overrides": overrides,
        "agency_aids": _sample_rows(rng, AGENCY_POOLS, 300),
        "commune_zoning": _sample_rows(rng, ZONING_POOLS, 50),
        "commune_finance": _sample_rows(rng, FINANCE_POOLS, 600),
        "commune_income": _sample_rows(rng, INCOME_POOLS, 60),
        "landed_lines": landed(_generate_files(rng)),
    }


def _sample_rows(
    rng: Random, pools: Mapping[str, Sequence], count: int
) -> list[Record]:
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    return rows + [dict(row) for row in rng.choices(rows, k=count // 8)]


def _generate_files(rng: Random) -> dict[str, str]:
    investment_pools = {
        name: pool for name, pool in INVESTMENT_POOLS.items() if name != "file_year"
    }
    overrides = [
        json.dumps(
            {
                str(number): {"code_commune": rng.choice(OVERRIDE_CODES)}
                for number in numbers
            },
            indent=1,
        )
        for numbers in (range(100, 110), range(105, 115), range(103, 108))
    ]
    return {
        "investment_2023_1.csv": BOM + _generate_csv(rng, investment_pools, ";"),
        "investment_2024_2.csv": _generate_csv(
            rng, investment_pools, ";", {"programme": "remarque"}
        ),
        "green_fund_2023_3.csv": _generate_csv(
            rng, GREEN_FUND_2023_POOLS, ",", {"siren": "autre"}
        ),
        "green_fund_2024_4.csv": _generate_csv(
            rng, {**GREEN_FUND_2023_POOLS, **GREEN_FUND_2024_POOLS}, ","
        ),
        "overrides_2024_5.json": overrides[0],
        "overrides_2023_6.json": overrides[1],
        "overrides_2024_7.json": overrides[2],
        "overrides_2025_8.json": overrides[1][:-1],
        "agency_2026_9.csv": _generate_csv(rng, AGENCY_POOLS, "|", AGENCY_HEADERS),
        "agency_2026_10.csv": BOM
        + _generate_csv(rng, AGENCY_POOLS, "\t", AGENCY_HEADERS),
        "zoning_2025_11.csv": _generate_csv(rng, ZONING_POOLS, ","),
        "zoning_2024_12.csv": _generate_csv(rng, ZONING_POOLS, ";"),
        "finance_2024_13.csv": _generate_csv(rng, FINANCE_POOLS, ";"),
        "income_2021_14.csv": _generate_csv(
            rng, INCOME_POOLS, ";", {**INCOME_HEADERS, "code_geo": "Commune"}
        ),
        "income_2021_15.csv": _generate_csv(rng, INCOME_POOLS, ",", INCOME_HEADERS),
    }


def _generate_csv(
    rng: Random,
    pools: Mapping[str, Sequence],
    separator: str,
    headers: dict | None = None,
) -> str:
    """Generate CSV text with shuffled columns and some rows that are empty or have too few or too many fields."""
    columns = rng.sample(list(pools), len(pools))
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=separator, lineterminator="\n")
    writer.writerow((headers or {}).get(name, name) for name in columns)
    for row in _sample_rows(rng, pools, 70):
        fields = [(row[name] or "").replace("\n", " ") for name in columns]
        writer.writerow(rng.choice([fields] * 20 + [[], fields[:-2], [*fields, ""]]))
    return buffer.getvalue()
