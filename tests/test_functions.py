"""Edge-case tests for the column expressions. All IDs and codes are synthetic."""

from __future__ import annotations

import re
import unicodedata
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from grantbook.functions import codes, numbers, text, titles
from tests.support import frame, make_ledger_df, settings

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

CASES = {
    "trimmed": (
        text.trimmed,
        {
            None: None,
            "": "",
            f"\t{NBSP}a b\n{WIDE_SPACE}": "a b",
            "voilà": "voilà",
            "a\r": "a",
            "~x~": "~x~",
        },
    ),
    "folded_words": (
        text.folded_words,
        {" L'Île-d’Œuf (2) ": "l ile d uf 2", "—": "", None: None},
    ),
    "money": (
        numbers.parse_money,
        {
            f" 12.345{NBSP}": Decimal("12.35"),
            "-0.005": Decimal("-0.01"),
            "999999999999999.999": Decimal(10**15),
            "0." + "4" * 60: Decimal("0.44"),
            **dict.fromkeys(
                [
                    None,
                    "",
                    "1,5",
                    "nan",
                    "1e3",
                    "12d",
                    "+4",
                    ".5",
                    "5.",
                    "1" * 16,
                    "1\n2",
                    "١٢",
                ]
            ),
        },
    ),
    "comma_number": (
        partial(numbers.parse_number, decimal_mark=","),
        {"0,25": 0.25, "0.25": None},
    ),
    "typed_money": (
        numbers.parse_typed_money,
        {
            "1 234,50": Decimal("1234.50"),
            f"2{NBSP}000\t": Decimal(2000),
            "1.234,50": None,
            "en cours": None,
        },
    ),
    "smallint": (
        numbers.parse_smallint,
        {"0362": 362, "32767": 32767, "32768": None, "7.0": None, "-1": None},
    ),
    "year": (numbers.parse_year, {" 2024": 2024, "24": None, "20245": None}),
    "date": (
        numbers.parse_leading_date,
        {
            "2024-02-29T10:00": date(2024, 2, 29),
            "2023-02-29": None,
            "2022": None,
            "15/03/2022": None,
        },
    ),
    "fitted_code": (
        codes.fitted_code,
        {"4070": "04070", " 2A004": "2A004", "130550": "13055", " ": "00000"},
    ),
    "zero_padded": (
        codes.zero_padded,
        {"4070": "04070", "130550": "130550", None: None},
    ),
    "department": (
        codes.normalised_department,
        {"4": "04", "013": "13", "0": "00", "971": "97", " 2A ": "2A"},
    ),
    "organisation_type": (
        codes.organisation_type,
        {
            "211": "commune",
            "20": "epci",
            "26": "epci",
            "22": "departement",
            "23": "region",
            "2": "autre",
        },
    ),
    "measure": (
        titles.measure_in_title,
        {"[A\nB] x [C]": "A\nB", " [A]": "", "[open": "", None: ""},
    ),
}


def evaluate(spark, column_fn, values):
    df = frame(spark, {"value": "string"}, [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name, ansi):
    column_fn, expected = CASES[name]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, column_fn, expected) == expected


def test_trimming_and_parsing_strip_the_same_whitespace(spark):
    padded_values = [
        f"{chr(code_point)}7{chr(code_point)}" for code_point in range(0x3100)
    ]
    expected = {f"{space}7{space}" for space in text.WHITE_SPACE}
    assert {
        value
        for value, result in evaluate(spark, text.trimmed, padded_values).items()
        if result == "7"
    } == expected
    assert {
        value
        for value, result in evaluate(spark, numbers.parse_money, padded_values).items()
        if result == 7
    } == expected


def test_accent_folding_matches_nfd_normalisation(spark):
    def fold_accents_and_case(value):
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    samples = [
        f"a{chr(code_point)}b"
        for code_point in [*range(0x20, 0x530), *range(0x1E00, 0x2200)]
    ]
    assert evaluate(spark, text.folded, samples) == {
        value: fold_accents_and_case(value) for value in samples
    }
    expected_words = {
        value: re.sub("[^a-z0-9]+", " ", fold_accents_and_case(value))
        for value in samples
    }
    assert evaluate(spark, text.folded_words, samples) == expected_words


def test_whitespace_only_short_id_does_not_fall_back_to_long_id(spark):
    id_pairs = [
        ("", "24000000100011"),
        (None, None),
        ("  ", "24000000100011"),
        (" 211300558", "3"),
    ]
    ids_df = frame(spark, {"short": "string", "long": "string"}, id_pairs).select(
        codes.extract_organisation_id("short", "long")
    )
    assert [row[0] for row in ids_df.collect()] == ["240000001", "", "", "211300558"]


def test_compose_title_omits_empty_parts(spark):
    title_parts = [("M", "P", "N"), ("", "P", ""), ("", "", "N"), ("", "", "")]
    titles_df = frame(spark, dict.fromkeys("mpn", "string"), title_parts).select(
        titles.compose_title(*"mpn")
    )
    assert [row[0] for row in titles_df.collect()] == ["[M] P — N", "P", "— N", ""]


def test_extract_project_title_parses_only_green_fund_titles(spark):
    title = "[M] P [x] — N — O"
    ledger_df = make_ledger_df(
        spark, {"title": title}, {"title": title, "source_feed": "FONDS_VERT"}
    )
    assert [
        row[0] for row in ledger_df.select(titles.extract_project_title()).collect()
    ] == [title, " P [x] "]
