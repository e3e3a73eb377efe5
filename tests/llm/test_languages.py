"""Tests for language identification, using synthetic languages and held-out text."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grantbook.llm.languages import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
    select_mixture,
)
from grantbook.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import SYLLABLES, sort_rows, generate_text, table
from tests.support import get_physical_plan, settings

TEXTS_WITHOUT_LETTERS = [None, "", " \n", "123 — 4,5 ½ 😀 Ⅷ"]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    rows = [
        (None, generate_text(rng, 300, language), language)
        for language in SYLLABLES
        for _ in range(5)
    ]
    rows += [(1, "без метки", None), (2, None, "nothing"), (3, "42", "nothing")]
    return train_language_model(
        table(spark, "documents", rows, extra=["slot", "count"])
    )


def test_identifies_languages_and_shares_in_multilingual_documents(spark, model):
    rng = Random(8)
    texts = [
        generate_text(rng, 12, "bb").upper(),
        generate_text(rng, 100_000, "cc"),
        f"{generate_text(rng, 90, 'aa')} {generate_text(rng, 210, 'bb')}",
        f"{generate_text(rng, 500, 'aa')} keitschung",
        "это не выученный язык",
        *TEXTS_WITHOUT_LETTERS,
    ]
    rows = [(1, text, "misleading") for text in texts * 2]
    predictions = identify_languages(
        table(spark, "documents", rows, extra=["SCORE", "_fields"]), model
    ).collect()
    by_text = {row.text: row for row in predictions}
    assert model.languages == ["aa", "bb", "cc"]
    assert [row._fields for row in predictions] == ["mine"] * len(rows)
    assert [by_text[text].lang_pred for text in texts[:4]] == ["bb", "cc", "bb", "aa"]
    assert dict(by_text[texts[2]].languages) == pytest.approx(
        {"bb": 0.7, "aa": 0.3}, abs=0.02
    )
    assert by_text[texts[3]].languages == [("aa", 1.0)]
    assert by_text[texts[4]].lang_pred in model.languages
    assert by_text[texts[4]].score == 0
    assert {
        (by_text[text].lang_pred, by_text[text].score) for text in TEXTS_WITHOUT_LETTERS
    } == {("und", 0)}


def test_filter_drops_only_texts_without_a_known_language(spark, model):
    rng = Random(9)
    valid_texts = [
        generate_text(rng, 3),
        " ".join(generate_text(rng, 50, language) for language in SYLLABLES),
    ]
    docs_df = table(
        spark,
        "documents",
        enumerate([*valid_texts, "это не выученный язык", *TEXTS_WITHOUT_LETTERS]),
    )
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(filtered_df.select("doc_id").collect()) == [(0,), (1,)]
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_filter_drops_unknown_language_in_known_script(spark):
    # The training languages and the Finnish passage are synthetic test data.
    rng = Random(12)
    alphabet = "abcdefghijklmnopqrstuvwxyzäö"
    lexicon = ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(300)]
    cjk_chars = [chr(0x4E00 + rank) for rank in range(4000)]
    weights = [1 / (rank + 1) for rank in range(4000)]

    def generate_latin_text(word_count):
        return " ".join(rng.choices(lexicon, k=word_count))

    def generate_cjk_text(word_count):
        return " ".join(
            "".join(rng.choices(cjk_chars, weights, k=8)) for _ in range(word_count)
        )

    finnish = "Aamulla lähdimme kävelemään järven rantaan ja katselimme kuinka aurinko nousi hitaasti metsän takaa."
    model = train_language_model(
        table(
            spark,
            "documents",
            [
                (1, generate_latin_text(1000), "aa"),
                (2, generate_cjk_text(20_000), "zz"),
            ],
        )
    )
    docs_df = table(
        spark,
        "documents",
        enumerate(
            [
                generate_latin_text(3),
                generate_latin_text(200),
                generate_cjk_text(200),
                finnish,
            ]
        ),
    )
    assert sort_rows(
        filter_identified_languages(docs_df, model).select("doc_id").collect()
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("broadcast_limit", [0, 2**30])
def test_language_with_a_million_ngrams_has_no_false_positives(spark, broadcast_limit):
    # The CJK words are synthetic test data.
    rng = Random(10)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(4000)]
    words = ["".join(rng.choices(cjk_chars, k=6)) for _ in range(70_000)]
    rows = [(None, " ".join(words[start::20]), "zz") for start in range(20)]
    rows += [
        (None, generate_text(rng, 1500, language), language) for language in SYLLABLES
    ]
    texts = [
        *(generate_text(rng, 50, language) for language in SYLLABLES),
        " ".join(words[:50]),
        "это не выученный язык",
    ]
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
        model = train_language_model(table(spark, "documents", rows))
        predictions = (
            identify_languages(table(spark, "documents", enumerate(texts)), model)
            .orderBy("doc_id")
            .collect()
        )
    assert [dict(row.languages) for row in predictions] == [
        {"aa": 1},
        {"bb": 1},
        {"cc": 1},
        {"zz": 1},
        {},
    ]
    assert model.counts.filter("lang = 'zz'").count() > 1_000_000


def test_join_inference_matches_broadcast_inference(spark, model, as_if_large):
    rng = Random(11)
    texts = [
        f"{generate_text(rng, 40 * i)} {generate_text(rng, 900, 'bb')}"
        for i in range(80)
    ]
    rows = [
        (1, text)
        for text in [
            *texts,
            *texts[:3],
            "это не выученный язык",
            *TEXTS_WITHOUT_LETTERS,
        ]
    ]
    docs_df = table(spark, "documents", rows, extra=["digest", "_inferred"])
    join_model = replace(model, held=None)
    rounded_shares = expr(
        "transform(languages, one -> struct(one.lang, round(one.share, 9)))"
    )
    rounded_columns = {"score": F.round("score", 9), "languages": rounded_shares}
    actual, expected = (
        identify_languages(docs_df, variant).withColumns(rounded_columns).collect()
        for variant in (join_model, model)
    )
    assert model.held
    assert sort_rows(actual) == sort_rows(expected)
    assert sort_rows(
        filter_identified_languages(docs_df, join_model).collect()
    ) == sort_rows(filter_identified_languages(docs_df, model).collect())
    assert (
        identify_languages(table(spark, "documents", [(1, None)]), join_model)
        .first()
        .lang_pred
        == "und"
    )


def test_code_points_with_same_low_bits_do_not_collide(spark):
    rows = [(1, "\u4e00\u4e01 " * 20, "aa"), (2, "\U00024e00\U00024e01 " * 20, "bb")]
    docs_df = table(spark, "documents", rows)
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(docs_df, train_language_model(docs_df)).collect()
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = table(spark, "documents", [])
    docs_df = table(spark, "documents", [(1, "words"), (2, "7")])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert {row.lang_pred for row in identify_languages(docs_df, model).collect()} == {
        "und"
    }
    assert [
        row.doc_id for row in filter_identified_languages(docs_df, model).collect()
    ] == [1]


@pytest.mark.parametrize(("penalty", "expected"), [(1, [0.9, 0.1, 0]), (50, [1, 0, 0])])
def test_penalty_controls_inclusion_of_minority_language(penalty, expected):
    likelihoods = np.array([[1, 1e-4, 1e-4], [1e-4, 1, 1e-4], [1, 1, 1]])
    shares, _ = select_mixture(likelihoods, np.array([90, 10, 50]), penalty)
    assert shares == pytest.approx(expected, abs=0.005)
