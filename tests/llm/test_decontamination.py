"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from grantbook.llm.decontamination import drop_contaminated, mark_contamination
from grantbook.llm.wu_manber import WuManber
from tests.llm.support import sort_rows, generate_text, table
from tests.support import get_physical_plan


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 400])
def test_mark_contamination_matches_brute_force(spark, shard_bytes):
    rng = Random(11)
    long_item = generate_text(rng, 40)
    single_ngram_item = generate_text(rng, 13)
    null_id_item = generate_text(rng, 15)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, single_ngram_item),
        (3, "Élan, VITAL!"),
        (4, "solo"),
        (None, null_id_item),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, " ".join(rng.choices("xy", k=30))),
        (2, "a second text of one item"),
    ]
    ngram_words = single_ngram_item.split()
    texts = [
        f"{generate_text(rng, 9)} {' '.join(long_item.split()[:count])}"
        for count in (12, 13, 14, 40)
    ]
    texts += [
        single_ngram_item.upper().replace(" ", "_\n-"),
        " ".join(ngram_words[:6]),
        " ".join(ngram_words[6:]),
    ]
    texts += ["Élan vital", "élan vital"]
    texts += [
        f"{single_ngram_item}{' pad' * 247}",
        f"{single_ngram_item}{' pad' * 248}",
        f"solo {null_id_item} solo solos",
        None,
        "",
        "...",
        long_item,
    ]
    texts += [
        " ".join(rng.choices("xy", k=3000)),
        f"{generate_text(rng, 30_000)} {long_item} solo",
        long_item,
    ]
    docs_df = table(
        spark,
        "documents",
        [(None, text) for text in texts],
        extra=["N_HIT", "spans", "digest", "_findings"],
    )

    marked_df = mark_contamination(
        docs_df, table(spark, "benchmark", items), shard_bytes=shard_bytes
    )
    actual = marked_df.select(
        "text", "n_words", "n_hit", "item_ids", "contaminated", "digest", "_findings"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (text, *brute_force_contamination(text, items), "mine", "mine")
        for text in texts
    )


def test_drop_contaminated_preserves_clean_documents_with_one_udf_and_no_shuffle(spark):
    docs_df = table(
        spark,
        "documents",
        [(1, "The secret answer."), (2, "clean"), (3, None)],
        extra=["contaminated"],
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, "benchmark", [(1, "secret answer")])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sort_rows(clean_df.select("doc_id", "contaminated").collect()) == [
        (2, "mine"),
        (3, "mine"),
    ]
    assert get_physical_plan(clean_df).count(") ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_benchmark_or_documents(spark):
    docs_df = table(spark, "documents", [(1, "some words")])
    items_df = table(spark, "benchmark", [(1, "words")])
    assert mark_contamination(docs_df, items_df.limit(0)).select(
        "n_words", "n_hit", "item_ids"
    ).first() == (2, 0, [])
    assert mark_contamination(docs_df.limit(0), items_df).isEmpty()


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 50), (2, 9), (5, 3), (13, 2), (13, 500), (300, 2)]
)
def test_wu_manber_finds_all_matches(length, alphabet):
    text = np.random.default_rng(length).integers(alphabet, size=5000)
    windows = [
        tuple(text[start : start + length]) for start in range(len(text) - length + 1)
    ]
    patterns = {
        windows[start]: start
        for start in [*range(0, len(windows), 255), len(windows) - 1]
    }
    matcher = WuManber(text, np.array(list(patterns.values())), length)
    starts, indices = matcher.find(text)
    assert starts.tolist() == [
        start for start, window in enumerate(windows) if window in patterns
    ]
    assert [list(patterns)[index] for index in indices] == [
        windows[start] for start in starts
    ]
    assert alphabet < 500 or len(matcher.candidates(text)) < 2 * len(starts)
