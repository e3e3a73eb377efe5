"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm.columns import WORD_PATTERN
from grantbook.llm.substrings import deduplicate_substrings, remove_repeated_spans
from grantbook.llm.suffix_exchange import (
    TASKS_CONFIG_KEY,
    SuffixPayload,
    Exchange,
    make_column_getter,
)
from grantbook.llm.suffix_trees import (
    find_deepest_shared_leaves,
    plan_prefix_partitions,
    read_suffixes,
)
from grantbook.llm.words import TokenisedTexts
from tests import support
from tests.llm.support import sort_rows, generate_text, table


def brute_force_substring_dedup(rows, width):
    tokenised_docs = [
        (doc_id, re.findall(WORD_PATTERN, text or "")) for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenised_docs if row[0] is not None):
        for start in range(len(words) - width + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in tokenised_docs:
        starts = range(len(words) - width + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_ngram[tuple(words[start : start + width])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def edge_case_rows():
    rng = Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 40)
    rows = [
        (
            rng.getrandbits(64) - 2**63,
            f"{generate_text(rng, 9)}\n{passage}\t{generate_text(rng, 9)}",
        )
        for _ in range(30)
    ]
    rows += [(100 + i, original) for i in range(150)]
    rows += [(300 + i, original.replace(" ", f" serial{i} ", 1)) for i in range(150)]
    rows += [
        (500 + i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)
    ]
    repeated_text = generate_text(rng, 20)
    long_text = generate_text(rng, 20_000)
    rows += [
        (600, f"{repeated_text} {repeated_text}"),
        (600, f"{repeated_text} {repeated_text}"),
        (600, f"x {repeated_text} {passage}"),
        (None, original),
    ]
    rows += [(601, None), (602, ""), (603, " \x0b\r\n")]
    rows += [(604, original.upper()), (605, original.replace(" ", "\u00a0"))]
    return [
        *rows,
        (606, long_text),
        (607, f"é\0 {long_text[-900:]}"),
        (608, "same " * 3000),
        (609, "same " * 3000),
    ]


@pytest.mark.parametrize(("width", "group_size"), [(13, 1500), (50, 250_000)])
def test_remove_repeated_spans_matches_brute_force(
    spark, as_if_large, width, group_size
):
    rows = edge_case_rows()
    docs_df = table(
        spark, "documents", rows, extra=["spans", "N_WORDS", "text_key", "_spans"]
    )
    result = remove_repeated_spans(docs_df, width, group_size).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            re.findall(WORD_PATTERN, row.text or ""),
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, width))
    assert {(row.doc_id, row.text) for row in result if not row.spans} <= set(rows)
    assert all(row.text_key == row._spans == "mine" for row in result)


def test_matches_brute_force_with_many_groups_per_task(spark):
    rows = edge_case_rows()
    with support.settings(spark, {TASKS_CONFIG_KEY: "2"}):
        result = remove_repeated_spans(
            table(spark, "documents", rows), 13, group_size=300
        ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            re.findall(WORD_PATTERN, row.text or ""),
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, 13))


@pytest.mark.parametrize("short_words", [1, 12, 13])
def test_text_shorter_than_window_is_unchanged_when_doc_id_is_shared(
    spark, short_words
):
    long_text = generate_text(Random(5), 20)
    short_text = " ".join(["hello"] * short_words)
    rows = [(1, long_text), (1, short_text), (2, long_text), (2, short_text)]
    result = remove_repeated_spans(table(spark, "documents", rows)).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, re.findall(WORD_PATTERN, row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, 13))


def test_shuffle_bytes_per_suffix_are_bounded_at_any_corpus_size(spark):
    suffix_count = 600_000
    doc_ids, starts = np.divmod(np.arange(suffix_count), 500)
    payload = SuffixPayload(
        make_column_getter(np.stack([doc_ids, 0 * doc_ids, starts])),
        np.zeros(suffix_count, bool),
    )
    for corpus_words in (10**8, 10**10, 10**13):
        exchange = Exchange.of(spark, corpus_words, group_size=750_000)
        (blocks,) = exchange.send(
            payload,
            np.random.default_rng(3).integers(exchange.groups, size=suffix_count),
        )
        assert len(blocks) <= exchange.tasks < 4000
        assert blocks.nbytes < 6 * suffix_count


def test_deduplication_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\n\na b c y\tz b c d"),
        (3, " b  c d "),
        (4, None),
        (5, ""),
    ]
    docs_df = table(
        spark, "documents", [(*row, "aa", "web", -1) for row in rows], extra=["spans"]
    )
    deduplicated_df = deduplicate_substrings(docs_df, 3, "n_chars")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, "a b c d", -1),
        (2, "x\n\ny\tz ", 7),
        (4, None, -1),
        (5, "", -1),
    ]


def test_prefix_partitions_stay_small_on_skewed_data(spark):
    rng = Random(2)
    passage = generate_text(rng, 5)
    rows = [
        (i, passage if i % 2 else f"the the {generate_text(rng, 3)}")
        for i in range(30_000)
    ]
    texts_df = table(spark, "documents", rows).selectExpr(
        "doc_id", "0L AS text_key", "0L AS start", "text"
    )
    plan = plan_prefix_partitions(texts_df, 5, group_size=1000)
    (suffixes,) = read_suffixes(texts_df.toArrow().combine_chunks().to_batches(), 5)
    groups, is_resolved = plan.assign(suffixes, 30, in_outline=False)
    assert plan.suffix_count == pytest.approx(30_000, rel=0.1)
    assert np.bincount(groups.astype(int)).max() < 2000
    assert 14_900 < is_resolved.sum() < 15_000


def test_remove_repeated_spans_handles_empty_input(spark):
    assert remove_repeated_spans(table(spark, "documents", [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.tuples(*[st.integers(0, 2)] * 3)), min_size=1
    )
)
def test_deepest_shared_leaves_match_paths_in_multiple_documents(suffixes):
    doc_ids, paths = map(np.array, zip(*suffixes))
    doc_ids_per_leaf = [
        {other_id for other_id, other_path in suffixes if other_path == path}
        for _, path in suffixes
    ]
    expected = {
        leaf: min(ids) for leaf, ids in enumerate(doc_ids_per_leaf) if len(ids) > 1
    }
    assert dict(zip(*find_deepest_shared_leaves(paths, doc_ids))) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x0b\x1c\x85\0aé😀")))
def test_tokeniser_splits_on_ascii_whitespace_only(texts):
    words = TokenisedTexts.of(pa.array(texts, pa.string()))
    expected = [re.findall(WORD_PATTERN, text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values.to_pylist() == [
        f"{word} ".encode() for text_words in expected for word in text_words
    ]
