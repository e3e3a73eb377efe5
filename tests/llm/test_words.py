"""Test that results are independent of chunk boundaries within a batch. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from grantbook.llm.substrings import remove_repeated_spans
from grantbook.llm.words import CHUNK_BYTES, chunks
from tests.llm.support import table


@pytest.mark.parametrize(
    "lengths", [[], [0, 0], [250], [40] * 20, [0, 99, 1, 0, 350, 0, 7, 100, 100]]
)
def test_chunks_cover_each_text_once_and_exceed_limit_by_at_most_one_text(lengths):
    chunked_lengths = [
        lengths[chunk]
        for chunk in chunks(
            pa.array(["x" * length for length in lengths], pa.string()), 100
        )
    ]
    assert [
        length for text_lengths in chunked_lengths for length in text_lengths
    ] == lengths
    assert all(sum(text_lengths[:-1]) < 100 for text_lengths in chunked_lengths)


def test_removes_repeated_spans_across_chunks_and_groups(spark):
    rng, original_count = Random(1), 400
    originals = [
        [f"{rng.getrandbits(60):x}" for _ in range(300)] for _ in range(original_count)
    ]
    # Two documents quote overlapping parts of each original, so no passage is an exact duplicate of another.
    quoting_docs = [
        ["before", *words[start : start + 200], "after"]
        for start in (0, 100)
        for words in originals
    ]
    texts = [" ".join(words) for words in originals + quoting_docs]
    assert sum(map(len, texts)) > 4 * CHUNK_BYTES

    deduplicated_df = remove_repeated_spans(
        table(spark, "documents", enumerate(texts)).coalesce(1)
    ).orderBy("doc_id")
    expected = [(text, 0) for text in texts[:original_count]] + [
        ("before after", 200)
    ] * len(quoting_docs)
    assert [(row.text, row.n_removed) for row in deduplicated_df.collect()] == expected
