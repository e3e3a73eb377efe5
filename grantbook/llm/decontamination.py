"""Finding the passages of benchmark items in documents, so that test data can be kept out of training.

Every window of every item is a pattern for a Wu-Manber search, which runs where the documents are read.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from grantbook.llm.arrays import (
    merge_overlapping_windows,
    build_list_array,
    build_span_array,
    expand_ranges,
)
from grantbook.llm.columns import SPANS_TYPE, text_or_empty, expand_struct, with_lookup
from grantbook.llm.words import TokenisedTexts, map_text_chunks, build_tokeniser_table
from grantbook.llm.wu_manber import WuManber
from grantbook.operators.projections import unique_column_name
from grantbook.workspace import write_scratch_table

# The tables for this much benchmark text are sent to the tasks at a time. More takes further passes.
SHARD_BYTES = 16 * 1024 * 1024

# All of ASCII but letters and digits separates words.
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_TOKENISER_TABLE = build_tokeniser_table(_SEPARATORS, lower_case=True)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    least_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to each row with a ``text``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z in lower case. A pattern is ``window`` consecutive words of an item, or all words of a
    shorter one. ``spans`` cover the occurrences and may overlap; ``n_hit`` counts their words once. A document
    is contaminated if it has hits and they make up ``least_percent`` of its words. ``item_ids`` are the
    distinct items that occur, as sorted strings; an item without an id hits words but is not listed.

    A null text has no words, and an item without words matches nothing. Every row is returned, repeats
    included, and the new columns replace any of the same names.
    """
    name = unique_column_name(docs, "findings")
    searched = _add_contamination_struct(
        docs, name, benchmark, window, least_percent, shard_bytes
    )
    return expand_struct(searched, col(name)).drop(name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    least_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The rows that :func:`mark_contamination` finds clean, with their columns unchanged."""
    name = unique_column_name(docs, "findings")
    searched = _add_contamination_struct(
        docs, name, benchmark, window, least_percent, shard_bytes
    )
    return searched.filter(~col(name)["contaminated"]).drop(name)


def _add_contamination_struct(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    window: int,
    least_percent: int,
    shard_bytes: int,
) -> DataFrame:
    """Add the findings as a struct. One shard is searched in passing; the hits of any others are joined on."""
    items = (
        benchmark.select(col("item_id").cast("string"), text_or_empty("text"))
        .toDF("item_id", "text")
        .distinct()
    )
    size = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    shard_count = math.ceil(size / shard_bytes)

    def hits_in(shard: int) -> Column:
        share = items.filter(
            pmod(xxhash64("item_id", "text"), lit(shard_count)) == shard
        )
        search = _BenchmarkShard(share.toArrow(), window).search
        return map_text_chunks(
            text_or_empty("text"),
            search,
            f"n_words long, spans {SPANS_TYPE}, item_ids array<string>",
        )

    def stored_hits(shard: int) -> DataFrame:
        # A filter stays above a generator, so the search is not repeated for it.
        found = docs.select(
            digest.alias("digest"), inline(array(hits_in(shard)))
        ).filter(F.size("spans") > 0)
        return write_scratch_table(found.distinct(), "benchmark-hits")

    digest = sha2(text_or_empty("text"), 256)
    other = unique_column_name(docs, "other_hits")
    every_hit = array(col(name).dropFields("n_words"))
    searched = docs
    if shard_count > 1:
        hits = reduce(DataFrame.union, map(stored_hits, range(1, shard_count)))
        by_text = hits.groupBy("digest").agg(
            collect_list(struct("spans", "item_ids")).alias(other)
        )
        searched = with_lookup(docs, by_text, {"digest": digest})
        every_hit = coalesce(concat(every_hit, col(other)), every_hit)

    spans = sort_array(flatten(every_hit["spans"]))
    n_words = col(name)["n_words"]
    n_hit = _count_covered_words(spans)
    findings = struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct(array_compact(flatten(every_hit["item_ids"])))).alias(
            "item_ids"
        ),
        ((n_hit > 0) & (100 * n_hit >= least_percent * n_words)).alias("contaminated"),
    )
    return searched.withColumn(name, hits_in(0)).withColumn(name, findings).drop(other)


def _count_covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the sorted ``spans``."""

    def extend(state: Column, span: Column) -> Column:
        reach = greatest(state["reach"], span["end"])
        gain = reach - greatest(state["reach"], span["start"])
        return struct(reach.alias("reach"), (state["words"] + gain).alias("words"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("reach"), zero.alias("words")), extend)[
        "words"
    ]


class _WindowIndex:
    """The distinct windows of one length, with the items that hold each."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> None:
        patterns = np.zeros(len(starts), np.int64)
        for offset in range(length):
            spelt = patterns << 32 | symbols[starts + offset]
            _, examples, patterns = np.unique(
                spelt, return_index=True, return_inverse=True
            )
        self.matcher = WuManber(symbols, starts[examples].astype(np.int32), length)
        holders, items = _distinct_pairs(patterns, items)
        self.items = items.astype(np.int32)
        self.item_offsets = np.searchsorted(
            holders, np.arange(len(examples) + 1)
        ).astype(np.int32)

    def hits(
        self, words: TokenisedTexts, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Columns of (text, start, end) for the spans that are hit, and of (text, item) for the items."""
        positions, patterns = self.matcher.find(symbols)
        texts = words.text_at(positions)
        in_one_text = positions + self.matcher.length <= words.offsets[texts + 1]
        texts = texts[in_one_text]
        patterns = patterns[in_one_text]
        starts = positions[in_one_text] - words.offsets[texts]
        firsts, ends = merge_overlapping_windows(starts, self.matcher.length, texts)
        spans = np.stack([texts[firsts], starts[firsts], ends])
        texts, patterns = _distinct_pairs(texts, patterns)
        counts = self.item_offsets[patterns + 1] - self.item_offsets[patterns]
        items = self.items[expand_ranges(self.item_offsets[patterns], counts)]
        return spans, np.stack([np.repeat(texts, counts), items])


class _BenchmarkShard:
    """The search tables for some items. Each pattern length has its own, so short items do not slow the rest."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        words = TokenisedTexts.of(items["text"].combine_chunks(), _TOKENISER_TABLE)
        symbols, self.vocabulary = words.encoded()
        lengths = np.minimum(words.counts, window)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            chosen = np.flatnonzero(lengths == length)
            counts = words.counts[chosen] - length + 1
            starts = expand_ranges(words.offsets[chosen], counts)
            self.windows.append(
                _WindowIndex(symbols, starts, np.repeat(chosen, counts), length)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text: ``n_words``, ``spans`` and ``item_ids``."""
        words = TokenisedTexts.of(texts, _TOKENISER_TABLE)
        symbols = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        spans = np.empty((3, 0), np.int64)
        items = np.empty((2, 0), np.int64)
        for windows in self.windows:
            more_spans, more_items = windows.hits(words, symbols)
            spans = np.hstack([spans, more_spans])
            items = np.hstack([items, more_items])
        span_texts, starts, ends = spans[:, np.argsort(spans[0], kind="stable")]
        item_texts, found = _distinct_pairs(*items)
        fields = {
            "n_words": pa.array(words.counts),
            "spans": build_list_array(
                span_texts, build_span_array(starts, ends), len(texts)
            ),
            "item_ids": build_list_array(
                item_texts, self.item_ids.take(found), len(texts)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _distinct_pairs(
    ones: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(ones << 32 | others), 2**32)
