"""Remove passages duplicated from earlier documents, using prefix-partitioned suffix trees.

Sending every suffix to its subtree with all its words would shuffle ``min_words`` times the corpus size, so the
trees are built in two passes. The signature (outline) pass encodes each word as a few bits of its hash; it finds
every true repeat with few false positives. Suffixes under its deep nodes are merged into candidate passages, and
the first occurrence of each goes to the exact pass, which uses the actual words. There, leaves that share a deep
node with an earlier document are merged into maximal repeats. Later copies of a passage count as repeats in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from grantbook.llm.arrays import (
    merge_overlapping_windows,
    build_list_array,
    numbered,
    hash64,
    build_span_array,
)
from grantbook.llm.columns import (
    SPACE_PATTERN,
    SPANS_TYPE,
    WORD_PATTERN,
    text_key,
    text_or_empty,
    with_lookup,
    word_count,
)
from grantbook.llm.suffix_exchange import (
    BLOCK_SCHEMA,
    Batches,
    SuffixPayload,
    Exchange,
    PathEncoder,
    rows_to_batches,
    make_column_getter,
    decode_blocks,
)
from grantbook.llm.suffix_trees import (
    LOCATION_COLUMNS,
    PrefixPartitionPlan,
    find_deepest_shared_leaves,
    plan_prefix_partitions,
    read_suffixes,
)
from grantbook.llm.words import (
    BATCH_BYTES,
    CHUNK_BYTES,
    TokenisedTexts,
    chunks,
    limit_arrow_batches,
    release_memory,
)
from grantbook.operators.joins import join_lookup
from grantbook.operators.projections import unique_column_name
from grantbook.workspace import checkpoint, write_scratch_table

# Suffixes per exact tree, at about 600 bytes each during construction. A signature suffix uses a fraction of that.
GROUP_SIZE = 125_000
_SIGNATURE_GROUP_FACTOR = 6
_SIGNATURE_BYTES = 5
_PASSAGE_SCHEMA = (
    "doc_id long, text_key long, start long, end long, digest binary, text binary"
)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove :func:`find_maximal_repeats` spans from ``text``, and add ``spans``, ``n_words`` and ``n_removed``.

    Remaining words keep their trailing whitespace. Texts without repeats, including null and empty ones, are
    unchanged and have no spans. All rows are returned, and the new columns replace any with the same names.
    """
    spans_col = unique_column_name(docs, "spans")
    spans = col(spans_col)
    output_columns = {
        "text": when(
            size(spans) > 0, _remove_spans(text_or_empty("text"), spans)
        ).otherwise(col("text")),
        "spans": spans,
        "n_words": word_count(text_or_empty("text")),
        "n_removed": _total_span_length(spans),
    }
    return (
        _add_repeated_spans(docs, spans_col, min_words, group_size)
        .withColumns(output_columns)
        .drop(spans_col)
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    length_column: str | None = None,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but keep the input columns and drop rows whose words are all removed.

    If ``docs`` has a ``length_column``, it is updated to the new character count for each modified text.
    """
    spans_col = unique_column_name(docs, "spans")
    is_unchanged = size(spans_col) == 0
    annotated = _add_repeated_spans(docs, spans_col, min_words, group_size)
    retained = annotated.filter(
        is_unchanged
        | (_total_span_length(col(spans_col)) < word_count(text_or_empty("text")))
    )
    deduped = retained.withColumn(
        "text",
        when(is_unchanged, col("text")).otherwise(
            _remove_spans(text_or_empty("text"), col(spans_col))
        ),
    )
    if length_column in docs.columns:
        deduped = deduped.withColumn(
            length_column,
            when(is_unchanged, col(length_column)).otherwise(length("text")),
        )
    return deduped.drop(spans_col)


def _add_repeated_spans(
    docs: DataFrame, spans_col: str, min_words: int, group_size: int
) -> DataFrame:
    repeats = find_maximal_repeats(docs, min_words, group_size).withColumnRenamed(
        "spans", spans_col
    )
    annotated = with_lookup(
        docs, repeats, {"doc_id": col("doc_id").cast("long"), "text_key": text_key()}
    )
    return annotated.withColumn(
        spans_col, coalesce(spans_col, array().cast(SPANS_TYPE))
    )


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 13, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the ``spans`` of repeated words for each document that has repeats.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur in a document with a
    smaller ``doc_id``. Rows with the same id do not count as repeats of each other; rows with a null id are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    columns = (
        col("doc_id").cast("long"),
        text_key(),
        lit(0).cast("long"),
        text_or_empty("text").cast("binary"),
    )
    texts = (
        docs.select(*columns)
        .toDF(*LOCATION_COLUMNS, "text")
        .filter(col("doc_id").isNotNull())
    )
    plan = plan_prefix_partitions(texts, min_words, group_size)

    signature_forest = _SuffixForest(
        plan,
        Exchange.of(spark, plan.suffix_count, group_size * _SIGNATURE_GROUP_FACTOR),
        is_outline=True,
    )
    candidate_spans = checkpoint(
        signature_forest.spans(texts).drop("text_key"), release_shuffles=True
    )
    candidate_texts = join_lookup(texts, candidate_spans, ["doc_id"], "inner")
    extracted = candidate_texts.mapInArrow(
        partial(_extract_passages, min_words=min_words), _PASSAGE_SCHEMA
    )
    passages = write_scratch_table(extracted, "shared-passages")
    id_ranges = passages.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    annotated = join_lookup(
        passages,
        id_ranges.filter(col("first_id") < col("last_id")).drop("last_id"),
        ["digest"],
    )
    is_duplicate = coalesce(col("doc_id") > col("first_id"), lit(False))

    first_occurrences = annotated.filter(~is_duplicate)
    total_words = (
        first_occurrences.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    )
    exact_forest = _SuffixForest(
        plan, Exchange.of(spark, total_words, group_size), is_outline=False
    )
    exact_spans = exact_forest.spans(first_occurrences.select(*texts.columns)).select(
        "doc_id", "text_key", inline("spans")
    )
    repeats_by_doc = exact_spans.union(
        annotated.filter(is_duplicate).select(*exact_spans.columns)
    ).groupBy("doc_id", "text_key")
    spans = sort_array(collect_set(struct("start", "end")))
    return checkpoint(repeats_by_doc.agg(spans.alias("spans")), release_shuffles=True)


def _extract_passages(batches: Batches, min_words: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per span in ``spans``, with the passage text and its SHA-256 digest.

    Texts with the same id share their spans, so in a shorter text a span may have too few words to be a repeat.
    """
    for batch in batches:
        for chunk in chunks(batch["text"]):
            words = TokenisedTexts.of(batch["text"][chunk])
            passages = []
            docs = batch[chunk].select(["doc_id", "text_key", "spans"]).to_pylist()
            for doc, offset, n_words in zip(docs, words.offsets, words.counts.tolist()):
                for span in doc.pop("spans"):
                    start = span["start"]
                    end = min(span["end"], n_words)
                    if end - start >= min_words:
                        text = words.data[
                            words.starts[offset + start] : words.starts[offset + end]
                        ]
                        passages.append(
                            dict(
                                doc,
                                start=start,
                                end=end,
                                digest=sha256(text).digest(),
                                text=text,
                            )
                        )
            yield from rows_to_batches(passages)


@dataclass(frozen=True)
class _SuffixForest:
    """The suffix subtrees for one pass (signature or exact), partitioned into the groups of ``exchange``."""

    plan: PrefixPartitionPlan
    exchange: Exchange
    is_outline: bool

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return each document's candidate matches with any other (signature) or matches with earlier ones (exact)."""
        leaves = self.exchange.deliver(
            texts.mapInArrow(self._deal, BLOCK_SCHEMA),
            self._grow,
            BLOCK_SCHEMA,
            self._read_paths,
        )
        return self.exchange.deliver(
            leaves, self._chain, f"doc_id long, text_key long, spans {SPANS_TYPE}"
        )

    def _deal(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Partition suffixes into groups by prefix."""
        depth = self.plan.depth
        # Exact paths repeat each word ``depth`` times, so their blocks fill up with much less input text.
        for suffixes in read_suffixes(
            batches, depth, BATCH_BYTES if self.is_outline else CHUNK_BYTES
        ):
            groups, is_resolved = self.plan.assign(
                suffixes, self.exchange.groups, self.is_outline
            )
            if self.is_outline:
                encoder = _make_signature_encoder(
                    _compute_signatures(suffixes.word_hashes, depth), suffixes.positions
                )
                # Zero the text keys to avoid shuffling them. Conflating texts with one id can only widen candidate spans.
                suffixes.origins[1] = 0
            else:
                encoder = _make_word_encoder(suffixes.words, suffixes.positions, depth)
            yield from self.exchange.send(
                SuffixPayload(suffixes.places, is_resolved, encoder), groups
            )

    def _read_paths(self, paths: list[bytes]) -> PathEncoder:
        """Decode the paths of several blocks and return an encoder for forwarding them."""
        if self.is_outline:
            planes = _decode_signature_planes(paths)
            return _make_signature_encoder(planes, np.arange(planes.shape[1]))
        words = TokenisedTexts.of_spelling(
            b"".join(map(zstandard.ZstdDecompressor().decompress, paths))
        )
        return _make_word_encoder(
            words, np.arange(0, words.counts[0], self.plan.depth), self.plan.depth
        )

    def _grow(self, blocks: list[dict]) -> Iterator[pa.RecordBatch]:
        """Build the subtrees of one group and repartition the matching leaves by document."""
        locations, is_match = decode_blocks(blocks)
        release_memory()
        labels = self._edge_labels([block.pop("paths") for block in blocks])
        release_memory()
        leaves, first_doc_ids = find_deepest_shared_leaves(labels, locations[0])
        is_match[
            leaves if self.is_outline else leaves[locations[0, leaves] > first_doc_ids]
        ] = True
        matches = locations.compress(is_match, axis=1)
        groups = hash64(matches[0] ^ matches[1]) % self.exchange.groups
        return self.exchange.send(
            SuffixPayload(make_column_getter(matches), np.zeros(len(groups), bool)),
            groups,
        )

    def _edge_labels(self, paths: list[bytes]) -> np.ndarray:
        """Return edge labels: one per word in the exact pass, or one per signature, which fits in a single label."""
        if self.is_outline:
            planes = _decode_signature_planes(paths)
            labels = np.zeros((planes.shape[1], 8), np.uint8)
            labels.T[:_SIGNATURE_BYTES] = planes
            return labels.view("<i8")
        tokenised_blocks = map(
            TokenisedTexts.of_spelling,
            map(zstandard.ZstdDecompressor().decompress, paths),
        )
        encoded = pa.chunked_array(
            [words.values for words in tokenised_blocks]
        ).dictionary_encode()
        return np.hstack(
            [block.indices.to_numpy() for block in encoded.chunks]
        ).reshape(-1, self.plan.depth)

    def _chain(self, blocks: list[dict]) -> Iterator[pa.RecordBatch]:
        """Merge each document's overlapping leaves into spans."""
        locations, _ = decode_blocks(blocks)
        (doc_ids, id_codes), (text_keys, key_codes) = map(numbered, locations[:2])
        doc_keys, doc_codes = numbered(id_codes * len(text_keys) + key_codes)
        doc_codes, starts = np.divmod(np.sort(doc_codes << 32 | locations[2]), 2**32)
        first_indices, ends = merge_overlapping_windows(
            starts, self.plan.depth, doc_codes
        )
        spans = build_list_array(
            doc_codes[first_indices],
            build_span_array(starts[first_indices], ends),
            len(doc_keys),
        )
        id_codes, key_codes = np.divmod(doc_keys, len(text_keys))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[id_codes],
                "text_key": text_keys[key_codes],
                "spans": spans,
            }
        )


def _compute_signatures(word_hashes: np.ndarray, depth: int) -> np.ndarray:
    """Return one column per word, packing hash bits from it and the following words into ``_SIGNATURE_BYTES`` bytes."""
    window_size = min(depth, 8 * _SIGNATURE_BYTES)
    hash_bytes = np.pad(
        word_hashes.view(np.uint8).reshape(-1, 8).T[:_SIGNATURE_BYTES],
        ((0, 0), (0, window_size)),
    ).copy("C")
    signatures = np.zeros((_SIGNATURE_BYTES, len(word_hashes)), np.uint8)
    for bit in range(8 * _SIGNATURE_BYTES):
        byte, offset = bit // 8, bit % window_size
        signatures[byte] |= (
            hash_bytes[byte, offset : offset + len(word_hashes)] & 1 << bit % 8
        )
    return signatures


def _decode_signature_planes(paths: list[bytes]) -> np.ndarray:
    return np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(_SIGNATURE_BYTES, -1)
            for block in paths
        ]
    )


def _make_signature_encoder(
    signatures: np.ndarray, positions: np.ndarray
) -> PathEncoder:
    return lambda indices: signatures.take(positions[indices], axis=1).tobytes()


def _make_word_encoder(
    words: TokenisedTexts, positions: np.ndarray, depth: int
) -> PathEncoder:
    compress = zstandard.ZstdCompressor(level=1).compress
    return lambda indices: compress(
        words.spell((positions[indices, None] + np.arange(depth)).ravel())
    )


def _total_span_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ascending word ``spans`` from ``text``, keeping each remaining word's trailing whitespace."""

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = spans["start"]
        segments = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                words, start + 1, coalesce(end, size(words)) - start
            ),
        )
        return array_join(flatten(segments), "")

    # Binding the words to a lambda argument tokenises the text once rather than once per span.
    return transform(
        array(regexp_extract_all(text, lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0)),
        join_remaining_words,
    )[0]
