"""Language identification for documents that may be multilingual.

See Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
Each language has a character n-gram model that assigns a likelihood to every word. Expectation-maximisation
estimates each document's mixture weights over the languages, and a language is selected only if it improves
the log-likelihood by more than a penalty.

Every n-gram is counted under its own key. If the counts are too large to broadcast, they stay in a table, and
each bundle of texts is joined with the counts for its own n-grams.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, sha2

from grantbook.llm.arrays import numbered, hash64
from grantbook.llm.columns import text_or_empty, expand_struct, with_lookup
from grantbook.llm.words import (
    TokenisedTexts,
    chunks,
    limit_arrow_batches,
    map_text_chunks,
)
from grantbook.operators.joins import fits_broadcast
from grantbook.operators.projections import unique_column_name
from grantbook.workspace import write_scratch_table

UNDETERMINED = "und"
# Four 16-bit characters pack into one 64-bit integer.
LONGEST_NGRAM, _CHARACTER_BITS = 4, 16
MAX_LANGUAGES = 512

# Pseudo-count given to the next lower-order n-gram when smoothing a probability.
_BACKOFF = 5.0
# Minimum probability of any character in a language that the model was not trained on.
_UNKNOWN_CHAR_PROBABILITY = 1 / 4096
# First code point of the scripts with thousands of letters, whose n-grams are too sparse to beat unigram frequencies.
_LARGE_SCRIPT_START = 0x2E80
# Floor on a word's likelihood relative to its best language, which limits the influence of any single word.
_MIN_RATIO = 1e-4
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100
# Approximate number of counts a task buffers for partial aggregation before flushing them to Spark.
_MAX_BROADCAST_COUNTS = 500_000
# Approximate size of a bundle of texts for the count lookup. Each character needs up to eight counts per language.
_BUNDLE_BYTES = 128 * 1024

_SPACE_CODE = ord(" ")
_RESULT_SCHEMA = "lang_pred string, score double, has_letter boolean, languages array<struct<lang: string, share: double>>"
_SHARES_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_ARROW_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "has_letter": pa.bool_(),
        "languages": _SHARES_TYPE,
    }
)


@dataclass(frozen=True)
class _WordCharacters:
    """The lowercased characters of distinct words, with each run of non-letters collapsed to one space.

    Character i belongs to word ``owners[i]`` and ends the highest-order n-gram ``ngrams[codes[i]]``, in which
    any context before a space is masked with spaces. A word without letters has no characters.
    """

    owners: np.ndarray
    codes: np.ndarray
    ngrams: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _WordCharacters:
        text = b"".join(vocabulary.to_pylist()).decode(errors="replace").lower()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_word_end = code_points == _SPACE_CODE
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        keep_mask = is_letter | np.roll(is_letter, 1)
        symbols = np.where(is_letter, code_points, _SPACE_CODE)[keep_mask]
        windows = sliding_window_view(
            np.pad(symbols, (LONGEST_NGRAM, 0), constant_values=_SPACE_CODE),
            LONGEST_NGRAM,
        )[1:]
        distinct_keys, codes = numbered(_encode_ngrams(windows))
        representative_indices = np.empty(len(distinct_keys), np.intp)
        representative_indices[codes] = np.arange(len(codes))
        ngrams = windows[representative_indices]
        for position in reversed(range(LONGEST_NGRAM - 2)):
            ngrams[ngrams[:, position + 1] == _SPACE_CODE, position] = _SPACE_CODE
        word_indices = (np.cumsum(is_word_end, dtype=np.int32) - is_word_end)[
            keep_mask
        ].astype(np.intp)
        return cls(word_indices, codes, ngrams)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys and an array of indices into them.

        For each order n, ascending, there is one row for the n-grams and one for their first n - 1 characters.
        """
        positions = np.arange(LONGEST_NGRAM)
        masks = [
            (start <= positions) & (positions < end)
            for start in positions[::-1]
            for end in (LONGEST_NGRAM, positions[-1])
        ]
        keys, indices = numbered(
            np.concatenate([_encode_ngrams(self.ngrams * mask) for mask in masks])
        )
        return keys, indices.reshape(LONGEST_NGRAM, 2, len(self.ngrams))


def _encode_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Pack each row of characters into one integer. For the rare letters above 16 bits, mix in a hash of the high bits."""
    low, high = (
        part.astype("<u2", order="C").view("<u8").ravel()
        for part in (ngrams, ngrams >> _CHARACTER_BITS)
    )
    return (low ^ hash64(high)).view(np.int64)


@dataclass(frozen=True)
class _NgramCounts:
    """In-memory n-gram counts: sorted ``keys`` and their ``counts`` for each of the ``languages``."""

    languages: list[str]
    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, languages: list[str], table: pa.Table) -> _NgramCounts:
        language_indices = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        keys = table["key"].to_numpy()
        counts = table["count"].to_numpy()
        order = np.lexsort((keys, language_indices))
        groups = [
            order[start:end]
            for start, end in pairwise(
                np.searchsorted(language_indices[order], range(len(languages) + 1))
            )
        ]
        return cls(
            languages,
            [keys[group] for group in groups],
            [counts[group] for group in groups],
        )

    def read(self, lookup_keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the counts of ``lookup_keys`` for each language, with zero for unseen keys."""
        sorted_keys, inverse = np.unique(lookup_keys, return_inverse=True)
        for keys, counts in zip(self.keys, self.counts):
            positions = np.minimum(np.searchsorted(keys, sorted_keys), len(keys) - 1)
            yield np.where(keys[positions] == sorted_keys, counts[positions], 0.0)[
                inverse
            ]

    def likelihoods(self, word_chars: _WordCharacters, word_count: int) -> np.ndarray:
        """Return each word's likelihood per language, relative to its maximum. The last column is an unknown language.

        The unknown language is a unigram model that pools each letter's frequency across the languages that use it.
        """
        (keys, indices), log_likelihoods = word_chars.keys(), []
        (unigram_indices, total_indices), (letter_counts, weighted_frequencies) = (
            indices[0],
            np.zeros(indices[0].shape),
        )
        for counts in self.read(keys):
            # Probability of each character given its context, smoothing each n-gram with the next lower order.
            probabilities = _UNKNOWN_CHAR_PROBABILITY
            for ngram_indices, context_indices in indices:
                probabilities = (counts[ngram_indices] + _BACKOFF * probabilities) / (
                    counts[context_indices] + _BACKOFF
                )
            log_likelihoods.append(
                np.bincount(
                    word_chars.owners,
                    np.log(probabilities)[word_chars.codes],
                    word_count,
                )
            )
            letter_counts += counts[unigram_indices]
            weighted_frequencies += counts[unigram_indices] ** 2 / counts[total_indices]
        # Weight each language by its count of the letter, so that languages in other scripts do not dilute the average.
        pooled_frequencies = np.maximum(
            weighted_frequencies / np.maximum(letter_counts, 1),
            _UNKNOWN_CHAR_PROBABILITY,
        )
        unknown_probabilities = np.where(
            (word_chars.ngrams < _LARGE_SCRIPT_START).all(axis=1),
            pooled_frequencies,
            _UNKNOWN_CHAR_PROBABILITY,
        )
        log_likelihoods.append(
            np.bincount(
                word_chars.owners,
                np.log(unknown_probabilities)[word_chars.codes],
                word_count,
            )
        )
        log_matrix = np.stack(log_likelihoods, dtype=np.float32)
        return np.ascontiguousarray(
            np.maximum(np.exp(log_matrix - log_matrix.max(axis=0)), _MIN_RATIO).T, float
        )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``counts`` for the ``languages``, with an in-memory copy in ``held`` if small enough to broadcast."""

    languages: list[str]
    counts: DataFrame
    held: _NgramCounts | None


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of each full ``text`` by ``lang``. Rows with no label or no letters are ignored.

    Raises ValueError for more than ``MAX_LANGUAGES`` labels, since each task scores every word in every language.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled_docs = (
        docs.filter(col("lang").isNotNull())
        .select(text_or_empty("lang"), text_or_empty("text"))
        .toDF("lang", "text")
    )
    partial_counts = labelled_docs.mapInArrow(
        _count_ngrams, "lang string, key long, count long"
    )
    totals = write_scratch_table(
        partial_counts.groupBy("lang", "key").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    languages = [
        row.lang
        for row in totals.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} different values"
        )
    return LanguageModel(
        languages,
        totals,
        (
            _NgramCounts.of(languages, totals.toArrow())
            if fits_broadcast(totals)
            else None
        ),
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers, buffer_size = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, partial_counts = buffers.popitem()
            keys, counts = map(np.concatenate, zip(*partial_counts))
            keys, indices = numbered(keys)
            totals = np.bincount(indices, counts).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(keys)), "key": keys, "count": totals}
            )

    for language, texts in _group_texts_by("lang", batches):
        token_ids, vocabulary = TokenisedTexts.of(texts).encoded()
        word_chars = _WordCharacters.of(vocabulary)
        ngram_counts = np.bincount(
            word_chars.codes, np.bincount(token_ids)[word_chars.owners]
        )
        keys, indices = word_chars.keys()
        buffers[language].append(
            (
                keys,
                np.bincount(
                    indices.ravel(),
                    np.broadcast_to(ngram_counts, indices.shape).ravel(),
                ),
            )
        )
        buffer_size += len(keys)
        if buffer_size >= _MAX_BROADCAST_COUNTS:
            yield from flush()
            buffer_size = 0
    yield from flush()


def _group_texts_by(
    key_col: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    """Group each batch by ``key_col`` and yield (key, chunk of texts) pairs."""
    for batch in batches:
        for key in batch[key_col].unique():
            texts = batch["text"].filter(pc.equal(batch[key_col], key))
            for chunk in chunks(texts):
                yield key, texts[chunk]


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``has_letter`` and ``languages``, inferred only from the full ``text``.

    ``languages`` lists the selected languages and their shares of the words in descending order; any remaining
    share belongs to no known language. ``lang_pred`` is the top known language, with ties broken by name, and
    ``score`` is its share. Each additional language costs ``penalty`` times the log of the word count.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    All rows are returned, and the new columns replace any existing columns of the same name.
    """
    result_col = unique_column_name(docs, "inferred")
    return expand_struct(*_build_inference(docs, result_col, model, penalty)).drop(
        result_col
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5, penalty: float = 2.0
) -> DataFrame:
    """Drop rows that have no letters or less than ``min_share`` of their words in known languages.

    If the model is empty, all rows with letters are kept.
    """
    result_col = unique_column_name(docs, "inferred")
    df, prediction = _build_inference(docs, result_col, model, penalty)
    known_share = aggregate(
        prediction["languages"]["share"], lit(0.0), lambda acc, share: acc + share
    )
    return df.filter(
        prediction["has_letter"]
        & (known_share >= (min_share if model.languages else 0))
    ).drop(result_col)


def _build_inference(
    docs: DataFrame, result_col: str, model: LanguageModel, penalty: float
) -> tuple[DataFrame, Column]:
    """Return the DataFrame and its prediction expression. Adds ``result_col`` if the model has to be joined."""
    if model.held:
        return docs, map_text_chunks(
            text_or_empty("text"),
            partial(_infer, model=model.held, penalty=penalty),
            _RESULT_SCHEMA,
        )
    limit_arrow_batches(docs.sparkSession)
    digest = sha2(text_or_empty("text"), 256)
    texts = (
        docs.select(digest, text_or_empty("text"))
        .toDF("digest", "text")
        .dropDuplicates(["digest"])
    )
    bundled_texts = write_scratch_table(
        texts.mapInArrow(_assign_bundles, "digest string, text string, bundle long"),
        "text-bundles",
    )
    counts = bundled_texts.mapInArrow(
        _extract_lookup_keys, "bundle long, key long"
    ).join(model.counts.hint("merge"), "key")
    infer = partial(_infer_bundle, languages=model.languages, penalty=penalty)
    cogrouped = bundled_texts.groupBy("bundle").cogroup(counts.groupBy("bundle"))
    predictions = cogrouped.applyInArrow(
        lambda texts, counts: infer(texts, counts),
        f"digest string, found struct<{_RESULT_SCHEMA}>",
    )
    return with_lookup(
        docs,
        write_scratch_table(predictions, "languages").toDF("digest", result_col),
        {"digest": digest},
    ), col(result_col)


def _assign_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the texts into bundles, deriving each bundle id from its first digest."""
    for batch in batches:
        for chunk in chunks(batch["text"], _BUNDLE_BYTES):
            rows = batch[chunk]
            yield rows.append_column(
                "bundle", pa.repeat(int(rows["digest"][0].as_py()[:15], 16), len(rows))
            )


def _extract_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bundle_id, texts in _group_texts_by("bundle", batches):
        keys, _ = _WordCharacters.of(TokenisedTexts.of(texts).values.unique()).keys()
        yield pa.record_batch({"bundle": pa.repeat(bundle_id, len(keys)), "key": keys})


def _infer_bundle(
    texts: pa.Table, counts: pa.Table, languages: list[str], penalty: float
) -> pa.Table:
    predictions = _infer(
        texts["text"].combine_chunks(), _NgramCounts.of(languages, counts), penalty
    )
    return pa.table({"digest": texts["digest"], "found": predictions})


def _infer(texts: pa.Array, model: _NgramCounts, penalty: float) -> pa.Array:
    words = TokenisedTexts.of(texts)
    token_ids, vocabulary = words.encoded()
    word_chars = _WordCharacters.of(vocabulary)
    likelihoods = model.likelihoods(word_chars, len(vocabulary))
    has_letter = np.bincount(word_chars.owners, minlength=len(vocabulary)) > 0

    def predict(doc_token_ids: np.ndarray) -> tuple:
        distinct_ids, word_counts = np.unique(
            doc_token_ids[has_letter[doc_token_ids]], return_counts=True
        )
        if not (len(distinct_ids) and model.languages):
            return UNDETERMINED, 0.0, len(distinct_ids) > 0, []
        shares, full_shares = select_mixture(
            likelihoods[distinct_ids], word_counts, penalty
        )
        ranked = np.lexsort((-full_shares[:-1], -shares[:-1]))
        selected = [
            (model.languages[index], shares[index]) for index in ranked if shares[index]
        ]
        return model.languages[ranked[0]], shares[ranked[0]], True, selected

    return pa.array(
        [predict(token_ids[start:end]) for start, end in pairwise(words.offsets)],
        _ARROW_RESULT_TYPE,
    )


def select_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture weights of the subset with the best penalised likelihood, and those of the full mixture.

    Components are added in descending order of weight in the full mixture, whose likelihood is an upper bound
    for any subset.
    """
    full_shares, full_log_likelihood = fit_mixture(likelihoods, word_counts)
    ranked = np.argsort(-full_shares, kind="stable")
    component_cost = penalty * math.log(word_counts.sum() + 1)
    best_shares = np.zeros(len(ranked))
    best_score = -math.inf
    for n_components in range(1, len(ranked) + 1):
        if full_log_likelihood - component_cost * n_components <= best_score:
            break
        shares, log_likelihood = fit_mixture(
            likelihoods[:, ranked[:n_components]], word_counts
        )
        if log_likelihood - component_cost * n_components > best_score:
            best_shares[ranked[:n_components]], best_score = (
                shares,
                log_likelihood - component_cost * n_components,
            )
    return best_shares, full_shares


def fit_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit mixture weights for the components (columns) to the words (rows) by EM; return them and the log-likelihood."""
    frequencies = word_counts / word_counts.sum()
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS):
        previous_shares = shares
        shares = shares * ((frequencies / (likelihoods @ shares)) @ likelihoods)
        if np.abs(shares - previous_shares).max() < _TOLERANCE:
            break
    return shares / shares.sum(), float(word_counts @ np.log(likelihoods @ shares))
