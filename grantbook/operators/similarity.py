"""Similarity joins that find all near-duplicate strings or word sets in a group without comparing every pair.

Each item emits a few hashed signatures, chosen so that two similar items always share at least one. Joining on
the signatures distributes even a very large group across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from grantbook.operators.joins import join_lookup, salted_join
from grantbook.workspace import checkpoint, write_scratch_table

# Stride between gap offsets, in characters. Wider gaps mean fewer signatures but more skew: strings sharing a frame
# hash go to one task, and for numbered names each extra character multiplies their count by ten.
_GAP_STEP = 4


def find_one_edit_pairs(df: DataFrame, group: Sequence[str], text: str) -> DataFrame:
    """Find all pairs of distinct strings within a group that have a Levenshtein distance of 1.

    Returns the two rows as structs ``a`` and ``b``, ordered by ``text``. Such strings become equal when the
    same position is deleted from both, or when one position is deleted from the longer string only.
    Deletions are tried only within gaps whose frame matches another string's (see :func:`_build_gap_signatures`).
    """
    row_id = xxhash64(*group, text)
    deletion_pos = col("cut")
    gaps = _build_gap_signatures(
        df.select(row_id, struct(*group), text).toDF("id", "scope", "text")
    )
    # Rows are exploded after this shuffle, so fix the partition count to stop AQE from coalescing by shuffle size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_gaps = _filter_shared_keys(
        gaps.repartition(num_partitions, "frame"), "frame"
    )
    variant = when(deletion_pos == 0, col("gap")).otherwise(
        overlay("gap", lit(""), deletion_pos, 1)
    )
    deletions = candidate_gaps.withColumn(
        "cut", explode(sequence(lit(0), F.length("gap")))
    )
    signatures = deletions.select(
        "frame", xxhash64("frame", variant).alias("signature"), "cut", "id"
    )
    shared_signatures = _filter_shared_keys(signatures, "signature", "frame").drop(
        "frame"
    )
    left = shared_signatures.toDF("signature", "cut_a", "id_a")
    right = shared_signatures.toDF("signature", "cut_b", "id_b")
    is_substitution = (col("cut_a") == col("cut_b")) & (col("id_a") < col("id_b"))
    is_insertion = (col("cut_a") == 0) & (col("cut_b") > 0)
    candidates = left.join(right.hint("merge"), "signature").filter(
        is_substitution | is_insertion
    )
    pairs = _rows_of_pairs(candidates, df.withColumn("id", row_id), group, text)
    return pairs.filter(levenshtein(f"a.{text}", f"b.{text}", 1) == 1)


def _build_gap_signatures(df: DataFrame) -> DataFrame:
    """Explode each string into ``gap`` substrings of up to five characters, each with its ``frame`` hash.

    The frame is the prefix and suffix around the gap. Strings one edit apart share a frame whose gap contains
    the edit. Frames are defined for even lengths, so an odd-length string uses those of both adjacent lengths.
    """
    length = F.length("text")
    size = col("size")
    start = col("start")
    sizes = sequence(length - length % 2, length + length % 2, lit(2))
    starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(_GAP_STEP))
    exploded_df = df.withColumn("size", explode(sizes)).withColumn(
        "start", explode(starts)
    )
    suffix_len = greatest(size - start - _GAP_STEP, lit(0))
    frame_hash = xxhash64(
        "scope", size, F.left("text", start), F.right("text", suffix_len)
    )
    return exploded_df.select(
        frame_hash.alias("frame"),
        "id",
        substring("text", start + 1, length - start - suffix_len).alias("gap"),
    )


def _filter_shared_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``keys`` occur under more than one ``id``. No shuffle if already partitioned by one key."""
    key_window = Window.partitionBy(*keys)
    is_shared = F.min("id").over(key_window) != F.max("id").over(key_window)
    return rows.withColumn("is_shared", is_shared).filter("is_shared").drop("is_shared")


def find_similar_set_pairs(
    sets_df: DataFrame,
    group: Sequence[str],
    label: str,
    side_col: str,
    threshold: float,
) -> DataFrame:
    """Find all pairs of rows within a group that have similar ``words`` and differ in ``label`` and ``side_col``.

    ``words`` must be a sorted array of distinct words; duplicate rows are allowed. Returns the two rows as
    structs ``a`` and ``b``, ordered by ``label``, and their Jaccard ``similarity``, which is at least ``threshold``.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1")
    # Rows that differ only in their label have the same matches, so they share an ID and are matched once.
    derived_cols = {
        "id": xxhash64(*group, "words", side_col),
        "scope": xxhash64(*group),
        "side": xxhash64(side_col),
        "size": F.size("words"),
    }
    staged_df = write_scratch_table(sets_df.withColumns(derived_cols), "word-sets")
    candidates = _find_candidate_pairs(staged_df, Fraction(str(threshold)))
    pairs = _rows_of_pairs(
        candidates, staged_df.select("id", *sets_df.columns), group, label
    )
    intersection = array_intersect("a.words", "b.words")
    union = array_union("a.words", "b.words")
    return pairs.withColumn("similarity", F.size(intersection) / F.size(union)).filter(
        col("similarity") >= threshold
    )


def _find_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id_a`` and ``id_b`` of sets that share a signature, a superset of the similar pairs.

    A *short* set has at most one word that a similar set lacks, so its signatures are the full set and each
    single-word deletion. The index side of the join emits deletions only when both sets can drop a word and
    still be similar; otherwise all titles that differ only in their place name would become candidates.
    """
    size = col("size")
    min_long_size = math.ceil(2 / (1 - threshold))
    short_sets = sets_df.filter(size < min_long_size)
    one_can_drop = size >= math.ceil(1 / (1 - threshold))
    both_can_drop = size >= math.ceil((1 + threshold) / (1 - threshold))
    long_index, long_probes = _long_set_signatures(
        sets_df.filter(size >= math.ceil(threshold * min_long_size)),
        threshold,
        min_long_size,
    )

    def to_join_side(signatures: DataFrame, alias: str) -> DataFrame:
        return signatures.select(
            "signature", struct("id", "side", "size", "reach").alias(alias)
        )

    short_index, short_probes = (
        _deletion_signatures(short_sets, can_drop).distinct()
        for can_drop in (both_can_drop, one_can_drop)
    )
    matches = to_join_side(short_probes, "a").join(
        to_join_side(short_index, "b").hint("merge"), "signature"
    )
    matches = matches.unionByName(
        salted_join(
            to_join_side(long_probes, "a"),
            to_join_side(long_index, "b"),
            ["signature"],
            "inner",
        )
    )
    # Similar sets overlap by at least threshold / (1 + threshold) of their combined size.
    max_overlap = least("a.reach", "b.reach")
    combined_size = col("a.size") + col("b.size")
    min_ratio = threshold / (1 + threshold)
    can_be_similar = (
        max_overlap.cast("long") * min_ratio.denominator
        >= combined_size.cast("long") * min_ratio.numerator
    )
    return (
        matches.filter((col("a.side") != col("b.side")) & can_be_similar)
        .select("a.id", "b.id")
        .toDF("id_a", "id_b")
    )


def _long_set_signatures(
    sets_df: DataFrame, threshold: Fraction, min_long_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index signatures and probe signatures for long sets.

    Either signature scheme finds all similar pairs, but each has a worst case. Templated sets collide on
    :func:`_partition_signatures`, and sets from a small vocabulary collide on :func:`_prefix_signatures`. Every
    set is therefore indexed under both schemes and probes with the one that yields fewer candidates.
    """
    distinct_sets = write_scratch_table(
        sets_df.select("id", "scope", "side", "size", "words").distinct(), "long-sets"
    )
    prefixes = write_scratch_table(
        _prefix_signatures(distinct_sets, threshold), "rarest-words"
    )
    partitions = _partition_signatures(distinct_sets, threshold)
    index = write_scratch_table(
        prefixes.union(_deletion_signatures(partitions, lit(False))), "filed-signatures"
    )
    partition_probes = _deletion_signatures(
        partitions.filter(col("size") >= min_long_size), lit(True)
    )
    probes = prefixes.withColumn("is_word", lit(True)).union(
        partition_probes.withColumn("is_word", lit(False))
    )

    collision_counts = index.groupBy("signature").count().filter(col("count") > 1)
    saving = F.sum(when(col("is_word"), col("count")).otherwise(-col("count")))
    savings = (
        join_lookup(probes, collision_counts, ["signature"], "inner")
        .groupBy("id")
        .agg(saving.alias("saving"))
    )
    costed_probes = join_lookup(probes, savings.filter(col("saving") > 0), ["id"])
    return index, write_scratch_table(
        costed_probes.filter(col("is_word") == col("saving").isNull()),
        "probing-signatures",
    )


def _prefix_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply prefix filtering: emit enough of each set's words, rarest in its scope first, that similar sets share one.

    ``reach`` counts the words from the current one onwards. It is an upper bound on the overlap of two sets
    when that word is the first they share.
    """
    words = sets_df.withColumn("word", explode("words"))
    signatures = words.select(
        xxhash64("scope", "word").alias("signature"), "id", "side", "size"
    )
    frequencies = signatures.groupBy("signature").count().filter(col("count") > 1)
    position = row_number().over(Window.partitionBy("id").orderBy("count", "signature"))
    max_overlap = (col("size") - position + 1).alias("reach")
    ranked = join_lookup(signatures, frequencies, ["signature"]).select(
        *signatures.columns, max_overlap
    )
    return ranked.filter(
        col("reach") * threshold.denominator >= col("size") * threshold.numerator
    )


def _deletion_signatures(sets_df: DataFrame, can_drop: Column) -> DataFrame:
    """Emit a signature for each full set and, where ``can_drop`` is true, for each single-word deletion."""
    dropped_words = when(can_drop, array_append("words", "")).otherwise(lit([""]))
    signature = xxhash64("scope", array_remove("words", col("left_out"))).alias(
        "signature"
    )
    variants = sets_df.withColumn("left_out", explode(dropped_words))
    return variants.select(signature, "id", "side", "size", col("size").alias("reach"))


def _partition_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash-partition each set's words into enough buckets that similar sets nearly match in at least one.

    With more than half as many buckets as there can be differing words, some bucket differs by at most one word.
    Both sets must use the same bucket count, so each set is partitioned once per count a larger match may need.
    """
    max_diff_ratio = 2 * (1 - threshold) / (1 + threshold)

    def get_min_buckets(size: Column) -> Column:
        return (
            ceil(
                floor(size * max_diff_ratio.numerator / max_diff_ratio.denominator) / 2
            )
            + 1
        )

    def round_up_count(count: Column) -> Column:
        """Round up to three significant bits, so each set needs only two or three bucket counts."""
        step = F.pow(2, greatest(F.length(F.bin(count)) - 3, lit(0)))
        return (ceil(count / step) * step).cast("int")

    max_match_size = floor(col("size") * threshold.denominator / threshold.numerator)
    bucket_counts = array_distinct(
        transform(
            sequence(get_min_buckets(col("size")), get_min_buckets(max_match_size)),
            round_up_count,
        )
    )
    num_buckets = col("count")
    bucket_id = col("piece")
    word_buckets = col("homes")
    bucketed_words = transform(
        "words",
        lambda word: struct(
            pmod(F.hash(word), num_buckets).alias("home"), word.alias("word")
        ),
    )
    bucketed_df = (
        sets_df.withColumn("count", explode(bucket_counts))
        .withColumn("hand", sort_array(bucketed_words))
        .withColumns({"homes": col("hand.home"), "words": col("hand.word")})
        .withColumn("piece", explode(sequence(lit(0), num_buckets - 1)))
    )
    start = greatest(array_position(word_buckets, bucket_id), lit(1)).cast("int")
    words = F.slice(
        "words",
        start,
        F.size(word_buckets) - F.size(array_remove(word_buckets, bucket_id)),
    )
    return bucketed_df.withColumns(
        {"scope": xxhash64("scope", num_buckets, bucket_id), "words": words}
    )


def _rows_of_pairs(
    met: DataFrame, rows: DataFrame, group: Sequence[str], label: str
) -> DataFrame:
    """Deduplicate the ID pairs in ``met`` and join them to ``rows`` as structs ``a`` and ``b``, ordered by ``label``.

    IDs are hashes and can collide, so the group is compared again here and callers verify the actual values.
    """
    id_cols = ("id_a", "id_b")
    candidates = checkpoint(
        met.select(
            least(*id_cols).alias("id_a"), greatest(*id_cols).alias("id_b")
        ).distinct()
    )
    candidate_ids = candidates.select(explode(array(*id_cols)).alias("id")).distinct()
    content = struct(*(name for name in rows.columns if name != "id")).alias("content")
    candidate_rows = checkpoint(
        join_lookup(rows, candidate_ids, ["id"], "left_semi")
        .distinct()
        .select("id", content)
    )
    pairs = candidates.join(candidate_rows.toDF("id_a", "a"), "id_a").join(
        candidate_rows.toDF("id_b", "b"), "id_b"
    )

    a, b = col("a"), col("b")
    same_group = struct(*(a[name] for name in group)) == struct(
        *(b[name] for name in group)
    )
    is_ordered = a[label] < b[label]
    return pairs.filter(same_group & (a[label] != b[label])).select(
        when(is_ordered, a).otherwise(b).alias("a"),
        when(is_ordered, b).otherwise(a).alias("b"),
    )
