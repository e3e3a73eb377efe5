"""Test the distributed operators against brute-force results, on inputs with skewed keys and many ties."""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    lit,
    md5,
    repeat,
    spark_partition_id,
    when,
)

from grantbook.operators import similarity
from grantbook.operators.components import group_linked_members
from grantbook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    measure_size_bytes,
    salted_join,
)
from grantbook.operators.neighbours import find_nearest_neighbours
from grantbook.operators.ordering import (
    with_range_blocks,
    sort_by_rank,
    with_row_number,
    with_running_sums,
)
from grantbook.operators.quantiles import Quantiles, interpolate_quantile
from grantbook.operators.similarity import find_one_edit_pairs, find_similar_set_pairs
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    settings,
    shuffled_rows,
    to_sorted_tuples,
)

WORD_SETS_SCHEMA = {
    "owner": "string",
    "title": "int",
    "scheme": "string",
    "words": "array<string>",
}


def make_skewed_facts(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 3001)
    return spark.range(20_000, numPartitions=40).select(key.alias("key"))


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    lookup_df = spark.range(4000).select(
        (col("id") % 2500).alias("key"), col("id").alias("value")
    )
    facts_df = make_skewed_facts(spark)
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    joined_df = join_lookup(
        make_skewed_facts(spark), spark.range(3000).toDF("key"), ["key"]
    )
    assert largest_partition_share(joined_df) < 0.25


def test_lookup_is_broadcast_only_below_size_limit(spark):
    def is_broadcast(char_count):
        lookup_df = (
            spark.range(10)
            .toDF("key")
            .withColumn("notes", array(repeat(lit("x"), char_count)))
        )
        assert measure_size_bytes(lookup_df) > 10 * char_count
        return "SortMergeJoin" not in get_physical_plan(
            join_lookup(make_skewed_facts(spark), lookup_df, ["key"])
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert is_broadcast(10)
        assert not is_broadcast(1000)


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    rng = Random(1)
    rows = [
        (rng.choice([0, 0, rng.randrange(50)]), name)
        for name in rng.sample(range(9999), 3000)
    ]
    numbered_df = with_row_number(
        frame(spark, {"score": "int", "name": "int"}, rows), [desc("score"), "name"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert to_sorted_tuples(numbered_df) == [
        (number, *row) for number, row in enumerate(sorted_rows, start=1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 4


def test_row_numbering_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(make_skewed_facts(spark), ["key"])
    assert to_sorted_tuples(numbered_df, "rank_no") == [
        (number,) for number in range(1, 20_001)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_sort_by_rank_orders_rows_across_partitions(spark):
    sorted_df = sort_by_rank(spark.range(1, 20_001).toDF("rank_no").repartition(5))
    assert [row.rank_no for row in sorted_df.collect()] == list(range(1, 20_001))
    assert largest_partition_share(sorted_df) < 0.25


def test_running_sums_continue_across_blocks(spark, as_if_large):
    rng = Random(2)
    rows = [(rng.choice("aaab"), step, rng.randrange(-5, 9)) for step in range(400)]
    blocks_df = with_range_blocks(
        frame(spark, {"group": "string", "step": "int", "value": "int"}, rows),
        ["group", "step"],
    )
    sums_df = with_running_sums(blocks_df, ["group"], ["step"], ["value"])

    def sum_group(group, before_step=math.inf):
        return sum(
            value
            for row_group, step, value in rows
            if row_group == group and step < before_step
        )

    expected = [
        (step, sum_group(group, step), sum_group(group)) for group, step, _ in rows
    ]
    assert (
        to_sorted_tuples(sums_df, "step", "value_before", "value_in_group") == expected
    )


@pytest.mark.parametrize("as_sql", [False, True])
def test_quantiles_are_exact(spark, as_sql):
    rng = Random(3)
    cents_by_group = {
        "one": [7],
        "far apart": [-(10**12), 10**17],
        "one band": [10**8 + rng.randrange(999) for _ in range(500)],
        "copies": [5000] * 300 + [rng.randrange(-9999, 99999) for _ in range(401)],
        "wide": [
            int(rng.lognormvariate(10, 3)) * rng.choice([1, 1, -1, 0])
            for _ in range(2000)
        ],
    }
    rows = [
        (group, Decimal(value) / 100)
        for group, values in cents_by_group.items()
        for value in values
    ]
    amounts_df = frame(
        spark,
        {"name": "string", "amount": "decimal(18,2)"},
        [*rows, ("one", None), ("none", None)],
    )
    quantiles = Quantiles(
        ["name"], {"least": 0, "quarter": 0.25, "middle": 0.5, "ninth": 0.9, "most": 1}
    )
    result_df = (
        spark.sql(quantiles.sql("{amounts}"), amounts=amounts_df)
        if as_sql
        else quantiles.of(amounts_df)
    )
    expected = [
        {"name": group}
        | {
            name: np.quantile(values, fraction) / 100
            for name, fraction in quantiles.fractions.items()
        }
        for group, values in cents_by_group.items()
    ]
    quantile_cols = (
        interpolate_quantile(name).cast("double").alias(name)
        for name in quantiles.fractions
    )
    assert_same_rows(result_df.select("name", *quantile_cols), expected)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_connected_components_handle_long_chains_and_large_hubs(spark, broadcast_limit):
    rng = Random(4)
    chain = rng.sample(range(200), 200)
    links = [{chain[i], chain[i + 1]} for i in range(199)] + [
        set(range(1000, 1500)),
        {5000},
    ]
    links += [set(rng.sample(range(2000, 2300), 2)) for _ in range(160)]
    groups = []
    for link in links:
        overlapping = [group for group in groups if group & link]
        groups = [group for group in groups if group not in overlapping] + [
            link.union(*overlapping)
        ]
    rows = [
        (member, link_id) for link_id, link in enumerate(links) for member in link
    ] * 2
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        roots_df = group_linked_members(
            frame(spark, {"member": "int", "link": "int"}, rows), "member", ["link"]
        )
    assert to_sorted_tuples(roots_df) == sorted(
        (member, min(group)) for group in groups for member in group - {min(group)}
    )


def make_sample_points():
    rng = Random(5)
    gaussian_points = [tuple(rng.gauss(0, 1) for _ in range(3)) for _ in range(300)]
    grid_points = [tuple(float(rng.randrange(3)) for _ in range(3)) for _ in range(60)]
    return (
        gaussian_points + grid_points + [(0.5, 0.5, 0.5)] * 150 + [(40.0, -30.0, 0.0)]
    )


@pytest.mark.parametrize(
    "positions",
    [
        make_sample_points(),
        [(1.0, 2.0, 3.0)] * 9,
        [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (5.0, 0.0, 0.0)],
        [(1.0, 1.0, 1.0)],
    ],
    ids=["scattered", "identical", "too few", "alone"],
)
def test_nearest_neighbours_are_exact(spark, positions):
    schema = {"name": "int", **dict.fromkeys("xyz", "double")}
    points_df = frame(
        spark, schema, [(name, *position) for name, position in enumerate(positions)]
    )
    expected = []
    for name, origin in enumerate(positions):
        distances = [
            math.sqrt(sum((a - b) * (a - b) for a, b in zip(origin, target)))
            for target in positions
        ]
        nearest = sorted(
            (distance, neighbour)
            for neighbour, distance in enumerate(distances)
            if neighbour != name
        )[:4]
        for rank, (distance, neighbour) in enumerate(nearest, start=1):
            expected.append(
                {
                    "name": name,
                    "list_pos": rank,
                    "neighbour": neighbour,
                    "distance": distance,
                }
            )
    assert_same_rows(
        find_nearest_neighbours(points_df, points_df, "name", list("xyz"), 4), expected
    )


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = Random(6)
    rows = sorted(
        {
            (rng.choice("xy"), "".join(rng.choices("ab ", k=rng.randrange(7))))
            for _ in range(500)
        }
    )
    pairs_df = find_one_edit_pairs(
        frame(spark, {"place": "string", "name": "string"}, rows), ["place"], "name"
    )
    expected = [
        (*a, b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and is_one_edit(a[1], b[1])
    ]
    assert to_sorted_tuples(pairs_df, "a.place", "a.name", "b.name") == expected


def test_one_edit_pairs_cover_every_position_and_string_length(spark, as_if_large):
    letters = "abé𝔡efghijklmnopqrstu"
    texts = [letters[:length] for length in range(1, len(letters) + 1)]
    typo_pairs = [
        (text, text.replace(letter, replacement))
        for text in texts
        for letter in text
        for replacement in ("", " ")
    ]
    rows = [(place, name) for place, pair in enumerate(typo_pairs) for name in pair]
    pairs_df = find_one_edit_pairs(
        frame(spark, {"place": "int", "name": "string"}, rows), ["place"], "name"
    )
    assert to_sorted_tuples(pairs_df, "a.place", "a.name", "b.name") == [
        (place, *sorted(pair)) for place, pair in enumerate(typo_pairs)
    ]


def test_one_edit_pairs_handle_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "ab"),
        (None, "abc"),
        ("", "abd"),
        ("x", None),
        ("x", ""),
        ("x", "a"),
        ("x", "a"),
    ]
    rows += [("y", "letters swapped"), ("y", "lettres swapped")]
    pairs_df = find_one_edit_pairs(
        frame(spark, {"place": "string", "name": "string"}, rows), ["place"], "name"
    )
    assert to_sorted_tuples(pairs_df, "a.place", "a.name", "b.name") == [
        (None, "ab", "abc"),
        ("x", "", "a"),
    ]


def test_names_with_common_prefix_are_not_shuffled_once_per_character(spark):
    names_df = spark.range(2000).select(
        concat(lit("association "), md5(F.bin("id")).substr(1, 12)).alias("name")
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        assert find_one_edit_pairs(
            names_df.withColumn("place", lit("x")), ["place"], "name"
        ).isEmpty()
    assert 0 < sum(shuffle_row_counts) < 2000 * 24 / 3


def test_numbered_names_do_not_skew_gap_signatures(spark):
    numbers = [f"{number * 9973:06}" for number in range(100)]
    rows = [
        (int(number), width, "x" * width + number)
        for width in range(8)
        for number in numbers
    ]
    signatures_df = similarity._build_gap_signatures(
        frame(spark, {"id": "int", "scope": "int", "text": "string"}, rows)
    )
    assert signatures_df.groupBy("frame").count().agg(F.max("count")).first()[0] <= 11


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_similar_set_pairs_match_brute_force_across_set_sizes(spark, threshold):
    rng = Random(7)
    vocabulary = [f"w{number}" for number in range(600)]
    rows = []
    for size in [*range(1, 24), 40, 71, 150]:
        base_words = rng.sample(vocabulary, size)
        change_limit = 3 + int(size * (1 - threshold) / 2)
        for _ in range(14):
            sampled_words = rng.sample(
                base_words, max(1, size - rng.randrange(change_limit))
            )
            words = {
                *sampled_words,
                *rng.sample(vocabulary, rng.randrange(change_limit)),
            }
            rows.append(
                (rng.choice("xxxy"), len(rows), rng.choice("pq"), sorted(words))
            )
    word_sets_df = frame(spark, WORD_SETS_SCHEMA, rows * 2)
    expected = []
    for a, b in combinations(rows, 2):
        jaccard = len({*a[3]} & {*b[3]}) / len({*a[3], *b[3]})
        if a[0] == b[0] and a[2] != b[2] and jaccard >= threshold:
            expected.append((a[1], b[1], jaccard))
    pairs_df = find_similar_set_pairs(
        word_sets_df, ["owner"], "title", "scheme", threshold
    )
    assert len(expected) > 50
    assert to_sorted_tuples(pairs_df, "a.title", "b.title", "similarity") == expected


def test_similar_set_pairs_are_found_at_threshold_boundary(spark):
    def make_words(prefix, count):
        return [f"{prefix}-{number}" for number in range(count)]

    rows = []
    for shared_count in range(4, 140):
        unshared_count = shared_count // 4
        for first_only_count in {0, 1, unshared_count // 2}:
            owner = f"{shared_count}/{first_only_count}"
            rows.append(
                (
                    owner,
                    1,
                    "p",
                    sorted(
                        make_words(owner, shared_count)
                        + make_words("first", first_only_count)
                    ),
                )
            )
            rows.append(
                (
                    owner,
                    2,
                    "q",
                    sorted(
                        make_words(owner, shared_count)
                        + make_words("second", unshared_count - first_only_count)
                    ),
                )
            )
    pairs_df = find_similar_set_pairs(
        frame(spark, WORD_SETS_SCHEMA, rows), ["owner"], "title", "scheme", 0.8
    )
    assert pairs_df.count() == len(rows) // 2


def test_candidate_pairs_grow_at_most_linearly_with_templated_titles(spark):
    def count_candidates(title_count):
        template = [f"template-{number}" for number in range(7)]
        # Every tenth title is duplicated under the other scheme.
        title_words = (
            [f"{letter}{number - (number % 10 == 1)}" for letter in "abc"]
            for number in range(title_count)
        )
        rows = [
            ("x", number, "pq"[number % 2], sorted(template + words))
            for number, words in enumerate(title_words)
        ]
        with patch.object(
            similarity, "_rows_of_pairs", wraps=similarity._rows_of_pairs
        ) as rows_of_pairs_spy:
            pairs_df = find_similar_set_pairs(
                frame(spark, WORD_SETS_SCHEMA, rows), ["owner"], "title", "scheme", 0.8
            )
        assert pairs_df.count() == title_count // 10
        return rows_of_pairs_spy.call_args.args[0].count()

    assert count_candidates(4000) <= 2 * count_candidates(2000) <= 4000
