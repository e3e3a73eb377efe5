"""Allow or block URLs by host and path, using only DataFrame functions and no join on the pages.

Each URL is expanded into the few rule keys that could match it. A Bloom filter cascade, built over the candidate
keys of the whole corpus, then gives an exact membership test against the rule list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    inline,
    left,
    lit,
    pmod,
    split,
    struct,
    transform,
    xxhash64,
)

from grantbook.llm.bloom_cascade import BloomCascade
from grantbook.llm.columns import lower_ascii, text_or_empty, url_host, url_path
from grantbook.operators.projections import unique_column_name
from grantbook.workspace import checkpoint, write_scratch_table

VERDICTS = ("allow", "block")
# A cascade is embedded in the query plan at about five bytes per rule. Longer lists are applied one shard at a time.
RULES_PER_CASCADE = 1_000_000


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matching ``rule`` (such as ``net/``) and the ``verdict``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest rule takes precedence, then the longer host, then ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. A rule with a null path
    matches every path; one without a host or a valid verdict is ignored. All rows are returned, including
    duplicates, and the four new columns overwrite existing columns of the same name.
    """
    normalised_rules_df = checkpoint(_normalise_rules(rules_df))
    num_shards = max(1, math.ceil(normalised_rules_df.count() / rules_per_cascade))
    best_col = unique_column_name(pages_df, "best")
    result_df = pages_df.withColumns(
        {
            "host": url_host(text_or_empty("url")),
            "path": url_path(text_or_empty("url")),
            best_col: lit(None),
        }
    )
    for shard in range(num_shards):
        if shard:
            result_df = write_scratch_table(result_df, "judged-urls")
        shard_match = _best_matching_rule(
            result_df,
            normalised_rules_df.filter(pmod(xxhash64("key"), lit(num_shards)) == shard),
        )
        result_df = result_df.withColumn(best_col, greatest(best_col, shard_match))
    verdict = coalesce(col(best_col)["verdict"], lit(default))
    return result_df.withColumns(
        {"rule": col(best_col)["rule"], "verdict": verdict}
    ).drop(best_col)


def _normalise_rules(rules_df: DataFrame) -> DataFrame:
    """Return each distinct valid rule's ``key``, the number of ``labels`` in its host, and its ``path_length``."""
    host = lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    valid_df = rules_df.filter((host != "") & col("verdict").isin(*VERDICTS))
    key = _key(col("verdict"), concat(host, path))
    return (
        valid_df.select(key, _label_count(host), F.length(path))
        .toDF("key", "labels", "path_length")
        .distinct()
    )


def _key(verdict: Column, rule: Column) -> Column:
    return concat_ws(" ", verdict, rule)


def _label_count(host: Column) -> Column:
    return F.size(split(host, r"\."))


def _best_matching_rule(urls_df: DataFrame, rules_df: DataFrame) -> Column:
    """Return the highest-precedence rule in ``rules_df`` that matches each row of ``urls_df``, or null."""
    label_counts, path_lengths = rules_df.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    candidates = _candidate_rules(label_counts, path_lengths)
    candidate_keys_df = urls_df.select(inline(candidates)).select(
        _key(col("verdict"), col("rule")).alias("key")
    )
    cascade = BloomCascade.of(rules_df.select("key"), candidate_keys_df)
    return array_max(
        F.filter(
            candidates,
            lambda candidate: cascade.holds(
                _key(candidate["verdict"], candidate["rule"])
            ),
        )
    )


def _candidate_rules(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Generate all rules of the given sizes that would match a row, as structs that compare by precedence."""
    host, path = col("host"), col("path")

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)

    def expand_verdicts(domain: Column, prefix: Column) -> Column:
        rule = concat(domain, prefix)
        rank = struct(
            F.length(rule).alias("length"), F.length(domain).alias("host_length")
        ).alias("rank")
        return array(
            *(
                struct(rank, lit(verdict).alias("verdict"), rule.alias("rule"))
                for verdict in VERDICTS
            )
        )

    def expand_path_prefixes(domain: Column) -> Column:
        lengths = filter_sizes(path_lengths, F.length(path))
        return flatten(
            transform(
                lengths, lambda length: expand_verdicts(domain, left(path, length))
            )
        )

    counts = filter_sizes(label_counts, _label_count(host))
    domains = transform(
        counts, lambda count: call_function("substring_index", host, lit("."), -count)
    )
    return flatten(transform(domains, expand_path_prefixes))
