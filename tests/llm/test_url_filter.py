"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import col, count_if

from grantbook.llm.bloom_cascade import BloomCascade
from grantbook.llm.url_filter import apply_url_rules
from tests.llm.support import sort_rows, table
from tests.support import frame, get_physical_plan

RULE_COLUMNS = {"verdict": "string", "host": "string", "path": "string"}


def brute_force_url_filter(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return url, host, path, rule, verdict


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(30_000, numPartitions=3).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 6 == 0
    cascade = BloomCascade.of(
        universe_df.filter(is_member).select("key"), universe_df.select("key")
    )
    error_counts = universe_df.agg(
        count_if(cascade.levels[0].may_hold(col("key")) != is_member),
        count_if(cascade.holds(col("key")) != is_member),
    ).first()
    assert len(cascade.levels) > 2
    assert error_counts[0] > 100
    assert error_counts[1] == 0


@pytest.mark.parametrize("rules_per_cascade", [1000, 20])
def test_verdicts_match_brute_force(spark, rules_per_cascade):
    rng = Random(5)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "org"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("é/1", k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(30)
    ]
    rules += [
        ("allow", "tie.net", "/"),
        ("block", "tie.net", "/"),
        ("block", "any.net", ""),
    ]
    urls = [
        "http://" + "".join(generate_host_and_path()) + rng.choice(["", "?q=/1", "#/1"])
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "org/",
        "://",
        "x://ORG",
        "x://TIE.net/",
        "x://any.net?/",
        "x://many.net/",
        "x://É.any.net\n/",
    ]
    urls += [
        "x://tie.net:80/",
        "a?b=http://tie.net/c://d",
        f"x://{'a.' * 50_000}tie.net/{'1' * 100_000}",
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    rules_df = frame(
        spark, RULE_COLUMNS, [*rules, *invalid_rules, ("block", "ANY.net", None)]
    )
    pages_df = table(
        spark,
        "pages",
        [(1, url) for url in urls],
        extra=["HOST", "rule", "key", "_best"],
    )

    verdicts_df = apply_url_rules(
        pages_df, rules_df, rules_per_cascade=rules_per_cascade
    )
    result = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "key", "_best"
    ).collect()
    assert sort_rows(result) == sort_rows(
        (*brute_force_url_filter(url, rules), "mine", "mine") for url in urls
    )
    assert not re.search("Join|Exchange|Python", get_physical_plan(verdicts_df))


def test_apply_url_rules_handles_empty_rules_or_pages(spark):
    pages_df = table(spark, "pages", [(1, "http://a.org/")])
    rules_df = frame(spark, RULE_COLUMNS, [("allow", "org", "/")])
    assert apply_url_rules(pages_df, rules_df.limit(0), default="block").select(
        "rule", "verdict"
    ).first() == (None, "block")
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
