"""Quality checks on grant locations and on the effects of location overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from grantbook.feeds.context import Context, get_official_names
from grantbook.feeds.green_fund import (
    is_in_region,
    is_commune_code_missing,
    join_overrides,
)
from grantbook.functions.codes import (
    extract_commune_code,
    department_of,
    in_departments,
    is_municipal_id,
    zero_padded,
)
from grantbook.functions.numbers import or_zero
from grantbook.functions.text import contains_words, first_matching_label, folded_words
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.reports.communes import populations
from grantbook.reports.totals import commune_totals, projects_and_amount_aggs
from grantbook.reports.views import commune_names
from grantbook.rules import DEFAULT_RULES, SPLIT_CODE_SLICES, Rules


def find_unmatched_codes(ledger: DataFrame, context: Context) -> DataFrame:
    """Return funded communes that are missing or duplicated in a context table, with project counts and amounts."""
    zoning_counts = context.zoning.groupBy("commune_code").agg(
        count("*").alias("zoning_rows")
    )
    income_counts = context.income.groupBy("commune_code").agg(
        count("*").alias("income_rows")
    )
    communes = commune_totals(ledger)
    for lookup in (zoning_counts, income_counts, populations(context.finance)):
        communes = communes.join(lookup, "commune_code", "left")
    matches = communes.select(
        "commune_code",
        *(or_zero(name).alias(name) for name in ("zoning_rows", "income_rows")),
        col("population").isNotNull().alias("has_population"),
        "projects",
        "amount",
    )
    return matches.filter(
        (col("zoning_rows") != 1) | (col("income_rows") != 1) | ~col("has_population")
    )


def find_misnamed_communes(ledger: DataFrame, raw_zoning: DataFrame) -> DataFrame:
    """Return communes whose display name does not contain their official name from the national list.

    The display name is that of the most frequent beneficiary, which may be an inter-municipal body or a company.
    """
    name_pairs = commune_names(ledger).join(
        get_official_names(raw_zoning), "commune_code"
    )
    contains_official_name = contains_words(folded_words("commune_name"), "folded_name")
    compared = name_pairs.groupBy("commune_code", "commune_name").agg(
        F.min("official_name").alias("official_name"),
        bool_or(contains_official_name).alias("is_named"),
    )
    return compared.filter(~col("is_named")).drop("is_named")


def find_location_id_mismatches(ledger: DataFrame) -> DataFrame:
    """Summarize grants to municipalities whose commune code differs from the one derived from the beneficiary id."""
    beneficiary_id = col("beneficiary_id")
    implied_code = extract_commune_code(beneficiary_id, SPLIT_CODE_SLICES)
    mismatched_code = when(
        is_municipal_id(beneficiary_id) & (implied_code != col("commune_code")),
        implied_code,
    )
    mismatches = with_columns_no_pushdown(ledger, implied_code=mismatched_code).filter(
        col("implied_code").isNotNull()
    )
    return mismatches.groupBy("source_feed", "commune_code", "implied_code").agg(
        *projects_and_amount_aggs()
    )


def summarize_override_effects(
    applications: DataFrame, overrides: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the cleaned applications that each override matches, in total and by effect."""
    target_code = zero_padded("override_code")
    effects = {
        "rows_outside_region": ~is_in_region(rules),
        "rows_out_of_scope": ~in_departments(
            department_of(target_code), rules.departments
        ),
        "rows_rescued": is_commune_code_missing(),
        "rows_confirmed": zero_padded("published_code") == target_code,
        "rows_moved": lit(True),
    }
    matched = join_overrides(applications, overrides).filter(
        col("override_code").isNotNull()
    )
    counts = (
        matched.withColumn("effect", first_matching_label(effects))
        .groupBy("application_no")
        .agg(
            count("*").alias("rows_matched"),
            *(count_if(col("effect") == effect).alias(effect) for effect in effects),
        )
    )
    return overrides.join(counts, "application_no", "left").fillna(
        0, ["rows_matched", *effects]
    )
