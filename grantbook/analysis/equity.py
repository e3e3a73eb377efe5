"""Funding distribution across communes by zoning, income, population size and financial capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, desc, floor, lit, when

from grantbook.functions.numbers import ratio, total
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import (
    with_range_blocks,
    with_row_number,
    with_running_sums,
)
from grantbook.reports.communes import (
    median_incomes,
    memberships,
    populations,
    type_badge,
)
from grantbook.reports.totals import commune_totals
from grantbook.reports.views import commune_finance_indicators, commune_population
from grantbook.schemas import ZONING_FLAGS
from grantbook.workspace import checkpoint

_OTHER_BENEFICIARY_TYPES = {
    "epci_amount": "epci",
    "department_amount": "departement",
    "region_amount": "region",
}


def add_funding_totals(communes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each commune's ``projects`` and ``amount`` totals across all years, defaulting to 0 if never funded."""
    return communes.join(commune_totals(ledger), "commune_code", "left").fillna(
        0, ["projects", "amount"]
    )


def _per_capita_aggregates() -> list[Column]:
    return [
        F.sum("population").alias("population"),
        total("amount").alias("amount"),
        ratio(total("amount"), F.sum("population")).alias("amount_per_inhabitant"),
    ]


def compare_own_and_located_funding(ledger: DataFrame) -> DataFrame:
    """Split each commune's total into its own grants and grants to other beneficiary types in its territory."""
    body_type = col("body")
    own_amount = total("amount", where=body_type.isNull())
    return (
        ledger.withColumn("body", type_badge())
        .groupBy("commune_code")
        .agg(
            own_amount.alias("own_amount"),
            *(
                total("amount", where=body_type == kind).alias(name)
                for name, kind in _OTHER_BENEFICIARY_TYPES.items()
            ),
            total(
                "amount", where=~body_type.isin(*_OTHER_BENEFICIARY_TYPES.values())
            ).alias("other_amount"),
            ratio(own_amount, total("amount")).alias("own_share"),
        )
    )


def aggregate_by_zoning(
    ledger: DataFrame, zoning: DataFrame, finance: DataFrame
) -> DataFrame:
    """Compute per-capita funding for members and non-members of each priority programme."""
    communes = add_funding_totals(
        memberships(zoning).join(populations(finance), "commune_code"), ledger
    )
    flags = communes.unpivot(
        ["population", "projects", "amount"],
        list(ZONING_FLAGS),
        "zoning_flag",
        "is_member",
    )
    return flags.groupBy("zoning_flag", "is_member").agg(
        count("*").alias("communes"),
        count_if(col("projects") > 0).alias("funded_communes"),
        *_per_capita_aggregates(),
    )


def aggregate_by_income_decile(
    ledger: DataFrame, finance: DataFrame, income: DataFrame
) -> DataFrame:
    """Compute per-capita funding by decile of commune median income, where decile 1 is the lowest."""
    communes = populations(finance).join(median_incomes(income), "commune_code")
    ranked = with_row_number(communes, ["median_income", "commune_code"])
    decile = floor((col("rank_no") - 1) * 10 / ranked.agg(count("*")).scalar()) + 1
    by_decile = add_funding_totals(
        ranked.withColumn("decile", decile.cast("int")), ledger
    ).groupBy("decile")
    return by_decile.agg(
        count("*").alias("communes"),
        F.min("median_income").alias("lowest_income"),
        F.max("median_income").alias("highest_income"),
        *_per_capita_aggregates(),
    )


def rank_within_size_bands(ledger: DataFrame, finance: DataFrame) -> DataFrame:
    """Rank communes by per-capita funding within their size band, and add the band's median."""
    metric = "amount_per_inhabitant"
    keys = ["size_band", metric]
    banded = add_funding_totals(
        commune_population(finance).filter(col("size_band") != ""), ledger
    )
    communes = checkpoint(
        banded.select(
            "commune_code", "size_band", ratio("amount", "population").alias(metric)
        )
    )

    # Aggregate tied values, such as the zeros of all unfunded communes, into one row before sorting.
    counts = with_range_blocks(
        communes.groupBy(*keys).agg(count("*").alias("peers")),
        ["size_band", desc(metric)],
    )
    cumulative = checkpoint(
        with_running_sums(counts, ["size_band"], [desc(metric)], ["peers"])
    )
    peers_above = col("peers_before")
    peer_count = col("peers_in_group")

    def value_at(position: Column) -> Column:
        return F.min(when(peers_above <= position, col(metric)))

    median_position = (peer_count - 1) / 2
    median = (value_at(floor(median_position)) + value_at(ceil(median_position))) / 2
    band_stats = cumulative.groupBy("size_band").agg(
        median.alias("band_median"), F.max(peer_count).alias("peers")
    )
    ranked = join_lookup(
        communes,
        cumulative.select(*keys, (peers_above + 1).alias("rank_no")),
        keys,
        "inner",
    )
    return join_lookup(ranked, band_stats, ["size_band"]).select(
        "commune_code", *keys, "band_median", "peers", "rank_no"
    )


def compare_funding_to_finances(
    ledger: DataFrame, finance: DataFrame, year: int | None
) -> DataFrame:
    """Compare each commune's own grants in the accounting year ``year`` with its spending, revenue and debt."""
    fiscal_year = lit(year).cast("smallint")
    own_grants = ledger.filter(
        (col("fiscal_year") == fiscal_year) & type_badge().isNull()
    )
    return add_funding_totals(commune_finance_indicators(finance), own_grants).select(
        "commune_code",
        fiscal_year.alias("fiscal_year"),
        col("amount").alias("own_amount"),
        ratio("amount", "equipment").alias("equipment_cover"),
        ratio("amount", "revenue").alias("revenue_share"),
        ratio("debt", "savings").alias("debt_years"),
    )
