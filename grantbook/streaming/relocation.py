"""Incremental green-fund totals per commune from independent streams of applications and overrides.

A late override requires retracting an emitted row, which a stream-stream join cannot do. Instead, the job
stores each application's totals and highest-priority override, resolves the communes of the affected
applications before and after each micro-batch, and applies the delta to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from grantbook.feeds.green_fund import (
    is_eligible,
    is_commune_code_missing,
    tidy_applications,
)
from grantbook.functions.codes import department_of, in_departments, zero_padded
from grantbook.functions.numbers import total
from grantbook.operators.joins import join_lookup
from grantbook.rules import DEFAULT_RULES, Rules
from grantbook.schemas import MONEY_TOTAL_TYPE, conform_to_schema
from grantbook.sources.keyed_table import KeyedTable
from grantbook.streaming.jobs import StreamJob
from grantbook.workspace import checkpoint

_TOTALS_SCHEMA = {
    "commune_code": "string",
    "projects": "bigint",
    "amount": MONEY_TOTAL_TYPE,
}

# Events with a non-null layer are overrides. The rest represent published rows, whose commune code may be null.
_EVENTS_SCHEMA = {"application_no": "string", "layer": "int", **_TOTALS_SCHEMA}


def build_relocated_totals_job(
    green_fund_df: DataFrame,
    overrides_df: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that maintains project counts and amounts per commune from raw green-fund and override streams."""
    spark = green_fund_df.sparkSession
    totals_table = KeyedTable(
        spark, f"{folder}/table", _TOTALS_SCHEMA, ["commune_code"]
    )
    state_table = KeyedTable(
        spark, f"{folder}/applications", _EVENTS_SCHEMA, ["application_no"]
    )
    eligible_df = tidy_applications(green_fund_df).filter(is_eligible(rules))
    published_df = eligible_df.withColumns(
        {
            "commune_code": when(~is_commune_code_missing(), col("published_code")),
            "projects": lit(1),
        }
    )
    events_df = conform_to_schema(published_df, _EVENTS_SCHEMA).unionByName(
        conform_to_schema(overrides_df, _EVENTS_SCHEMA)
    )

    def apply_deltas(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return _aggregate_totals(
            existing_df.unionByName(deltas_df), "commune_code"
        ).filter(col("projects") > 0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = checkpoint(
            _aggregate_totals(batch_df, "application_no", "layer", "commune_code")
        )
        prior_events_df = state_table.rows_of(new_events_df).withColumn(
            "is_new", lit(False)
        )
        history_df = checkpoint(
            prior_events_df.unionByName(new_events_df.withColumn("is_new", lit(True)))
        )
        # Commit the totals first, so that a retry computes any unapplied deltas from unchanged application state.
        totals_table.merge(
            _compute_deltas(history_df, rules), apply_deltas, f"batch-{batch_id}"
        )
        state_table.upsert(_compact_history(history_df), name=f"batch-{batch_id}")

    return StreamJob(
        events_df.writeStream.foreachBatch(merge_batch), folder, totals_table.read
    )


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("projects").alias("projects"), total("amount").alias("amount")
    )


def _highest_priority_override(condition: Column) -> Column:
    """Aggregate rows matching ``condition`` to the highest layer's commune code, preferring new events on ties."""
    return max_by(
        "commune_code", when(condition, struct("layer", "is_new", "commune_code"))
    )


def _compact_history(history_df: DataFrame) -> DataFrame:
    """Reduce each application's history to its totals per published code and its highest-priority override."""
    published_df = _aggregate_totals(
        history_df.filter(col("layer").isNull()), "application_no", "commune_code"
    )
    grouped_overrides = history_df.filter(col("layer").isNotNull()).groupBy(
        "application_no"
    )
    top_overrides_df = grouped_overrides.agg(
        F.max("layer").alias("layer"),
        _highest_priority_override(lit(True)).alias("commune_code"),
    )
    return published_df.unionByName(top_overrides_df, allowMissingColumns=True)


def _compute_deltas(history_df: DataFrame, rules: Rules) -> DataFrame:
    """Compute the change in each commune's totals from the new events and their applications' prior state."""
    is_prior_event = ~col("is_new")
    overrides_df = (
        history_df.filter(col("layer").isNotNull())
        .groupBy("application_no")
        .agg(
            _highest_priority_override(is_prior_event).alias("old_override"),
            _highest_priority_override(lit(True)).alias("new_override"),
        )
    )

    def build_delta(override_col: str, sign: Column) -> Column:
        return struct(
            zero_padded(coalesce(override_col, "commune_code")).alias("commune_code"),
            (sign * col("projects")).alias("projects"),
            (sign * col("amount")).alias("amount"),
        )

    retraction = build_delta(
        "old_override", when(is_prior_event, -1).otherwise(0).cast("tinyint")
    )
    addition = build_delta("new_override", lit(1).cast("tinyint"))
    joined_df = join_lookup(
        history_df.filter(col("layer").isNull()), overrides_df, ["application_no"]
    )
    deltas_df = joined_df.select(inline(array(retraction, addition)))
    is_in_scope = col("commune_code").isNotNull() & in_departments(
        department_of(), rules.departments
    )
    return _aggregate_totals(deltas_df.filter(is_in_scope), "commune_code")
