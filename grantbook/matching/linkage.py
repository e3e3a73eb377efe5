"""Record linkage of grants without a beneficiary id to the organisations identified in other grants.

Each entry yields several *match keys*, such as its beneficiary name combined with its commune. A match key
maps to the organisation that owns more than half of the identified entries with that key, if there is one.
Linking is therefore a lookup and a weighted vote, with no pairwise comparison against candidates.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    inline,
    lit,
    lower,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from grantbook.functions.numbers import or_zero, ratio
from grantbook.functions.text import (
    folded_words,
    null_if_empty,
    trimmed_or_empty,
    trimmed_or_null,
)
from grantbook.functions.titles import extract_project_title
from grantbook.operators.joins import join_lookup
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.reports.beneficiaries import identified_entries
from grantbook.workspace import checkpoint

MIN_CONFIDENCE = 0.3


class MatchRule(NamedTuple):
    """The fields that make up a match key, and the key's weight in votes.

    A key found in no identified entry is ignored, unless ``objects_if_new`` is set, in which case its votes
    lower the confidence.
    """

    fields: tuple[str, ...]
    votes: int
    objects_if_new: bool = False


# Name plus commune outweighs the two broader name rules combined, which disambiguates organisations sharing a name.
RECIPIENT_MATCH_RULES = {
    "name_in_commune": MatchRule(("name", "commune_code"), 16),
    "name_in_department": MatchRule(("name", "beneficiary_department"), 4),
    "name": MatchRule(("name",), 3, objects_if_new=True),
    "type_in_commune": MatchRule(("kind", "commune_code"), 1),
}
PROJECT_MATCH_RULES = {"project_in_commune": MatchRule(("project", "commune_code"), 1)}

# Legal-form prefixes that some feeds include in a municipality's name and others omit.
_LEGAL_FORM_PATTERN = r"\A(?:commune|ville|mairie) (?:de|d) "


def link_unidentified_entries(
    ledger: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one row per entry without an id, with its proposed ``linked_id``, confidence and evidence.

    Each match key's votes are weighted by its majority owner's share of the entries with that key.
    ``confidence`` is the best candidate's weighted share of all votes; below ``min_confidence`` the entry
    stays unlinked. ``evidence`` lists the rules that support the best candidate.
    """
    unidentified = checkpoint(ledger.filter(trimmed_or_empty("beneficiary_id") == ""))
    query_keys = checkpoint(_count_match_keys(unidentified, "entry_id"))
    reference_keys = _count_match_keys(identified_entries(ledger), "beneficiary_id")
    matched_keys = join_lookup(
        reference_keys,
        query_keys.select("clue_value").distinct(),
        ["clue_value"],
        "left_semi",
    )

    key_votes = join_lookup(
        query_keys, _find_majority_owners(matched_keys), ["clue_value"]
    )
    counted_votes = key_votes.filter(
        col("firmness").isNotNull() | col("objects_if_new")
    )
    candidate_scores = counted_votes.groupBy("entry_id", "linked_id").agg(
        F.sum("votes").alias("votes"),
        F.sum((col("votes") * col("firmness")).cast("decimal(8,6)")).alias("support"),
        sort_array(collect_list("clue")).alias("evidence"),
    )
    best_matches = candidate_scores.groupBy("entry_id").agg(
        F.max(struct("support", "linked_id", "evidence")).alias("winner"),
        F.sum("votes").alias("votes"),
    )
    confidence = or_zero(ratio("winner.support", "votes"))
    is_linked = col("winner.linked_id").isNotNull() & (confidence >= min_confidence)
    return unidentified.join(best_matches, "entry_id", "left").select(
        "entry_id",
        "beneficiary_name",
        "commune_code",
        "amount",
        when(is_linked, col("winner.linked_id")).alias("linked_id"),
        confidence.alias("confidence"),
        when(is_linked, col("winner.evidence")).otherwise(array()).alias("evidence"),
    )


def _count_match_keys(entries: DataFrame, id_col: str) -> DataFrame:
    """Return the match keys for each value of ``id_col``, with the ``count`` of entries behind each row."""
    recipient_cols = (
        "beneficiary_name",
        "beneficiary_type",
        "beneficiary_department",
        "commune_code",
    )
    recipients = with_columns_no_pushdown(
        entries.groupBy(id_col, *recipient_cols).count(),
        name=null_if_empty(
            regexp_replace(folded_words("beneficiary_name"), _LEGAL_FORM_PATTERN, "")
        ),
        kind=trimmed_or_null("beneficiary_type"),
    )
    projects = with_columns_no_pushdown(
        entries,
        project=null_if_empty(lower(trim(extract_project_title()))),
        count=lit(1),
    )
    return _explode_match_keys(recipients, id_col, RECIPIENT_MATCH_RULES).unionByName(
        _explode_match_keys(projects, id_col, PROJECT_MATCH_RULES)
    )


def _explode_match_keys(
    df: DataFrame, id_col: str, rules: Mapping[str, MatchRule]
) -> DataFrame:
    """Explode each row into one row per rule whose fields are all non-null, with their hash as ``clue_value``."""
    key_structs = [
        struct(
            lit(name).alias("clue"),
            lit(rule.votes).alias("votes"),
            lit(rule.objects_if_new).alias("objects_if_new"),
            when(
                concat(*rule.fields).isNotNull(), xxhash64(lit(name), *rule.fields)
            ).alias("clue_value"),
        )
        for name, rule in rules.items()
    ]
    return df.select(id_col, "count", inline(array(*key_structs))).filter(
        col("clue_value").isNotNull()
    )


def _find_majority_owners(reference_keys: DataFrame) -> DataFrame:
    """Return each match key's majority owner and its share as ``firmness``, or null and 0 without a majority.

    The share is smoothed by adding one to the denominator, so a key seen in a single entry scores 0.5.
    """
    owner_counts = reference_keys.groupBy("clue_value", "beneficiary_id").agg(
        F.sum("count").alias("count")
    )
    has_majority = F.max("count") * 2 > F.sum("count")
    return owner_counts.groupBy("clue_value").agg(
        when(has_majority, max_by("beneficiary_id", "count")).alias("linked_id"),
        when(has_majority, F.max("count") / (F.sum("count") + 1))
        .otherwise(0)
        .alias("firmness"),
    )
