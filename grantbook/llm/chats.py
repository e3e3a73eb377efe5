"""Render chat logs as training text, dropping snapshots that are prefixes of a longer conversation.

A service that logs the full history with every request stores each conversation once per turn. To deduplicate
these, each turn prefix gets a rolling hash, and an anti-join keeps the conversations that are not a prefix of another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from grantbook.llm.columns import SPANS_TYPE, text_or_empty
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import with_running_sums
from grantbook.workspace import write_scratch_table

UNKNOWN_ROLE = "unknown"
# Maximum number of turn numbers from one conversation that a task collects into a single group.
TURNS_PER_PART = 4096

_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role``, role, ``after_role``, text, ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations selected by :func:`find_maximal_conversations` as training text.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the zero-based code
    point ranges of the trained roles' messages, including the closing marker. Each conversation is one row with
    part 0, unless its turn numbers reach ``turns_per_part``; it is then split into parts to concatenate in order.
    """
    maximal_conversations = find_maximal_conversations(turns, turns_per_part)
    selected_turns = join_lookup(
        _normalise_turns(turns, turns_per_part),
        maximal_conversations,
        ["conv_id"],
        "inner",
    )
    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    parts = selected_turns.groupBy(
        "conv_id", col("block").alias("part"), "n_copies"
    ).agg(sorted_turns.alias("turns"))

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(render_body(turn))
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    initial_acc = struct(
        lit(0).cast("long").alias("length"), array().cast(SPANS_TYPE).alias("spans")
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join(
            transform(
                "turns", lambda turn: concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )


def find_maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation whose roles and texts are not a prefix of a longer one.

    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``. Turn numbers are
    used only for ordering: nulls sort first, and ties are broken by hash. Duplicate rows count once. A null
    text is treated as empty, a null role as ``unknown``, and rows with a null ``conv_id`` are dropped.
    Other columns are ignored.
    """
    prefixes = write_scratch_table(
        _compute_prefix_hashes(_normalise_turns(turns, turns_per_part)), "turn-prefixes"
    )
    grouped_by_hash = prefixes.filter("is_whole").groupBy(*_HASH_HALVES)
    conversations = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter(~col("is_whole")).select(*_HASH_HALVES).distinct()
    return conversations.join(proper_prefixes, list(_HASH_HALVES), "left_anti").select(
        "conv_id", "n_copies"
    )


def _normalise_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn = col("turn").cast("long")
    text = text_or_empty("text")
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    digest = unhex(
        substring(sha2(concat_ws(":", length(role), role, text), 256), 1, 32)
    )
    block = zeroifnull(call_function("div", turn, lit(turns_per_part)))
    normalised = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", block, turn, digest, role, text
    )
    return normalised.toDF("conv_id", "block", "turn", "digest", "role", "text")


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn; ``is_whole`` flags the last turn.

    The rolling hash is a sum of one term per turn and position, so it can be computed block by block.
    """
    order_cols = ["turn", "digest"]
    digests = turns.select(
        "conv_id", "block", *order_cols, lit(1).alias("turns")
    ).distinct()
    numbered = with_running_sums(
        write_scratch_table(digests, "turn-digests"), ["conv_id"], order_cols, ["turns"]
    )
    hash_terms = {
        half: xxhash64(lit(half), "turns_before", "digest").cast("decimal(19,0)")
        for half in _HASH_HALVES
    }
    running_hashes = with_running_sums(
        numbered.withColumns(hash_terms), ["conv_id"], order_cols, _HASH_HALVES
    )
    return running_hashes.select(
        "conv_id",
        (col("turns_before") + 1 == col("turns_in_group")).alias("is_whole"),
        *((col(f"{half}_before") + col(half)).alias(half) for half in _HASH_HALVES),
    )
