"""Business rules that determine which grants are included in the ledger and which commune they are assigned to."""

from __future__ import annotations

from dataclasses import dataclass

# Values of the ledger's source_feed column: the publishers of the three funding feeds.
INVESTMENT = "DGCL"
GREEN_FUND = "FONDS_VERT"
AGENCY = "ADEME"


@dataclass(frozen=True)
class Recode:
    """Replace commune codes from ``first`` to ``last`` (inclusive, compared as strings) with ``new_code``.

    ``source_feed`` and ``name_contains`` (lowercase) restrict the correction to matching rows.
    """

    name: str
    first: str
    last: str
    new_code: str
    source_feed: str | None = None
    name_contains: str | None = None


# Known incorrect codes: Avignon's postcode, Marseille's districts, and the code parsed from Marseille's ID.
KNOWN_RECODES = (
    Recode("exact", "84000", "84000", "84007"),
    Recode("range", "13201", "13216", "13055"),
    Recode(
        "conditional",
        "13005",
        "13005",
        "13055",
        source_feed=AGENCY,
        name_contains="marseille",
    ),
)

# Two ways to extract the commune code from a municipality's ID, as (start position, length) slices.
# The ID pads the department code with a third digit, which only the second variant skips.
CONTIGUOUS_CODE_SLICES = ((3, 5),)
SPLIT_CODE_SLICES = ((3, 2), (6, 3))


@dataclass(frozen=True)
class Rules:
    """Scope and data correction settings for a ledger. The defaults cover the six south-eastern departments.

    ``departments=None`` includes the whole country. Only the first matching recode is applied to a row.
    """

    departments: tuple[str, ...] | None = ("04", "05", "06", "13", "83", "84")
    region: str = "Provence-Alpes-Côte d'Azur"
    recodes: tuple[Recode, ...] = KNOWN_RECODES
    agency_code_pieces: tuple[tuple[int, int], ...] = CONTIGUOUS_CODE_SLICES
    undated_award_year: int = 2023


DEFAULT_RULES = Rules()
NATIONAL_RULES = Rules(departments=None, agency_code_pieces=SPLIT_CODE_SLICES)
