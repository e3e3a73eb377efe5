"""Column expressions for trimming, normalising and matching text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    substring,
    translate,
    trim,
    when,
)

# Characters with the Unicode White_Space property, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# These ranges cover every character that is cased, has a decomposition or is a combining mark.
_FOLDED_CODE_POINTS = (range(0x30000), range(0xE0100, 0xE01F0))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, preserving nulls.

    Trimming by a character set is slow in Spark, so a fast path skips it in the common case where the value
    starts and ends with a visible ASCII character.
    """
    text = as_column(text)
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def trimmed_or_empty(text: Column | str) -> Column:
    """Trim text and replace null with an empty string."""
    return coalesce(trimmed(text), lit(""))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim text and replace blank values with null."""
    return null_if_empty(trimmed(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the text fully matches the regex, ignoring surrounding whitespace."""
    return as_column(text).rlike(
        rf"\A{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}\z"
    )


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments for case and accent folding. Characters to delete come last."""
    replacements = {}
    for char in map(chr, chain(*_FOLDED_CODE_POINTS)):
        decomposed = unicodedata.normalize("NFD", char)
        folded_char = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()
        if folded_char != char and len(folded_char) <= 1:
            replacements[char] = folded_char
    source_chars = sorted(replacements, key=lambda char: replacements[char] == "")
    return "".join(source_chars), "".join(replacements[char] for char in source_chars)


def folded(text: Column | str) -> Column:
    """Lowercase text and strip accents, whether precomposed or combining marks.

    Spark has no Unicode normalisation, so this uses a translation table derived from the Unicode database.
    It runs in a single pass over the text, inside the JVM. Hangul syllables are left composed.
    """
    return translate(text, *_build_folding_table())


def folded_words(text: Column | str) -> Column:
    """Build a text matching key: the folded text's a-z and 0-9 tokens, separated by single spaces."""
    return trim(regexp_replace(folded(text), "[^a-z0-9]+", " "))


def contains_words(text: Column | str, words: Column | str) -> Column:
    """Check whether ``text`` contains ``words`` on word boundaries. Both must come from :func:`folded_words`."""
    space = lit(" ")
    return concat(space, text, space).contains(concat(space, words, space))


def matching_labels(conditions: Mapping[str | int, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [when(condition, lit(label)) for label, condition in conditions.items()]
    return array_except(array(*labels), array(lit(None)))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null."""
    labels = [when(condition, lit(label)) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def distinct_values(value: Column | str) -> Column:
    """Aggregate function: return the sorted distinct values of a low-cardinality column, such as ``scheme``."""
    return sort_array(collect_set(value))
