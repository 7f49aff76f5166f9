"""Text normalization for names and labels with inconsistent formatting."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.functions.logic import let

# Unicode whitespace plus the four ASCII information separators, as a string and as a regex character class.
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Abbreviations in property names and their expansions, applied in this order.
ABBREVIATIONS = {
    "res": "residences",
    "apt": "apartments",
    "apts": "apartments",
    "twr": "tower",
    "intl": "international",
}

# U+10400 is included literally because Java lookbehind works by code point only if the pattern has one above U+FFFF.
_WORD = "[\\p{L}\\p{N}\U00010400]"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def trim(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace. By default Spark strips only U+0020."""
    return F.btrim(text, F.lit(SPACE_CHARACTERS))


def trim_lower(text: Column) -> Column:
    """Trim and lowercase the text."""
    return F.lower(trim(text))


def has_text(text: Column) -> Column:
    """Return true unless the value is null or ``''``. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def expand_abbreviations(
    text: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Expand abbreviations in order, using case-sensitive whole-word matching.

    A dot after the abbreviation is removed if a word follows it directly: ``apt.5`` becomes ``apartments5``, while
    ``res.`` becomes ``residences.``.
    """

    def expand(value: Column) -> Column:
        expanded = value
        for abbreviation, expansion in abbreviations.items():
            pattern = (
                rf"(?<!{_WORD}){re.escape(abbreviation)}(?:\.(?={_WORD})|(?!{_WORD}))"
            )
            expanded = F.regexp_replace(
                expanded, pattern, re.sub(r"[$\\]", r"\\\g<0>", expansion)
            )
        return F.when(
            value.rlike(rf"(?:{_build_alternation(abbreviations)})(?![a-z])"), expanded
        ).otherwise(value)

    return let(text, expand)


def normalize_text(
    text: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Normalize separators, expand abbreviations, drop a leading "the" and title-case. Empty results become null.

    ``the  palm-hills_twr`` becomes ``Palm Hills Tower``. Not idempotent: "the" is removed only at the very start, so
    ``-the park`` becomes ``The Park`` and would change again in a second pass.
    """
    word_pattern = (
        rf"(?!(?i:{_build_alternation(abbreviations)})\b)(?:[A-Z][a-z]*+|[0-9]++)"
    )
    normalized_pattern = rf"^(?!The ){word_pattern}(?: {word_pattern})*+\z"

    def normalize(value: Column) -> Column:
        spaced = F.regexp_replace(
            F.replace(trim(value), F.lit("&"), F.lit(" and ")), rf"[-_/{SPACE}]+", " "
        )
        expanded = expand_abbreviations(F.lower(spaced), abbreviations)
        words = F.trim(F.regexp_replace(expanded, "^the ", ""))
        return let(words, lambda col: F.when(col != "", _title_case(col)))

    return let(
        text,
        lambda value: F.when(
            ~value.rlike(normalized_pattern), normalize(value)
        ).otherwise(value),
    )


def _build_alternation(words: Mapping[str, str]) -> str:
    return "|".join(map(re.escape, words))


def _title_case(line: Column) -> Column:
    """Capitalize every run of cased letters, as in ``O'Neil 5Pm``. The input must not contain line breaks.

    ``initcap`` capitalizes only after a space, so a temporary newline and space are inserted before all other runs.
    """
    marked = F.regexp_replace(line, rf"([^a-z {_CASED}])(?=[{_CASED}])", "$1\n ")
    return F.replace(F.initcap(marked), F.lit("\n "), F.lit(""))
