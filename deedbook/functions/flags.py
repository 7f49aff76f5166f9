"""Parse boolean flags from numbers or strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.functions.numbers import parse_whole_number
from deedbook.functions.text import trim_lower

# Accepted spellings of true and false, in lowercase.
TRUE_WORDS = ("true", "t", "yes", "y", "1", "on")
FALSE_WORDS = ("false", "f", "no", "n", "0", "off")


def number_as_boolean(number: Column) -> Column:
    """Return true for 1, false for 0, and null for any other number."""
    return F.when(number == 1, True).when(number == 0, False)


def parse_boolean(text: Column) -> Column:
    """Parse a case-insensitive word or a number such as ``1.0`` or ``01`` as a boolean. Return null if unrecognized."""

    def parse_word(word: Column) -> Column:
        return F.when(word.isin(*TRUE_WORDS), True).when(word.isin(*FALSE_WORDS), False)

    return F.coalesce(
        parse_word(text),
        parse_word(trim_lower(text)),
        number_as_boolean(parse_whole_number(text)),
    )
