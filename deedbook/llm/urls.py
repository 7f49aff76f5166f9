"""Column expressions for parsing URLs. A null URL, or one without ``://``, has an empty host and path."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH, group
    )
