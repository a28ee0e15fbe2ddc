"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase. Accents and Unicode normalization forms are unchanged."""
    return F.upper(F.trim(text))


def contains_text(column: Column | str, substring: str) -> Column:
    """True if `column` contains the literal `substring`, ignoring case."""
    return F.lower(column).contains(F.lower(F.lit(substring)))


def partition_key(name: Column | str) -> Column:
    """Hash a name into a partition value. Raw names are unsafe: partition directories conflate empty strings with null,
    have length limits, and on some file systems ignore case and Unicode normalization form.
    """
    return F.sha2(name, 256)


def map_labels(code: Column | str, labels: Mapping[object, object]) -> Column:
    """Look up `code` in `labels`, returning null if it is unmapped."""
    lookup = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.try_element_at(lookup, code)
