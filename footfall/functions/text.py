"""Keys and labels derived from text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    split_part,
    substring_index,
    trim,
    when,
)

# The composite key separator, and the placeholder for a missing campaign or ad.
KEY_SEPARATOR = "-"
NOT_SET = "not set"


def composite_key(first: Column | str, *rest: Column | str) -> Column:
    """Concatenate values into a readable composite key; null if any of them is null."""
    parts = [first]
    for part in rest:
        parts += [lit(KEY_SEPARATOR), part]
    return concat(*parts)


def traffic_source_id() -> Column:
    """Build a flattened session row's traffic source key; null if source or medium is null."""
    optional_parts = (
        coalesce(name, lit(NOT_SET)) for name in ("campaign", "ad_content")
    )
    return composite_key("source", "medium", *optional_parts)


def strip_query_string(path: Column) -> Column:
    """Remove the query string from a page path."""
    return substring_index(path, "?", 1)


def page_section(path: Column) -> Column:
    """Return the first segment of an absolute page path, or null for any other path."""
    return when(
        path.startswith("/"), split_part(strip_query_string(path), lit("/"), lit(2))
    )


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for matching, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))
