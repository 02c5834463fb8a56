"""Strict parsing of untrusted JSON using Spark's VARIANT type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# JSON allows duplicate object keys; with this setting the last value is kept.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps each column type to a regex matching its compatible VARIANT types.
_COMPATIBLE_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_strict_json(text: Column) -> Column:
    """Parse text as exactly one JSON value, returning SQL null for any other input.

    Spark stops parsing after the first value and would accept ``[1] oops``. To detect trailing
    content, the text is wrapped in an array with its own hash appended as a sentinel. The sentinel
    is the second element only if the text was one complete value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed = array(try_parse_json(wrapped).cast("array<variant>"))

    def has_valid_sentinel(values: Column) -> Column:
        return (size(values) == 2) & (get(values, 1).try_cast("bigint") == sentinel)

    return get(get(F.filter(parsed, has_valid_sentinel), 0), 0)


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether well-formed JSON text is an array (``[``) or an object (``{``)."""
    return text.rlike(rf"\A\s*\{bracket}")


def get_typed_field(value: Column, path: str, data_type: str) -> Column:
    """Extract a field from a parsed object; null if it is missing or has an incompatible type."""
    field = try_variant_get(value, f"$.{path}", "variant")
    is_compatible = schema_of_variant(field).rlike(_COMPATIBLE_TYPE_PATTERNS[data_type])
    return when(is_compatible, field.try_cast(data_type))
