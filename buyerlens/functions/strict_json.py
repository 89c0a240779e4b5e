"""Strict JSON parsing for input that may be truncated, wrongly typed or malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    sha2,
    try_parse_json,
    try_variant_get,
    when,
)


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one complete JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in a two-element array, followed by its own digest. Trailing content either invalidates
    the array or shifts the digest, and the input cannot contain its own digest.
    """
    digest = sha2(text, 256)
    pair = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    is_valid = try_variant_get(pair, "$[1]", "string") == digest
    return when(is_valid, try_variant_get(pair, "$[0]", "variant"))


def get_field(document: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if it is missing or the input is not an object."""
    return try_variant_get(document, f"$['{name}']", "variant")


def as_number(value: Column, number_type: str) -> Column:
    """Cast a JSON number to the given type, with rounding. Return null if quoted or on overflow."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast(number_type))


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
