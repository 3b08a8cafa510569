"""Strict parsers for raw input. Unlike Spark's casts, they do not trim, guess formats or accept prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex that the entire string must match, by Spark type.
_VALUE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false)",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_value(text: Column, value_type: str) -> Column:
    """Parse text as the given type, returning null unless it is strictly valid."""
    if value_type == "string":
        return text
    return F.when(
        is_full_match(text, _VALUE_PATTERNS[value_type]), text.try_cast(value_type)
    )


def parse_json(text: Column, schema: str) -> Column:
    """Parse standard JSON with the given schema. Missing fields and type mismatches become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    ``from_json`` ignores trailing text and partially parses truncated objects. To detect both, the text is
    wrapped in an array with its own digest as a sentinel, which only parses if the object is well-formed.
    """
    digest = F.md5(text)
    items = parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>"
    )
    return text.rlike(r"\A\s*\{") & F.get(items, 1).eqNullSafe(digest)
