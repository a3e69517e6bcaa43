"""Parsing of raw order event payloads.

The event is JSON, and its *tag*, ``purchase.contact.cart_affiliate_id``, is usually a JSON-encoded
string: ``"{\\"affiliate_id\\":\\"R1\\"}"``. These expressions never raise on bad input, and a
malformed payload parses to null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    get_json_object,
    json_array_length,
    lit,
    nullif,
    regexp_substr,
    replace,
    split,
    to_json,
    transform,
    when,
)

# Event fields used for attribution. Non-string values are read as compact JSON.
EVENT_SCHEMA = "struct<purchase: struct<subscription_id: string, contact: struct<cart_affiliate_id: string>>>"

# A tag must match this pattern to identify a referrer. The separator varies between checkout pages.
AFFILIATE_KEY_PATTERN = "(?s)affiliate.id"

# Zero-based index of the first string value after splitting a tag on double quotes.
REFERRER_SPLIT_INDEX = 3

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubt",
}


def parse_purchase(event: Column) -> Column:
    """Parse an order event with :data:`EVENT_SCHEMA` and return its ``purchase`` struct."""
    return _parse_json_object(event, EVENT_SCHEMA, lambda value: value["purchase"])


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is a single well-formed JSON object. Never returns null."""
    sentinel = from_json(
        _wrap_with_sentinel(text), "complete boolean", _STRICT_JSON_OPTIONS
    )["complete"]
    return when(
        text.rlike(r"^\s*\{") & _is_single_json_value(text), sentinel
    ).isNotNull()


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes."""
    return replace(text, lit('"'), lit(""))


def has_affiliate_key(tag: Column) -> Column:
    """Check whether the tag contains an affiliate ID key, even if its value cannot be parsed."""
    return tag.rlike(AFFILIATE_KEY_PATTERN)


def is_malformed_tag(tag: Column) -> Column:
    """Check whether the tag contains an affiliate ID key but no quoted value."""
    return has_affiliate_key(tag) & _extract_first_quoted_value(tag).isNull()


def referrer_by_position(tag: Column) -> Column:
    """Extract the tag's first string value regardless of its key, or null if missing or empty.

    Tolerates misspelled keys and ``=>``, but returns the wrong value if another key comes first.
    """
    return when(
        has_affiliate_key(tag), nullif(_extract_first_quoted_value(tag), lit(""))
    )


def referrer_by_key(tag: Column) -> Column:
    """Parse the tag as a JSON object and extract its ``affiliate_id`` field.

    Returns null unless the value is a non-empty string or an integer.
    """

    def extract_referrer_code(parsed_tag: Column) -> Column:
        code = parsed_tag["affiliate_id"]
        is_string_or_integer = to_json(code).rlike(r'(?s)\A(".+"|-?\d+)\z')
        # Integers over 38 digits are parsed as floats, so read their digits from the raw text.
        digits = regexp_substr(
            get_json_object(tag, "$.affiliate_id"), lit(r"\A-?\d+\z")
        )
        return when(is_string_or_integer, code.try_cast("string")).otherwise(digits)

    return _parse_json_object(
        tag, "struct<affiliate_id: variant>", extract_referrer_code
    )


def _extract_first_quoted_value(tag: Column) -> Column:
    return get(split(tag, '"'), REFERRER_SPLIT_INDEX)


def _parse_json_object(
    text: Column, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse a JSON object and apply ``extract``; return null unless the entire text is well-formed.

    Spark flags both type mismatches and recovered syntax errors as corrupt records, so those few
    rows are parsed again to tell them apart. The single-element array ensures that all other rows
    are parsed only once.
    """

    def extract_if_valid(parsed: Column) -> Column:
        is_corrupt = parsed["doubt"].isNotNull()
        is_well_formed = when(is_corrupt, is_json_object(text)).otherwise(
            _is_single_json_value(text)
        )
        return when(parsed["complete"] & is_well_formed, extract(parsed["value"]))

    wrapper_schema = f"value {schema}, complete boolean, doubt string"
    return transform(
        array(
            from_json(_wrap_with_sentinel(text), wrapper_schema, _STRICT_JSON_OPTIONS)
        ),
        extract_if_valid,
    )[0]


def _is_single_json_value(text: Column) -> Column:
    """Reject text like ``{},"more":1``, which would be valid after :func:`_wrap_with_sentinel`."""
    return json_array_length(concat(lit("["), text, lit("]"))) == 1


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap JSON text in an object that ends with the sentinel field ``"complete": true``.

    Spark's JSON parser stops after the first value and ignores the rest. With the wrapper, it
    reaches the sentinel only if the text is not truncated and has no trailing content.
    """
    return concat(lit('{"value":'), text, lit(',"complete":true}'))
