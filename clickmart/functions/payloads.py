"""Serialization, validation and JSON parsing of message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    create_map,
    exists,
    from_json,
    is_valid_utf8,
    json_object_keys,
    length,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import BinaryType, DataType, StringType

from clickmart.schemas import Schema, to_ddl

ACCEPTED = "accepted"

_NON_FINITE = r"NaN|-?Infinity"
_NULL_LITERAL = r"\A[ \t\r\n]*+null[ \t\r\n]*+\z"

# Rewrites for edge-case payloads. Patterns consume whole string literals to avoid matching in them.
_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_VALID_CHARACTER = r"""(?:(?!\1)[^\\\x00-\x1F]|\\(?:\1|["\\/bfnrt]|u\p{XDigit}{4}))"""
# The parser rejects keys over 50,000 UTF-16 code units. No known field is that long, so mask them.
_MAX_NAME_UNITS = 50_000
_MASK_LONG_NAMES = (
    rf"""(["']){_VALID_CHARACTER}{{{_MAX_NAME_UNITS // 2},}}+\1(?=\s*+:)|({_STRING})""",
    "$1$1$2",
)
# The parser accepts +INF, -INF and +Infinity as numbers. Doubling the sign forces a parse error.
_INVALIDATE_NONSTANDARD_INFINITIES = (
    rf"({_STRING})|([+-])INF|(\+)Infinity",
    "$1$2$2$3$3",
)
# It also coerces a quoted "NaN" or "Infinity" to a number. Emptying string values prevents this.
_MASK_STRING_VALUES = (rf"""({_STRING})(?=\s*+:)|(?=(["'])){_STRING}""", "$1$2$2")

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

# Extra field that the parser populates on malformed JSON or a schema mismatch.
_CORRUPT_RECORD_COLUMN = "_fault"


def encoding_error(payload: Column) -> Column:
    """Return 'null_value' or 'invalid_utf8' for an undecodable payload, otherwise null."""
    return when(payload.isNull(), "null_value").when(
        ~is_valid_utf8(payload.cast("string")), "invalid_utf8"
    )


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value. Duplicate keys, NaN and Infinity are allowed.

    Spark's parser ignores content after the first value, so the text is parsed inside an array and
    again inside an object. Trailing content can close one of these wrappers, but never both.
    """

    def is_parseable(json_text: Column) -> Column:
        def parses_when_wrapped(prefix: str, suffix: str) -> Column:
            wrapped = concat(lit(prefix), json_text, lit(suffix))
            strict_options = {"allowSingleQuotes": "false"}
            return _parse(wrapped, {}, **strict_options)[
                _CORRUPT_RECORD_COLUMN
            ].isNull()

        return parses_when_wrapped('{"":', "}") & parses_when_wrapped('{"":[', "]}")

    # Bind the preprocessed text to a lambda argument so it is evaluated once for both parses.
    return exists(array(_preprocess_json(text)), is_parseable)


def _preprocess_json(text: Column) -> Column:
    """Rewrite the rare inputs the parser mishandles: oversized keys and nonstandard infinities."""
    has_nonstandard_infinity = text.contains("INF") | text.contains("+Infinity")
    needs_rewrite = has_nonstandard_infinity | (octet_length(text) > _MAX_NAME_UNITS)
    rewritten = regexp_replace(
        regexp_replace(text, *_MASK_LONG_NAMES), *_INVALIDATE_NONSTANDARD_INFINITIES
    )
    return when(needs_rewrite, rewritten).otherwise(text)


def payload_outcome(payload: Column) -> Column:
    """Return 'accepted' for any valid non-null JSON value, or else the first rejection reason."""
    text = payload.cast("string")
    json_error = when(~is_json(text), "invalid_json").when(
        text.rlike(_NULL_LITERAL), "json_null"
    )
    return coalesce(encoding_error(payload), json_error, lit(ACCEPTED))


def top_level_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null for any other value."""
    # ``json_object_keys`` is faster, but NaN, Infinity and very long numbers need ``from_json``.
    json_map = from_json(text, "map<string,string>", _UNLIMITED_PARSER_OPTIONS)
    return array_distinct(coalesce(json_object_keys(text), map_keys(json_map)))


def last_boolean(text: Column, key: str) -> Column:
    """Return the last value of a top-level JSON key if it is a boolean, otherwise null."""
    # Values are parsed as strings, so mask string values to distinguish "true" from true.
    masked = regexp_replace(_preprocess_json(text), *_MASK_STRING_VALUES)
    entries = map_entries(
        from_json(masked, "map<string,string>", _UNLIMITED_PARSER_OPTIONS)
    )
    last_entry = try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )
    boolean_map = create_map(lit("true"), lit(True), lit("false"), lit(False))
    may_contain_key = text.contains(key) | text.contains("\\u")
    return when(may_contain_key, try_element_at(boolean_map, last_entry["value"]))


def _is_non_finite(number: Column) -> Column:
    """Check for positive or negative infinity, or NaN, which Spark orders above infinity."""
    return F.abs(number) >= float("inf")


def _parse(text: Column, schema: Schema, **options: str) -> Column:
    options["columnNameOfCorruptRecord"] = _CORRUPT_RECORD_COLUMN
    return from_json(
        text,
        to_ddl({**schema, _CORRUPT_RECORD_COLUMN: "string"}),
        _UNLIMITED_PARSER_OPTIONS | options,
    )


def parse_object(text: Column, schema: Schema) -> Column:
    """Parse JSON with the given schema into an array of one struct, which is null if malformed.

    Spark's parser returns partial results for some syntax errors and coerces a quoted "NaN" to a
    number. Only the few payloads that could be affected are parsed again.
    """

    def validate_event(json_text: Column, event: Column) -> Column:
        is_malformed = (
            event[_CORRUPT_RECORD_COLUMN].isNotNull()
            & _parse(json_text, {})[_CORRUPT_RECORD_COLUMN].isNotNull()
        )
        case_expr = when(is_malformed, None)
        if schema.get("time_stamp") == "double":
            masked = regexp_replace(json_text, *_MASK_STRING_VALUES)
            timestamp = _parse(masked, {"time_stamp": "double"})["time_stamp"]
            may_be_quoted = _is_non_finite(event["time_stamp"])
            case_expr = case_expr.when(
                may_be_quoted, event.withField("time_stamp", timestamp)
            )
        return case_expr.otherwise(event)

    def parse_event(json_text: Column) -> Column:
        return transform(
            array(_parse(json_text, schema)),
            lambda event: validate_event(json_text, event),
        )[0]

    return transform(transform(array(text), _preprocess_json), parse_event)


def event_json(event: Column) -> Column:
    """Serialize an event to JSON, leaving a non-finite timestamp unquoted so it round-trips."""
    text = to_json(event)
    unquoted = regexp_replace(text, rf'([{{,]"time_stamp":)"({_NON_FINITE})"', "$1$2")
    return when(_is_non_finite(event["time_stamp"]), unquoted).otherwise(text)


def to_bytes(value: Column, data_type: DataType) -> Column:
    """Serialize strings as UTF-8 and other types as JSON. Binary values and nulls pass through."""
    if isinstance(data_type, BinaryType | StringType):
        return value.cast("binary")
    # ``to_json`` does not accept scalars, so wrap the value in an array and strip the brackets.
    wrapped = to_json(array(value))
    return when(
        value.isNotNull(), substring(wrapped, 2, length(wrapped) - 2).cast("binary")
    )
