"""The wire format of labelled posts: one UTF-8 JSON object with the keys ``text`` and ``label``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    make_valid_utf8,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
)

# Parse the label as a variant so that a type mismatch does not mark the whole record as corrupt.
_PARSED_SCHEMA = "text string, label variant, unparsed string"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowNonNumericNumbers": "false",
}


def encode_post(text: Column, label: Column) -> Column:
    """Serialise a post as single-line JSON. A null text is written as JSON null."""
    return to_json(
        struct(text.alias("text"), label.alias("label")), {"ignoreNullFields": "false"}
    )


def parse_message(payload: Column) -> Column:
    """Parse message bytes into a struct for :func:`is_malformed` and :func:`post_fields`.

    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    return from_json(
        make_valid_utf8(payload.cast("string")), _PARSED_SCHEMA, _PARSER_OPTIONS
    )


def is_malformed(parsed: Column) -> Column:
    """Return true if the message was null, empty, invalid JSON or not a JSON object."""
    return parsed.isNull() | parsed["unparsed"].isNotNull()


def post_fields(parsed: Column, label_type: str = "int") -> list[Column]:
    """Extract the ``text`` and ``label`` columns from a parsed message.

    A non-string text is returned as its JSON representation. The label is null unless it is a JSON integer
    that fits ``label_type``; ``"1"`` and ``1.0`` are not integers.
    """
    is_well_formed = ~is_malformed(parsed)
    is_integer = schema_of_variant(parsed["label"]) == "BIGINT"
    return [
        when(is_well_formed, parsed["text"]).alias("text"),
        when(
            is_well_formed & is_integer,
            try_variant_get(parsed["label"], "$", label_type),
        ).alias("label"),
    ]
