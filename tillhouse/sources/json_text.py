"""Parse any valid JSON into a variant losslessly.

A variant preserves a number's value but not its formatting, and its parser rejects very long
numbers and very deep nesting. These values are encoded as tag-prefixed strings before parsing, and
:func:`as_written` strips the tags from strings extracted from the variant.

Casting variant fields to strings is slow, so :func:`parse_regular` skips the variant for documents
that match the expected schema. :func:`parse_scalars` is faster still, for IDs, dates and a few
numeric fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    substr,
    to_variant_object,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from tillhouse.functions.arrays import bind, prefix_sums

_TAG = "\x7f#=\x7f"
_END_MARKER = f"{_TAG}end"
# In tagged strings, two Unicode noncharacters are placeholders for the quote and the backslash.
_ESCAPED, _STAND_INS = '"\\', "\ufdd0\ufdd1"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_PLAIN_NUMBER = r"(?:-?[1-9]\d{0,17}+|0|-0(?=\.))(?:\.\d{1,6}+(?<!0))?+(?![\d.eE])"
# Most input is strings without escaped quotes, followed by punctuation. Match both in one step.
_SIMPLE_STRING = r'(?>"[^"]*)(?<!\\)"[:,{}\[\] ]*'
_SAFE_PART = rf'{_SIMPLE_STRING}|[^"0123456789-]++|{_STRING}|{_PLAIN_NUMBER}'
# Anchored to the previous match so digits inside strings are not mistaken for numbers. A number
# not followed by a delimiter is left untagged, so a malformed document stays invalid.
_NEXT_LOSSY_NUMBER = rf"\G((?:{_SAFE_PART})*+)({_NUMBER})(?=\s*+[,\]}}])"
_UP_TO_BRACKET = rf'(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'

_WRAPPER_KEY = f"{_TAG}frame"
# Without a variant, decimals are parsed as doubles, so only integers keep their formatting.
_INTEGER = r"(?:-?[1-9]\d{0,17}+|0)(?![\d.eE])"
# A string that cannot be mistaken for an array, object or tagged number, even after unescaping.
_UNAMBIGUOUS_STRING = (
    r'(?>"(?![\[{])[^"\\\x7f]*)(?:"|(?:\\(?!u00[57]).[^"\\\x7f]*+)++")[:,{}\[\] ]*'
)
_UNAMBIGUOUS_PART = rf'{_UNAMBIGUOUS_STRING}|[^"0123456789-]++|{_INTEGER}|"(?:{_WRAPPER_KEY}|{_END_MARKER})":'
_NEXT_INEXACT_NUMBER = rf"\G((?:{_UNAMBIGUOUS_PART})*+)({_NUMBER})(?=\s*+[,\]}}])"
_NONZERO_INTEGER = r"-?[1-9]\d{0,17}+(?![\d.eE])"

_MAX_DEPTH = 500
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRICT_UNLIMITED_OPTIONS = {
    **_STRICT_OPTIONS,
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def parse_wrapped(text: Column) -> Column:
    """Parse JSON as the first element of a wrapper array, for use with :func:`unwrap`.

    The parser ignores trailing content after the first value; the array forces it to read the
    whole input. Rejected input falls back to a parser with no size or depth limits. If that
    succeeds, anything nested more than 500 levels deep is kept as raw JSON text.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    validation_json = concat(lit('{"skipped":'), wrapped, lit(',"reached":true}'))
    is_valid = from_json(validation_json, "reached boolean", _STRICT_UNLIMITED_OPTIONS)[
        "reached"
    ]
    depth_limited = _tag_numbers(_tag_depths(wrapped))
    elements = from_json(depth_limited, "array<variant>", _STRICT_UNLIMITED_OPTIONS)
    return coalesce(
        try_parse_json(_tag_numbers(wrapped)),
        when(is_valid, to_variant_object(elements)),
    )


def unwrap(wrapped: Column, path: str = "", data_type: str = "variant") -> Column:
    """Extract the document or its value at ``path``; null unless the input was one JSON value."""
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == _END_MARKER
    return when(is_single_value, try_variant_get(wrapped, f"$[0]{path}", data_type))


def as_written(text: Column) -> Column:
    """Strip tags from a scalar or JSON string, restoring the original number formatting."""
    untagged = regexp_replace(text, f'"{_TAG}([^"]*+)"|{_TAG}', "$1")
    # One replace per placeholder is much cheaper than a character-by-character translate.
    for placeholder, original in zip(_STAND_INS, _ESCAPED):
        untagged = replace(untagged, lit(placeholder), lit(original))
    return when(text.contains(_TAG), untagged).otherwise(text)


def parse_regular(text: Column, key: str, data_type: str) -> Column:
    """Parse the field ``key`` as ``data_type``. Decode its strings with :func:`regular_text`.

    Returns null unless the document is valid, fully matches the schema and is unambiguous. Any
    other document must be parsed as a variant.
    """
    # Tagging stops at an ambiguous string, so the end marker is tagged only if there is none.
    tagged = regexp_replace(
        _wrap_with_end_marker(text, "0.0"), _NEXT_INEXACT_NUMBER, f'$1"{_TAG}$2"'
    )
    return _parse_member(tagged, key, data_type)


def regular_text(text: Column) -> Column:
    """Decode a :func:`parse_regular` string as a variant would: original numbers, sorted keys."""
    is_nested = text.startswith("{") | text.startswith("[")
    nested_json = as_written(try_parse_json(text).cast("string"))
    return when(is_nested, nested_json).otherwise(scalar_text(text))


def parse_scalars(
    text: Column, key: str, data_type: str, number_keys: Iterable[str]
) -> Column:
    """Parse like :func:`parse_regular`, but losslessly only if no value is ambiguous.

    Tags only the values of ``number_keys`` instead of scanning every string and number. A tag
    inserted inside a string makes the parser reject the document. Decode the resulting strings
    with :func:`scalar_text`.
    """
    number_pattern = rf'(?!{_NONZERO_INTEGER})({_NUMBER})(?=\s*+[,}}])|"({_NUMBER})"'
    # Java's regex engine skips ahead to a literal prefix, so use a separate pattern per key.
    for name in number_keys:
        pattern = rf'"{re.escape(name)}"(\s*+:\s*+)(?:{number_pattern})'
        text = regexp_replace(text, pattern, f'"{name}"$1"{_TAG}$2$3"')
    return _parse_member(_wrap_with_end_marker(text, f'"{_TAG}0.0"'), key, data_type)


def is_ambiguous(text: Column) -> Column:
    """Check whether a :func:`parse_scalars` string may be a reformatted number, array or object."""
    return text.rlike(
        rf'^(?:[\[{{]|(?!{_NONZERO_INTEGER}){_NUMBER}\z|"?-?Infinity"?\z)'
    )


def scalar_text(text: Column) -> Column:
    """Strip the tag from a :func:`parse_scalars` string, restoring the original number."""
    return when(text.startswith(_TAG), substr(text, lit(len(_TAG) + 1))).otherwise(text)


def _wrap_with_end_marker(text: Column, marker_value: str) -> Column:
    """Wrap the input so the parser finds the end marker only after exactly one JSON value."""
    suffix = f',{{"{_END_MARKER}":{marker_value}}}]}}'
    return concat(lit(f'{{"{_WRAPPER_KEY}":['), text, lit(suffix))


def _parse_member(tagged: Column, key: str, data_type: str) -> Column:
    parsed = from_json(
        tagged,
        f"`{_WRAPPER_KEY}` array<struct<{key}:{data_type},`{_END_MARKER}`:string>>, misfit string",
        {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def extract_field(wrapper: Column) -> Column:
        document, end_marker = (get(wrapper[_WRAPPER_KEY], index) for index in (0, 1))
        return when(
            wrapper["misfit"].isNull() & (end_marker[_END_MARKER] == f"{_TAG}0.0"),
            document[key],
        )

    return bind(parsed, extract_field)


def _tag_numbers(text: Column) -> Column:
    return regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_TAG}$2"')


def _tag_depths(text: Column) -> Column:
    def depth_delta(chunk: Column) -> Column:
        return when(right(chunk, lit(1)).isin("[", "{"), 1).otherwise(-1)

    def rewrite_chunk(chunk: Column, depth_after: Column) -> Column:
        escaped = translate(chunk, _ESCAPED + "\t\n\r", _STAND_INS)
        return (
            when(
                (depth_after == _MAX_DEPTH) & (depth_delta(chunk) < 0),
                concat(escaped, lit('"')),
            )
            .when(depth_after <= _MAX_DEPTH, chunk)
            .when(depth_after - depth_delta(chunk) > _MAX_DEPTH, escaped)
            .otherwise(regexp_replace(chunk, r"(.)\z", f'"{_TAG}$1'))
        )

    def rewrite_chunks(chunks: Column) -> Column:
        return zip_with(
            chunks, prefix_sums(transform(chunks, depth_delta)), rewrite_chunk
        )

    return array_join(
        bind(regexp_extract_all(text, lit(_UP_TO_BRACKET), 0), rewrite_chunks), ""
    )
