"""String normalization for names and labels. Nulls and empty strings are preserved."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    upper,
)

# List characters explicitly: Java matches them by table lookup, which is much faster than ranges.
_ALPHANUMERIC = string.ascii_letters + string.digits
# ASCII whitespace and punctuation delimit words, except for the apostrophe, '=' and '`'.
_WORD_DELIMITERS = re.escape(
    re.sub("['=`]", "", string.whitespace + string.punctuation)
)
_WORD_PATTERN = rf"(?!\z)[^{_WORD_DELIMITERS}]*+[{_WORD_DELIMITERS}]*+"

# Punctuation preserved when cleaning personal names and categorical labels.
NAME_PUNCTUATION = "'-"
LABEL_PUNCTUATION = "'&/-"


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def remove_special_chars(text: Column, marks: str) -> Column:
    """Remove everything but ASCII letters, digits, spaces and the given punctuation."""
    return regexp_replace(text, f"[^{_ALPHANUMERIC} {re.escape(marks)}]", "")


def title_case(text: Column, marks: str | None = None) -> Column:
    """Capitalise every word: ``o'NEL-varo`` becomes ``O'nel-Varo``.

    Unlike ``initcap``, this also treats punctuation as a word delimiter. If ``marks`` is given,
    other special characters are first removed with :func:`remove_special_chars`.
    """
    text = trim(text) if marks is None else remove_special_chars(trim(text), marks)
    words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    return array_join(transform(words, _capitalise), "")


def pascal_case(text: Column) -> Column:
    """Convert to PascalCase, keeping only alphanumerics: ``kids' toys`` becomes ``KidsToys``."""
    return regexp_replace(title_case(text), f"[^{_ALPHANUMERIC}]", "")


def upper_case(text: Column) -> Column:
    return upper(trim(text))


def concat_non_empty(separator: str, *cols: Column | str) -> Column:
    """Concatenate columns, skipping nulls and empty strings. The result is never null."""
    return array_join(array_remove(array(*cols), ""), separator)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    return trim(concat_non_empty(" ", first_name, last_name))


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), substr(word, lit(2)))
