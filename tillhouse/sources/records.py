"""Parse raw JSON documents into records.

Documents that match the expected schema are parsed directly into string fields. The rest fall back
to variant parsing, which is slower but sets a mismatched field or array element to null without
affecting its siblings. Both paths produce the same records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    lit,
    map_keys,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tillhouse.functions.arithmetic import is_true
from tillhouse.functions.arrays import bind
from tillhouse.session import prepare_session
from tillhouse.sources.feeds import TEXT, Feed
from tillhouse.sources.json_text import (
    as_written,
    is_ambiguous,
    parse_wrapped,
    parse_regular,
    parse_scalars,
    regular_text,
    scalar_text,
    unwrap,
)

FILE_ORDER = ["source_file", "row_num", "position"]

_NUMERIC_TYPES = ("number", "whole", "money")
# Each per-key search copies the string. Above this many keys, tag all numbers in a single pass.
_MAX_SEARCHED_KEYS = 2


def with_document(documents: DataFrame, text: str = "raw_data") -> DataFrame:
    """Parse ``text`` into a ``document`` variant column; null unless all of it is valid JSON.

    Extract strings with this module's helpers, which restore the original number formatting.
    """
    return _with_wrapped_document(documents, text).withColumn(
        "document", unwrap(col("document"))
    )


def root_array(feed: Feed) -> Column:
    """Extract the records from ``document``; null if there is no array under the feed's key."""
    return try_variant_get("document", f"$.{feed.table}", "array<variant>")


def record_count(feed: Feed) -> Column:
    """Count the records in the ``document`` column; null if there is no root array."""
    return array_size(root_array(feed))


def read_records(
    documents: DataFrame, feed: Feed, fields: Collection[str] | None = None
) -> DataFrame:
    """Return one row per record: the document's columns, a 1-based ``position`` and ``record``.

    ``record`` is a struct of the feed's declared fields as strings, optionally limited to the paths
    and top-level keys in ``fields``. It is null if the element is not an object. Already parsed
    input is returned unchanged, so callers can parse a feed once for several models.
    """
    if "record" in documents.columns and "raw_data" not in documents.columns:
        return documents
    selected = feed.fields if fields is None else fields
    paths = tuple(
        path for path in feed.fields if path in selected or _top_key(path) in selected
    )
    return _explode_root(documents, _text_records(feed, paths), "record")


def with_unread_fields(
    records: DataFrame, feed: Feed, parsed_paths: Collection[str]
) -> DataFrame:
    """Pad records containing only ``parsed_paths`` to the feed's full schema with nulls."""
    paths = [path for path in feed.fields if path in parsed_paths]
    return records.withColumn(
        "record", _pad_missing_fields(col("record"), paths, list(feed.fields))
    )


def read_payloads(documents: DataFrame, feed: Feed) -> DataFrame:
    """Like :func:`read_records`, but keep each full element in a ``payload`` variant column."""
    return _explode_root(documents, _wrapped_root_array(feed, "variant"), "payload")


def payload_text(path: str, payload: Column | str = "payload") -> Column:
    """Extract a variant field as a string; null if the path does not exist."""
    return as_written(try_variant_get(payload, f"$.{path}", "string"))


def payload_json(payload: Column | str = "payload") -> Column:
    """Serialize a variant, or a map of variants, to compact JSON."""
    return as_written(to_json(payload))


def field_count(payload: Column | str) -> Column:
    """Count the keys in a variant; null if it is not an object."""
    return array_size(map_keys(try_variant_get(payload, "$", "map<string,variant>")))


def _with_wrapped_document(documents: DataFrame, text: str = "raw_data") -> DataFrame:
    prepare_session(documents.sparkSession)
    return documents.withColumn("document", _parsed(text))


def _wrapped_root_array(feed: Feed, element_type: str) -> Column:
    """Extract the root array directly from the wrapper to avoid copying the whole document."""
    return unwrap(col("document"), f".{feed.table}", f"array<{element_type}>")


def _explode_root(documents: DataFrame, elements: Column, name: str) -> DataFrame:
    lineage_columns = [column for column in documents.columns if column != "raw_data"]
    return (
        _with_wrapped_document(documents)
        .select(*lineage_columns, posexplode(elements).alias("position", name))
        .withColumn("position", col("position") + 1)
    )


@cache
def _parsed(text: str) -> Column:
    return parse_wrapped(col(text))


@cache
def _text_records(feed: Feed, paths: tuple[str, ...]) -> Column:
    """Parse records with the fastest suitable parser, falling back to variant parsing.

    Free text rules out the scalar parser: it may arrive as an object, whereas IDs, numbers and
    dates rarely do.
    """
    has_free_text = any(feed.fields[path] is TEXT for path in paths)
    use_scalar_parser = (
        not has_free_text and len(_number_keys(feed, paths)) <= _MAX_SEARCHED_KEYS
    )
    fast_parser = _scalar_records if use_scalar_parser else _regular_records
    return coalesce(fast_parser(feed, paths), _variant_records(feed, paths))


def _number_keys(feed: Feed, paths: Sequence[str]) -> list[str]:
    numeric_paths = (path for path in paths if feed.fields[path].name in _NUMERIC_TYPES)
    return sorted({path.rpartition(".")[2] for path in numeric_paths})


def _scalar_records(feed: Feed, paths: Sequence[str]) -> Column:
    def restore_if_unambiguous(records: Column) -> Column:
        has_ambiguous_value = is_true(
            exists(records, lambda record: _has_ambiguous_text(record, paths))
        )
        restored = transform(
            records, lambda record: _restore_text(record, paths, scalar_text)
        )
        return when(~has_ambiguous_value, restored)

    data_type = f"array<{_string_struct_type(paths)}>"
    parsed = parse_scalars(
        col("raw_data"), feed.table, data_type, _number_keys(feed, paths)
    )
    return bind(parsed, restore_if_unambiguous)


def _regular_records(feed: Feed, paths: Sequence[str]) -> Column:
    records = parse_regular(
        col("raw_data"), feed.table, f"array<{_string_struct_type(paths)}>"
    )
    return transform(records, lambda record: _restore_text(record, paths, regular_text))


def _variant_records(feed: Feed, paths: Sequence[str]) -> Column:
    path_and_type = f".{feed.table}", f"array<{_string_struct_type(paths)}>"
    records = bind(_parsed("raw_data"), lambda wrapped: unwrap(wrapped, *path_and_type))
    return transform(records, lambda record: _restore_text(record, paths, as_written))


def _restore_text(
    value: Column, paths: Sequence[str], text: Callable[[Column], Column]
) -> Column:
    """Apply the decoder ``text`` to a string, or recursively to the given paths of a struct."""
    if not paths:
        return text(value)

    def restore_field(key: str, subpaths: Sequence[str]) -> Column:
        if key.endswith("[]"):
            return transform(
                value[_top_key(key)], lambda item: _restore_text(item, subpaths, text)
            )
        return _restore_text(value[key], subpaths, text)

    fields = [
        restore_field(key, subpaths).alias(_top_key(key))
        for key, subpaths in _group_paths_by_top_key(paths).items()
    ]
    return when(value.isNotNull(), struct(*fields))


def _has_ambiguous_text(value: Column, paths: Sequence[str]) -> Column:
    if not paths:
        return is_ambiguous(value)

    def is_field_ambiguous(key: str, subpaths: Sequence[str]) -> Column:
        if key.endswith("[]"):
            return exists(
                value[_top_key(key)], lambda item: _has_ambiguous_text(item, subpaths)
            )
        return _has_ambiguous_text(value[key], subpaths)

    return reduce(
        or_,
        (
            is_field_ambiguous(key, subpaths)
            for key, subpaths in _group_paths_by_top_key(paths).items()
        ),
    )


def _pad_missing_fields(
    value: Column, paths: list[str], all_paths: list[str], is_array: bool = False
) -> Column:
    """Pad a struct, or an array of flat structs, from ``paths`` to ``all_paths`` with nulls."""
    if paths == all_paths:
        return value
    present_fields = _group_paths_by_top_key(paths)
    all_fields = _group_paths_by_top_key(all_paths)
    struct_type = _string_struct_type(all_paths)
    if is_array:
        # Unlike transform, arrays_zip keeps downstream operators in whole-stage codegen.
        arrays = (
            value[key] if key in present_fields else array() for key in all_fields
        )
        return arrays_zip(*arrays).cast(f"array<{struct_type}>")
    null_struct = lit(None).cast(struct_type)

    def pad_field(key: str, subpaths: list[str]) -> Column:
        if key not in present_fields:
            return null_struct[_top_key(key)]
        return _pad_missing_fields(
            value[_top_key(key)], present_fields[key], subpaths, key.endswith("[]")
        )

    return struct(
        *(
            pad_field(key, subpaths).alias(_top_key(key))
            for key, subpaths in all_fields.items()
        )
    )


def _top_key(path: str) -> str:
    return path.partition(".")[0].removesuffix("[]")


def _group_paths_by_top_key(paths: Iterable[str]) -> dict[str, list[str]]:
    """Map each top-level key to the subpaths nested under it."""
    subpaths_by_key = defaultdict(list)
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key[key] += [subpath] if subpath else []
    return subpaths_by_key


def _string_struct_type(paths: Iterable[str]) -> str:
    """Build the DDL struct type for the given paths, with every leaf field as a string."""
    fields = []
    for key, subpaths in _group_paths_by_top_key(paths).items():
        data_type = _string_struct_type(subpaths) if subpaths else "string"
        is_array = key.endswith("[]")
        fields.append(
            f"{_top_key(key)}:array<{data_type}>" if is_array else f"{key}:{data_type}"
        )
    return f"struct<{','.join(fields)}>"
