"""Reference SQL implementations of the jobs, used to validate their output with DuckDB.

Each package has a ``sql`` directory with one query per file. Queries reference each other by file
name and parse raw fields with placeholders such as ``{{money rec ->> 'budget'}}``. The SQL
expresses the business rules as directly as possible, ignoring scalability, so that it shares no
optimizations with the Spark code.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIMESTAMP_PATTERN = r"'^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?)(Z|[+-]\d\d:\d\d)?$'"
_WORD_PATTERN = r"""'[^\t-\r -&(-/:-<>-@[-_{-~]+|(?s:.)'"""


def _build_decimal_cast(sql_type: str) -> str:
    return f"try_cast(if(regexp_full_match(trim(%s, ' '), {_NUMBER_PATTERN}), %s, NULL) AS {sql_type})"


# SQL template for each placeholder; %s is replaced with its argument.
FIELD_SQL_TEMPLATES = {
    "trimmed": "trim(%s, ' ')",
    "id": "nullif(trim(%s, ' '), '')",
    "upper": "upper(trim(%s, ' '))",
    "capitals": f"if(%s = '', '', array_to_string(list_transform("
    f"regexp_extract_all(lower(%s), {_WORD_PATTERN}), lambda w: upper(w[1]) || w[2:]), ''))",
    "title": "{{capitals trim(%s, ' ')}}",
    "pascal": "regexp_replace({{title %s}}, '[^A-Za-z0-9]', '', 'g')",
    "number": _build_decimal_cast("DECIMAL(18, 2)"),
    "ratio": _build_decimal_cast("DECIMAL(18, 4)"),
    "rate": _build_decimal_cast("DECIMAL(18, 6)"),
    "weight": _build_decimal_cast("DECIMAL(10, 2)"),
    "whole": f"try_cast({_build_decimal_cast('DECIMAL(38, 0)')} AS BIGINT)",
    "money": "{{number regexp_replace(%s, '[$,]', '', 'g')}}",
    "time": f"try_cast(regexp_extract(trim(%s, ' '), {_TIMESTAMP_PATTERN}, 1) AS TIMESTAMP)",
    "date": "CAST({{time %s}} AS DATE)",
    "file_date": r"{{date regexp_extract(%s, '\d{4}-\d\d-\d\d')}}",
    "flag": "coalesce(lower(trim(%s, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1'), false)",
    "email": "nullif(regexp_extract(lower(trim(%s, ' ')), "
    "'^[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}$'), '')",
    "postal": "nullif(regexp_extract(trim(%s, ' '), '^[0-9]{5}(-[0-9]{4})?$'), '')",
    "phone": r"regexp_replace(nullif(regexp_extract(regexp_replace(%s, '\D', '', 'g'), "
    r"'^1?(\d{10})$', 1), ''), '(...)(...)(....)', '(\1) \2-\3')",
    "sorted_text": "(json_normalize(%s) ->> '$')",
    "key_part": "coalesce(CAST(%s AS VARCHAR), '_dbt_utils_surrogate_key_null_')",
}

# Matches {{template argument}} or {{template[marks] argument}} with no nested placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    r"\{\{(\w+)(?:\[(\S+)\])? ((?:(?!\{\{).)*?)\}\}", re.DOTALL
)
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
# Matches a query limited to files landed before a date: "FROM silver_orders BEFORE '2024-06-01'".
_HISTORICAL_RELATION_PATTERN = re.compile(r"\b(\w+) BEFORE ('[\d-]+')")


def read_queries(directory: Path) -> dict[str, str]:
    """Recursively load the ``.sql`` files under a directory, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8") for path in sorted(directory.rglob("*.sql"))
    }


@cache
def library_queries() -> dict[str, str]:
    return read_queries(Path(__file__).parent)


def standalone_sql(
    name: str, extra: Mapping[str, str] | None = None, landed_before: str | None = None
) -> str:
    """Compile a named query and its dependencies into one statement over the seven landing tables.

    ``extra`` adds or overrides queries. ``landed_before`` is a quoted cutoff date for the input.
    """
    queries = {**library_queries(), **(extra or {})}
    if landed_before:
        base_sql = queries["deliveries"]
        queries["deliveries"] = (
            f"FROM ({base_sql}) WHERE file_last_modified < {landed_before}"
        )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _RELATION_PATTERN.findall(
            _HISTORICAL_RELATION_PATTERN.sub("()", queries[cte_name])
        ):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _HISTORICAL_RELATION_PATTERN.sub(
            lambda match: f"({standalone_sql(match[1], landed_before=match[2])})",
            _expand_placeholders(queries[cte_name]),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_placeholders(sql: str) -> str:
    while _PLACEHOLDER_PATTERN.search(sql):
        sql = _PLACEHOLDER_PATTERN.sub(
            lambda match: _render_field_sql(*match.groups()), sql
        )
    return sql


def _render_field_sql(template_name: str, marks: str | None, expr: str) -> str:
    if not marks:
        return FIELD_SQL_TEMPLATES[template_name].replace("%s", f"({expr})")
    allowed_chars = marks.replace("'", "''")
    cleaned_expr = (
        f"regexp_replace(trim({expr}, ' '), '[^A-Za-z0-9 {allowed_chars}]', '', 'g')"
    )
    return _render_field_sql(
        "capitals" if template_name == "title" else template_name, None, cleaned_expr
    )
