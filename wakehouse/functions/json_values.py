"""Strict JSON parsing and typed access to parsed values.

Values are stored as VARIANT, which preserves each value's JSON type. A field with an unexpected type therefore does
not affect other fields, and quoted numbers are distinguishable from numbers. Accessors take a SQL expression for a
VARIANT value, such as "fields.lat", and return null instead of raising an error.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.operators.evaluation import with_columns_no_pushdown

# Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array and
# followed by this sentinel: the text is exactly one complete value only if the sentinel is the second element.
_END_MARKER = "end_7f3a9c1e"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Spark serializes values recursively. At its default limit of 1,000 levels, a stack overflow kills the executor.
    "maxNestingDepth": "256",
    # By default, a number over 1,000 digits fails the whole document. Keep a limit, as long numbers parse slowly.
    "maxNumLen": "100000",
}

# Patterns for escaped UTF-16 high and low surrogates, and for an unpaired surrogate.
_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = f"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"

# Maps the prefix of a parsed value's SQL type name to its JSON type.
_JSON_TYPES = {
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def with_json_value(rows: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null unless the text is exactly one complete JSON value."""
    parsed = rows.withColumn(
        output_col,
        _parse_with_end_marker(F.col(json_col), f'"{_END_MARKER}"', "variant"),
    )
    return with_columns_no_pushdown(
        parsed,
        {
            output_col: F.when(
                as_text(f"get({output_col}, 1)") == _END_MARKER, F.get(output_col, 0)
            )
        },
    )


def with_json_fields(
    rows: DataFrame, json_col: str, names: Iterable[str], output_col: str
) -> DataFrame:
    """Parse the named fields into a struct in `output_col`, like `members` but faster, as other fields are skipped."""
    parsed = _parse_with_end_marker(
        F.col(json_col),
        f'{{"{_END_MARKER}": 1}}',
        _variant_struct_ddl([*names, _END_MARKER]),
    )
    is_complete = F.expr(f"get({output_col}, 1).{_END_MARKER} IS NOT NULL")
    return with_columns_no_pushdown(
        rows.withColumn(output_col, parsed),
        {output_col: F.when(is_complete, F.get(output_col, 0))},
    )


def parse_elements(rows: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Replace a JSON column with an array of its elements. A single object yields one element and blank text none.

    The result is null unless the text is blank or exactly one complete array or object. Each element is a
    separate VARIANT, so Spark's VARIANT size limit applies per record rather than per file.
    """
    rows = rows.withColumn(
        "opener", F.substring(F.ltrim(json_col, F.lit(whitespace)), 1, 1)
    )
    as_array = F.expr(
        f"CASE opener WHEN '[' THEN {json_col} WHEN '{{' THEN '[' || {json_col} || ']' WHEN '' THEN '[]' END"
    )
    rows = rows.withColumn(
        output_col,
        _parse_with_end_marker(as_array, f'["{_END_MARKER}"]', "array<variant>"),
    )
    is_complete = as_text(f"get(get({output_col}, 1), 0)") == _END_MARKER
    is_single_value = F.expr(f"opener = '[' OR size(get({output_col}, 0)) <= 1")
    return rows.withColumn(
        output_col, F.when(is_complete & is_single_value, F.get(output_col, 0))
    ).drop(json_col, "opener")


def member(value: str, name: str, sql_type: str = "variant") -> str:
    """Build a SQL expression, for use with an accessor, that extracts an object field or null if it is missing."""
    return f"try_variant_get({value}, '$[\"{name}\"]', '{sql_type}')"


def member_text(value: str, name: str) -> Column:
    """Extract an object field as text, combining `member` and `as_text` in one step."""
    return F.expr(member(value, name, "string"))


def members(value: str, names: Iterable[str]) -> Column:
    """Return a struct of the named fields, each null if missing, or null if the value is not an object."""
    return _convert(value, _variant_struct_ddl(names))


def object_as_map(value: str) -> Column:
    """Return a map of all fields, or null if the value is not an object."""
    return _convert(value, "map<string, variant>")


def is_present(value: str) -> Column:
    """Check that the value is neither missing nor JSON null."""
    return F.expr(f"{value} IS NOT NULL AND NOT is_variant_null({value})")


def json_type(value: str) -> Column:
    """Return the value's JSON type: 'number', 'string', 'boolean', 'null', 'array' or 'object'."""
    map_entries = ", ".join(
        f"'{sql_type}', '{name}'" for sql_type, name in _JSON_TYPES.items()
    )
    return F.expr(f"map({map_entries})[{_sql_type(value)}]")


def as_text(value: str) -> Column:
    """Return strings unchanged, JSON null as null, and any other value as JSON text."""
    return _convert(value, "string")


def as_string(value: str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _convert(value, "string", only_from=["STR"])


def as_integer(value: str) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _convert(value, "bigint", only_from=["BIG"])


def as_number(value: str) -> Column:
    """Return a JSON number as a double, otherwise null. Quoted numbers keep their quotes and fail the cast."""
    # Casting via JSON text is twice as fast as checking the type with `schema_of_variant`.
    return F.expr(
        f"IF(is_variant_null({value}), NULL, TRY_CAST(to_json({value}) AS DOUBLE))"
    )


def _parse_with_end_marker(text: Column, marker: str, sql_type: str) -> Column:
    wrapped = F.concat(F.lit("["), _replace_lone_surrogates(text), F.lit(f",{marker}]"))
    return F.from_json(wrapped, f"array<{sql_type}>", _STRICT_JSON_OPTIONS)


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogates with `?`. Spark does so only after comparing field names, and fails on collisions."""
    normalized = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c"))
    return F.when(
        text.contains(r"\u"), F.regexp_replace(normalized, _LONE_SURROGATE_PATTERN, "?")
    ).otherwise(text)


def _variant_struct_ddl(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: variant' for name in names)}>"


def _convert(value: str, target_type: str, only_from: Iterable[str] = ()) -> Column:
    converted = f"try_variant_get({value}, '$', '{target_type}')"
    source_types = ", ".join(f"'{name}'" for name in only_from)
    return F.expr(
        f"CASE WHEN {_sql_type(value)} IN ({source_types}) THEN {converted} END"
        if source_types
        else converted
    )


def _sql_type(value: str) -> str:
    return f"left(schema_of_variant({value}), 3)"
