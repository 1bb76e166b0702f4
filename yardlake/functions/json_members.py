"""Parse the top-level members of JSON objects whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardlake.functions.evaluation import let
from yardlake.functions.quoting import sql_name

JSON_TYPES = ("null", "integer", "fraction", "boolean", "text", "nested")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
# Randomized so that input cannot spoof the sentinel and close the wrapper array early.
_END_SENTINEL = f"end_{uuid4().hex[:16]}"

# The JSON value types that each Spark column type accepts.
_COMPATIBLE_TYPES = {
    "string": JSON_TYPES[1:],
    "boolean": ("boolean",),
    "int": ("integer",),
    "bigint": ("integer",),
    "double": ("integer", "fraction"),
}


def parse_fields(json_col: Column, field_types: Mapping[str, str]) -> Column:
    """Parse JSON into a struct with the given fields; null unless it is exactly one object.

    Spark treats a malformed string as a type mismatch, and for duplicate keys it keeps the last
    type-compatible value. Input with a member that populated no field is therefore reparsed: with
    no data fields, to check that it is well-formed, and if keys repeat, to resolve their last values.
    """
    fields_ddl = "".join(
        f"{sql_name(name)}:{dtype}," for name, dtype in field_types.items()
    )
    is_malformed = _parse_object(json_col, f"struct<{_END_SENTINEL}:string>").isNull()
    has_duplicate_keys = let(F.json_object_keys(json_col), _has_duplicates)
    last_value_types = F.map_from_entries(
        deduplicate_members(infer_member_types(json_col))
    )

    def validate_parsed(parsed: Column) -> Column:
        def nullify_type_mismatches(json_types: Column) -> Column:
            is_compatible = {
                name: json_types[name].isin(*_COMPATIBLE_TYPES[dtype])
                for name, dtype in field_types.items()
            }
            return F.struct(
                *(
                    F.when(is_compatible[name], parsed[name]).alias(name)
                    for name in field_types
                )
            )

        return (
            F.when(
                member_count_upper_bound(json_col)
                <= count_non_null_fields(parsed, field_types),
                parsed,
            )
            .when(is_malformed | parsed.isNull(), None)
            .when(has_duplicate_keys, let(last_value_types, nullify_type_mismatches))
            .otherwise(parsed)
        )

    with_sentinel = _parse_object(
        json_col, f"struct<{fields_ddl}{_END_SENTINEL}:string>"
    )
    return let(
        let(with_sentinel, lambda parsed: parsed.dropFields(_END_SENTINEL)),
        validate_parsed,
    )


def count_non_null_fields(parsed: Column, names: Collection[str]) -> Column:
    """Count non-null struct fields, summing as a balanced tree since there may be thousands."""
    names = list(names)
    if len(names) == 1:
        return parsed[names[0]].isNotNull().cast("int")
    return count_non_null_fields(parsed, names[::2]) + count_non_null_fields(
        parsed, names[1::2]
    )


def infer_member_types(json_col: Column) -> Column:
    """Return ``array<struct<name, kind>>`` in source order; null if the input is not an object."""
    return F.transform(
        F.map_entries(_parse_with_string_markers(json_col)),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1)).alias("name"),
            _infer_json_type(entry["value"]).alias("kind"),
        ),
    )


def parse_members(json_col: Column, excluded_names: Column) -> Column:
    """Return ``array<struct<name, json>>``; ``json`` is ``"name":value``, or null for a JSON null."""
    entries = F.map_entries(
        F.from_json(json_col, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    marked_values = F.map_values(_parse_with_string_markers(json_col))
    zipped = F.arrays_zip(entries.alias("entry"), marked_values.alias("marked"))

    def exclude_members(names: Column) -> Column:
        return F.filter(
            zipped, lambda item: ~F.array_contains(names, item["entry"]["key"])
        )

    def serialize_member(item: Column) -> Column:
        name = item["entry"]["key"]
        value = item["entry"]["value"]
        literal = F.when(
            item["marked"].startswith(_STRING_MARKER), _quote_json_string(value)
        ).otherwise(value)
        member = F.concat(_quote_json_string(name), F.lit(":"), literal)
        return F.struct(name.alias("name"), member.alias("json"))

    return F.transform(let(excluded_names, exclude_members), serialize_member)


def member_count_upper_bound(json_col: Column) -> Column:
    """Count colons to get an upper bound on the number of members without parsing."""
    return F.octet_length(json_col) - F.octet_length(F.replace(json_col, F.lit(":")))


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by name, keeping the last occurrence as JSON parsers do."""

    def keep_last(items: Column) -> Column:
        last_occurrences = F.filter(
            items,
            lambda item, index: ~F.array_contains(
                F.slice(items["name"], index + 2, F.size(items)), item["name"]
            ),
        )
        return F.when(_has_duplicates(items["name"]), last_occurrences).otherwise(items)

    return let(members, keep_last)


def _has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def _parse_object(json_col: Column, ddl: str) -> Column:
    """Parse an object as ``ddl``, a struct or map type that can hold the sentinel; null if invalid.

    ``from_json`` alone ignores trailing content and returns the same all-null row for malformed
    input as for ``{}``. Parsing ``[<json>,<sentinel>]`` forces the parser to consume all input and
    fail as a whole, while a type mismatch still nulls only the affected field.
    """
    wrapped = F.concat(F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed = F.from_json(wrapped, f"array<{ddl}>", _STRICT_JSON_OPTIONS)

    def unwrap_object(items: Column) -> Column:
        return F.when(F.get(items, 1)[_END_SENTINEL].isNotNull(), F.get(items, 0))

    return let(parsed, unwrap_object)


def _parse_with_string_markers(json_col: Column) -> Column:
    """Parse an object as a string map, prefixing strings to distinguish ``"7"`` from ``7``."""
    marked_json = F.regexp_replace(json_col, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    return _parse_object(marked_json, "map<string,string>")


def _infer_json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "text")
        .when(marked_value.startswith("{") | marked_value.startswith("["), "nested")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("fraction")
    )


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
