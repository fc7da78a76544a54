"""JSON Schema validation as column expressions over Spark's variant type."""

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    format_string,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    when,
)

Schema = Mapping[str, Any]

# Regexes that match the canonical JSON serialisation of each type.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "integer": r"^-?\d+(\.0)?$",
    "number": r"^-?\d",
    "boolean": "^(true|false)$",
    "null": "^null$",
}
_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def error_if(condition: Column, message: Column | str) -> Column:
    """Return an array containing ``message`` if ``condition`` is true, and an empty array otherwise."""
    return when(condition, array(lit(message))).otherwise(array())


def find_violations(value: Column, schema: Schema, path: Column | str = "$") -> Column:
    """Return a variant's validation errors, such as ``$.items[2]: not of type integer``. A missing value has none.

    A schema with an unsupported keyword raises ``ValueError`` rather than being partially enforced.
    """
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    path, text = lit(path), to_json(value)
    number = when(text.rlike(_TYPE_PATTERNS["number"]), text.try_cast("double"))
    string = when(text.rlike(_TYPE_PATTERNS["string"]), value.try_cast("string"))
    failures = {}
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        failures[f"not of type {' or '.join(types)}"] = ~text.rlike(
            "|".join(_TYPE_PATTERNS[name] for name in types)
        )
    if "enum" in schema:
        options = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        failures["not an allowed value"] = ~text.isin(options)
    if "minimum" in schema:
        failures[f"below {schema['minimum']}"] = number < schema["minimum"]
    if "maximum" in schema:
        failures[f"above {schema['maximum']}"] = number > schema["maximum"]
    if "pattern" in schema:
        failures["does not match its pattern"] = ~string.rlike(schema["pattern"])
    errors = [
        error_if(condition, concat(path, lit(f": {message}")))
        for message, condition in failures.items()
    ]
    errors += _validate_items(value, schema, path) + _validate_properties(
        value, schema, path
    )
    return concat(array().cast("array<string>"), *errors)


def _validate_each(values: Column, validator: Callable[..., Column]) -> Column:
    return coalesce(flatten(transform(values, validator)), array())


def _validate_items(value: Column, schema: Schema, path: Column) -> list[Column]:
    def validate_item(element: Column, index: Column) -> Column:
        return find_violations(
            element, schema["items"], format_string("%s[%d]", path, index)
        )

    return (
        [_validate_each(value.try_cast("array<variant>"), validate_item)]
        if "items" in schema
        else []
    )


def _validate_properties(value: Column, schema: Schema, path: Column) -> list[Column]:
    def child_path(name: Column | str, suffix: str = "") -> Column:
        return concat(path, lit("."), lit(name), lit(suffix))

    fields = value.try_cast("map<string, variant>")
    declared = schema.get("properties", {})
    required = schema.get("required", ())
    errors = [
        error_if(~map_contains_key(fields, name), child_path(name, ": missing"))
        for name in required
    ]
    errors += [
        find_violations(fields[name], subschema, child_path(name))
        for name, subschema in declared.items()
    ]
    additional = schema.get("additionalProperties", True)
    undeclared = F.filter(map_keys(fields), lambda name: ~name.isin(list(declared)))
    if additional is False:
        errors.append(
            _validate_each(
                undeclared, lambda name: array(child_path(name, ": not declared"))
            )
        )
    elif additional is not True:
        errors.append(
            _validate_each(
                undeclared,
                lambda name: find_violations(
                    fields[name], additional, child_path(name)
                ),
            )
        )
    return errors
