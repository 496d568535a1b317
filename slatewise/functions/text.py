"""Strict parsing of strings as numbers, timestamps and JSON. Spark's built-in casts are far more permissive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampNTZType

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

JSON_VALUE_TYPES = ("null", "number", "text", "boolean", "nested")

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return F.col(quoted(name))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_datetime(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp, returning null if it is invalid."""
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null on failure. Integral types accept ``12.0`` but not ``12.5``."""
    if isinstance(data_type, IntegralType):
        return F.regexp_extract(text, r"\A([+-]?[0-9]+)(\.0*)?\z", 1).try_cast(
            data_type
        )
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_datetime(text)
    return text.try_cast(data_type)


def infer_common_type(text: Column) -> Column:
    """Aggregate a string column into its inferred type, or null if it has no non-null values.

    The result is the first of datetime, integer, float and string that matches every non-null value.
    """
    return (
        F.when(F.count(text) == 0, None)
        .when(F.count(parse_datetime(text)) == F.count(text), "datetime")
        .when(F.bool_and(text.rlike(INTEGER_PATTERN)), "integer")
        .when(F.bool_and(text.rlike(DECIMAL_PATTERN)), "float")
        .otherwise("string")
    )


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse standard JSON against a schema. A field with a type mismatch becomes null without affecting the others."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_complete(text: Column) -> Column:
    """Return whether the text is a single JSON value with no truncation or trailing content.

    Non-standard quoting is not rejected. Spark's JSON parsers stop after the first value, so the text is parsed as
    the first element of a two-element array.
    """
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one value in standard JSON."""
    sentinel = parse_strict_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}')), "closed boolean"
    )["closed"]
    return is_complete(text) & sentinel.isNotNull()


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Return whether JSON text starts with ``bracket``: ``[`` for an array or ``{`` for an object."""
    return text.rlike(rf"\A\s*\{bracket}")


def tag_json_scalars(text: Column) -> Column:
    """Tag the scalars in valid JSON, rewriting strings as ``":<string>"`` and numbers as ``"<number>:"``.

    When reading values as strings, Spark's parser strips quotes and reformats numbers, and its variant parser rejects
    duplicate keys. Tagging preserves each value's type and formatting, and ``unshield_json`` restores the original.
    """
    return F.regexp_replace(
        text, rf'"({_STRING_CONTENT_PATTERN})"|(-?[0-9][0-9.eE+-]*+)', '"$2:$1"'
    )


def unshield_json(value: Column) -> Column:
    """Restore the original JSON of a value read as a string from the output of ``tag_json_scalars``."""
    untagged_json = F.regexp_replace(
        value, rf'("):({_STRING_CONTENT_PATTERN}")|"([^":]++):"', "$1$2$3"
    )
    quoted_string = F.to_json(F.substr(value, F.lit(2)).cast("variant"))
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(":"), quoted_string)
        .when(value.endswith(":"), F.rtrim(value, F.lit(":")))
        .otherwise(untagged_json)
    )


def get_tagged_json_type(value: Column) -> Column:
    """Return the type, one of ``JSON_VALUE_TYPES``, of a value read as a string from tagged JSON."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(":"), "text")
        .when(value.endswith(":"), "number")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("nested")
    )
