"""Extract typed fields from potentially malformed JSON.

These expressions never raise: an invalid value becomes null without affecting other fields. A
well-formed payload is parsed once; only the rare rows that need it are parsed again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    from_json,
    is_valid_utf8,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    rint,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.schemas import TIMESTAMP, MONEY, STRING

_CORRUPT_RECORD_COLUMN = "_complaint"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Timestamps are serialized as strings. Money is parsed as a double first, because Spark's decimal
# parser would also accept quoted numbers.
_WIRE_TYPES = {TIMESTAMP: STRING, MONEY: DoubleType()}

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONED_DATETIME_PATTERN = _DATETIME_PATTERN + r"(Z|[+-]\d\d(:?\d\d)?)\z"
_NAIVE_DATETIME_PATTERN = _DATETIME_PATTERN + r"\z"

# Skip string literals and other non-numeric characters. The marker is a Unicode noncharacter.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_NUMBER_MARKER = "\ufdd0"
_MARKED_NUMBER_PATTERN = rf'"?{_NUMBER_MARKER}([\d.eE+-]+){_NUMBER_MARKER}"?'

_DOUBLE_EXACT_CENTS_LIMIT = 1e12
_MONEY_OVERFLOW_THRESHOLD = 1e17


def parse_document(text: Column, schema: StructType) -> Column:
    """Parse `text` into a loosely typed struct for `is_json_object` and `extract_typed_field`."""
    wire_fields = [
        StructField(f.name, _WIRE_TYPES.get(f.dataType, f.dataType)) for f in schema
    ]
    return from_json(
        text,
        StructType([*wire_fields, StructField(_CORRUPT_RECORD_COLUMN, STRING)]),
        _STRICT_JSON_OPTIONS,
    )


def is_json_object(document: Column, text: Column) -> Column:
    """Return whether `text` is exactly one complete JSON object; never null.

    Spark populates the corrupt record column both for malformed JSON and for a type mismatch in a
    single field. Reparsing the payload as a string map distinguishes the two cases.
    """
    is_parseable = parse_string_map(text).isNotNull()
    is_single_value = document.isNotNull() & _has_no_trailing_content(text)
    return is_single_value & (document[_CORRUPT_RECORD_COLUMN].isNull() | is_parseable)


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parser ignores the rest.

    There is no trailing content if the first closing brace is the last character. Otherwise the
    text is wrapped in an array, which parses to the expected length only for a single value.
    """
    is_flat = octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
    return is_flat | json_array_length(concat(lit("["), text, lit(",0]"))).eqNullSafe(2)


def extract_exact_fields(document: Column, text: Column, schema: StructType) -> Column:
    """Return a map of all fields with numbers marked, or null if no string field may hold a float.

    The parser converts such numbers to doubles. Quoting them preserves the original digits.
    """
    string_values = concat_ws(
        " ", *(document[field.name] for field in schema if field.dataType == STRING)
    )
    quoted_json = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return when(
        string_values.contains(".") | string_values.contains("Infinity"),
        parse_string_map(quoted_json),
    )


def extract_typed_field(
    document: Column, text: Column, exact_fields: Column, field: StructField
) -> Column:
    """Extract a field as its declared type. `exact_fields` comes from `extract_exact_fields`."""
    value = document[field.name]
    if field.dataType == TIMESTAMP:
        return parse_iso_timestamp(value)
    if field.dataType == MONEY:
        return _parse_money(
            value,
            from_json(text, StructType([field]), _STRICT_JSON_OPTIONS)[field.name],
        )
    if field.dataType == STRING:
        return coalesce(
            regexp_replace(exact_fields[field.name], _MARKED_NUMBER_PATTERN, "$1"),
            value,
        )
    return value


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    return (
        when(text.rlike(_ZONED_DATETIME_PATTERN), text)
        .when(with_seconds.rlike(_ZONED_DATETIME_PATTERN), with_seconds)
        .when(
            with_seconds.rlike(_NAIVE_DATETIME_PATTERN), concat(with_seconds, lit("Z"))
        )
        .try_cast(TIMESTAMP)
    )


def _parse_money(double_value: Column, decimal_value: Column) -> Column:
    """Cast the double if it safely represents whole cents; otherwise use the parsed decimal."""
    magnitude = F.abs(double_value)
    is_exact_cents = (magnitude < _DOUBLE_EXACT_CENTS_LIMIT) & (
        rint(double_value * 100) / 100 == double_value
    )
    return when(is_exact_cents, double_value.try_cast(MONEY)).when(
        magnitude < _MONEY_OVERFLOW_THRESHOLD, decimal_value
    )


def parse_string_map(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, regardless of their types."""
    return from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)


def parse_variant_map(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a variant map; return null for other input."""
    is_single_value = is_valid_utf8(text) & _has_no_trailing_content(text)
    return when(
        is_single_value, from_json(text, "map<string,variant>", _STRICT_JSON_OPTIONS)
    )


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = schema_of_variant(variant)
    return (
        when(spark_type == "STRING", "string")
        .when(variant.isNull() | (spark_type == "VOID"), "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
