"""Strict JSON parsing, either of selected fields into a struct or of a whole value into a variant.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array with its checksum, and is accepted only if the second parsed element matches
that checksum. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import ColumnOrName, to_column, evaluate_once
from meterflow.schemas import Schema, to_ddl
from meterflow.session import set_defaults

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# Matches an unpaired UTF-16 surrogate escape and captures the preceding text.
_LONE_SURROGATE_PATTERN = (
    r"(?is)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\ud[0-9a-f]{3}"
)

# Matches a number that may not fit in either a decimal or a double.
_OVERSIZED_NUMBER_PATTERN = rf"[:,\[]{_WHITESPACE_PATTERN}-?(?:[\d.]{{39}}|[\d.]{{19,}}+[eE]|[\d.]++[eE][+-]?\d{{3}})"
# Captures a number outside string literals, along with the preceding text.
_UNQUOTED_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_fields(
    df: DataFrame, output_col: str, text: ColumnOrName, schema: Schema
) -> DataFrame:
    """Parse the top-level fields in ``schema`` into a struct column, skipping all other fields.

    A string field accepts any value; non-string values are returned as JSON text. The struct is
    null if the input is not exactly one JSON object, or if a non-string field has a type mismatch.
    """
    element_type = f"struct<{to_ddl({**schema, '_seal': 'string'})}>"
    wrapped = _wrap_with_checksum('{"pair":[', ',{"_seal":', "}]}")
    parsed = F.from_json(
        wrapped, f"pair array<{element_type}>, fault string", _STRICT_JSON_OPTIONS
    )
    pair = F.col(output_col)["pair"]
    is_valid = F.col(output_col)["fault"].isNull() & (
        F.get(pair, 1)["_seal"] == F.col("_seal")
    )
    return _parse_with_checksum(
        df, output_col, text, parsed, F.when(is_valid, F.get(pair, 0))
    )


def with_json(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse the text into a variant column, which is null unless it is exactly one JSON value."""
    return _with_variant(df, output_col, text, F.lit(True))


def with_json_object(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Like ``with_json``, but null unless the value is an object."""
    return _with_variant(df, output_col, text, starts_with_bracket("_text", "{"))


def is_lossy_to_parse(text: ColumnOrName) -> Column:
    """Check whether parsing this JSON text as a variant could lose information."""
    text = to_column(text)
    return text.rlike(_OVERSIZED_NUMBER_PATTERN) | (
        text.contains("\\u") & text.rlike(_LONE_SURROGATE_PATTERN)
    )


def extract_number_literal(text: ColumnOrName, field_name: str) -> Column:
    """Return the original literal of a top-level numeric field, which parsing would normalize."""
    quoted = F.regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return F.from_json(quoted, to_ddl({field_name: "string"}))[field_name]


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    """Check whether the text starts with ``bracket``, ignoring leading JSON whitespace."""
    return to_column(text).rlike(rf"\A{_WHITESPACE_PATTERN}\{bracket}")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only JSON whitespace."""
    return to_column(text).isNull() | to_column(text).rlike(
        rf"\A{_WHITESPACE_PATTERN}\z"
    )


def get_field(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a dotted, case-sensitive path, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def fields(value: ColumnOrName) -> Column:
    """Return the fields of a JSON object as a map, or null for any other value."""
    return to_column(value).try_cast("map<string, variant>")


def update_fields(
    field_map: Column, drop: tuple[str, ...] = (), **updates: Column
) -> Column:
    """Remove the ``drop`` keys from a field map and upsert the variants in ``updates``."""
    unchanged_fields = F.map_filter(
        field_map, lambda name, _: ~name.isin(*drop, *updates)
    )
    pairs = [part for name, value in updates.items() for part in (F.lit(name), value)]
    return F.map_concat(unchanged_fields, F.create_map(*pairs))


def json_type(value: ColumnOrName) -> Column:
    """Return the type name (string, number, boolean, null, object or array), or null if missing."""
    type_names = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    type_by_prefix = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return type_by_prefix[F.substring(F.schema_of_variant(value), 1, 3)]


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit JSON number without fraction or exponent, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, else null."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def _with_variant(
    df: DataFrame, output_col: str, text: ColumnOrName, should_parse: Column
) -> DataFrame:
    # Replace lone surrogates first: Spark reads them as "?" and fails if variant keys then collide.
    text = to_column(text)
    sanitized = F.when(
        text.contains("\\u"), F.regexp_replace(text, _LONE_SURROGATE_PATTERN, "$1?")
    )
    parsed = F.when(should_parse, F.try_parse_json(_wrap_with_checksum("[", ",", "]")))
    is_valid = F.try_variant_get(output_col, "$[1]", "string") == F.col("_seal")
    value = F.when(is_valid, F.try_variant_get(output_col, "$[0]", "variant"))
    return _parse_with_checksum(
        df, output_col, sanitized.otherwise(text), parsed, value
    )


def _wrap_with_checksum(prefix: str, separator: str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), "_text", F.lit(separator), "_seal", F.lit(suffix))


def _parse_with_checksum(
    df: DataFrame, output_col: str, text: ColumnOrName, parsed: Column, value: Column
) -> DataFrame:
    set_defaults(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    return (
        df.withColumn("_text", to_column(text))
        .withColumn("_seal", F.xxhash64("_text").cast("string"))
        .withColumn(output_col, parsed)
        .withColumn(output_col, evaluate_once(value))
        .drop("_text", "_seal")
    )
