"""Strict JSON parsing.

Spark's parsers accept single quotes, ``NaN`` and trailing content. These expressions reject them,
and distinguish the string ``"1"`` from the number ``1`` and a missing key from ``null``.
"""

from pyspark.sql import SparkSession

from liftworks.functions.expressions import sql_string_list

# Fast path that skips further validation: no single quotes, no control characters, and only one
# closing brace, at the very end.
_SIMPLE_OBJECT_PATTERN = r"\A\{[^}\x27\x00-\x1f]*+\}\z"

# The start of a number that Spark's conversion to double would alter or put in scientific notation.
_LOSSY_NUMBER_PATTERN = r"(?:[\d.]{16}|\d{8,}+\.|0\.000|[\d.]++[eE][+-]?\d{3})"

# Fast path for simple objects that also contain no potentially lossy numbers.
_NO_DIGITS_PATTERN = r"[^}\x27\x00-\x1f0-9]*+"
_SIMPLE_VALUES_PATTERN = rf"\A\{{{_NO_DIGITS_PATTERN}(?:(?=\d)(?!{_LOSSY_NUMBER_PATTERN})[\d.]++{_NO_DIGITS_PATTERN})*+\}}\z"

_STRING_PATTERN = r"\x22(?:[^\x22\\]++|\\.)*+\x22"

# Lossy numbers are escaped as strings with this prefix so Spark's parser preserves them.
_ESCAPED_NUMBER_PREFIX = "exact-number-7c1f0e9b52d84a36:"

# Matches text in which every string is double-quoted and has no unescaped control characters.
_STRICT_STRINGS_PATTERN = (
    r"\A(?:[^\x22\x27]++|\x22(?:[^\x22\\\x00-\x1f]++|\\[^\x27])*+\x22)*+\z"
)

# A decimal number, with optional sign, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let ``parse_strict_object`` accept duplicate keys, as JSON allows. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_single_object(json: str) -> str:
    """Check whether ``json`` is a single object with no trailing content.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel is the
    second element only if the text was a single value.
    """
    sentinel = f"string(xxhash64({json}))"
    second_element = (
        f"get_json_object(concat('[', {json}, ',', {sentinel}, ']'), '$[1]')"
    )
    return rf"({json} RLIKE r'\A\s*\{{' AND {second_element} = {sentinel})"


def _strict_json_or_null(json: str) -> str:
    """Return ``json``, or null if it has syntax errors that Spark's JSON path functions ignore."""
    is_strict = (
        f"{json} RLIKE r'{_STRICT_STRINGS_PATTERN}' AND {_is_single_object(json)}"
    )
    return f"if({json} RLIKE r'{_SIMPLE_OBJECT_PATTERN}' OR {is_strict}, {json}, NULL)"


def escape_numbers(json: str) -> str:
    """Escape lossy numbers in ``json`` as strings. Use ``unescape_numbers`` to restore them."""
    skip_pattern = rf"(?:{_STRING_PATTERN}|[^\x22\d-]++|-?+(?!{_LOSSY_NUMBER_PATTERN})\d[\d.eE+-]*+)*+"
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
    return rf"""regexp_replace({json}, r'\G({skip_pattern})({number_pattern})', '$1"{_ESCAPED_NUMBER_PREFIX}$2"')"""


def unescape_numbers(json: str) -> str:
    """Restore escaped numbers in a JSON fragment to their original representation."""
    return rf"""regexp_replace({json}, r'\x22?{_ESCAPED_NUMBER_PREFIX}([\d.eE+-]++)\x22?', '$1')"""


def prepare_for_extraction(json: str) -> str:
    """Validate ``json`` and escape its lossy numbers for ``extract_field``.

    Compute this once when extracting several fields from the same row.
    """
    is_strict = (
        f"{json} RLIKE r'{_STRICT_STRINGS_PATTERN}' AND {_is_single_object(json)}"
    )
    escaped_json = escape_numbers(f"if({is_strict}, {json}, NULL)")
    return f"if({json} RLIKE r'{_SIMPLE_VALUES_PATTERN}', {json}, {escaped_json})"


def extract_field(json: str, key: str, prepared: str | None = None) -> str:
    """Extract a top-level field as text. Strings are unquoted; other values are returned as
    compact JSON with numbers preserved exactly.

    Returns null if the field is missing or ``null``, or if ``json`` is not a JSON object. ``key``
    must be a simple identifier. Parsing is skipped if the text cannot contain the key, either
    literally or escaped.
    """
    may_contain_key = rf"""contains({json}, '"{key}"') OR contains({json}, r'\u')"""
    value = f"get_json_object({prepared or prepare_for_extraction(json)}, '$.{key}')"
    return f"if({may_contain_key}, {unescape_numbers(value)}, NULL)"


def extract_fields(json: str, *keys: str) -> str:
    """Return a SQL generator that extracts top-level fields as named columns in a single parse."""
    return f"json_tuple({_strict_json_or_null(json)}, {sql_string_list(keys)}) AS ({', '.join(keys)})"


def parse_decimal(value: str) -> str:
    """Parse decimal text as a finite double; null for input such as ``9,99``, ``1d`` or ``NaN``."""
    number = f"try_cast(regexp_extract({value}, r'{_DECIMAL_PATTERN}', 0) AS double)"
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse_strict_object(json: str) -> str:
    """Parse a JSON object into a variant; return null for any other text."""
    is_candidate = (
        f"{json} RLIKE r'{_SIMPLE_OBJECT_PATTERN}' OR {_is_single_object(json)}"
    )
    return f"try_parse_json(if({is_candidate}, {json}, NULL))"


def json_type(variant: str) -> str:
    """Return a variant's JSON type, or SQL null if the value is missing.

    The type is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    return f"""
        CASE left(schema_of_variant({variant}), 4)
            WHEN 'STRI' THEN 'string'
            WHEN 'OBJE' THEN 'object'
            WHEN 'ARRA' THEN 'array'
            WHEN 'BOOL' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            ELSE if({variant} IS NULL, NULL, 'number')
        END"""


def is_object(variant: str) -> str:
    """Check whether a variant is a JSON object; false if it is missing."""
    return f"(try_cast({variant} AS struct<>) IS NOT NULL)"


def as_string(variant: str) -> str:
    """Return the content of a JSON string, or null for any other value."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} AS string), NULL)"
    )


def as_integer(variant: str) -> str:
    """Cast a JSON integer of up to 64 bits to bigint; return null for any other value."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def as_whole_number(variant: str) -> str:
    """Cast a whole JSON number of up to 64 bits, such as ``80``, ``80.0`` or ``8e1``, to bigint."""
    decimal_value = as_number(variant, "decimal(38, 19)")
    return f"if({decimal_value} % 1 = 0, try_cast({decimal_value} AS bigint), NULL)"


def as_number(variant: str, sql_type: str = "double") -> str:
    """Cast a JSON number to ``sql_type``; null for other values, including numeric strings."""
    is_number = (
        f"left(schema_of_variant({variant}), 6) IN ('BIGINT', 'DECIMA', 'DOUBLE')"
    )
    return f"if({is_number}, try_cast({variant} AS {sql_type}), NULL)"
