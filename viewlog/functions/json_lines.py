"""Column helpers that read raw JSON Lines text on the JVM.

Each line is parsed once with ``try_parse_json`` into a ``VARIANT``; fields are
then read by exact key name.  No Python runs per line.

A line is *blank* when it is empty after trimming white space, an *object*
when, trimmed, it is one JSON object, *not_object* when it is valid JSON of
another kind (number, string, array, true, false, null) and *not_json*
otherwise.  Spark parses values nested up to about a thousand levels deep;
deeper ones count as *not_json*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a raw line before it is judged.
WHITE_SPACE = " \t\n\r\f\u000b"

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# A JSON string that holds a plain decimal number: sign, digits, fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The same with an exponent.
SCIENTIFIC_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"

# Closes the array that a line is wrapped in, to see that the line is one value and no more.
END_MARK = "end of line"


def trimmed(line: Column | str = "line") -> Column:
    """The line without white space at either end."""
    line = F.col(line) if isinstance(line, str) else line
    return F.trim(line, F.lit(WHITE_SPACE))


def parsed(text: Column) -> Column:
    """The line as first of two array elements, or null when it is not exactly one JSON value.

    Spark's parser ignores whatever follows a complete value.  Wrapped in an array
    before a closing mark, a line with anything behind its value no longer gives
    two elements that end in the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def single_value(wrapped: Column) -> Column:
    """The ``VARIANT`` in the result of :func:`parsed`; null unless the line was exactly one value."""
    closed = F.try_variant_get(wrapped, "$[1]", "string") == END_MARK
    return F.when(closed & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), F.variant_get(wrapped, "$[0]", "variant"))


def line_status(text: Column, value: Column) -> Column:
    """'blank', 'object', 'not_object' or 'not_json' for a trimmed line and its parse."""
    starts = text.startswith("{")
    return (
        F.when(text == "", F.lit("blank"))
        .when(value.isNull(), F.lit("not_json"))
        .when(starts, F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def field(value: Column, key: str) -> Column:
    """The value under top-level ``key`` as a ``VARIANT`` (null when the key is absent)."""
    return F.variant_get(value, f"$.{key}", "variant")


def kind(value: Column) -> Column:
    """Spark's type name of a ``VARIANT`` value (``BIGINT``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(value)


def fields(value: Column, keys) -> Column:
    """The top-level ``keys`` of an object as a struct of ``VARIANT`` fields.

    One navigation of the object for all keys; null for values that are not
    objects, and a null field for a missing key.
    """
    schema = ",".join(f"`{k}`:variant" for k in keys)
    return F.try_variant_get(value, "$", f"struct<{schema}>")


def string_value(v: Column, k: Column) -> Column:
    """The string held by variant ``v`` of kind ``k``; null for any other kind."""
    return F.when(k == "STRING", F.variant_get(v, "$", "string"))


def string_field(value: Column, key: str) -> Column:
    """A JSON string value, unchanged; null for any other kind or a missing key."""
    v = field(value, key)
    return string_value(v, kind(v))


def integer_text(text: Column) -> Column:
    """Truncate a plain decimal number written as text toward zero; null otherwise."""
    whole = F.regexp_extract(text, r"^[+-]?[0-9]+", 0)
    return F.when(text.rlike(PLAIN_NUMBER), whole.try_cast("bigint"))


def number_text_seconds(text: Column | str) -> Column:
    """Seconds as a 64-bit integer from a number as JSON writes it, exponents included.

    Truncated toward zero; null for other text and beyond the 64-bit range.
    """
    text = F.col(text) if isinstance(text, str) else text
    # 20 digits before the point hold every 64-bit integer.
    scientific = F.when(text.rlike(SCIENTIFIC_NUMBER), text.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.coalesce(integer_text(text), scientific)


def watch_seconds_field(value: Column, key: str = "watch_time_sec") -> Column:
    """Seconds as a 64-bit integer from a JSON number or a numeric JSON string.

    Numbers and plain decimal strings are truncated toward zero; other kinds
    and values outside the 64-bit range give null.
    """
    v = field(value, key)
    return seconds_value(v, kind(v))


def seconds_value(v: Column, k: Column) -> Column:
    """:func:`watch_seconds_field` for a variant ``v`` of kind ``k``."""
    return (
        F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when(k.startswith("DECIMAL"), integer_text(F.try_variant_get(v, "$", "string")))
        .when(k == "DOUBLE", F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(k == "STRING", integer_text(F.variant_get(v, "$", "string")))
        .cast("bigint")
    )


def raw_text_field(line: Column, value: Column, key: str, plain: Column) -> Column:
    """A top-level field as text: strings unchanged, numbers and booleans as written.

    ``plain`` is the field as Spark's JSON reader gives it as a string: as written,
    but for exponents, negative zero and more digits than a double holds.  Those are cut from the line itself where
    they parse to the field's value (``1e+30``).  Objects and arrays give their JSON text; null or a
    missing key give null.
    """
    v = field(value, key)
    k = kind(v)
    token = F.regexp_extract(
        line, '"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+-]*|true|false)', 1
    )
    as_json = F.to_json(v)
    same = F.to_json(F.try_parse_json(token)) == as_json
    rewritten = plain.isNull() | plain.rlike("[eE]|^-?0") | ~F.contains(line, plain)
    written = F.when(rewritten & (token != "") & same, token).otherwise(F.coalesce(plain, as_json))
    return (
        F.when(k.isNull() | (k == "VOID"), F.lit(None).cast("string"))
        .when(k == "STRING", F.variant_get(v, "$", "string"))
        .when(k.startswith("OBJECT") | k.startswith("ARRAY"), as_json)
        .otherwise(written)
    )


def _written_as_integer(value: Column, key: Column, line: Column) -> Column:
    """Whether ``line`` has the number ``value`` under ``key`` without a fraction or exponent."""
    pattern = F.concat(F.lit(r'"\Q'), key, F.lit(r'\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    number = F.variant_get(value, "$", "double")
    return F.exists(
        F.regexp_extract_all(line, pattern, F.lit(1)),
        lambda token: ~token.rlike("[.eE]") & (token.try_cast("double") == number),
    )


def json_kind(value: Column, key: Column, line: Column) -> Column:
    """JSON kind of the ``VARIANT`` that ``line`` holds under ``key``.

    One of integer (written without fraction and exponent), fractional, string,
    boolean, object, array; null for JSON null.  Numbers that Spark keeps as a double
    or as a wide decimal no longer tell how they were written, so the line does.
    """
    k = kind(value)
    whole_digits = F.regexp_extract(k, r"^DECIMAL\((\d+),0\)$", 1)
    unclear = (k == "DOUBLE") | ((whole_digits != "") & (whole_digits.cast("int") > 18))
    return (
        F.when(k.isin(*INTEGER_KINDS), F.lit("integer"))
        .when(unclear, F.when(_written_as_integer(value, key, line), F.lit("integer")).otherwise(F.lit("fractional")))
        .when(k.startswith("DECIMAL") | (k == "FLOAT"), F.lit("fractional"))
        .when(k == "STRING", F.lit("string"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k.startswith("OBJECT"), F.lit("object"))
        .when(k.startswith("ARRAY"), F.lit("array"))
    )


def object_entries(value: Column) -> Column:
    """Top-level ``map<string, variant>`` of a JSON object value."""
    return F.variant_get(value, "$", "map<string,variant>")
