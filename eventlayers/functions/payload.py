"""Column expressions over JSON payload text.

All of them run inside the JVM: ``try_parse_json`` builds a variant (it rejects
malformed text and keys given twice at any level), ``to_json`` of a variant is
compact with keys sorted at every level, and ``from_json`` with string fields
reads a field as text in one pass.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons of the envelope layer, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"
MISSING_TYPE = "missing_type"
ENVELOPE_REASONS = (NOT_JSON, NOT_OBJECT, DUPLICATE_KEY, MISSING_TYPE)

# Rejection reasons of the typed layer, in the order they are tested.
MISSING_DIMENSION = "missing_dimension"
NOT_INTEGER = "not_integer"
AREA_OVERFLOW = "area_overflow"
TYPED_REASONS = (MISSING_DIMENSION, NOT_INTEGER, AREA_OVERFLOW)

# Further reasons of kinds whose members have JSON types; a value too large for its
# column is named for that column.
MISSING_FIELD = "missing_field"
NOT_NUMBER = "not_number"
NOT_DATE = "not_date"

# JSON allows only these four characters around a value.
_JSON_SPACE = " \t\n\r"
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(line: Column | str) -> Column:
    """Variant of a JSON text, or NULL when it is malformed or repeats a key."""
    return F.try_parse_json(_col(line))


def first_char(line: Column | str) -> Column:
    """First character after JSON white space: tells objects from other values."""
    return F.substring(F.ltrim(_col(line), F.lit(_JSON_SPACE)), 1, 1)


def last_char(line: Column | str) -> Column:
    """Last character before trailing JSON white space."""
    return F.substring(F.rtrim(_col(line), F.lit(_JSON_SPACE)), -1, 1)


def _is_blank(line: Column) -> Column:
    return line.rlike("^\\s*$")


def _one_value(line: Column) -> Column:
    """The text holds one JSON value and nothing after it.

    The parsers stop after the first complete value, so ``{"a":1} x`` or two
    objects on one line would pass them. Wrapped as ``[<line>,0]``, the text is
    an array of exactly two elements only when the line is a single value.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(",0]"))
    return F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))


def _is_json_ignoring_repeats(line: Column) -> Column:
    """True for a well-formed JSON object, even one that repeats a key."""
    checked = F.from_json(line, "_corrupt string, _unused string", _STRICT)
    return checked.getField("_corrupt").isNull()


def type_is_string(v: Column) -> Column:
    """The variant is an object whose ``type`` member is a JSON string."""
    member = F.try_variant_get(v, "$.type", "variant")
    return F.coalesce(F.to_json(member).startswith('"'), F.lit(False))


def envelope_reason(line: Column | str, v: Column | str) -> Column:
    """Why a landed line cannot become an event, or NULL when it can.

    ``v`` must be :func:`parse` of ``line``. The first reason that applies wins:
    not_json, not_object, duplicate_key, missing_type.
    """
    line, v = _col(line), _col(v)
    head = first_char(line)
    # A value must also end with the bracket that opened it.
    tail = last_char(line)
    unclosed = (((head == "{") & (tail != "}")) | ((head == "[") & (tail != "]"))
                | (~head.isin("{", "[") & tail.isin("}", "]")))
    repeats_only = head.isin("{", "[") & _is_json_ignoring_repeats(line)
    unparsed = (
        F.when(repeats_only & (head == "{"), F.lit(DUPLICATE_KEY))
        .when(
            (head == "[") & F.get_json_object(line, "$").isNotNull(), F.lit(NOT_OBJECT)
        )
        .otherwise(F.lit(NOT_JSON))
    )
    return (
        F.when(_is_blank(line) | unclosed | ~_one_value(line), F.lit(NOT_JSON))
        .when(v.isNull(), unparsed)
        .when(head != "{", F.lit(NOT_OBJECT))
        .when(~type_is_string(v), F.lit(MISSING_TYPE))
    )


def event_kind(v: Column | str) -> Column:
    """The ``type`` member exactly as sent."""
    return F.try_variant_get(_col(v), "$.type", "string")


def canonical(v: Column | str) -> Column:
    """Compact JSON text with keys sorted at every level."""
    return F.to_json(_col(v))


def read_fields(value: Column | str, names: tuple[str, ...]) -> Column:
    """Struct of the named top-level members as text.

    A number comes back as written in canonical form, a string as its content,
    an object or array as JSON text; a missing or null member is NULL. Names are
    matched case-sensitively.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(_col(value), schema)


def trimmed(text: Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(text, "(?U)^\\s+|\\s+$", "")


def int32(text: Column) -> Column:
    """The text as an int when, trimmed, it is an optional '-' and ASCII digits
    within 32 bits; NULL otherwise."""
    t = trimmed(text)
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast("int"))


def without_fraction(text: Column) -> Column:
    """The text with a fraction of digits after its digits cut off: 7.5 gives 7."""
    return F.regexp_replace(trimmed(text), "^(-?[0-9]+)\\.[0-9]+$", "$1")


def member(v: Column, name: str) -> Column:
    """A top-level member of a parsed payload as a variant; NULL when missing or null."""
    found = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.to_json(found) != "null", found)


def member_text(m: Column) -> Column:
    """A :func:`member` as text: the content of a string, else its JSON text; NULL when null."""
    text = F.to_json(m)
    return F.when(F.substring(text, 1, 1) == '"', F.try_variant_get(m, "$", "string")).when(text != "null", text)


def typed_member(m: Column, kind: str) -> tuple[Column, Column]:
    """A non-null :func:`member` as ``kind`` (int, bigint, decimal(p,s) or date), or
    NULL when it does not fit, and the reason when its JSON type is another one."""
    json_type = F.schema_of_variant(m)
    if kind in ("int", "bigint"):
        return m.try_cast(kind), F.when(json_type != "BIGINT", F.lit(NOT_INTEGER))
    if kind == "date":
        text = m.try_cast("string")
        day = F.when((json_type == "STRING") & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
        return day, F.when(day.isNull(), F.lit(NOT_DATE))
    precision, scale = map(int, re.fullmatch(r"decimal\((\d+), ?(\d+)\)", kind).groups())
    # As many decimals as there is room for, so that the cast itself rounds nothing up.
    exact = m.try_cast(f"decimal(38,{38 - precision + scale})")
    number = json_type.isin("BIGINT", "DOUBLE", "FLOAT") | json_type.startswith("DECIMAL")
    return F.round(exact, scale).try_cast(kind), F.when(~number, F.lit(NOT_NUMBER))


def variant_kind(v: Column) -> Column:
    """Kind of a JSON value: int64, number, boolean, struct, array, string or null."""
    js = F.to_json(v)
    head = F.substring(js, 1, 1)
    return (
        F.when(v.isNull() | (js == "null"), F.lit("null"))
        .when(head == "{", F.lit("struct"))
        .when(head == "[", F.lit("array"))
        .when(head == '"', F.lit("string"))
        .when(head.isin("t", "f"), F.lit("boolean"))
        .when(F.schema_of_variant(v) == "BIGINT", F.lit("int64"))
        .otherwise(F.lit("number"))
    )
