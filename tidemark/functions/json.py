"""Strict JSON typing on VARIANT values.

Messages are parsed once to VARIANT (``try_parse_json``); fields are then read by
path without reparsing. The variant parser keeps JSON integers that fit 64 bits
as BIGINT, wider integers as DECIMAL(p,0), fractions as DECIMAL(p,s) and exponent
forms as DOUBLE. One subtlety: an integral fraction such as ``5.0`` is stored as
DECIMAL(1,0), so a scale-0 decimal that still fits 64 bits must have been written
with a fraction.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_text(text: Column) -> Column:
    """Parse JSON text to VARIANT; NULL for invalid JSON, repeated names or trailing text.

    The parsed pair is named three times here, and so parsed as often where the optimizer does not
    share it. Jobs over many texts evaluate :func:`parse_marked` first, then :func:`whole_value`.
    """
    return whole_value(parse_marked(text), text)


def parse_marked(text: Column) -> Column:
    """Parse a text as the first of two array elements, the second being a hash of the text."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def whole_value(marked: Column, text: Column) -> Column:
    """The value of a text from :func:`parse_marked`; NULL unless the text is one whole value.

    The variant parser stops after the first complete value. Only a text that is one whole value
    leaves exactly two elements, the second being the hash.
    """
    whole = (F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text)) & F.variant_get(marked, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(marked, "$[0]", "variant"))


_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})'


def is_json(text: Column) -> Column:
    """Whether a text is one whole JSON value. Unlike in :func:`parse_text`, names may repeat.

    The function that reads JSON paths stops at what it looks for, and lets single quotes and
    control characters pass. The text is therefore put before a hash of itself that has to be
    found, and no quote may be left once all strings are taken out.
    """
    mark = F.xxhash64(text).cast("string")
    whole = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark
    rest = F.regexp_replace(F.regexp_replace(text, _ESCAPE, ""), r'"[^"\x00-\x1F]*+"', "")
    return F.coalesce(whole & ~rest.rlike("[\"']"), F.lit(False))


# Sequences of bytes that are valid UTF-8, written with one character for each byte.
_VALID_UTF8 = (r"(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
               r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
               r"|\xF4[\x80-\x8F][\x80-\xBF]{2})")


def decode_utf8(raw: Column) -> Column:
    """Binary message bytes as text, each invalid UTF-8 byte replaced by U+FFFD."""
    text = raw.cast("string")
    mended = F.regexp_replace(F.decode(raw, "ISO-8859-1"), rf"(?s)\G({_VALID_UTF8}*+)[\x80-\xFF]", "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def path(*names: str) -> str:
    """Variant path selecting nested object fields by exact name."""
    parts = []
    for name in names:
        escaped = name.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def field(v: Column, *names: str) -> Column:
    """A nested field of an object variant by exact names; SQL NULL when absent."""
    return F.variant_get(v, path(*names), "variant")


def fields(v: Column, names: list[str], *at: str) -> Column:
    """Several fields of the object at a path as a struct of variants, read in one pass.

    A field is NULL when absent; the struct is NULL where there is no object.
    """
    columns = ", ".join(f"`{name.replace('`', '``')}`: variant" for name in names)
    return F.try_variant_get(v, path(*at), f"struct<{columns}>")


def member(v: Column, *names: str) -> Column:
    """Like :func:`field`, for names that come from data: variant paths cannot hold every name."""
    for name in names:
        if name and not re.search(r"['\\\\?]", name):
            v = field(v, name)
        else:
            v = F.try_variant_get(v, "$", "map<string,variant>")[name]
    return v


def kind_at(v: Column, *names: str) -> Column:
    """Shape of the value at a path: object, absent, null or other.

    The object test casts to an empty struct, which reads only the value's header;
    it avoids copying or walking a whole document.
    """
    p = path(*names)
    value = F.variant_get(v, p, "variant")
    return (F.when(F.try_variant_get(v, p, "struct<>").isNotNull(), F.lit("object"))
            .when(value.isNull(), F.lit("absent"))
            .when(F.is_variant_null(value), F.lit("null"))
            .otherwise(F.lit("other")))


def type_name(v: Column) -> Column:
    """``schema_of_variant`` text of a value, e.g. BIGINT, DECIMAL(19,0), OBJECT<...>."""
    return F.schema_of_variant(v)


def _decimal_scale_zero(t: Column) -> Column:
    return t.startswith("DECIMAL(") & t.endswith(",0)")


def form_unknown(v: Column) -> Column:
    """Whether a number's parsed value no longer tells if it was written as an integer.

    So it is for numbers of over 38 digits or with an exponent, and for whole decimals.
    """
    t = type_name(v)
    return (t == "DOUBLE") | _decimal_scale_zero(t)


def integer_text(text: Column) -> Column:
    """Whether a number's text has neither fraction nor exponent."""
    return F.coalesce(text.rlike(r"^-?[0-9]+\z"), F.lit(False))


def json_type(v: Column, written: Column) -> Column:
    """JSON type of a value: string, integer, number, boolean, object, array or null.

    ``integer`` is a number written without fraction or exponent; ``written`` is the value's
    text, which is looked at only where :func:`form_unknown` holds. NULL when absent.
    """
    t = type_name(v)
    return (
        F.when(v.isNull(), None)
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when((t == "BIGINT") | (form_unknown(v) & integer_text(written)), "integer")
        .otherwise("number")
    )


def is_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(type_name(v) == "STRING", F.variant_get(v, "$", "string"))


def string_list(v: Column) -> Column:
    """The values of a JSON list that holds only strings, else NULL."""
    values = F.transform(F.try_variant_get(v, "$", "array<variant>"), string_value)
    return F.when(F.forall(values, lambda value: value.isNotNull()), values)


def integer_problem(v: Column, kind: str) -> Column:
    """Why a present, non-null value is not a JSON integer of a SQL type (int or bigint); NULL when it is.

    Returns ``quoted`` for a string, ``fraction`` for a fraction or exponent,
    ``out_of_range`` for an integer beyond the type's bounds, ``other_type`` otherwise.
    """
    t = type_name(v)
    fits = lambda kind: F.try_variant_get(v, "$", kind).isNotNull()
    return (
        F.when(is_null_or_absent(v), None)
        .when(t == "BIGINT", F.when(~fits(kind), "out_of_range"))
        .when(t == "STRING", "quoted")
        .when(_decimal_scale_zero(t) & ~fits("bigint"), "out_of_range")
        .when(t.startswith("DECIMAL") | (t == "DOUBLE"), "fraction")
        .otherwise("other_type")
    )


def quoted_integer(v: Column) -> Column:
    """The 64-bit integer that a JSON string holds, written exactly as a JSON integer; else NULL."""
    text = string_value(v)
    return F.when(text.rlike(r"^-?(?:0|[1-9][0-9]*)\z"), text.try_cast("bigint"))


def string_problem(v: Column) -> Column:
    """``not_string`` when a present, non-null value is not a JSON string."""
    return F.when(~is_null_or_absent(v) & (type_name(v) != "STRING"), "not_string")
