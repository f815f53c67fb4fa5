"""Column expressions over raw JSON payloads held as Variant.

Payloads vary in shape: a key may be absent, JSON null, a number, numeric
text or an object. Variant keeps those cases apart, which a fixed struct
schema cannot. Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col) -> Column:
    """Parse JSON text to Variant; null when the text is not valid JSON."""
    return F.try_parse_json(col)


def get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """JSON type of a Variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null); null when absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_nonempty_object(v: Column) -> Column:
    return is_object(v) & (kind(v) != F.lit("OBJECT<>"))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def present(v: Column) -> Column:
    """The key exists and does not hold JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def as_int(v: Column) -> Column:
    """Integer value of a counter: numbers truncated toward zero, integer text
    parsed; booleans, fractional text, objects and null give null."""
    return F.when(kind(v) != F.lit("BOOLEAN"), get(v, "$", "bigint"))


def as_count(v: Column) -> Column:
    """A counter as the snapshot stores it: its integer value, else 0."""
    return F.coalesce(as_int(v), F.lit(0).cast("bigint"))


def as_text(v: Column) -> Column:
    """Scalar as text as given (numbers keep all their digits); null for JSON null."""
    return F.when(present(v), get(v, "$", "string"))


def as_bool(v: Column) -> Column:
    return F.when(kind(v) == F.lit("BOOLEAN"), get(v, "$", "boolean"))


def elements(v: Column, path: str) -> Column:
    """Array at ``path`` as array<variant>; null when absent or not an array."""
    return get(v, path, "array<variant>")


def nonempty_text(v: Column) -> Column:
    """Text of the value, or null when it is absent, null or the empty string."""
    t = as_text(v)
    return F.when(t != F.lit(""), t)


def epoch_seconds(v: Column) -> Column:
    """An upload time in epoch seconds (an integer, or integer text); null if
    absent, 0, not an integer or beyond the timestamp range."""
    t = as_int(v)
    whole = get(v, "$", "double") == t.cast("double")
    return F.when(whole & (t != 0) & (F.abs(t) < F.lit(253402300800)), t)
