"""Type checks and casts for JSON values stored in a VARIANT column.

Dumps encode the same field in several ways (``5``, ``5.0``, ``"5"``, ``true``). These functions
convert each value consistently, regardless of the surrounding values or the ANSI mode setting.
Absent keys and JSON nulls are both converted to SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.schemas import ValueType

_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_missing(value: Column) -> Column:
    """Return true for an absent key or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    """Return true for a JSON number or a quoted integer. The result is never null."""
    variant_type = F.schema_of_variant(value)
    is_numeric = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    return F.coalesce(is_numeric | _is_integer_text(value), F.lit(False))


def json_type(value: Column) -> Column:
    """Return the type name: null, boolean, string, array, object, integer (64-bit) or float."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "VOID", "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type == "BIGINT", "integer")
        .when(value.isNotNull(), "float")
    )


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize any other value as JSON."""
    text = value.try_cast("string")
    needs_decimal_suffix = (
        _is_whole_decimal(value) & value.try_cast("bigint").isNotNull()
    )
    return F.when(needs_decimal_suffix, F.concat(text, F.lit(".0"))).otherwise(text)


def as_integer(value: Column) -> Column:
    """Cast a number, quoted integer or boolean to bigint; return null for other values.

    Numbers are truncated toward zero, and booleans become 1 or 0.
    """
    return _as_number(value, "bigint")


def as_real(value: Column) -> Column:
    """Cast like :func:`as_integer`, but to double, keeping fractions. Return null on overflow."""
    double_value = _as_number(value, "double")
    # Casting a VARIANT to its stored type is several times faster than casting to another type.
    is_integer = F.schema_of_variant(value) == "BIGINT"
    int_value = value.try_cast("bigint")
    return F.when(is_integer, int_value.cast("double")).when(
        F.abs(double_value) < float("inf"), double_value
    )


def as_flag(value: Column) -> Column:
    """Cast a boolean or number to boolean (zero is false); return null for other values."""
    return F.when(~is_string(value), value.try_cast("boolean"))


def as_json_text(value: Column) -> Column:
    """Serialize as compact JSON with sorted keys, unescaped non-ASCII and no trailing zeros."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def as_epoch_seconds(value: Column) -> Column:
    """Cast to epoch seconds using :func:`as_integer`, but return null for booleans."""
    return F.when(F.schema_of_variant(value) != "BOOLEAN", as_integer(value))


_CONVERTERS = {
    ValueType.TEXT: as_text,
    ValueType.INTEGER: as_integer,
    ValueType.REAL: as_real,
    ValueType.FLAG: as_flag,
    ValueType.JSON: as_json_text,
}


def as_type(value: Column, value_type: ValueType) -> Column:
    """Convert ``value`` to the cleaned representation for ``value_type``."""
    return _CONVERTERS[value_type](value)


def _as_number(value: Column, sql_type: str) -> Column:
    return F.when(~is_string(value) | _is_integer_text(value), value.try_cast(sql_type))


def _is_integer_text(value: Column) -> Column:
    return value.try_cast("string").rlike(_INTEGER_PATTERN)


def _is_whole_decimal(value: Column) -> Column:
    """Check for a zero-scale decimal, which VARIANT uses for both ``5.0`` and huge integers."""
    return F.schema_of_variant(value).like("DECIMAL(%,0)")
