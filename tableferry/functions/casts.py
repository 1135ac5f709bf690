"""Casts with database insert semantics: round and validate, but never wrap or truncate."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tableferry.functions.conversions import text_to_boolean

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_BOUNDED_STRING_TYPES = (VarcharType, CharType)
# Spark reports CHAR/VARCHAR columns as strings and stores the declared type under this metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# Require a full date with optional time and zone. Spark also accepts partial dates and trailing junk.
_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
_TIMEZONE_PATTERN = r"Z|UTC|GMT|[+-]\d\d(:?\d\d)?|[A-Z][A-Za-z]+(/[\w+-]+)+"
_DATETIME_PATTERN = (
    rf"\A\s*\d{{4}}-\d\d?-\d\d?([ T]{_TIME_PATTERN} ?({_TIMEZONE_PATTERN})?)?\s*\z"
)


class CoercionResult(NamedTuple):
    """A cast value. ``misfit`` is true where the cast failed, or None if it cannot fail."""

    value: Column
    misfit: Column | None


def coerce(value: Column, source: DataType, target: DataType) -> CoercionResult:
    """Cast ``value`` to the target type, producing null where the cast fails.

    Decimals round half away from zero and floats round half to even. Strings may exceed a length
    limit only by trailing spaces. Arrays, maps and structs are cast recursively.
    """
    if source.simpleString() == target.simpleString():
        return CoercionResult(value, None)
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _coerce_array(value, source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return _coerce_map(value, source, target)
    if isinstance(source, StructType) and isinstance(target, StructType):
        return _coerce_struct(value, source, target)
    if _is_safe_cast(source, target):
        return CoercionResult(value.cast(storage_type(target)), None)
    converted = _narrowing_cast(value, source, target)
    return CoercionResult(converted, value.isNotNull() & converted.isNull())


def storage_type(data_type: DataType) -> DataType:
    """Return the type Spark uses at runtime, with unbounded strings and all fields nullable."""
    if isinstance(data_type, _BOUNDED_STRING_TYPES):
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(storage_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            storage_type(data_type.keyType), storage_type(data_type.valueType)
        )
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, storage_type(f.dataType)) for f in data_type]
        )
    return data_type


def declared_schema(schema: StructType) -> StructType:
    """Restore the declared CHAR/VARCHAR types in a table schema read by Spark."""

    def get_declared_type(field: StructField) -> DataType:
        ddl = field.metadata.get(_DECLARED_TYPE_KEY)
        return DataType.fromDDL(ddl) if ddl else field.dataType

    return StructType(
        [StructField(f.name, get_declared_type(f), f.nullable) for f in schema]
    )


def _is_safe_cast(source: DataType, target: DataType) -> bool:
    if isinstance(source, NullType) or isinstance(target, StringType):
        return True
    if isinstance(source, NumericType) and isinstance(
        target, (DoubleType, BooleanType)
    ):
        return True
    if isinstance(source, IntegralType) and isinstance(
        target, (IntegralType, DecimalType)
    ):
        return _count_integer_digits(source) <= _count_integer_digits(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        carry = 1 if target.scale < source.scale else 0
        return _count_integer_digits(source) + carry <= _count_integer_digits(target)
    return False


def _count_integer_digits(numeric_type: DataType) -> int:
    if isinstance(numeric_type, DecimalType):
        return numeric_type.precision - numeric_type.scale
    return len(str(2 ** (_INTEGER_BITS[type(numeric_type)] - 1)))


def _narrowing_cast(value: Column, source: DataType, target: DataType) -> Column:
    if isinstance(target, _BOUNDED_STRING_TYPES):
        return _cast_bounded_string(value.cast("string"), target)
    if isinstance(source, IntegralType) and isinstance(target, IntegralType):
        # Check the range first to avoid the cost of an exception for every row that overflows.
        bound = 2 ** (_INTEGER_BITS[type(target)] - 1)
        return F.when(value.between(-bound, bound - 1), value.cast(target))
    if isinstance(source, StringType) and isinstance(target, BooleanType):
        return text_to_boolean(value)
    if isinstance(source, StringType) and isinstance(target, _DATETIME_TYPES):
        return F.when(value.rlike(_DATETIME_PATTERN), value.try_cast(target))
    if isinstance(source, DecimalType) and isinstance(target, IntegralType):
        return F.round(value).try_cast(target)
    if isinstance(source, FractionalType) and isinstance(target, IntegralType):
        # Spark would clamp exactly 2 ** 63 to the maximum bigint instead of rejecting it.
        return F.when(value < 2.0**63, F.rint(value).try_cast(target))
    if isinstance(source, DoubleType) and isinstance(target, FloatType):
        float_value = value.cast(target)
        infinity = float("inf")
        return F.when(
            (F.abs(float_value) != infinity) | (F.abs(value) == infinity), float_value
        )
    return value.try_cast(storage_type(target))


def _cast_bounded_string(text: Column, target: VarcharType | CharType) -> Column:
    within_limit = F.length(F.rtrim(text)) <= target.length
    if isinstance(target, CharType):
        return F.when(within_limit, F.rpad(text, target.length, " "))
    # Fast path: most strings are within the limit in bytes, which avoids counting characters.
    within_byte_limit = F.octet_length(text) <= target.length
    return F.when(within_byte_limit, text).when(
        within_limit, F.substring(text, 1, target.length)
    )


def _coerce_array(value: Column, source: DataType, target: DataType) -> CoercionResult:
    converted = F.transform(value, lambda item: coerce(item, source, target).value)
    if coerce(value, source, target).misfit is None:
        return CoercionResult(converted, None)
    cast_failed = F.exists(value, lambda item: coerce(item, source, target).misfit)
    return _null_if_any_invalid(value, converted, [cast_failed])


def _coerce_map(value: Column, source: MapType, target: MapType) -> CoercionResult:
    keys = _coerce_array(F.map_keys(value), source.keyType, target.keyType)
    values = _coerce_array(F.map_values(value), source.valueType, target.valueType)
    converted = F.map_from_arrays(keys.value, values.value)
    return _null_if_any_invalid(value, converted, [keys.misfit, values.misfit])


def _coerce_struct(
    value: Column, source: StructType, target: StructType
) -> CoercionResult:
    field_results = {
        field.name: (
            coerce(value[field.name], source[field.name].dataType, field.dataType)
            if field.name in source.names
            else coerce(F.lit(None), NullType(), field.dataType)
        )
        for field in target
    }
    converted = F.struct(
        *(result.value.alias(name) for name, result in field_results.items())
    )
    error_flags = [result.misfit for result in field_results.values()]
    return _null_if_any_invalid(
        value, F.when(value.isNotNull(), converted), error_flags
    )


def _null_if_any_invalid(
    value: Column, converted: Column, error_flags: list[Column | None]
) -> CoercionResult:
    """Null out and flag a nested value if any of its elements or fields failed to cast."""
    conditions = [flag for flag in error_flags if flag is not None]
    if not conditions:
        return CoercionResult(converted, None)
    cast_failed = value.isNotNull() & reduce(or_, conditions)
    return CoercionResult(F.when(~cast_failed, converted), cast_failed)
