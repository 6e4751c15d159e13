"""Field lookup and type checks for schemas that are only known at runtime."""

from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from tableaudit.functions.sql import quote


def find_field(schema: StructType, name: str | None) -> StructField | None:
    """Look up a field by name, case-insensitively, preferring an exact match."""
    matches = [field for field in schema if name and field.name.lower() == name.lower()]
    return max(matches, key=lambda field: field.name == name, default=None)


def require_field(schema: StructType, name: str) -> StructField:
    field = find_field(schema, name)
    if field is None:
        raise ValueError(f"Input data does not include column {name}!")
    return field


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType | VarcharType | CharType)


def is_temporal(field: StructField) -> bool:
    return isinstance(field.dataType, DateType | TimestampType | TimestampNTZType)


def is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType | VariantType)


def type_to_sql(data_type: DataType) -> str:
    """Render a data type as SQL DDL. Unlike `simpleString`, this quotes nested field names."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quote(field.name)}: {type_to_sql(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_sql(data_type.keyType)}, {type_to_sql(data_type.valueType)}>"
        )
    return data_type.simpleString()


def supports_equality(data_type: DataType) -> bool:
    """Check whether values of this type can be used as join keys."""
    if isinstance(data_type, ArrayType):
        return supports_equality(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(supports_equality(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def comparable(field: StructField) -> str:
    """Return a column expression for grouping and hashing, serializing to JSON if the type lacks equality support."""
    return (
        quote(field.name)
        if supports_equality(field.dataType)
        else f"to_json({quote(field.name)})"
    )


def are_comparable(left: StructField, right: StructField) -> bool:
    """Check whether two fields can be compared without a cast that could fail."""
    same_family = any(
        type_check(left) and type_check(right)
        for type_check in (is_numeric, is_text, is_temporal)
    )
    return same_family or left.dataType == right.dataType
