"""Projection onto a target schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def conform_to_schema(df: DataFrame, target_schema: StructType | str) -> DataFrame:
    """Conform a DataFrame to a schema or DDL string, matching fields by name at every nesting level.

    Extra fields are dropped and missing fields are filled with nulls. Null arrays, elements and
    structs stay null.
    """
    target_schema = (
        StructType.fromDDL(target_schema)
        if isinstance(target_schema, str)
        else target_schema
    )
    return df.select(
        *_conform_fields(lambda name: F.col(f"`{name}`"), df.schema, target_schema)
    )


def _conform_fields(
    get_field, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    columns = []
    for field in target_schema:
        if field.name in source_schema.names:
            column = _conform_value(
                get_field(field.name),
                source_schema[field.name].dataType,
                field.dataType,
            )
        else:
            column = F.lit(None).cast(field.dataType)
        columns.append(column.alias(field.name))
    return columns


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_conform_fields(value.getField, source_type, target_type)),
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda element: _conform_value(
                element, source_type.elementType, target_type.elementType
            ),
        )
    return value.cast(target_type)
