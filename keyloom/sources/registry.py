"""Schema registry backed by a small table of versioned Avro record schemas per subject."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from keyloom.functions.conversion import PRIMITIVE_TYPES

_SPARK_TYPES = {
    "null": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}


class SchemaError(ValueError):
    """Raised when a schema is missing or incompatible with its table."""


@dataclass(frozen=True)
class Field:
    """An Avro field with its declared name and its type name, or one type name per member for a union."""

    name: str
    types: tuple[str, ...]

    @property
    def column(self) -> str:
        return self.name.strip().lower()


@dataclass(frozen=True)
class Schema:
    subject: str
    version: int
    text: str

    @property
    def fields(self) -> list[Field]:
        """All fields in order; the first is the subscriber key."""
        return [
            Field(field["name"], tuple(map(_type_name, _union_members(field["type"]))))
            for field in json.loads(self.text)["fields"]
        ]

    def spark_type(self) -> StructType:
        """Convert the schema to a Spark type, including nested arrays and records."""
        return _spark_type(json.loads(self.text))

    def check_loadable(self, columns: list[str]) -> None:
        """Raise `SchemaError` unless every field is primitive and matches one of the table's columns."""
        available_columns = {column.lower() for column in columns}
        schema_label = f"{self.subject} version {self.version}"
        if not self.fields:
            raise SchemaError(f"{schema_label} has no fields")
        for field in self.fields:
            if field.column not in available_columns:
                raise SchemaError(
                    f"{schema_label}: the table has no column {field.column!r}"
                )
            for type_name in field.types:
                if type_name not in PRIMITIVE_TYPES:
                    raise SchemaError(
                        f"{schema_label}: field {field.name!r} has the unsupported type {type_name}"
                    )


class Registry:
    """All registered schemas, collected to the driver because they are needed to build query plans."""

    def __init__(self, schema_versions: DataFrame):
        rows = schema_versions.select("subject", "version", "schema_text").collect()
        self._schemas = [Schema(*row) for row in sorted(rows)]

    def subjects(self) -> list[str]:
        return sorted({schema.subject for schema in self._schemas})

    def versions(self, subject: str) -> list[Schema]:
        """Return a subject's schemas, oldest first."""
        return [schema for schema in self._schemas if schema.subject == subject]

    def latest(self, subject: str) -> Schema:
        versions = self.versions(subject)
        if not versions:
            raise SchemaError(f"no schema is registered for {subject}")
        return versions[-1]


def _union_members(avro_type) -> list:
    return avro_type if isinstance(avro_type, list) else [avro_type]


def _type_name(avro_type) -> str:
    return avro_type if isinstance(avro_type, str) else _type_name(avro_type["type"])


def _spark_type(avro_type) -> DataType:
    base_type = next(
        (
            member
            for member in _union_members(avro_type)
            if _type_name(member) != "null"
        ),
        "null",
    )
    type_name = _type_name(base_type)
    if type_name == "record":
        return StructType(
            [
                StructField(field["name"], _spark_type(field["type"]))
                for field in base_type["fields"]
            ]
        )
    if type_name == "array":
        return ArrayType(_spark_type(base_type["items"]))
    if type_name not in _SPARK_TYPES:
        raise SchemaError(f"documents cannot hold the type {type_name}")
    return _SPARK_TYPES[type_name]
