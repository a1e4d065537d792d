"""Readers for the hub and curation-store tables.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of Parquet parts). Every read uses the declared schema from
:mod:`lumenset.schemas`; :func:`check_table_schema` compares it with the
stored Parquet schema first, so a missing or retyped column fails before any
work is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lumenset import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the columns or types that were declared."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _loose(dt: T.DataType) -> T.DataType:
    """The type with every nullability flag set, for comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_loose(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_loose(dt.keyType), _loose(dt.valueType), True)
    if isinstance(dt, T.TimestampNTZType):
        return T.TimestampType()
    return dt


def check_table_schema(spark: SparkSession, path: str, declared: T.StructType, name: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its declared type.

    Only the Parquet footer is read. Extra stored columns are allowed.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif _loose(stored[field.name]) != _loose(field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name or path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    if check:
        check_table_schema(spark, path, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_store_tables(spark: SparkSession, root: str, check: bool = True) -> dict[str, DataFrame]:
    """The four curation tables, keyed by name."""
    return {name: read_table(spark, root, name, check) for name in schemas.STORE_TABLES}


def read_hub_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hub_samples")


def read_hub_features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hub_features")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hub_catalog")
