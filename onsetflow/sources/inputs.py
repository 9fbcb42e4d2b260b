"""Locate and read a job's input tables."""

import os
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onsetflow.sources.files import Location
from onsetflow.sources.schemas import (
    SCHEMAS,
    validate_schema,
    conform_to_schema,
    require_columns,
)
from onsetflow.sources.store import Table

# Either a directory containing one ``<table>.parquet`` per input, or a mapping from each table
# name to a Parquet path, a table written by another job, or a DataFrame such as
# ``spark.table("icu.chartevents")``.
Inputs = Location | Mapping[str, Location | DataFrame]


def locate_input(inputs: Inputs, table: str) -> str | DataFrame:
    """Return the path or DataFrame configured for ``table``."""
    if not isinstance(inputs, Mapping):
        return f"{os.fspath(inputs).rstrip('/')}/{table}.parquet"
    if table not in inputs:
        raise KeyError(f"no location was given for the input {table}")
    source = inputs[table]
    return source if isinstance(source, DataFrame) else os.fspath(source)


def resolve_input(spark: SparkSession, inputs: Inputs, table: str) -> str | DataFrame:
    """Like :func:`locate_input`, but resolve a stored table to its current snapshot."""
    source = locate_input(inputs, table)
    if isinstance(source, str) and (stored_table := Table(spark, source)).exists():
        return stored_table.read()
    return source


def read_input(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    Files missing a declared column are rejected, as the Parquet reader would fill it with nulls.
    """
    source = resolve_input(spark, inputs, table)
    if isinstance(source, DataFrame):
        return conform_to_schema(table, source)
    require_columns(table, _infer_parquet_schema(spark, source, table))
    return spark.read.schema(SCHEMAS[table]).parquet(source)


def _infer_parquet_schema(spark: SparkSession, location: str, table: str) -> StructType:
    try:
        return spark.read.parquet(location).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # An empty directory is valid input, so fall back to the declared schema.
        return SCHEMAS[table]


def read_input_from_path(
    spark: SparkSession, location: Location | DataFrame, table: str
) -> DataFrame:
    """Read an input table from an explicit path or DataFrame."""
    return read_input(spark, {table: location}, table)


def read_inputs(spark: SparkSession, inputs: Inputs, *tables: str) -> list[DataFrame]:
    return [read_input(spark, inputs, table) for table in tables]


def read_validated_inputs(
    spark: SparkSession, inputs: Inputs, *tables: str
) -> list[DataFrame]:
    """Like :func:`read_inputs`, but the files must also have exactly the declared types."""
    for table in tables:
        source = resolve_input(spark, inputs, table)
        if isinstance(source, str):
            validate_schema(table, _infer_parquet_schema(spark, source, table))
    return read_inputs(spark, inputs, *tables)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as settings or model weights, that needs no Python worker."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table).coalesce(1)
