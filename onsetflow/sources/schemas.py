"""Schemas for all input tables. Clinical timestamps are wall-clock times without a time zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from onsetflow.codes import ORGANS

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input does not match its declared schema."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "icustays": _schema(
        stay_id=_ID,
        subject_id=_ID,
        hadm_id=_ID,
        careunit=_STRING,
        intime=_TIMESTAMP,
        outtime=_TIMESTAMP,
    ),
    "antibiotic": _schema(
        subject_id=_ID,
        hadm_id=_ID,
        stay_id=_ID,
        antibiotic=_STRING,
        route=_STRING,
        starttime=_TIMESTAMP,
        stoptime=_TIMESTAMP,
    ),
    "microbiologyevents": _schema(
        micro_specimen_id=_ID,
        subject_id=_ID,
        hadm_id=_ID,
        chartdate=_TIMESTAMP,
        charttime=_TIMESTAMP,
        spec_type_desc=_STRING,
        org_itemid=_ID,
        org_name=_STRING,
        storetime=_TIMESTAMP,
    ),
    "sofa": _schema(
        stay_id=_ID,
        starttime=_TIMESTAMP,
        endtime=_TIMESTAMP,
        **{f"{organ}_24hours": _INT for organ in ORGANS},
        sofa_24hours=_INT,
    ),
    "chartevents": _schema(
        stay_id=_ID,
        charttime=_TIMESTAMP,
        itemid=_ID,
        valuenum=_DOUBLE,
        storetime=_TIMESTAMP,
    ),
    "cohort": _schema(stay_id=_ID, sofa_time=_TIMESTAMP),
    "cohort_csv": _schema(line_id=_ID, stay_id=_STRING, sofa_time=_STRING),
    "notes": _schema(
        note_id=_ID,
        stay_id=_ID,
        note_type=_STRING,
        charttime=_TIMESTAMP,
        storetime=_TIMESTAMP,
        text=_STRING,
        embedding=ArrayType(FloatType()),
        salience=_DOUBLE,
    ),
    "prediction_points": _schema(
        point_id=_ID, subject_id=_ID, stay_id=_ID, t=_TIMESTAMP
    ),
    "risk_scores": _schema(
        stay_id=_ID,
        t=_TIMESTAMP,
        target=_STRING,
        variant=_STRING,
        score=_DOUBLE,
        label=_INT,
    ),
    "suspicion_of_infection": _schema(
        subject_id=_ID,
        stay_id=_ID,
        ab_id=_ID,
        antibiotic_time=_TIMESTAMP,
        suspected_infection=_INT,
        suspected_infection_time=_TIMESTAMP,
        culture_time=_TIMESTAMP,
    ),
    "word_vectors": _schema(word=_STRING, vector=ArrayType(FloatType())),
    "signal_specs": _schema(
        signal_name=_STRING,
        arterial_items=ArrayType(_ID),
        cuff_items=ArrayType(_ID),
        min_value=_DOUBLE,
        max_value=_DOUBLE,
    ),
    "risk_weights": _schema(
        vital=_STRING, itemid=_ID, weight=_DOUBLE, center=_DOUBLE, spread=_DOUBLE
    ),
}


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column of ``table`` is missing or has the wrong type."""
    require_columns(table, actual_schema)
    type_mismatches = [
        f"{field.name} is {actual_schema[field.name].dataType.simpleString()}, "
        f"not {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_schema[field.name].dataType.simpleString()
        != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaError(f"{table}: {'; '.join(type_mismatches)}")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the declared columns of ``table``. Values that fail to cast become null."""
    require_columns(table, df.schema)
    return df.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table]
        )
    )


def require_columns(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column of ``table`` is missing. Types are not checked."""
    missing = [name for name in SCHEMAS[table].names if name not in actual_schema.names]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
