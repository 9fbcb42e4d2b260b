"""Read and write a lossless CSV dialect.

The dialect is RFC 4180 with a header. An unquoted empty field is null and a quoted one is the
empty string. Leading and trailing whitespace, line breaks, microseconds and full double precision
are preserved.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so limit the file size.
_ROWS_PER_FILE = 2_000_000


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a configured CSV writer for ``df``. The caller supplies the output path."""
    return df.write.format("csv").options(
        **_DIALECT,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing the job if a header or record does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_read_options(_has_string_columns(schema)))
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read manually created CSV files, treating every column in the header as a string.

    Records with too few or too many fields also have their raw text in ``malformed_line``.
    """
    reader = spark.read.options(**_read_options(multiline=True))
    column_names = [*reader.csv(path).columns, "malformed_line"]
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return reader.csv(
        path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord="malformed_line"
    )


def stream_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_csv`, but stream files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**_read_options(_has_string_columns(schema)))
        .csv(path)
    )


def _has_string_columns(schema: StructType) -> bool:
    return any(isinstance(field.dataType, StringType) for field in schema)


def _read_options(multiline: bool) -> dict[str, str | bool]:
    return {
        **_DIALECT,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": multiline,
        # Spark replaces unquoted empty fields with nullValue, then reads every match as null. The
        # default is the empty string, which would turn quoted empty fields into null as well.
        "nullValue": uuid4().hex,
    }
