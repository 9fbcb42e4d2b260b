"""Helpers that build small tables and compare results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from onsetflow.cli import available_jobs
from onsetflow.sources.schemas import SCHEMAS
from onsetflow.sources.store import VersionedFolder

JOBS = available_jobs()

# Disable AQE partition coalescing so that small test data still spans multiple partitions.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Records = Iterable[Mapping[str, object]]


def at(text: str) -> datetime:
    """Parse "DD" or "DD HH:MM[:SS[.ffffff]]" as a timestamp in January 2150."""
    return datetime.fromisoformat(f"2150-01-{text}")


def make_arrow_table(name: str, records: Records) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: Records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def override_inputs(
    input_dir: Path, **overrides: DataFrame
) -> dict[str, Path | DataFrame]:
    """Map table names to their Parquet paths in ``input_dir``, then apply ``overrides``."""
    return {path.stem: path for path in input_dir.glob("*.parquet")} | overrides


def write_tables(output_dir: Path, **tables: Records) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), output_dir / f"{name}.parquet")
    return output_dir


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if it has no SQL equivalent."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.duckdb_sql"), job_name.upper(), None)


def query(input_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in input_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in a sort order that tolerates small floating-point differences."""
    if columns:
        result = result.select(list(columns))
    return sorted(_to_tuples(result), key=_sort_key)


def assert_rows_equal(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(sorted(actual, key=_sort_key), expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == schema.simpleString()
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def pairwise_auroc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute the AUROC by comparing every positive with every negative."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def run_with_restarts(job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job`` to completion, simulating a crash and restart after each distinct write."""
    original_write = VersionedFolder.write
    seen_writes = set()

    def write_and_crash(folder, writer, tag=None, *args, **kwargs):
        path = original_write(folder, writer, tag, *args, **kwargs)
        if (folder.path, tag) not in seen_writes:
            seen_writes.add((folder.path, tag))
            raise RuntimeError("simulated stop")
        return path

    with patch.object(VersionedFolder, "write", write_and_crash):
        while True:
            try:
                return job()
            except (RuntimeError, StreamingQueryException) as error:
                if "simulated stop" not in str(error):
                    raise


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def count_shuffled_rows(
    spark: SparkSession, build_df: Callable[[], DataFrame], column: str
) -> int:
    """Execute ``build_df()`` and count the rows written by shuffles that include ``column``."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = build_df()
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    count = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().names()):
            count += node.metrics().apply("shuffleRecordsWritten").value()
    return count


def _to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    rounded_floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
    return repr(exact_values), rounded_floats


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
