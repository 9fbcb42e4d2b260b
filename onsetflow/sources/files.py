"""File utilities for any file system that Spark can read."""

import os
import re
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, isnull, xxhash64

Location = str | os.PathLike


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List paths in ``directory`` matching ``pattern``. A missing directory gives an empty list."""
    file_system, path = _resolve_hadoop_path(
        spark, f"{_escape_glob(directory)}/{pattern}"
    )
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    if matches is None:
        return []
    # Fetch the paths from the JVM as a single string to avoid one Py4J call per path.
    return spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\n").splitlines()


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that counts duplicates and ignores row order and file layout."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    return concat_ws("_", count("*"), F.sum(row_hash))


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten.

    DataFrames that are not file-backed have no stable identity and always get a new fingerprint.
    """
    input_files = [df.inputFiles() for df in dfs]
    if not all(input_files):
        return uuid4().hex
    paths = [_escape_glob(unquote(uri)) for uri in set().union(*input_files)]
    listing = dfs[0].sparkSession.read.format("binaryFile").load(paths)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return listing.agg(F.hex(digest)).first()[0]
