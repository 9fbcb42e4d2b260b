"""Intermediate tables for one operator run, stored in a scratch directory shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from onsetflow.sources.scratch import materialize, get_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may be megabytes each, so row groups are kept small and their size is checked early.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Workspace:
    """Context manager for temporary tables that survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{get_scratch_dir(spark).rstrip('/')}/workspace-{uuid4().hex}"
        self._tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary Parquet table, readable until the context exits."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with _shuffle_cleanup_enabled(self.spark):
            df.write.options(**_FILE_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a checkpoint that remains readable after the context exits."""
        # Write a table first, since a direct checkpoint would retain its shuffle files for its lifetime.
        return materialize(self.table(df))
