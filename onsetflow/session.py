"""SparkSession builders with defaults tuned for the jobs. No job's result depends on them."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and training iterations rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for a submitted application, leaving master and resources to the cluster."""
    config = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("onsetflow").config(map=config).getOrCreate()


def create_local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session, configured so that small tables still use every core."""
    cores = cores or os.cpu_count()
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(settings or {})})
