"""Load folders of delivered CSV files into typed tables, processing each file exactly once."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from onsetflow.sources.csv_files import create_csv_writer, stream_csv
from onsetflow.sources.inputs import Inputs, read_input
from onsetflow.sources.schemas import SCHEMAS
from onsetflow.sources.store import Store

# Uncompressed CSV is over ten times the size of the equivalent Parquet files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def export_csv_delivery(
    store: Store, inputs: Inputs, table_name: str, once: bool = False
) -> str:
    """Export an input table as gzipped CSV files and return the folder path.

    If ``once`` is set, reuse an existing export and fail if the input differs from it.
    """
    df = read_input(store.spark, inputs, table_name)
    folder = store.folder(f"deliveries/{table_name}")
    writer = create_csv_writer(df).options(**_GZIP_OPTIONS)
    return folder.write(writer, folder.tag_for_copy(df)[1] if once else None)


def load_deliveries(store: Store, folders: Mapping[str, str]) -> dict[str, DataFrame]:
    """Append each folder's new files to the corresponding table and return the full tables.

    A streaming checkpoint tracks loaded files, so it is safe to rerun after an interruption or
    when new files arrive. A file with an invalid header fails its table's load.
    """
    queries = [
        stream_csv(store.spark, folder, SCHEMAS[name])
        .writeStream.format("parquet")
        .option("checkpointLocation", store.path(f"progress/{name}"))
        .trigger(availableNow=True)
        .start(store.path(f"{name}.parquet"))
        for name, folder in folders.items()
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return {name: read_input(store.spark, store.root, name) for name in folders}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per column to reconcile a load with its source."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(isnull(column)).alias("n_null"),
                count_distinct(column).alias("n_distinct"),
            )
            for column in df.columns
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )
