"""Parse, validate and merge user-supplied CSV onset lists."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from onsetflow.functions.text import parse_integer, parse_time
from onsetflow.operators.changes import get_changed_rows
from onsetflow.plans.cohort.onset import get_earliest_onsets
from onsetflow.plans.ingest.deliveries import export_csv_delivery
from onsetflow.sources.csv_files import read_csv_text
from onsetflow.sources.files import Location
from onsetflow.sources.inputs import Inputs
from onsetflow.sources.schemas import require_columns
from onsetflow.sources.store import Store, Table

STATUS_OK = "ok"


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse ``stay_id`` and ``sofa_time``, keep the originals as ``raw_*`` and add a ``status``.

    Unparseable fields become null instead of failing the job. ``line_id`` is optional and extra
    columns are ignored, so an exported cohort is valid input.
    """
    require_columns("cohort", raw_df.schema)
    line_id = col("line_id") if "line_id" in raw_df.columns else lit(None)
    status = (
        when(isnotnull("malformed_line"), "bad_line")
        .when(isnull("stay_id"), "bad_stay_id")
        .when(isnull("sofa_time"), "bad_sofa_time")
        .otherwise(STATUS_OK)
    )
    return raw_df.select(
        line_id.try_cast("long").alias("line_id"),
        col("stay_id").alias("raw_stay_id"),
        col("sofa_time").alias("raw_sofa_time"),
        "malformed_line",
        parse_integer("stay_id").alias("stay_id"),
        parse_time("sofa_time").alias("sofa_time"),
    ).withColumn("status", status)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as a typed cohort."""
    return parsed_df.filter(col("status") == STATUS_OK).select("stay_id", "sofa_time")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw values and rejection reason."""
    return parsed_df.filter(col("status") != STATUS_OK).drop("stay_id", "sofa_time")


def import_onset_list(
    store: Store, inputs: Inputs, csv_path: Location | None
) -> DataFrame:
    """Parse ``csv_path`` (by default an export of ``cohort_csv``) and quarantine invalid lines."""
    path = os.fspath(csv_path or export_csv_delivery(store, inputs, "cohort_csv"))
    parsed_df = parse_lines(read_csv_text(store.spark, path))
    store.table("quarantine/cohort_csv").replace(rejected(parsed_df))
    return parsed_df


def deduplicate_by_stay(cohort: DataFrame) -> DataFrame:
    """Deduplicate by ``stay_id``, keeping the earliest ``sofa_time``."""
    return get_earliest_onsets(cohort).withColumnRenamed("onset_time", "sofa_time")


def merge_onset_list(target_table: Table, source_df: DataFrame) -> DataFrame:
    """Upsert parsed onsets by stay, overwriting existing times, and return the rows written."""
    updates_df = deduplicate_by_stay(source_df)
    existing_df = target_table.read(matching=updates_df.select("stay_id"))
    return target_table.upsert(
        get_changed_rows(existing_df, updates_df, target_table.keys)
    )
