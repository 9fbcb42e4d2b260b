"""Entry points that load and validate inputs.

CSV jobs take the location of the source files. If it is omitted, they first export the Parquet
table of the same name to CSV, which verifies that the CSV round trip is lossless.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onsetflow.operators.changes import diff_snapshots
from onsetflow.plans.ingest.deliveries import (
    profile_columns,
    export_csv_delivery,
    load_deliveries,
)
from onsetflow.plans.ingest.onset_lists import (
    filter_valid_lines,
    import_onset_list,
    merge_onset_list,
    deduplicate_by_stay,
)
from onsetflow.plans.ingest.validation import CHECKED_TABLES, input_checks
from onsetflow.sources.files import Location
from onsetflow.sources.inputs import Inputs, read_validated_inputs, read_input
from onsetflow.sources.store import Store

SOURCE_TABLES = ("antibiotic", "microbiologyevents", "sofa", "chartevents")


def cohort_csv_import(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    csv: Location | None = None,
) -> DataFrame:
    """Parse a CSV onset list, write the valid lines as a cohort and quarantine the rest."""
    store = Store(spark, output)
    parsed_df = import_onset_list(store, inputs, csv)
    store.table("imported_cohort").replace(filter_valid_lines(parsed_df))
    return parsed_df.select("line_id", "stay_id", "sofa_time", "status")


def cohort_csv_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    csv: Location | None = None,
) -> DataFrame:
    """Upsert a CSV onset list into the onset table, which is seeded from the input cohort."""
    store = Store(spark, output)
    target_table = store.table("onset_list", ["stay_id"])
    if not target_table.exists():
        target_table.replace(deduplicate_by_stay(read_input(spark, inputs, "cohort")))
    old_df = target_table.read()
    parsed_df = import_onset_list(store, inputs, csv)
    merge_onset_list(target_table, filter_valid_lines(parsed_df))
    return diff_snapshots(old_df, target_table.read(), target_table.keys).select(
        "stay_id",
        "new.sofa_time",
        col("old.sofa_time").alias("previous_time"),
        "action",
    )


def source_files_load(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    csv: Location | None = None,
) -> DataFrame:
    """Load the four source tables from CSV, each file exactly once, and profile their columns.

    ``csv`` contains one folder per table. The output folder can be used as input to other jobs.
    """
    store = Store(spark, output)
    folders = {
        name: (
            f"{csv}/{name}"
            if csv
            else export_csv_delivery(store, inputs, name, once=True)
        )
        for name in SOURCE_TABLES
    }
    return profile_columns(load_deliveries(store, folders))


def input_validation_report(
    spark: SparkSession, inputs: Inputs, output: Location | None = None
) -> DataFrame:
    """Count the input rows that fail each validation rule and quarantine them by table."""
    store = Store(spark, output)
    checks = input_checks(*read_validated_inputs(spark, inputs, *CHECKED_TABLES))
    reports = [
        check.report(store.table(f"quarantine/{name}").replace(check.failures()))
        for name, check in checks.items()
    ]
    return reduce(DataFrame.unionByName, reports)
