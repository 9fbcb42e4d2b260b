"""Input readers and stored tables shared by jobs across packages."""

from pyspark.sql import DataFrame, SparkSession

from onsetflow.plans.cohort.actions import extract_clinical_actions
from onsetflow.plans.cohort.onset import get_earliest_onsets
from onsetflow.sources.inputs import Inputs, read_input, read_inputs
from onsetflow.sources.store import Store, Table, VersionedFolder


def read_onsets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the earliest ``onset_time`` per stay from the supplied cohort."""
    return get_earliest_onsets(read_input(spark, inputs, "cohort"))


def read_actions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """All blood cultures and systemic antibiotic orders."""
    return extract_clinical_actions(
        *read_inputs(spark, inputs, "microbiologyevents", "antibiotic")
    )


def get_suspicion_table(store: Store) -> Table:
    return store.table("suspicion_of_infection", ["subject_id", "ab_id"])


def get_cohort_table(store: Store) -> Table:
    return store.table("onset_cohort", ["stay_id"])


def get_cohort_export_folder(store: Store) -> VersionedFolder:
    return store.folder("onset_cohort_csv")
