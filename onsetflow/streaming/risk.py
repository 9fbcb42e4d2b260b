"""Streaming linear risk scores per stay, and alert episodes built from a stream of scores."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from onsetflow.functions.measures import Measure, max_measure
from onsetflow.functions.numeric import count_non_null
from onsetflow.functions.times import bin_index, shift
from onsetflow.operators.changes import get_changed_rows
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.partitions import partial_latest
from onsetflow.operators.series import sample
from onsetflow.plans.cohort.actions import first_action_measures, with_care_stage
from onsetflow.plans.risk.linear import LinearModel
from onsetflow.sources.inputs import create_literal_df
from onsetflow.sources.schemas import SCHEMAS
from onsetflow.sources.scratch import cached, materialize
from onsetflow.sources.store import Table
from onsetflow.streaming.state import accumulated, revised_series, stored_beside

HISTORY_SETTINGS = {
    # With any lower limit, Spark recomputes the Arrow batch size for every row, which is slower
    # than sending the row. Readings are narrow, so the row limit already keeps batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Low-cardinality vital values fit in the dictionary page. High-cardinality timestamps
    # overflow it and fall back to plain encoding, which is faster to write for them.
    "parquet.dictionary.page.size": str(32 << 10),
}


def _latest_sample_measures(model: LinearModel) -> dict[str, Measure]:
    """Build a latest-reading measure per term, so older readings never overwrite newer ones."""
    latest = max_measure(sample("charttime", "valuenum"))
    return {
        term.column: latest.only(col("itemid") == term.itemid) for term in model.terms
    }


def update_risk_history(
    history: Table, latest: Table, readings: DataFrame, tag: str, model: LinearModel
) -> None:
    """Upsert a risk score per ``bin_end`` with readings, using each vital's as-of value."""
    term_filters = {term.column: col("itemid") == term.itemid for term in model.terms}
    measures = {
        name: max_measure(sample(f"{name}_time", f"{name}_value")).only(
            isnotnull(f"{name}_time")
        )
        for name in term_filters
    }
    prev_values = {column: col(f"earlier_{column}.value") for column in term_filters}
    curr_values = {
        column: coalesce(f"{column}.value", prev_values[column])
        for column in term_filters
    }
    scores = {
        "n_vitals": count_non_null(curr_values.values()),
        "risk": model.risk(curr_values.get),
        "prev_risk": when(
            count_non_null(prev_values.values()) > 0, model.risk(prev_values.get)
        ),
    }
    # Sample structs force a sort-based aggregation, so pre-aggregate the readings into bins.
    with cached(
        partial_latest(readings, history.keys, "charttime", "valuenum", term_filters)
    ) as bins:
        changed = revised_series(
            history, latest, bins, measures, tag, carry=_strip_sample_time
        )
        history.upsert(changed.withColumns(scores), tag)


def _strip_sample_time(earlier: Column) -> Column:
    """Null out a sample's timestamp to save storage. It still sorts before later samples."""
    return earlier.withField("time", lit(None).cast("timestamp_ntz"))


@dataclass(frozen=True, eq=False)
class PatientState:
    """Maintain per-stay ``state``, per-patient first actions (``firsts``) and ``waiting`` stays.

    A waiting stay has readings but no admission record yet. Its state has a null ``subject_id``.
    """

    state: Table
    firsts: Table
    waiting: Table
    model: LinearModel

    def update(self, events: DataFrame, tag: str, stays: DataFrame) -> None:
        """Upsert stays that have a new reading, patient action or admission record.

        ``events`` contains readings, keyed by stay, and clinical actions, keyed by patient.
        """
        actions = events.filter(isnotnull("action"))
        first_actions = accumulated(self.firsts, actions, first_action_measures(), tag)
        stays_to_restage = stays.join(
            self.firsts.upsert(first_actions, tag), "subject_id", "left_semi"
        )
        refresh_ids = stays_to_restage.select("stay_id")
        if self.waiting.exists(before=tag):
            refresh_ids = refresh_ids.union(self._admitted(stays, tag))
        readings = events.filter(isnull("action"))
        self._refresh(
            readings.unionByName(refresh_ids, allowMissingColumns=True), tag, stays
        )

    def admit_waiting(self, stays: DataFrame) -> None:
        """Refresh waiting stays whose admission record has arrived, even without new events."""
        admitted = materialize(self._admitted(stays, None))
        if not admitted.isEmpty():
            empty_df = create_literal_df(stays.sparkSession, [], SCHEMAS["chartevents"])
            self._refresh(
                empty_df.unionByName(admitted, allowMissingColumns=True), None, stays
            )

    def _admitted(self, stays: DataFrame, tag: str | None) -> DataFrame:
        return (
            self.waiting.read(before=tag)
            .join(stays, "stay_id", "left_semi")
            .select("stay_id")
        )

    def _refresh(self, updates: DataFrame, tag: str | None, stays: DataFrame) -> None:
        model = self.model
        stays = stays.select("stay_id", "subject_id")
        measures = {
            "last_time": max_measure("charttime"),
            **_latest_sample_measures(model),
        }
        vitals = accumulated(self.state, updates, measures, tag).filter(
            isnotnull("last_time")
        )
        affected_stays = stays.join(
            updates.select("stay_id").distinct(), "stay_id", "left_semi"
        )
        first_actions = self.firsts.read(matching=affected_stays.select("subject_id"))
        staged = with_care_stage(
            vitals.join(stays, "stay_id", "left"), first_actions, "last_time"
        )
        risk = model.risk(lambda column: col(f"{column}.value"))
        scored = staged.withColumns(
            {"n_vitals": count_non_null(model.items), "risk": risk}
        )

        upserted = self.state.upsert(scored, tag).select("stay_id", "subject_id")
        is_admitted = isnotnull("subject_id")
        changes = upserted.filter(~is_admitted)
        if self.waiting.exists(before=tag):
            prev_waiting = upserted.join(
                self.waiting.read(before=tag), "stay_id", "left_semi"
            )
            changes = changes.union(prev_waiting.filter(is_admitted))
        self.waiting.upsert(changes, tag, delete=is_admitted)


def update_episodes(
    episodes: Table, seen: Table, alerts: DataFrame, tag: str, max_gap: timedelta
) -> None:
    """Sessionize alerts at most ``max_gap`` apart by extending, merging or creating episodes.

    ``seen`` stores the alert timestamps already processed, so duplicates are not counted twice.
    """
    series_keys = ["stay_id", "target"]
    new_times = alerts.select(*series_keys, "t").distinct()
    if seen.exists(before=tag):
        seen_times = stored_beside(seen, alerts, "stay_id", tag)
        new_times = new_times.join(seen_times, new_times.columns, "left_anti")
    new_times = seen.append(new_times, tag).withColumn("is_new", lit(True))

    # Alerts in the same max_gap-wide bin always share an episode, so pre-aggregate each series
    # to a few intervals per day before any task has to sort it.
    intervals = (
        alerts.unionByName(new_times, allowMissingColumns=True)
        .groupBy(*series_keys, bin_index("t", max_gap).alias("block"))
        .agg(
            F.min("t").alias("first_time"),
            F.max("t").alias("last_time"),
            count("is_new").alias("n_times"),
            F.max("score").alias("peak_score"),
        )
        .drop("block")
    )
    if not episodes.exists(before=tag):
        episodes.upsert(_merge_episode_intervals(intervals, series_keys, max_gap), tag)
        return
    # Only episodes within max_gap of this batch's alerts can change.
    bounds = alerts.groupBy(*series_keys).agg(
        shift(F.min("t"), -max_gap).alias("_from"),
        shift(F.max("t"), max_gap).alias("_to"),
    )
    stored = episodes.read(matching=alerts.select("stay_id"), before=tag)
    existing = lookup_join(stored, bounds, series_keys, "inner").filter(
        "last_time >= _from AND first_time <= _to"
    )
    existing = existing.select(*stored.columns)
    merged = _merge_episode_intervals(
        intervals.unionByName(existing), series_keys, max_gap
    )
    episodes.upsert(
        get_changed_rows(existing, merged, episodes.keys),
        tag,
        delete=isnull("last_time"),
    )


def _merge_episode_intervals(
    intervals: DataFrame, series_keys: list[str], max_gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*series_keys).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("first_time") > shift(prev_max_end, max_gap))
        .withColumn("episode", count_if("opens").over(window))
        .groupBy(*series_keys, "episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_times").alias("n_times"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("episode")
    )
