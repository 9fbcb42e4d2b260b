"""Snapshot diffs and incremental merges for keyed tables."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from onsetflow.functions.measures import Measures

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

# Flag column that is true when a row's key was never stored before, so it is a pure insert.
NEW_KEY = "_new_key"


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per key in either snapshot, with ``old`` and ``new`` structs and an ``action``.

    A row counts as updated if any of ``compare_cols`` differs. By default, all non-key columns
    are compared.
    """
    value_cols = new_df.drop(*keys).columns
    joined_df = old_df.select(*keys, struct(*value_cols).alias("old")).join(
        new_df.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    before, after = (
        struct(*(f"{side}.{name}" for name in compare_cols or value_cols))
        for side in ("old", "new")
    )
    action = (
        when(isnull("old"), INSERTED)
        .when(isnull("new"), DELETED)
        .when(before != after, UPDATED)
        .otherwise(UNCHANGED)
    )
    return joined_df.withColumn("action", action)


def get_changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted rows. Deleted rows are null in all non-key columns."""
    changed_df = diff_snapshots(old_df, new_df, keys).filter(col("action") != UNCHANGED)
    return changed_df.select(*keys, "new.*").select(*new_df.columns)


def merge_measures(
    new_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    non_null_measure: str | None = None,
) -> DataFrame:
    """Return ``new_df`` with its measures merged with those stored for the same keys.

    Pass ``non_null_measure``, the name of a measure that is never null, to add :data:`NEW_KEY`.
    """
    return _join_and_merge(new_df, stored_df, keys, measures, "left").select(
        *new_df.columns, *_new_key_columns(keys, non_null_measure)
    )


def merge_and_recompute(
    new_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    derive_columns: Callable[[DataFrame], DataFrame],
    non_null_measure: str | None = None,
) -> DataFrame:
    """Merge measures and recompute the columns that depend on neighbouring rows.

    ``stored_df`` must contain every row that ``new_df`` can affect. ``derive_columns`` adds the
    dependent columns to the merged measures. Only new or changed rows are returned.
    Pass ``non_null_measure``, the name of a measure that is never null, to add :data:`NEW_KEY`.
    """
    recomputed_df = derive_columns(
        _join_and_merge(new_df, stored_df, keys, measures, "full")
    )
    column_matches = (
        col(name).eqNullSafe(col(_stored_column_name(name)))
        for name in stored_df.drop(*keys).columns
    )
    return recomputed_df.filter(~reduce(and_, column_matches)).select(
        *stored_df.columns, *_new_key_columns(keys, non_null_measure)
    )


def _new_key_columns(keys: Sequence[str], non_null_measure: str | None) -> list[Column]:
    if non_null_measure is None:
        return []
    # Null keys never match in the join, even if a stored row exists, so don't flag them as new.
    is_new = reduce(
        and_, map(isnotnull, keys), isnull(_stored_column_name(non_null_measure))
    )
    return [is_new.alias(NEW_KEY)]


def _stored_column_name(name: str) -> str:
    return f"_stored_{name}"


def _join_and_merge(
    new_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    how: str,
) -> DataFrame:
    prefixed_df = stored_df.toDF(
        *(
            name if name in keys else _stored_column_name(name)
            for name in stored_df.columns
        )
    )
    merged_cols = {
        name: measure.merge(col(_stored_column_name(name)), col(name))
        for name, measure in measures.items()
    }
    return new_df.join(prefixed_df, list(keys), how).withColumns(merged_cols)
