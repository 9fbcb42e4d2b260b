"""Fit classifiers on the training split and score all splits with the saved models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from onsetflow.models.logistic import (
    ClassificationTask,
    fit_classifiers,
    from_terms,
    standardized_ridge,
    to_terms,
)
from onsetflow.plans.datasets.labels import TRAIN, with_split
from onsetflow.sources.scratch import materialize
from onsetflow.sources.store import Table

# Comparable to a few dozen examples: stabilizes fits on small datasets, negligible on large ones.
_RIDGE_PENALTY = 10.0


def fit_risk_models(
    examples: DataFrame, tasks: Mapping[str, ClassificationTask]
) -> DataFrame:
    """Fit a classifier per task on the training split and return a DataFrame of model terms."""
    train_df = examples.filter(col("split") == TRAIN)
    classifiers = fit_classifiers(train_df, tasks, standardized_ridge(_RIDGE_PENALTY))
    return to_terms(examples.sparkSession, classifiers)


def build_risk_columns(terms: DataFrame) -> dict[str, Column]:
    """Return risk expressions by model name, usable on any DataFrame with the model's features."""
    return {name: classifier.risk() for name, classifier in from_terms(terms).items()}


def fit_and_score(
    examples: DataFrame,
    tasks: Mapping[str | int, ClassificationTask],
    model_table: Table,
    task_col: str,
) -> DataFrame:
    """Fit a classifier per task, save them to ``model_table``, and score with the saved models.

    The result has ``point_id``, the task's key as ``task_col``, ``split``, ``label`` and
    ``risk`` for every example that has a label in that task.
    """
    examples = materialize(with_split(examples))
    tasks_by_name = {f"{task_col}={key}": task for key, task in tasks.items()}
    risk_cols = build_risk_columns(
        model_table.replace(fit_risk_models(examples, tasks_by_name))
    )
    predictions = (
        struct(
            lit(key).alias(task_col),
            "split",
            task.label.alias("label"),
            risk_cols[name].alias("risk"),
        )
        for name, (key, task) in zip(tasks_by_name, tasks.items())
    )
    return examples.select("point_id", inline(array(*predictions))).filter(
        isnotnull("label")
    )
