"""Logistic regression classifiers fitted together in shared passes over one training table."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from onsetflow.functions.numeric import sigmoid
from onsetflow.models.newton import Loss, ParamsByModel, minimize
from onsetflow.models.partials import sum_over_partitions
from onsetflow.operators.joins import collect_small
from onsetflow.sources.inputs import create_literal_df

INTERCEPT = "(intercept)"

_TERMS_SCHEMA = (
    StructType()
    .add("model", "string")
    .add("term", "string")
    .add("coefficient", "double")
)

Penalty = Callable[[Loss], np.ndarray]


@dataclass(frozen=True, eq=False)
class ClassificationTask:
    """The 0/1 label and feature columns of one classifier. Rows with a null label are skipped."""

    label: Column
    features: Sequence[str]


@dataclass(frozen=True)
class Classifier:
    """A fitted model, with a coefficient for each feature column and for :data:`INTERCEPT`."""

    coefficients: Mapping[str, float]

    def risk(self) -> Column:
        """Return the predicted probability. Null features are treated as 0, as in training."""
        terms = (
            lit(value) if term == INTERCEPT else zeroifnull(term) * value
            for term, value in sorted(self.coefficients.items())
        )
        return sigmoid(sum(terms))


def ridge_per_row(strength: float) -> Penalty:
    """Return an L2 penalty that adds ``strength`` times each squared coefficient to the mean loss."""
    return lambda loss: 2 * strength * loss.n_rows * np.eye(len(loss.gradient))


def standardized_ridge(strength: float) -> Penalty:
    """Return an L2 penalty equivalent to a ridge on standardized features.

    At zero the Hessian is X'X / 4, which gives the training rows' means and variances, so
    scaling needs no extra pass. A weak penalty on the mean log odds keeps the coefficients
    finite when there is only one class.
    """

    def penalty(loss: Loss) -> np.ndarray:
        second_moments = 4 * loss.hessian / loss.n_rows
        means = second_moments[0]
        mean_squares = np.diag(second_moments)
        variances = mean_squares - means**2
        is_constant = variances <= 1e-9 * mean_squares
        scales = np.where(is_constant, np.maximum(mean_squares, 1.0), variances)
        scales[0] = 0
        return strength * np.diag(scales) + 0.01 * np.outer(means, means)

    return penalty


def fit_classifiers(
    training_df: DataFrame, tasks: Mapping[str, ClassificationTask], penalty: Penalty
) -> dict[str, Classifier]:
    """Fit one classifier per task. A task without labelled rows gets zero coefficients.

    The training data is cached between passes. If it is stored or checkpointed, losing an
    executor only requires re-reading that executor's partitions.
    """
    feature_cols = list(
        dict.fromkeys(name for task in tasks.values() for name in task.features)
    )
    matrix_df = training_df.select(
        *(
            task.label.cast("double").alias(f"y{i}")
            for i, task in enumerate(tasks.values())
        ),
        lit(1.0).alias("one"),
        *(
            zeroifnull(name).cast("double").alias(f"x{i}")
            for i, name in enumerate(feature_cols)
        ),
    )
    intercept_index = len(tasks)
    layout = {
        model: (
            label_index,
            [
                intercept_index,
                *(
                    intercept_index + 1 + feature_cols.index(name)
                    for name in task.features
                ),
            ],
        )
        for label_index, (model, task) in enumerate(tasks.items())
    }

    def compute_losses(params_by_model: ParamsByModel) -> dict[str, Loss]:
        sums = sum_over_partitions(
            matrix_df, lambda batch: _batch_losses(batch, layout, params_by_model)
        )
        return {
            model: _unpack_loss(packed, len(params_by_model[model]))
            for model, packed in sums.items()
        }

    matrix_df.persist()
    try:
        param_counts = {model: len(task.features) + 1 for model, task in tasks.items()}
        solutions = minimize(compute_losses, param_counts, penalty)
    finally:
        matrix_df.unpersist()
    return {
        model: Classifier(
            dict(zip([INTERCEPT, *task.features], solutions[model].tolist()))
        )
        for model, task in tasks.items()
    }


def _batch_losses(
    batch: pa.RecordBatch,
    layout: Mapping[str, tuple[int, list[int]]],
    params_by_model: ParamsByModel,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each model's row count, loss, gradient and Hessian for a batch as one flat array."""
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    for model, params in params_by_model.items():
        label_index, feature_indices = layout[model]
        labelled_rows = values[~np.isnan(values[:, label_index])]
        if len(labelled_rows):
            x = labelled_rows[:, feature_indices]
            y = labelled_rows[:, label_index]
            log_odds = x @ params
            log_partition = np.logaddexp(0, log_odds)
            risk = np.exp(log_odds - log_partition)
            loss = np.sum(log_partition - y * log_odds)
            hessian = (x.T * (risk * (1 - risk))) @ x
            yield model, np.concatenate(
                [[len(y), loss], (risk - y) @ x, hessian.ravel()]
            )


def _unpack_loss(packed: np.ndarray, size: int) -> Loss:
    return Loss(
        packed[0],
        packed[1],
        packed[2 : 2 + size],
        packed[2 + size :].reshape(size, size),
    )


def to_terms(spark: SparkSession, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Convert classifiers to a DataFrame of ``model``, ``term`` and ``coefficient``."""
    records = (
        {"model": model, "term": term, "coefficient": value}
        for model, classifier in classifiers.items()
        for term, value in classifier.coefficients.items()
    )
    return create_literal_df(spark, records, _TERMS_SCHEMA)


def from_terms(terms_df: DataFrame) -> dict[str, Classifier]:
    """Rebuild classifiers from the output of :func:`to_terms`."""
    coefficients: dict[str, dict[str, float]] = {}
    for row in collect_small(terms_df, "model terms"):
        coefficients.setdefault(row.model, {})[row.term] = row.coefficient
    return {model: Classifier(values) for model, values in coefficients.items()}
