"""Filter low-quality documents by perplexity under a language model trained on trusted text.

Perplexity varies by language, partly because languages are unevenly represented in the trusted
text. Each language therefore has its own threshold, derived from its perplexity quantiles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from onsetflow.llm.documents import KEY, join_as_struct, key_columns
from onsetflow.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from onsetflow.llm.workspace import Workspace


@dataclass(frozen=True)
class QualityRule:
    """Settings for model training and perplexity thresholds.

    The model is trained on at most ``max_training_docs`` trusted documents, sampled by hash from a
    two-thirds split. A language's threshold is ``tolerance`` times the ``quantile`` of the
    perplexity of its held-out trusted documents. With fewer than ``min_examples`` of those, the
    upper quartile of all its unseen documents is used in place of that quantile.
    """

    order: int = 3
    max_training_docs: int = 4000
    quantile: float = 0.95
    tolerance: float = 5.0
    min_examples: int = 10


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Classify each row of ``docs`` (``doc_id``, ``text``, ``lang``), given the trusted ``doc_id``.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold``, ``keep``, and
    ``trained_on``, which flags perplexities that are low because the text was in the training set.

    Null and blank texts are rejected. A perplexity equal to the threshold passes. A null language
    forms its own group. Without any trusted text, every text with at least one word is kept.
    Duplicate rows get identical results, and other columns are ignored.
    """
    return _compute_verdicts(docs, trusted_ids, rule).drop(*KEY)


def filter_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows that pass :func:`classify_quality`, preserving the input schema.

    Rows with the same id and text but different languages are all kept if any of them passes.
    """
    verdicts = (
        _compute_verdicts(docs, trusted_ids, rule)
        .groupBy(*KEY)
        .agg(F.max("keep").alias("keep"))
    )
    docs, rejection = join_as_struct(docs, verdicts.filter(~col("keep")))
    return docs.filter(rejection.isNull()).drop(rejection)


def _compute_verdicts(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule
) -> DataFrame:
    trusted = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    with Workspace(docs.sparkSession) as workspace:
        doc_metadata = workspace.table(
            docs.select(
                *key_columns(), "doc_id", "lang", xxhash64("text").alias("draw")
            )
            .join(trusted, "doc_id", "left")
            .fillna({"trusted": False})
        )
        train_sample = workspace.table(
            doc_metadata.filter(col("trusted") & (pmod("draw", lit(3)) > 0))
            .groupBy("draw")
            .agg(F.min(struct(*KEY)).alias("key"))
            .orderBy("draw")
            .limit(rule.max_training_docs)
            .select("draw", "key.*", lit(True).alias("trained_on"))
        )
        train_texts = docs.select(*key_columns(), "text").join(
            broadcast(train_sample), KEY, "left_semi"
        )
        model = fit_kneser_ney(train_texts.distinct(), rule.order)
        scored = workspace.table(
            doc_metadata.join(compute_perplexities(docs, model), KEY)
            .join(broadcast(train_sample.drop(*KEY)), "draw", "left")
            .fillna({"trained_on": False})
        )
        has_words = col("n_tokens") > 1
        thresholds = (
            scored.filter(has_words & ~col("trained_on"))
            .groupBy(col("lang").alias("threshold_lang"))
            .agg(_perplexity_threshold(rule).alias("threshold"))
        )
        with_thresholds = scored.join(
            thresholds, col("lang").eqNullSafe(col("threshold_lang")), "left"
        )
        passes_threshold = coalesce(col("perplexity") <= col("threshold"), lit(True))
        return workspace.result(
            with_thresholds.withColumn("keep", has_words & passes_threshold).select(
                *KEY,
                "doc_id",
                "lang",
                "n_tokens",
                "perplexity",
                "threshold",
                "keep",
                "trained_on"
            )
        )


def _perplexity_threshold(rule: QualityRule) -> Column:
    trusted_perplexity = when(col("trusted"), col("perplexity"))
    has_min_examples = count(trusted_perplexity) >= rule.min_examples
    baseline = when(
        has_min_examples, percentile_approx(trusted_perplexity, rule.quantile)
    )
    return rule.tolerance * baseline.otherwise(percentile_approx("perplexity", 0.75))
