"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams of all labelled texts. Each language's model is a few sorted
arrays of n-gram hashes, small enough to broadcast. A text is assigned the language with the lowest
per-character cross-entropy. A calibration model scores held-out texts to calibrate the confidence
score and the cross-entropy threshold above which a text is rejected as an unknown language.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    pmod,
    xxhash64,
)

from onsetflow.llm import arrays
from onsetflow.llm.documents import with_arrow_column, text_bytes
from onsetflow.llm.words import add_boundary_tokens, ngram_hashes, positions_after
from onsetflow.llm.workspace import Workspace

UNDETERMINED = "und"

_SPACE = 0x20
_UNSEEN_CHAR_PROBABILITY = 1 / 0x10000
_TEMPERATURES = tuple(2.0**power for power in range(9))
_MAX_BATCH_BYTES = 1 << 20


class NgramLevel(NamedTuple):
    """One order of a language's model: P = discounted P (``shares``) + backoff * lower-order P."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModels:
    order: int
    levels: dict[str, list[NgramLevel]]
    limits: dict[str, float]  # maximum accepted cross-entropy per language
    temperature: float = 1.0


def fit_language_models(
    labelled_docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    acceptance_rate: float = 0.995,
) -> LanguageModels:
    """Fit the models on rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    The models keep the ``max_grams`` n-grams with the highest relative frequency in their language
    and back off for the rest. First, 10% of the texts are held out and each language's threshold is
    set to accept a fraction ``acceptance_rate`` of them. The final models are fit on all texts.
    """
    texts = labelled_docs.filter(
        col("text").isNotNull() & col("lang").isNotNull()
    ).select(
        col("lang").cast("string"),
        text_bytes().alias("text"),
        (pmod(xxhash64("text"), lit(10)) == 0).alias("spared"),
    )
    with Workspace(labelled_docs.sparkSession) as workspace:
        counts = workspace.table(
            texts.mapInArrow(
                partial(_count_ngrams, order=order),
                "lang string, gram binary, n long, trial long",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"), F.sum("trial").alias("trial"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        top_ngrams = workspace.table(
            counts.join(totals, "lang")
            .orderBy(desc(col("n") / col("total")), "lang", "gram")
            .limit(max_grams)
        ).toArrow()
    calibration_models, final_models = (
        _build_language_models(top_ngrams, column, order) for column in ("trial", "n")
    )
    thresholds, temperature = _calibrate(
        texts.filter("spared"), calibration_models, acceptance_rate
    )
    return replace(final_models, limits=thresholds, temperature=temperature)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits and ``rejected``.

    Only ``text`` is read, without truncation. Rejected texts still report the closest language.
    If a text is null or has no letters, or no language was fitted, it is labelled ``und`` with
    score 0 and rejected. Ties go to the language that sorts first. Other columns pass through,
    unless an output column of the same name overwrites them.
    """
    docs, metrics = _compute_entropies(docs, models)
    entropies = metrics["entropies"]
    min_entropy = array_min(entropies)
    best_index = (array_position(entropies, min_entropy) - 1).cast("int")
    languages = lit(list(models.levels)).cast("array<string>")
    thresholds = lit([models.limits.get(lang, np.inf) for lang in models.levels])
    return docs.withColumns(
        {
            "lang_pred": coalesce(get(languages, best_index), lit(UNDETERMINED)),
            "score": coalesce(
                _posterior(metrics, min_entropy, models.temperature), lit(0.0)
            ),
            "cross_entropy": min_entropy,
            "rejected": coalesce(
                min_entropy > get(thresholds.cast("array<double>"), best_index),
                lit(True),
            ),
        }
    ).drop(metrics)


def _encode_characters(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return boundary-padded lowercase code points, offsets, and whether each text has a letter.

    Each run of characters that are neither letters nor marks is collapsed to one space.
    """
    lowercased = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
    codes = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    offsets = arrays.lengths_to_offsets([len(text) for text in lowercased])
    code_counts = np.bincount(codes)
    categories = np.zeros(len(code_counts), np.uint8)
    for code in np.flatnonzero(code_counts):
        categories[code] = ord(unicodedata.category(chr(code))[0])
    categories = categories[codes]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    follows_word = np.append(False, in_word)
    follows_word[offsets] = False
    keep_indices = np.flatnonzero(in_word | follows_word[:-1])
    normalized = np.where(in_word, codes, np.uint32(_SPACE))[keep_indices]
    has_letter = np.array(
        [letters.any() for letters in np.split(is_letter, offsets[1:-1])]
    )
    return (
        *add_boundary_tokens(
            normalized, np.searchsorted(keep_indices, offsets), order - 1
        ),
        has_letter,
    )


def _distinct_ngrams(
    characters: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, and an index into them per predicted position."""
    ends = positions_after(offsets, order - 1)
    encoded = pa.array(ngram_hashes(characters, order)[-1][ends]).dictionary_encode()
    gram_indices = encoded.indices.to_numpy()
    distinct_ends = np.empty(len(encoded.dictionary), np.int64)
    distinct_ends[gram_indices] = ends
    return characters[distinct_ends[:, None] + np.arange(1 - order, 1)], gram_indices


def _row_hashes(grams: np.ndarray) -> np.ndarray:
    length = grams.shape[1]
    if length == 0:
        return np.zeros(len(grams), np.uint64)
    return ngram_hashes(grams.ravel(), length)[-1][length - 1 :: length]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in arrays.split_batches([lang_batch], limit=_MAX_BATCH_BYTES):
                characters, offsets, _ = _encode_characters(chunk["text"], order)
                grams, gram_indices = _distinct_ngrams(characters, offsets, order)
                is_held_out = chunk["spared"].to_numpy(zero_copy_only=False)
                is_train = np.repeat(~is_held_out, np.diff(offsets) - order + 1)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": arrays.binary_column(
                            grams, np.arange(len(grams) + 1) * order
                        ),
                        "n": np.bincount(gram_indices),
                        "trial": np.bincount(
                            gram_indices[is_train], minlength=len(grams)
                        ),
                    }
                )


def _build_language_models(
    counts: pa.Table, count_col: str, order: int
) -> LanguageModels:
    observed = counts.filter(pc.field(count_col) > 0)
    levels = {}
    for lang in sorted(observed["lang"].unique().to_pylist()):
        lang_counts = observed.filter(pc.field("lang") == lang)
        grams = np.frombuffer(b"".join(lang_counts["gram"].to_pylist()), "<u4").reshape(
            -1, order
        )
        levels[lang] = kneser_ney_levels(grams, lang_counts[count_col].to_numpy())
    return LanguageModels(order, levels, {})


def kneser_ney_levels(grams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Smooth the counts of distinct n-grams and return the levels, lowest order first.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    """
    levels = []
    while grams.shape[1]:
        n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        contexts, context_indices = np.unique(
            _row_hashes(grams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        hashes = _row_hashes(grams)
        hash_order = np.argsort(hashes)
        discounted_probs = (counts - discount) / totals[context_indices]
        backoffs = discount * np.bincount(context_indices) / totals
        levels.insert(
            0,
            NgramLevel(
                hashes[hash_order], discounted_probs[hash_order], contexts, backoffs
            ),
        )
        _, first_indices, counts = np.unique(
            _row_hashes(grams[:, 1:]), return_index=True, return_counts=True
        )
        grams = grams[first_indices, 1:]
    return levels


def ngram_probabilities(
    grams: np.ndarray, lang_levels: list[list[NgramLevel]]
) -> np.ndarray:
    """Return P(last character | preceding characters) for each language and n-gram."""
    probabilities = np.full((len(lang_levels), len(grams)), _UNSEEN_CHAR_PROBABILITY)
    for length, levels in enumerate(zip(*lang_levels), 1):
        suffixes, suffix_indices = np.unique(
            _row_hashes(grams[:, -length:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _row_hashes(grams[:, -length:-1]), return_inverse=True
        )
        for lang_probs, level in zip(probabilities, levels):
            lang_probs *= _look_up(level.contexts, level.backoffs, contexts, 1.0)[
                context_indices
            ]
            lang_probs += _look_up(level.grams, level.shares, suffixes, 0.0)[
                suffix_indices
            ]
    return probabilities


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    result = np.full(len(queries), default)
    found, indices = arrays.find(keys, queries)
    result[found] = values[indices]
    return result


def _compute_entropies(
    docs: DataFrame, models: LanguageModels
) -> tuple[DataFrame, Column]:
    """Add a struct of ``length`` and per-language ``entropies``, null for texts without letters."""
    order = models.order
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        [[tuple(level) for level in levels] for levels in models.levels.values()]
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        lang_levels = [
            [NgramLevel(*level) for level in levels]
            for levels in broadcast_levels.value
        ]
        lengths = np.ones(len(texts), np.int64)
        total_bits = np.zeros((len(texts), len(lang_levels)))
        is_scorable = np.zeros(len(texts), bool)
        for rows in (
            arrays.slice_texts_by_size(texts, _MAX_BATCH_BYTES) if lang_levels else ()
        ):
            characters, offsets, is_scorable[rows] = _encode_characters(
                texts[rows], order
            )
            grams, gram_indices = _distinct_ngrams(characters, offsets, order)
            lengths[rows] = np.diff(offsets) - order + 1
            starts = arrays.lengths_to_offsets(lengths[rows])[:-1]
            for lang_index, gram_bits in enumerate(
                -np.log2(ngram_probabilities(grams, lang_levels))
            ):
                total_bits[rows, lang_index] = np.add.reduceat(
                    gram_bits[gram_indices], starts
                )
        offsets = np.arange(len(texts) + 1) * len(lang_levels)
        entropies = arrays.list_column((total_bits / lengths[:, None]).ravel(), offsets)
        return pa.StructArray.from_arrays(
            [lengths, entropies], ["length", "entropies"], mask=pa.array(~is_scorable)
        )

    return with_arrow_column(
        docs,
        score_texts,
        "struct<length: long, entropies: array<double>>",
        text_bytes(),
    )


def _posterior(metrics: Column, entropy: Column, temperature: float) -> Column:
    """Return the temperature-scaled posterior probability of the language with this ``entropy``."""
    min_entropy = array_min(metrics["entropies"])

    def odds(lang_entropy: Column) -> Column:
        return F.pow(
            2.0, (min_entropy - lang_entropy) * metrics["length"] / temperature
        )

    return odds(entropy) / aggregate(
        metrics["entropies"], lit(0.0), lambda acc, x: acc + odds(x)
    )


def _calibrate(
    held_out: DataFrame, models: LanguageModels, acceptance_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language rejection thresholds and the temperature that minimizes log loss."""
    languages = list(models.levels)
    docs, metrics = _compute_entropies(
        held_out.filter(col("lang").isin(languages)), models
    )
    label_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    label_entropy = get(metrics["entropies"], label_index.cast("int"))
    # Clip probabilities so that a few mislabelled texts do not lower every prediction's confidence.
    losses = [
        -log(greatest(_posterior(metrics, label_entropy, t), lit(1e-4)))
        for t in _TEMPERATURES
    ]
    lang_stats = (
        docs.filter(label_entropy.isNotNull())
        .groupBy("lang")
        .agg(
            count("*").alias("texts"),
            percentile_approx(label_entropy, acceptance_rate).alias("limit"),
            array(*map(F.sum, losses)).alias("losses"),
        )
        .collect()
    )
    total_losses = sum(
        (np.array(row.losses) for row in lang_stats), np.zeros(len(losses))
    )
    # Skip languages with too few samples, whose thresholds would reject many valid texts.
    thresholds = {row.lang: row.limit for row in lang_stats if row.texts >= 20}
    return thresholds, _TEMPERATURES[int(np.argmin(total_losses))]
