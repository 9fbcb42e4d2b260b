"""Entry points that process clinical notes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onsetflow.functions.vectors import vector_length
from onsetflow.plans.cohort.tables import read_onsets
from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.grid import Grid, compute_dense_means
from onsetflow.plans.features.readings import LOOKBACK_HOURS, compute_per_stay_time
from onsetflow.plans.notes.encoding import encode_notes, encode_segments
from onsetflow.plans.notes.pooling import attention_pool, pool_by_bin, with_grid_notes
from onsetflow.plans.notes.text import label_notes, phrase_contrast, split_sections
from onsetflow.sources.files import Location
from onsetflow.sources.inputs import Inputs, read_input, read_inputs
from onsetflow.sources.store import Store


def note_mean_pooling(
    spark: SparkSession, inputs: Inputs, *, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Mean-pool note embeddings per stay and clock-aligned bin."""
    return pool_by_bin(read_input(spark, inputs, "notes"), bin_minutes)


def note_attention_pooling(
    spark: SparkSession, inputs: Inputs, *, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Attention-pool recent note embeddings at each prediction point, weighted by salience."""
    points, notes = read_inputs(spark, inputs, "prediction_points", "notes")
    pool_notes = partial(attention_pool, notes=notes, hours=lookback_hours)
    return compute_per_stay_time(points, pool_notes).drop("subject_id", "stay_id", "t")


def multimodal_bins(
    spark: SparkSession, inputs: Inputs, *, grid: Grid = Grid()
) -> DataFrame:
    """Join vital means and pooled note embeddings on the same pre-onset grid."""
    onsets = read_onsets(spark, inputs)
    chart, notes = read_inputs(spark, inputs, "chartevents", "notes")
    grid_df = compute_dense_means(onsets, chart, grid).drop("charttime")
    return with_grid_notes(grid_df, onsets, notes, grid)


def note_sections(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each note into sections by heading."""
    return split_sections(read_input(spark, inputs, "notes"))


def note_phrase_contrast(
    spark: SparkSession, inputs: Inputs, *, min_notes: int = 5
) -> DataFrame:
    """Score bigrams by their odds ratio of appearing in notes written shortly before onset."""
    labelled_notes = label_notes(
        read_input(spark, inputs, "notes"), read_onsets(spark, inputs)
    )
    return phrase_contrast(labelled_notes, min_notes)


def note_text_encoding(
    spark: SparkSession, inputs: Inputs, output: Location | None = None
) -> DataFrame:
    """Encode each note's full text with the pretrained word vectors and write the embeddings."""
    notes, word_vectors = read_inputs(spark, inputs, "notes", "word_vectors")
    encoded_df = encode_notes(
        notes, word_vectors, vector_length(word_vectors, "vector")
    )
    return Store(spark, output).table("note_embeddings").replace(encoded_df)


def note_segment_encoding(
    spark: SparkSession, inputs: Inputs, output: Location | None = None
) -> DataFrame:
    """Write note sentences and their embeddings for the attention model to weight and cite."""
    notes, word_vectors = read_inputs(spark, inputs, "notes", "word_vectors")
    encoded_df = encode_segments(
        notes, word_vectors, vector_length(word_vectors, "vector")
    )
    return Store(spark, output).table("note_segments").replace(encoded_df)
