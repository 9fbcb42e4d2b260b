"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. The
first four stages preserve the input schema. The last returns one row per document chunk, with its
token ids and its position in a sequence; ``onsetflow.llm.packing.assemble_sequences`` converts
those rows into padded arrays.

Every stage processes texts of any length without truncation and returns no rows for empty input.
Ids may be null or duplicated. Extra columns may have any name and contain nulls: the first four
stages pass them through, and packing ignores them.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from onsetflow.llm.decontamination import decontaminate
from onsetflow.llm.jobs import read_table, read_trusted_ids
from onsetflow.llm.minhash import SimilarityConfig
from onsetflow.llm.near_duplicates import drop_near_duplicates
from onsetflow.llm.packing import pack_documents
from onsetflow.llm.quality import filter_quality
from onsetflow.llm.repeats import remove_repeats
from onsetflow.sources.scratch import get_scratch_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the trusted documents.

    Null and blank texts are dropped, a null language is treated as a separate language, and a
    perplexity equal to the threshold passes. Duplicate rows are kept or dropped together. Without
    labels, every text containing at least one word is kept.
    """
    return filter_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the lowest id.

    Null ids sort last, and ties are broken by text hash. Duplicate rows are reduced to one. Null
    and blank texts never match, so they are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs more than once in the corpus.

    All occurrences are removed, and documents left blank, such as long duplicate rows, are dropped.
    Null, empty and shorter texts are unchanged.
    """
    return remove_repeats(docs, min_length=200)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    A document with exactly half its words removed is kept. Duplicate rows get identical edits. Null
    and empty texts are unchanged, and null or empty benchmark items match nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens.

    A null or empty text produces only the end token. Duplicate rows are packed separately, and
    chunks of equal length are ordered by hash.
    """
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality", keep_good_prose),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` named after the stage, which
    the next stage reads. By default, output goes under the session's shared scratch directory.
    """
    output_dir = (
        output_dir or f"{get_scratch_dir(spark).rstrip('/')}/corpus-{uuid4().hex}"
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
