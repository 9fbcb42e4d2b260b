"""Batch jobs that run the corpus operators on full tables with production settings.

The input folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``,
each stored as ``<table>.parquet``. Each job reads only the tables it needs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from onsetflow.llm.decontamination import MatchRule, mark_contamination
from onsetflow.llm.documents import id_hash_bucket, text_bytes
from onsetflow.llm.extraction import extract_main_text, fit_extractor
from onsetflow.llm.interpolation import score_documents
from onsetflow.llm.language_id import fit_language_models, identify_languages
from onsetflow.llm.minhash import SimilarityConfig
from onsetflow.llm.near_duplicates import near_duplicate_groups
from onsetflow.llm.neighbours import nearest_neighbours
from onsetflow.llm.packing import estimate_num_groups, tokenize_and_chunk, pack_chunks
from onsetflow.llm.quality import classify_quality
from onsetflow.llm.repeats import mark_repeats
from onsetflow.llm.sharding import exact_duplicate_links, shard_documents
from onsetflow.sources.files import Location


def read_table(spark: SparkSession, folder: Location, table: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{table}.parquet")


def read_trusted_ids(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def language_predictions(spark: SparkSession, folder: Location) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    held_out = id_hash_bucket(3).eqNullSafe(1)
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    models = fit_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def repeated_passages(spark: SparkSession, folder: Location) -> DataFrame:
    """Report the bytes removed per document by deduplicating substrings of at least 200 bytes."""
    marked = mark_repeats(read_table(spark, folder, "documents"), min_length=200)
    n_bytes = length(text_bytes()).cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: Location) -> DataFrame:
    """Accept or reject each document by perplexity under a model trained on trusted documents."""
    return classify_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def packing_layout(spark: SparkSession, folder: Location) -> DataFrame:
    """Pack all documents into 1024-token sequences, with a checksum of each chunk's token IDs."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(chunks, estimate_num_groups(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, held_out=id_hash_bucket(7) == 2).scores


def embedding_neighbours(spark: SparkSession, folder: Location) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an ID divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    ).found


def benchmark_overlap(spark: SparkSession, folder: Location) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or an entire shorter item."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark, MatchRule(min_words=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, folder: Location) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, co-locating exact duplicates if they fit."""
    docs = read_table(spark, folder, "documents")
    return shard_documents(docs, exact_duplicate_links(docs), shards=24).placed.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: Location) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article markup."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_components(spark: SparkSession, folder: Location) -> DataFrame:
    """Cluster near-duplicate documents and mark the lowest ID in each component as ``kept``.

    Documents are linked when their three-word shingles have at least 85% Jaccard similarity.
    """
    docs = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(docs, SimilarityConfig(words=3, percent=85))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


JOBS = (
    language_predictions,
    repeated_passages,
    quality_verdicts,
    packing_layout,
    language_model_scores,
    embedding_neighbours,
    benchmark_overlap,
    shard_assignment,
    page_texts,
    near_duplicate_components,
)
