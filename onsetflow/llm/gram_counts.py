"""Compute exact corpus-wide counts of each document's n-grams without exploding to a row per token.

The corpus is tokenized once into *blocks* of a few million tokens. Each block's distinct n-gram
hashes and local counts are sorted, packed and partitioned into *shards* by hash range. Each shard
sums the counts across blocks and returns the totals to each block in request order. A frequent
n-gram therefore takes one entry per block, and task memory is bounded by one block or shard.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from onsetflow.llm import arrays
from onsetflow.llm.words import (
    add_boundary_tokens,
    ngram_hashes,
    positions_after,
    split_words,
)
from onsetflow.llm.workspace import Workspace

Batches = Iterator[pa.RecordBatch]

_BLOCK_SCHEMA = "role int, n_tokens long, doc_ids array<long>, lengths binary, vocabulary binary, codes binary"
_REQUEST_SCHEMA = "shard long, block long, role int, grams binary, counts binary"
_RESPONSE_SCHEMA = (
    "block long, shard long, totals binary, retained binary, distinct array<long>"
)


class DocumentRole(IntEnum):
    """How the model uses a document. All documents in a block have the same role."""

    SCORED = 0  # excluded from the counts
    RETAINED = 1  # included in the counts
    DELETED = (
        2  # included in the counts; also receives counts over retained documents only
    )


class CorpusStats(NamedTuple):
    """Size statistics for a counted corpus split, including one end token per document."""

    documents: int
    tokens: int
    distinct_tokens: int


class CountedBlocks(NamedTuple):
    """Blocks joined with their count responses, plus stats for counted and retained documents."""

    blocks: DataFrame
    counted: CorpusStats
    retained: CorpusStats


def count_ngrams(
    workspace: Workspace,
    docs: DataFrame,
    order: int,
    block_bytes: int,
    shard_tokens: int,
) -> CountedBlocks:
    """Count the n-grams of ``docs`` (``doc_id``, ``role``, UTF-8 ``text``) up to ``order``."""
    encoded = docs.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = workspace.table(encoded.withColumn("block", monotonically_increasing_id()))
    sizes = np.zeros((len(DocumentRole), 2), np.int64)
    role_stats = blocks.groupBy("role").agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
    for role, *size in role_stats.collect():
        sizes[role] = size
    num_partitions = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = num_partitions * (
        int(sizes[:, 1].sum()) // (shard_tokens * num_partitions) + 1
    )

    # Process n-gram lengths sequentially so only one length's requests are on disk at a time.
    responses = [
        workspace.table(
            blocks.mapInArrow(
                partial(_build_count_requests, length=length, shards=num_shards),
                _REQUEST_SCHEMA,
            )
            .repartitionById(num_partitions, col("shard").cast("int"))
            .sortWithinPartitions("shard")
            .mapInArrow(_build_count_responses, _RESPONSE_SCHEMA)
        ).withColumn("length", lit(length))
        for length in range(1, order + 1)
    ]
    vocab_sizes = (
        responses[0]
        .agg(*(zeroifnull(F.sum(col("distinct")[n])) for n in (0, 1)))
        .first()
    )
    responses_by_block = (
        reduce(DataFrame.union, responses)
        .groupBy("block")
        .agg(
            collect_list(struct("length", "shard", "totals", "retained")).alias(
                "answers"
            )
        )
    )
    retained_sizes = sizes[DocumentRole.RETAINED]
    return CountedBlocks(
        blocks.join(responses_by_block.hint("merge"), "block"),
        CorpusStats(
            *(retained_sizes + sizes[DocumentRole.DELETED]).tolist(), vocab_sizes[0]
        ),
        CorpusStats(*retained_sizes.tolist(), vocab_sizes[1]),
    )


def token_counts(
    block: dict, order: int, corpus: CorpusStats, count_col: str
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a block's document offsets and per-token n-gram and context counts for each length.

    ``count_col`` is ``totals`` or ``retained``, and ``corpus`` holds the matching statistics.
    """
    hashes_by_length, offsets = _hash_block_ngrams(block, order)
    responses = sorted(block["answers"], key=lambda response: response["shard"])
    context_counts = np.full(offsets[-1], corpus.tokens)
    counts_by_length = []
    for length, hashes in enumerate(hashes_by_length, 1):
        totals = [
            _decompress_ints(response[count_col])
            for response in responses
            if response["length"] == length
        ]
        counts = np.concatenate(totals)[np.unique(hashes, return_inverse=True)[1]]
        counts_by_length.append((counts, context_counts))
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = corpus.documents
    return offsets, counts_by_length


def iter_blocks(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1].to_pylist()[0]


def _compress_ints(values: np.ndarray) -> bytes:
    """Downcast non-negative integers, split them into byte planes and compress with Zstandard."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.frombuffer(planes.T.tobytes(), f"<u{packed[0]}").astype(np.int64)


def _encode_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in batches:
        for role in DocumentRole:
            role_batch = batch.filter(pc.equal(batch["role"], int(role)))
            for chunk in arrays.split_batches([role_batch], limit=block_bytes):
                words = split_words(chunk["text"])
                yield pa.record_batch(
                    {
                        "role": chunk["role"][:1],
                        "n_tokens": [len(words.codes) + len(chunk)],
                        "doc_ids": arrays.list_column(chunk["doc_id"], [0, len(chunk)]),
                        "lengths": [_compress_ints(np.diff(words.offsets))],
                        "vocabulary": [words.vocabulary_hashes().tobytes()],
                        "codes": [_compress_ints(words.codes)],
                    }
                )


def _hash_block_ngrams(block: dict, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each token, by length, and document offsets."""
    lengths = _decompress_ints(block["lengths"])
    word_hashes = np.frombuffer(block["vocabulary"], np.uint64)[
        _decompress_ints(block["codes"])
    ]
    tokens, offsets = add_boundary_tokens(
        word_hashes, arrays.lengths_to_offsets(lengths), order - 1
    )
    ends = positions_after(offsets, order - 1)
    return [
        hashes[ends] for hashes in ngram_hashes(tokens, order)
    ], arrays.lengths_to_offsets(lengths + 1)


def _build_count_requests(batches: Batches, length: int, shards: int) -> Batches:
    for block in iter_blocks(batches):
        hashes, counts = np.unique(
            _hash_block_ngrams(block, length)[0][-1], return_counts=True
        )
        shard_ids = ((hashes >> 32) * shards >> 32).view(np.int64)
        offsets = arrays.runs(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block["block"]),
                "role": np.full(len(offsets) - 1, block["role"], np.int32),
                "grams": arrays.binary_column(hashes, offsets),
                "counts": [
                    _compress_ints(chunk) for chunk in np.split(counts, offsets[1:-1])
                ],
            }
        )


def _build_count_responses(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_key(arrays.split_batches(batches, "grams"), "shard"):
        data, offsets = arrays.flatten_binary(batch["grams"])
        offsets //= 8
        ngram_ids = (
            pa.array(data.view(np.uint64)).dictionary_encode().indices.to_numpy()
        )
        counts = np.concatenate(
            [_decompress_ints(packed) for packed in batch["counts"].to_pylist()]
        )
        roles = batch["role"].to_numpy()
        ngram_roles = np.repeat(roles, np.diff(offsets))
        totals = np.bincount(
            ngram_ids, counts * (ngram_roles != DocumentRole.SCORED)
        ).astype(np.int64)
        retained = np.bincount(
            ngram_ids, counts * (ngram_roles == DocumentRole.RETAINED)
        ).astype(np.int64)

        ids_by_request = np.split(ngram_ids, offsets[1:-1])
        deleted_mask = roles == DocumentRole.DELETED
        distinct_counts = [np.count_nonzero(totals), np.count_nonzero(retained)]
        yield pa.record_batch(
            {
                "block": batch["block"],
                "shard": batch["shard"],
                "totals": [_compress_ints(totals[ids]) for ids in ids_by_request],
                "retained": pa.array(
                    [
                        _compress_ints(retained[ids]) if is_deleted else None
                        for ids, is_deleted in zip(ids_by_request, deleted_mask)
                    ],
                    pa.binary(),
                ),
                "distinct": [distinct_counts] + [None] * (len(batch) - 1),
            }
        )
