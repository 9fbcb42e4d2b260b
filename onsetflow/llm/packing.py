"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

``tokenize_and_chunk`` splits documents into token chunks, ``pack_chunks`` assigns the chunks to
sequences, and ``assemble_sequences`` builds the padded arrays. Chunks are packed in independent
random groups, since a few thousand chunks already vary enough in length to pack tightly.
"""

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from onsetflow.llm import arrays
from onsetflow.llm.documents import with_arrow_column, text_bytes, unique_column_name
from onsetflow.llm.tokenization import CachingEncoder

_CHUNK_SCHEMA = (
    "doc_id long, copy int, start long, length long, doc_tokens long, ids binary"
)


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Return the rows of :func:`tokenize_and_chunk` with their ``sequence_id`` and ``offset``.

    A null or empty text yields one chunk with only the end token. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity)
    return pack_chunks(chunks, estimate_num_groups(docs, capacity), capacity)


def estimate_num_groups(
    docs: DataFrame, capacity: int = 1024, group_size: int = 16_384
) -> int:
    """Estimate the groups needed to average at most ``group_size`` chunks at one token per byte."""
    max_chunks = F.sum(floor(F.length(text_bytes()) / capacity) + 1)
    return (docs.agg(max_chunks).first()[0] or 0) // group_size + 1


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split every ``capacity`` tokens.

    A chunk holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    little-endian 32-bit ``ids``. ``copy`` numbers the rows of a partition that share a ``doc_id``.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers cache broadcast values, so tasks on a worker share one encoder and its cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        doc_id_counts = Counter()
        for batch in arrays.split_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            copy_indices = np.empty(len(batch), np.int32)
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                copy_indices[row] = doc_id_counts[doc_id]
                doc_id_counts[doc_id] += 1

            chunk_offsets = arrays.lengths_to_offsets(-(-doc_tokens // capacity))
            rows = arrays.offsets_to_row_indices(chunk_offsets)
            starts = arrays.positions_in_row(chunk_offsets) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "copy": copy_indices[rows],
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "ids": arrays.binary_column(
                        ids_with_eos, arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length to the first bin it fits in. Return the bins and the offsets within them.

    Free space per bin is stored in the leaves of a tournament tree whose inner nodes hold the
    maximum of their children, so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        if length > capacity:
            raise ValueError(
                f"a piece of {length} tokens exceeds the capacity of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[i], offsets[i] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def pack_chunks(
    chunks: DataFrame, groups: int, capacity: int = 1024, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    A hash of the whole row determines its group and breaks ties on length, so the layout is
    deterministic across task retries. Sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    columns = chunks.columns
    group_col = unique_column_name(chunks)
    row_hash = xxhash64(lit(seed), *(col(f"`{name}`") for name in columns))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, group_col):
            bounds = arrays.runs(batch[group_col].to_numpy())
            for group_rows in (
                batch[start:end] for start, end in zip(bounds, bounds[1:])
            ):
                bins, offsets = first_fit(group_rows["length"].to_pylist(), capacity)
                sequence_ids = pa.array(group_rows[group_col][0].as_py() << 32 | bins)
                packed = group_rows.select(columns).append_column(
                    "sequence_id", sequence_ids
                )
                yield packed.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.withColumn(group_col, pmod(row_hash, lit(groups)))
        .repartition(group_col)
        .sortWithinPartitions(group_col, desc("length"), row_hash)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: its ``input_ids``, and its chunks' ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """

    def concat_and_pad(chunks: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(chunks), "<i4")
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        return np.append(ids, np.full(padding, pad_id, np.int32))

    def build_input_ids(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [concat_and_pad(row) for row in chunks.to_pylist()], pa.list_(pa.int32())
        )

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    sequences, ids = with_arrow_column(
        sequences, build_input_ids, "array<int>", col("pieces.ids")
    )
    return sequences.select(
        "sequence_id",
        ids.alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
