"""Shard and co-locate linked documents by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start in random shards. Each sweep uses joins to find the shard with most of each
document's neighbours, then moves as many documents as the shard quotas allow. Unlinked documents
are assigned last to balance shard sizes. A group larger than a shard spans several shards.

Quotas are enforced on hash buckets of documents (the ``lot`` column). The number of buckets is
bounded regardless of corpus size, and only per-bucket totals are collected to the driver.
"""

import heapq
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    floor,
    greatest,
    inline,
    input_file_name,
    isnull,
    least,
    length,
    lit,
    log2,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from onsetflow.functions.measures import count_measure
from onsetflow.llm.documents import text_bytes, unique_column_name
from onsetflow.llm.workspace import Workspace
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.ordered import with_preceding_aggregates
from onsetflow.sources.files import Location

# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 8

_BUCKETS_PER_SHARD = 512
_MOVE_BUCKETS = 1 << 16


class ShardingResult(NamedTuple):
    placed: DataFrame
    cut_links: list[int]  # number of cross-shard links, initially and after each sweep


def exact_duplicate_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate (``left``) to the smallest ID with the same non-null text (``right``)."""
    digests = docs.filter(col("text").isNotNull()).select(
        col("doc_id").alias("left"), unhex(sha2("text", 256)).alias("digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("left").alias("right"), count("*").alias("n")
    )
    duplicates = lookup_join(digests, groups.filter(col("n") > 1), ["digest"], "inner")
    return duplicates.select("left", "right")


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    max_sweeps: int = 6,
) -> ShardingResult:
    """Assign each row to a shard, given undirected ``links`` between IDs ``left`` and ``right``.

    ``placed`` has ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard``, and ``slot``, the
    zero-based row number within the shard. Moves never push a shard's size further from the mean
    than the fraction ``slack``.

    Null texts are treated as empty. Rows with a null ID have no links. Duplicate rows get the same
    shard and separate slots, as do linked rows with the same ID. Duplicate links, self-loops, links
    to unknown IDs and extra columns are ignored. Ties are broken by hash.
    """
    with Workspace(docs.sparkSession) as workspace:
        records = workspace.table(
            docs.select(
                *(expr.alias(name) for name, expr in _placement_columns().items())
            )
        )
        edges = workspace.table(_build_symmetric_edges(links, records))
        nodes = workspace.table(
            records.join(edges.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.sum("size").alias("size"))
        )
        loads = np.zeros(shards, np.int64)
        labels = workspace.table(
            _assign_shards_greedily(nodes, xxhash64("doc_id"), loads)
        )
        total_bytes = records.agg(zeroifnull(F.sum("size"))).first()[0]
        quotas = ShardQuotas(
            (1 - slack) * total_bytes / shards,
            (1 + slack) * total_bytes / shards,
            total_bytes - loads.sum(),
        )
        labels, loads, cut_links = _propagate_labels(
            workspace, edges, labels, loads, quotas, max_sweeps
        )

        row_hash = xxhash64("doc_id", "text_crc32", "size")
        labelled = workspace.table(
            records.join(labels.select("doc_id", "shard"), "doc_id", "left")
        )
        unlinked = labelled.filter(isnull("shard")).drop("shard")
        placements = labelled.dropna(subset="shard").unionByName(
            _assign_shards_greedily(unlinked, row_hash, loads)
        )
        hash_prefix = shiftright(row_hash, 64 - _BUCKETS_PER_SHARD.bit_length())
        numbered = with_preceding_aggregates(
            placements, ["shard"], [row_hash], {"slot": count_measure()}, hash_prefix
        )
        result = numbered.select(
            *records.columns, "shard", zeroifnull("slot").alias("slot")
        )
        return ShardingResult(workspace.result(result), cut_links)


def write_shards(
    docs: DataFrame, placements: DataFrame, output_dir: Location
) -> DataFrame:
    """Write ``docs`` as Parquet to a new directory, using placements from :func:`shard_documents`.

    Each non-empty shard gets a ``shard=<n>`` partition. Reading its files in name order gives the
    rows in slot order, so many tasks can write one large shard. Rows with the same ID and text are
    adjacent. All columns are preserved, except an existing ``shard`` column.

    Returns a manifest computed from the written files, with ``n_files``, ``n_rows``, ``size`` and
    ``checksum`` (the sum of the texts' CRC-32) per shard. Empty input produces no shards.
    """
    join_keys = _placement_columns()
    placement_col = unique_column_name(docs)
    lookup = placements.groupBy(*join_keys).agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    join_condition = [
        expr.eqNullSafe(col(placement_col)[name]) for name, expr in join_keys.items()
    ]
    sorted_docs = (
        docs.join(
            lookup.select(struct("*").alias(placement_col)).hint("merge"),
            join_condition,
        )
        .withColumns(
            {
                "shard": col(placement_col)["shard"],
                placement_col: col(placement_col)["slot"],
            }
        )
        .orderBy("shard", placement_col)
        .drop(placement_col)
    )
    sorted_docs.write.partitionBy("shard").parquet(os.fspath(output_dir))
    written_docs = docs.sparkSession.read.schema(sorted_docs.schema).parquet(
        os.fspath(output_dir)
    )
    return (
        written_docs.select("shard", "text", input_file_name().alias("file"))
        .groupBy("shard")
        .agg(
            count_distinct("file").alias("n_files"),
            count("*").alias("n_rows"),
            F.sum(join_keys["size"]).alias("size"),
            F.sum(join_keys["text_crc32"].cast("decimal(10, 0)")).alias("checksum"),
        )
    )


def _placement_columns() -> dict[str, Column]:
    """Return the column expressions that identify a document in the placement table."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "size": length(text_bytes()).cast("long") + RECORD_OVERHEAD,
        "text_crc32": crc32(text_bytes()),
    }


class ShardQuotas(NamedTuple):
    """Bounds on final shard sizes, and the bytes of unlinked documents available for balancing."""

    low: float
    high: float
    filler: int

    def admit(
        self,
        loads: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of accepted moves and the resulting loads, given moves sorted best first.

        All moves are accepted initially, so that moves in opposite directions offset each other.
        The worst moves are then rolled back where they overload a shard or leave a deficit that
        unlinked documents cannot fill.
        """
        max_loads = np.maximum(loads, self.high)
        max_deficit = max(self.filler, np.maximum(self.low - loads, 0).sum())
        accepted = np.ones(len(sizes), bool)
        new_loads = loads.copy()
        np.add.at(new_loads, targets, sizes)
        np.subtract.at(new_loads, sources, sizes)
        incoming, outgoing = ([[] for _ in loads] for _ in range(2))
        for move, (source, target) in enumerate(zip(sources, targets)):
            outgoing[source].append(move)
            incoming[target].append(move)
        while True:
            if np.any(new_loads > max_loads):
                move = incoming[np.argmax(new_loads - max_loads)].pop()
            elif np.maximum(self.low - new_loads, 0).sum() > max_deficit:
                move = outgoing[
                    np.argmax(np.minimum(loads, self.low) - new_loads)
                ].pop()
            else:
                return accepted, new_loads
            if accepted[move]:
                accepted[move] = False
                new_loads[targets[move]] -= sizes[move]
                new_loads[sources[move]] += sizes[move]


def _build_symmetric_edges(links: DataFrame, records: DataFrame) -> DataFrame:
    """Return one edge in each direction for every distinct link between two known documents."""
    pairs = links.filter(col("left") != col("right")).select(
        least("left", "right").cast("long").alias("doc_id"),
        greatest("left", "right").cast("long").alias("neighbour"),
    )
    pairs = pairs.distinct()
    for endpoint in pairs.columns:
        pairs = pairs.join(
            records.select(col("doc_id").alias(endpoint)), endpoint, "left_semi"
        )
    forward = struct("doc_id", "neighbour")
    backward = struct(
        col("neighbour").alias("doc_id"), col("doc_id").alias("neighbour")
    )
    return pairs.select(inline(array(forward, backward)))


def _assign_shards_greedily(
    df: DataFrame, row_hash: Column, loads: np.ndarray
) -> DataFrame:
    """Assign hash buckets, largest first, to the least-loaded ``shard``. Mutates ``loads``."""
    df = df.withColumn("lot", pmod(row_hash, lit(_BUCKETS_PER_SHARD * len(loads))))
    buckets = df.groupBy("lot").agg(F.sum("size").alias("size")).toArrow()
    buckets = buckets.sort_by([("size", "descending"), ("lot", "ascending")])
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assigned_shards = []
    for size in buckets["size"].to_pylist():
        shard = load_heap[0][1]
        assigned_shards.append(shard)
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    assignments = pa.table(
        {"lot": buckets["lot"], "shard": pa.array(assigned_shards, pa.int32())}
    )
    return df.join(broadcast(df.sparkSession.createDataFrame(assignments)), "lot").drop(
        "lot"
    )


def _propagate_labels(
    workspace: Workspace,
    edges: DataFrame,
    labels: DataFrame,
    loads: np.ndarray,
    quotas: ShardQuotas,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray, list[int]]:
    bucket_keys = ["shard", "target", "tier", "lot"]
    cut_links = []
    idle_sweeps = 0
    for sweep in range(max_sweeps + 1):
        proposals = workspace.table(_propose_moves(edges, labels, len(loads), sweep))
        labels = proposals.select("doc_id", "size", "shard")
        sums = (F.sum(name).alias(name) for name in ("size", "gain", "cut"))
        buckets = proposals.groupBy(*bucket_keys).agg(*sums).toArrow()
        cut_links.append(int(buckets["cut"].to_numpy().sum()) // 2)
        # The move direction alternates each sweep, so convergence requires two idle sweeps in a row.
        if sweep == max_sweeps or idle_sweeps == 2 or not cut_links[-1]:
            break

        buckets = buckets.drop_null().sort_by(
            [(name, "ascending") for name in bucket_keys]
        )
        gain_per_byte = buckets["gain"].to_numpy() / buckets["size"].to_numpy()
        buckets = buckets.take(np.argsort(-gain_per_byte, kind="stable"))
        moves = (buckets[name].to_numpy() for name in ("shard", "target", "size"))
        accepted, loads = quotas.admit(loads, *moves)
        idle_sweeps = 0 if accepted.any() else idle_sweeps + 1
        accepted_moves = workspace.spark.createDataFrame(
            buckets.filter(accepted).select(bucket_keys)
        )
        accepted_moves = broadcast(accepted_moves.withColumn("moved_to", col("target")))
        labels = proposals.join(accepted_moves, bucket_keys, "left").select(
            "doc_id", "size", coalesce("moved_to", "shard").alias("shard")
        )
    return labels, loads, cut_links


def _propose_moves(
    edges: DataFrame, labels: DataFrame, shards: int, sweep: int
) -> DataFrame:
    """Return each node's cross-shard link count (``cut``), best ``target`` shard and ``gain``."""
    neighbour_labels = labels.select(
        col("doc_id").alias("neighbour"), col("shard").alias("there")
    )
    neighbour_counts = (
        edges.join(neighbour_labels, "neighbour").groupBy("doc_id", "there").count()
    )
    source, target = col("shard"), col("there")
    # Allow one move direction per shard pair in each sweep, or two linked documents would swap
    # forever. Directions follow a ring, so each shard's incoming and outgoing moves roughly balance.
    doubled_distance = 2 * pmod(target - source, lit(shards))
    is_clockwise = (doubled_distance < shards) | (
        (doubled_distance == shards) & (target > source)
    )
    is_allowed = (target != source) & (is_clockwise == lit(sweep % 2 == 0))
    candidate = struct("count", xxhash64("doc_id", "there"), "there")
    node_stats = (
        neighbour_counts.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.sum(when(target != source, col("count")).otherwise(0)).alias("cut"),
            F.sum(when(target == source, col("count")).otherwise(0)).alias("held"),
            F.max(when(is_allowed, candidate)).alias("best"),
        )
    )
    gain = col("best.count") - col("held")
    n_buckets = max(1, _MOVE_BUCKETS // shards**2)
    move_columns = {
        "gain": gain,
        "target": col("best.there"),
        "tier": floor(log2(gain)),
        "lot": pmod(xxhash64("doc_id", lit(sweep)), lit(n_buckets)),
    }
    proposal_columns = {
        name: when(gain > 0, expr) for name, expr in move_columns.items()
    }
    return node_stats.withColumns(proposal_columns).drop("best", "held")
