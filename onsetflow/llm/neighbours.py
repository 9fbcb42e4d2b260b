"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The forest is built on a bounded sample and broadcast. Each vector is indexed by its leaf in every
tree, and each query probes the top leaves from its priority queue. Vectors and queries are
co-partitioned into *tiles* of bounded size: one chunk of the vectors and one chunk of the queries
for a *cell* of adjacent leaves. Candidates are reranked by exact score within each tile, and the
per-tile results are merged.

The number of leaves to probe depends on the data, so it is tuned: a sample of queries is searched
by brute force, and all queries use the leaf budget that reaches the target recall on that sample.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    try_divide,
    xxhash64,
)

from onsetflow.llm import arrays
from onsetflow.llm.projection_forest import Forest
from onsetflow.llm.workspace import Workspace

Batches = Iterator[pa.RecordBatch]

_CANDIDATE_SCHEMA = (
    "query long, query_id long, vec_ids array<long>, scores array<double>"
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERIES_PER_STEP = 512
_ROWS_PER_STEP = 2048


@dataclass(frozen=True)
class SearchSettings:
    """The forest has ``trees`` trees with leaves of about ``leaf_size`` vectors. It is built on at
    most ``max_sample`` vectors, which also bounds its depth; beyond that, leaves get larger. At
    most ``trial_queries`` are searched by brute force to tune for the target ``recall``. A tile
    holds about ``tile_size`` vectors and as many queries.
    """

    trees: int = 8
    leaf_size: int = 128
    max_sample: int = 32_768
    trial_queries: int = 256
    recall: float = 0.97
    tile_size: int = 4096
    seed: int = 0


class SearchResult(NamedTuple):
    found: DataFrame
    leaves_searched: int
    trial_recall: float


class _Pairs(NamedTuple):
    """Scored (query index, vector id) pairs."""

    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best(cls, parts: Iterable["_Pairs"], k: int) -> "_Pairs":
        """Return the top ``k`` distinct pairs per query, by descending score."""
        queries, vec_ids, scores = map(np.concatenate, zip(*parts))
        order = np.lexsort((vec_ids, -scores, queries))
        order = order[arrays.changes(queries[order], vec_ids[order], scores[order])]
        order = order[arrays.positions_in_row(arrays.runs(queries[order])) < k]
        return cls(queries[order], vec_ids[order], scores[order])

    def by_query(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per query that has pairs. Query indices refer to ``query_batch`` rows."""
        bounds = arrays.runs(self.queries)
        return (
            query_batch.select(["query", "query_id"])
            .take(self.queries[bounds[:-1]])
            .append_column("vec_ids", arrays.list_column(self.vec_ids, bounds))
            .append_column("scores", arrays.list_column(self.scores, bounds))
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find each query's ``k`` nearest vectors. Both inputs have ``vec_id`` and ``embedding``.

    ``found`` has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double
    precision. Ties go to the smaller id, and a query never matches its own id. Rows are dropped if
    their id is null, or their vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated, other columns are ignored, and an empty
    input gives an empty result.
    """
    with Workspace(vectors.sparkSession) as workspace:
        vectors = workspace.table(_filter_valid_vectors(vectors).distinct())
        return _search(
            workspace,
            vectors,
            workspace.table(_as_queries(queries).distinct()),
            k,
            settings,
        )


def _search(
    workspace: Workspace,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> SearchResult:
    spark = workspace.spark
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    num_vectors, width, max_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max(norm)
    ).first()
    trial_queries = _sample_by_hash(queries, settings.trial_queries)
    if not num_vectors or not len(trial_queries):
        return SearchResult(spark.createDataFrame([], _RESULT_SCHEMA), 0, 1.0)

    width = max(width, queries.agg(F.max(size("embedding"))).first()[0])
    sample = _sample_by_hash(vectors, settings.max_sample, among=num_vectors)
    depth = int(
        math.log2(max(1, min(num_vectors / settings.leaf_size, len(sample) / 8)))
    )
    points = _to_matrix(sample["embedding"], width)
    forest = Forest.grow(points, max_norm, settings.trees, depth, settings.seed)
    forest_broadcast = spark.sparkContext.broadcast(tuple(forest))
    leaf_budget, trial_recall = _tune_leaf_budget(
        vectors, trial_queries, forest, k, settings.recall
    )
    # A cell is a subtree, so no vector is in it twice. An average cell fills at most half a tile.
    cell_leaves = 1 << max(
        0, depth - (2 * num_vectors // settings.tile_size).bit_length()
    )
    index_schema = f"{vectors.schema.toDDL()}, leaves array<int>"
    index = workspace.table(
        vectors.mapInArrow(
            partial(_assign_leaves, forest=forest_broadcast), index_schema
        )
    )

    def search_index(query_df: DataFrame, leaves: int) -> DataFrame:
        probe = partial(
            _probe, forest=forest_broadcast, leaves=leaves, cell_leaves=cell_leaves
        )
        visits_ddl = "visits array<struct<cell: int, leaves: array<int>>>"
        probes = workspace.table(
            query_df.mapInArrow(probe, f"{query_df.schema.toDDL()}, {visits_ddl}")
        )
        tiles = _build_tiles(workspace, index, probes, cell_leaves, settings.tile_size)
        return _merge_top_k(
            tiles.mapInArrow(partial(_rerank, width=width, k=k), _CANDIDATE_SCHEMA), k
        )

    results = workspace.table(search_index(queries, leaf_budget))
    if leaf_budget < forest.n_leaves:
        # Queries with fewer than k results fall back to searching the whole forest.
        complete = results.filter(size("vec_ids") == k)
        incomplete = workspace.table(
            queries.join(complete, ["query", "query_id"], "left_anti")
        )
        if not incomplete.isEmpty():
            results = complete.union(
                search_index(incomplete.select(queries.columns), forest.n_leaves)
            )
    return SearchResult(
        workspace.result(_explode_with_rank(results)), leaf_budget, trial_recall
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    max_queries: int = 1000,
) -> float:
    """Compute recall@k of ``results`` against brute force, on at most ``max_queries`` queries.

    These queries are sampled independently of those used to tune the search.
    """
    vectors = _filter_valid_vectors(vectors).distinct()
    query_sample = _sample_by_hash(_as_queries(queries).distinct(), max_queries, seed=1)
    width = vectors.agg(F.max(size("embedding"))).first()[0] or 1
    ground_truth = _explode_with_rank(
        _brute_force_search(vectors, query_sample, width, k)
    ).select("query_id", "vec_id")
    joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
    return joined.agg(
        coalesce(try_divide(count("rank"), count("*")), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _as_queries(df: DataFrame) -> DataFrame:
    """Select valid queries, adding a ``query`` hash key to distinguish vectors that share an id."""
    return _filter_valid_vectors(df).select(
        xxhash64("vec_id", "embedding").alias("query"),
        col("vec_id").alias("query_id"),
        "embedding",
    )


def _sample_by_hash(
    df: DataFrame, limit: int, among: int = 0, seed: int = 0
) -> pa.RecordBatch:
    """Collect the ``limit`` lowest-hash rows. Pass the row count as ``among`` to prefilter."""
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(1 << 53)) / (1 << 53)
    table = (
        df.filter(row_hash * among <= 2 * limit)
        .orderBy(row_hash)
        .limit(limit)
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], df.columns
    )


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    offsets = arrays.list_offsets(embeddings)
    values = embeddings.flatten().to_numpy()
    if np.all(np.diff(offsets) == width):
        return values.astype(np.float64).reshape(-1, width)
    matrix = np.zeros((len(embeddings), max(width, np.diff(offsets).max())))
    matrix[arrays.offsets_to_row_indices(offsets), arrays.positions_in_row(offsets)] = (
        values
    )
    return matrix[:, :width]


def _top_k_pairs(
    query_batch: pa.RecordBatch,
    vector_batch: pa.RecordBatch,
    blocks: Iterable[tuple[np.ndarray, slice]],
    width: int,
    k: int,
) -> _Pairs:
    """Return each query's top ``k`` vectors over ``blocks`` of (query indices, vector slice).

    Candidates are selected by matrix multiplication. Its rounding depends on a row's position in
    the matrix, so all candidates above or within that error of the top-k cutoff are rescored with
    a fixed summation order.
    """
    queries = _to_matrix(query_batch["embedding"], width)
    vectors = _to_matrix(vector_batch["embedding"], width)
    query_ids = query_batch["query_id"].to_numpy()
    vec_ids = vector_batch["vec_id"].to_numpy()
    tolerance = (
        1e-15 * width * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    )
    top_scores = np.full((len(queries), k), np.finfo(np.float64).min)
    top_pairs = _Pairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    candidates, num_pending = [], 0

    def rescore_candidates() -> _Pairs:
        query_idx, vec_idx, approx_scores = map(np.concatenate, zip(*candidates))
        meets_cutoff = approx_scores >= top_scores[query_idx, 0] - tolerance[query_idx]
        query_idx, vec_idx = query_idx[meets_cutoff], vec_idx[meets_cutoff]
        scores = sum(
            left[query_idx] * right[vec_idx]
            for left, right in zip(queries.T, vectors.T)
        )
        return _Pairs.best([top_pairs, _Pairs(query_idx, vec_ids[vec_idx], scores)], k)

    for block_queries, vec_slice in blocks:
        for start in range(0, len(block_queries), _QUERIES_PER_STEP):
            query_idx = block_queries[start : start + _QUERIES_PER_STEP]
            approx_scores = queries[query_idx] @ vectors[vec_slice].T
            approx_scores[query_ids[query_idx, None] == vec_ids[vec_slice]] = -np.inf
            top_scores[query_idx] = np.partition(
                np.hstack([top_scores[query_idx], approx_scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(
                approx_scores
                >= (top_scores[query_idx, 0] - tolerance[query_idx])[:, None]
            )
            candidates.append(
                (query_idx[row], vec_slice.start + column, approx_scores[row, column])
            )
            num_pending += len(row)
            if num_pending > 1 << 20:
                top_pairs, candidates, num_pending = rescore_candidates(), [], 0
    return rescore_candidates() if candidates else top_pairs


def _brute_force_search(
    vectors: DataFrame, query_batch: pa.RecordBatch, width: int, k: int
) -> DataFrame:
    query_broadcast = vectors.sparkSession.sparkContext.broadcast(query_batch)

    def scan_partition(batches: Batches) -> Batches:
        query_idx, parts = np.arange(len(query_broadcast.value)), []
        for batch in batches:
            starts = range(0, len(batch), _ROWS_PER_STEP)
            blocks = (
                (query_idx, slice(start, start + _ROWS_PER_STEP)) for start in starts
            )
            parts = [
                _Pairs.best(
                    [
                        *parts,
                        _top_k_pairs(query_broadcast.value, batch, blocks, width, k),
                    ],
                    k,
                )
            ]
        yield from (pairs.by_query(query_broadcast.value) for pairs in parts)

    return _merge_top_k(vectors.mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k)


def _tune_leaf_budget(
    vectors: DataFrame,
    trial_queries: pa.RecordBatch,
    forest: Forest,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the leaf budget needed for ``target_recall``, and its recall on the trial queries."""
    num_trees, _, width = forest.directions[..., :-1].shape
    ground_truth = _brute_force_search(vectors, trial_queries, width, k)
    true_pairs = broadcast(
        ground_truth.select("query", explode("vec_ids").alias("vec_id"))
    )
    neighbours = (
        vectors.join(true_pairs, "vec_id").dropDuplicates(["query", "vec_id"]).toArrow()
    )
    if not len(neighbours):
        return forest.n_leaves, 1.0
    leaves = forest.leaves(_to_matrix(neighbours["embedding"].combine_chunks(), width))
    probes_needed = []
    for key, query in zip(
        trial_queries["query"].to_numpy(), _to_matrix(trial_queries["embedding"], width)
    ):
        probe_rank = np.argsort(list(forest.search(query))) + 1
        probes_needed.extend(
            probe_rank[leaves[neighbours["query"].to_numpy() == key]].min(axis=1)
        )
    leaf_budget = max(
        num_trees, int(np.quantile(probes_needed, target_recall, method="higher"))
    )
    return leaf_budget, float(np.mean(np.array(probes_needed) <= leaf_budget))


def _assign_leaves(batches: Batches, forest: Broadcast) -> Batches:
    local_forest = Forest(*forest.value)
    for batch in batches:
        leaves = local_forest.leaves(
            _to_matrix(batch["embedding"], local_forest.directions.shape[2] - 1)
        )
        offsets = np.arange(len(batch) + 1) * leaves.shape[1]
        yield batch.append_column("leaves", arrays.list_column(leaves.ravel(), offsets))


def _probe(
    batches: Batches, forest: Broadcast, leaves: int, cell_leaves: int
) -> Batches:
    """Add a ``visits`` column: each query's top leaves, grouped into cells of adjacent leaves."""
    local_forest = Forest(*forest.value)
    batch_size = max(1, (1 << 20) // leaves)
    for batch in (
        b[start : start + batch_size]
        for b in batches
        for start in range(0, len(b), batch_size)
    ):
        queries = _to_matrix(batch["embedding"], local_forest.directions.shape[2] - 1)
        leaf_ids = [
            sorted(islice(local_forest.search(query), leaves)) for query in queries
        ]
        leaf_ids = np.array(leaf_ids, np.int32).ravel()
        cells = leaf_ids // cell_leaves
        bounds = arrays.runs(np.arange(len(leaf_ids)) // leaves, cells)
        visits = arrays.struct_column(
            cell=cells[bounds[:-1]], leaves=arrays.list_column(leaf_ids, bounds)
        )
        offsets = np.searchsorted(bounds, np.arange(len(batch) + 1) * leaves)
        yield batch.append_column("visits", arrays.list_column(visits, offsets))


def _build_tiles(
    workspace: Workspace,
    index: DataFrame,
    probes: DataFrame,
    cell_leaves: int,
    tile_size: int,
) -> DataFrame:
    """Co-partition vectors and queries by tile, salting skewed cells into all pairs of chunks."""
    vectors = index.select("vec_id", "embedding", explode("leaves").alias("leaf"))
    vectors = vectors.withColumn("cell", (col("leaf") / cell_leaves).cast("int"))
    queries = probes.select("query", "query_id", "embedding", inline("visits"))

    def count_chunks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / tile_size).alias(name))

    chunk_counts = workspace.table(
        count_chunks(vectors, "row_chunks").join(
            count_chunks(queries, "query_chunks"), "cell"
        )
    )
    # Safe to broadcast: there is at most one cell per leaf, and the sample size bounds the leaves.
    vectors, queries = (
        df.join(broadcast(chunk_counts), "cell") for df in (vectors, queries)
    )
    vectors = vectors.withColumn("row_chunk", pmod(xxhash64("vec_id"), "row_chunks"))
    vectors = vectors.withColumn(
        "query_chunk", expr("explode(sequence(0L, query_chunks - 1))")
    )
    queries = queries.withColumn("query_chunk", pmod("query", "query_chunks"))
    queries = queries.withColumn(
        "row_chunk", expr("explode(sequence(0L, row_chunks - 1))")
    )
    tile = xxhash64("cell", "row_chunk", "query_chunk").alias("tile")
    return (
        vectors.unionByName(queries, allowMissingColumns=True)
        .select(tile, "embedding", "vec_id", "leaf", "query", "query_id", "leaves")
        .repartition("tile")
        .sortWithinPartitions("tile", "leaf")
    )


def _rerank(batches: Batches, width: int, k: int) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        bounds = arrays.runs(batch["tile"].to_numpy())
        for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            queries = tile[: tile["leaf"].null_count]
            vectors = tile[tile["leaf"].null_count :]
            yield _top_k_pairs(
                queries, vectors, _iter_leaf_groups(queries, vectors), width, k
            ).by_query(queries)


def _iter_leaf_groups(
    query_batch: pa.RecordBatch, vector_batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each leaf, yield the indices of the queries that probe it and its slice of vectors."""
    probed_leaves = query_batch["leaves"].flatten().to_numpy()
    leaf_order = np.argsort(probed_leaves, kind="stable")
    probed_leaves = probed_leaves[leaf_order]
    query_idx = arrays.offsets_to_row_indices(
        arrays.list_offsets(query_batch["leaves"])
    )[leaf_order]
    leaves = vector_batch["leaf"].to_numpy()
    bounds = arrays.runs(leaves)
    for start, end in zip(bounds, bounds[1:]):
        low, high = np.searchsorted(probed_leaves, [leaves[start], leaves[start] + 1])
        yield query_idx[low:high], slice(start, end)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidate lists into one top-k row per query in a streaming pass."""

    def merge_partition(batches: Batches) -> Batches:
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches(
                [*(previous.cast(batch.schema) for previous in carryover), batch]
            )
            bounds = arrays.runs(
                batch["query"].to_numpy(), batch["query_id"].to_numpy()
            )
            first_rows = np.repeat(bounds[:-1], np.diff(bounds))
            pairs = _Pairs(
                first_rows[
                    arrays.offsets_to_row_indices(arrays.list_offsets(batch["scores"]))
                ],
                batch["vec_ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
            )
            top_k = _Pairs.best([pairs], k).by_query(batch)
            yield top_k[:-1]
            carryover = [top_k[-1:]]
        yield from carryover

    by_query = candidates.repartition("query").sortWithinPartitions("query", "query_id")
    return by_query.mapInArrow(merge_partition, _CANDIDATE_SCHEMA)


def _explode_with_rank(results: DataFrame) -> DataFrame:
    pairs = posexplode(arrays_zip("vec_ids", "scores")).alias("place", "pair")
    return results.select("query_id", pairs).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("pair.vec_ids").alias("vec_id"),
        col("pair.scores").alias("score"),
    )
