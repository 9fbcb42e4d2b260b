"""Near-duplicate document detection using an inverted index join on MinHash coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed under every (coordinate, value) pair of its signature. Its shortest posting
   lists form its *prefix*. Two signatures with enough collisions share a prefix list, so the long
   lists of common shingles can be pruned (prefix filtering).
3. Posting lists with the same minimum node, their *hub*, form a candidate group. Each group is
   split into tiles of bounded size, all of which include the hub. Tasks merge a tile's lists, count
   collisions, verify against the full shingle sets, and emit only edges that merge components.
4. If a multi-tile group still has several components, members outside the largest are compared with
   all other members, tile by tile. Pairs within the largest component need no further comparison.

The cost of a duplicate group is therefore linear in its size, and no candidate is dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from onsetflow.llm import arrays
from onsetflow.llm.components import connected_components
from onsetflow.llm.documents import (
    KEY,
    KEY_FIELDS,
    join_as_struct,
    key_columns,
    text_bytes,
    unique_column_name,
)
from onsetflow.llm.minhash import (
    SimilarityConfig,
    merge_groups,
    shingle_sets,
    minhash_signatures,
)
from onsetflow.llm.workspace import Workspace
from onsetflow.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

_SIGNATURE_SCHEMA = (
    f"{KEY_FIELDS}, doc_id long, n_shingles long, digest binary, signature array<int>"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's minimum id) for each row.

    Grouping is transitive. Text is split on ASCII whitespace, with A-Z lowercased. Null and blank
    texts have no shingles and never match. Duplicate rows get identical results. Rows with a null
    id are matched like any other, and a group containing only such rows has a null
    ``component_id``. Other columns are ignored. ``tile_size`` is the approximate number of shingles
    and signature values per tile; it affects performance but not the result.
    """
    return _find_duplicate_groups(docs, similarity, tile_size).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 200_000,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving the schema.

    Ties on id are broken by text hash, and duplicate rows are reduced to one. Null and blank texts
    are kept, since they never match.
    """
    canonical_keys = (
        _find_duplicate_groups(docs, similarity, tile_size)
        .filter("leads")
        .groupBy(*KEY)
        .count()
    )
    joined, canonical = join_as_struct(docs, canonical_keys)
    unique_docs = joined.filter(canonical["count"] == 1).drop(canonical)
    if canonical_keys.filter(col("count") > 1).isEmpty():
        return unique_docs
    row_num_col = unique_column_name(joined)
    window = Window.partitionBy(canonical).orderBy(to_json(struct(docs["*"])))
    duplicates = joined.filter(canonical["count"] > 1).withColumn(
        row_num_col, row_number().over(window)
    )
    return unique_docs.union(
        duplicates.filter(col(row_num_col) == 1).drop(row_num_col).drop(canonical)
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    texts = docs.select(
        *key_columns(), col("doc_id").cast("long"), text_bytes().alias("text")
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), *KEY, "doc_id")
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.table(
            texts.mapInArrow(
                partial(_compute_signatures, similarity=similarity), _SIGNATURE_SCHEMA
            ).withColumn("node", monotonically_increasing_id())
        )
        non_empty_docs = signatures.filter(col("n_shingles") > 0)
        nodes = workspace.table(
            non_empty_docs.groupBy("digest").agg(
                F.min("node").alias("node"),
                F.min(sort_key).alias("first"),
                first(col("n_shingles") + similarity.coordinates).alias("weight"),
                first("signature").alias("signature"),
            )
        )
        members = workspace.table(
            _build_candidate_groups(workspace, nodes, similarity).join(
                nodes.select("node", "weight", *(f"first.{name}" for name in KEY)),
                "node",
            )
        )
        linker = _CandidateLinker(
            workspace, texts.drop("doc_id"), similarity, tile_size
        )
        roots = linker.roots(members)

        nodes_with_roots = _with_roots(nodes.select("digest", "node", "first"), roots)
        canonical_docs = nodes_with_roots.groupBy("root").agg(
            F.min("first").alias("leader")
        )
        nodes_with_canonical = lookup_join(
            nodes_with_roots, canonical_docs, ["root"], "inner"
        )
        grouped_docs = non_empty_docs.join(
            nodes_with_canonical.select("digest", "leader"), "digest"
        )
        empty_docs = signatures.filter(col("n_shingles") == 0).withColumn(
            "leader", sort_key
        )
        return workspace.result(
            grouped_docs.unionByName(empty_docs).select(
                *KEY,
                "doc_id",
                "n_shingles",
                col("leader.doc_id").alias("component_id"),
                (col("leader") == sort_key).alias("leads"),
            )
        )


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in arrays.split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.words)
        signatures = minhash_signatures(shingles, offsets, similarity.coordinates).view(
            np.int32
        )
        digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in [*KEY, "doc_id"]},
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "signature": arrays.list_column(
                    signatures.ravel(),
                    np.arange(len(batch) + 1) * similarity.coordinates,
                ),
            }
        )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _build_candidate_groups(
    workspace: Workspace, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``hub``, ``node``, and the node's prefix ``lists`` whose minimum node is that hub."""
    postings = nodes.select(
        "node", posexplode("signature").alias("coordinate", "value")
    ).select(
        "node",
        (col("value").cast("long") * similarity.coordinates + col("coordinate")).alias(
            "list"
        ),
    )
    shared_lists = workspace.table(
        postings.groupBy("list").count().filter(col("count") > 1)
    )
    # Singleton lists sort first and count towards the prefix length, but need no postings.
    n_singletons = similarity.coordinates - size("shared")
    prefixes = workspace.table(
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "list"))).alias("shared"))
        .filter(n_singletons < similarity.prefix_length)
        .select(
            "node",
            explode(
                F.slice("shared.list", 1, similarity.prefix_length - n_singletons)
            ).alias("list"),
        )
    )
    hubs = prefixes.groupBy("list").agg(
        F.min("node").alias("hub"), count("*").alias("count")
    )
    return (
        lookup_join(prefixes, hubs.filter(col("count") > 1), ["list"], "inner")
        .groupBy("hub", "node")
        .agg(collect_list("list").alias("lists"))
    )


class _CandidateLinker:
    """Links similar members of each candidate group, using tiles of bounded size."""

    def __init__(
        self,
        workspace: Workspace,
        texts: DataFrame,
        similarity: SimilarityConfig,
        tile_size: int,
    ):
        self._work, self._texts = workspace, texts
        self._similarity = similarity
        self._tile_size = tile_size

    def roots(self, members: DataFrame) -> DataFrame:
        """Return the connected components of similar members that share a posting list."""
        workspace = self._work
        member_texts = self._texts.join(
            members.select(*KEY, "node").distinct().hint("merge"), KEY
        )
        texts = workspace.table(member_texts.dropDuplicates(KEY).select("node", "text"))
        chunk_counts = workspace.table(
            members.groupBy("hub").agg(self._chunks(lit(True)).alias("chunks"))
        )

        all_chunks = sequence(lit(0), col("chunks") - 1)
        assigned_chunk = array(_chunk_id(col("chunks")))
        chunk_ids = when(col("node") == col("hub"), all_chunks).otherwise(
            assigned_chunk
        )
        tiles = members.join(chunk_counts, "hub").withColumn("tile", explode(chunk_ids))
        edges = self._links(tiles.withColumn("root", col("node")), texts)
        roots = connected_components(workspace, edges)

        multi_tile_hubs = chunk_counts.filter(col("chunks") > 1)
        if multi_tile_hubs.isEmpty():
            return roots
        multi_tile_members = members.join(multi_tile_hubs, "hub", "left_semi")
        tiles = workspace.table(
            self._stray_tiles(workspace.table(_with_roots(multi_tile_members, roots)))
        )
        if tiles.isEmpty():
            return roots
        existing_edges = roots.select(
            col("node").alias("left"), col("root").alias("right")
        )
        return connected_components(
            workspace, existing_edges.unionByName(self._links(tiles, texts))
        )

    def _chunks(self, condition: Column) -> Column:
        """Return the number of chunks needed for a group's members that satisfy ``condition``."""
        n_chunks = ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / self._tile_size
        )
        return least(n_chunks, count_if(condition)).cast("int")

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each chunk of unmerged members with itself and every later chunk.

        Unmerged members are those outside their group's largest component, whose chunks come last.
        """
        component_sizes = members.groupBy("hub", "root").count()
        largest_root = F.max(struct("count", "root"))["root"].alias("largest")
        members = self._work.table(
            lookup_join(
                members, component_sizes.groupBy("hub").agg(largest_root), ["hub"]
            )
        )
        is_unmerged = col("root") != col("largest")
        chunk_counts = members.groupBy("hub").agg(
            self._chunks(is_unmerged).alias("stray"),
            self._chunks(~is_unmerged).alias("settled"),
        )
        n_unmerged = col("stray")
        n_merged = col("settled")
        chunk_id = when(is_unmerged, _chunk_id(n_unmerged)).otherwise(
            n_unmerged + _chunk_id(n_merged)
        )
        paired_chunks = sequence(
            lit(0), when(is_unmerged, n_unmerged + n_merged).otherwise(n_unmerged) - 1
        )
        return (
            members.join(chunk_counts.filter(n_unmerged > 0), "hub")
            .withColumn("partner", explode(paired_chunks))
            .withColumn(
                "tile", array(least(chunk_id, "partner"), greatest(chunk_id, "partner"))
            )
            .select("hub", "tile", "node", "root", "lists")
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        return (
            tiles.select(xxhash64("hub", "tile").alias("tile"), "node", "root", "lists")
            .join(texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(
                partial(_link_tiles, similarity=self._similarity),
                "left long, right long",
            )
        )


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(F.hash("node"), n_chunks)


def _link_tiles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in arrays.rebatch_by_key(
        arrays.split_batches(batches, limit=1 << 19), "tile"
    ):
        offsets = arrays.list_offsets(batch["lists"])
        list_ids = batch["lists"].flatten().to_numpy()
        group_ids = batch["root"].to_numpy()
        merged_ids = merge_groups(
            batch["text"], list_ids, offsets, group_ids, similarity
        )
        yield pa.record_batch({"left": group_ids, "right": merged_ids}).filter(
            merged_ids != group_ids
        )
