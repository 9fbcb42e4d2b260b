"""Tests for shard balance and locality. All texts and links are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from onsetflow.llm.jobs import shard_assignment
from onsetflow.llm.sharding import (
    ShardQuotas,
    exact_duplicate_links,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    settings,
)


def assert_shards_balanced_and_contiguous(
    assignments_df, shards: int, tolerance: float
) -> None:
    loads = assignments_df.groupby("shard")["size"].sum()
    assert loads.index.tolist() == list(range(shards))
    assert np.abs(loads / loads.mean() - 1).max() <= tolerance
    for _, slots in assignments_df.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(1, 9)), max_size=30
    )
)
def test_quotas_keep_shard_loads_within_bounds(moves):
    sources, shifts, sizes = np.array(moves, int).reshape(-1, 3).T
    targets = (sources + shifts) % 4
    admitted, loads = ShardQuotas(95, 105, filler=0).admit(
        np.full(4, 100), sources, targets, sizes
    )
    inflow, outflow = (
        np.bincount(shard_ids, sizes * admitted, 4) for shard_ids in (targets, sources)
    )
    assert loads.tolist() == (100 + inflow - outflow).tolist()
    assert 95 <= loads.min() and loads.max() <= 105


def test_label_propagation_cuts_fewer_links_than_random_assignment(spark):
    rng = random.Random(0)
    links = [(n, n // 8 * 8 + rng.randrange(8)) for n in range(2400) for _ in range(3)]
    links = make_dataframe(
        spark, [*links, (1, None), (2, 99_999)], "left long, right long"
    )
    docs_df = documents(spark, [(n, "x" * rng.randrange(50)) for n in range(2400)])
    assignments_df, cut_sizes = shard_documents(docs_df, links, shards=4, slack=0.03)
    assignments_df = assignments_df.toPandas()
    assert_shards_balanced_and_contiguous(assignments_df, 4, 0.03)
    shard_by_doc = dict(zip(assignments_df["doc_id"], assignments_df["shard"]))
    pairs = {
        frozenset(link)
        for link in collect_sorted_rows(links)
        if set(link) <= shard_by_doc.keys()
    }
    assert cut_sizes[-1] == sum(
        len({shard_by_doc[doc_id] for doc_id in pair}) == 2 for pair in pairs
    )
    assert cut_sizes[-1] < 0.25 * cut_sizes[0]


def test_shards_stay_balanced_with_oversized_duplicate_group(spark):
    texts = [generate_text(0 if n % 3 == 0 else n, 20) for n in range(3000)] + [
        generate_text(1, 5000)
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows)
    assignments_df = shard_documents(
        docs_df, exact_duplicate_links(docs_df), shards=6
    ).placed
    assert_shards_balanced_and_contiguous(assignments_df.toPandas(), 6, 0.011)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows_equal(
        collect_sorted_rows(assignments_df, "doc_id", "size", "text_crc32"), expected
    )


def test_write_shards_writes_every_row_to_its_assigned_slot(spark, tmp_path):
    rows = with_edge_case_rows([generate_text(n % 150, 20) for n in range(200)])
    output_dir = tmp_path / "shards"
    docs_df = documents(spark, rows)
    assignments_df = shard_documents(
        docs_df, exact_duplicate_links(docs_df), shards=3, max_sweeps=1
    ).placed
    with settings(spark, MULTI_PARTITION_CONF):
        manifest_df = write_shards(docs_df, assignments_df, output_dir)

    written_rows, slots, shard_totals = [], [], []
    for shard in range(3):
        files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and list(shard_rows[0]) == docs_df.drop("shard").columns
        texts = [(row["text"] or "").encode() for row in shard_rows]
        checksums = [zlib.crc32(text) for text in texts]
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
        slots += [
            (shard, n, row["doc_id"], checksums[n]) for n, row in enumerate(shard_rows)
        ]
        shard_totals.append(
            (
                shard,
                len(files),
                len(shard_rows),
                sum(len(t) + 8 for t in texts),
                sum(checksums),
            )
        )
    assert sorted(written_rows, key=repr) == sorted(rows, key=repr)
    assert slots == sorted(
        assignments_df.select("shard", "slot", "doc_id", "text_crc32").collect()
    )
    assert shard_totals == sorted(manifest_df.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, assignments_df, output_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = documents(spark, [])
    assignments_df = shard_documents(
        docs_df, exact_duplicate_links(docs_df), shards=3
    ).placed
    assert assignments_df.collect() == []
    assert write_shards(docs_df, assignments_df, tmp_path / "shards").collect() == []


def test_shard_assignment_colocates_exact_duplicates(spark, sample):
    assignments_df = shard_assignment(spark, sample).toPandas()
    assert_shards_balanced_and_contiguous(assignments_df, 24, 0.01)
    docs_df = (
        pq.read_table(sample / "documents.parquet")
        .to_pandas()
        .merge(assignments_df, on="doc_id")
    )
    duplicates_df = docs_df[docs_df.duplicated("text", keep=False)]
    assert (duplicates_df.groupby("text")["shard"].nunique() == 1).all()
