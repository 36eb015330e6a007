"""Test sharding by extendible hashing against a recursive reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from roamlake.llm import queries, sharding
from roamlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)


def split_recursively(
    rows: list[tuple[int, str]], max_bytes: int, prefix: str = ""
) -> dict:
    if len(rows) < 2 or sum(len(text.encode()) for _, text in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, _ in rows}
    buckets = {"0": [], "1": []}
    for row in rows:
        buckets[
            f"{xxh64_intdigest(row[0].to_bytes(8, 'little'), 42):064b}"[len(prefix)]
        ].append(row)
    low, high = (
        split_recursively(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return low | high


@pytest.mark.parametrize(
    ("limit", "broadcast_slots"), [(10**9, 100), (5000, 1000), (300, 0)]
)
def test_only_oversized_buckets_are_split(spark, monkeypatch, limit, broadcast_slots):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SLOTS", broadcast_slots)
    rows = [(n, random_text(n, n % 70, "é ka 漢")) for n in range(400)]
    assigned = assign_shards(make_documents(spark, rows), limit).select(
        "doc_id", "shard"
    )
    assert dict(assigned.collect()) == split_recursively(rows, limit)


def test_written_shards_respect_size_limit_and_preserve_all_rows(spark, tmp_path):
    skewed_rows = [(7, "the same row")] * 200 + [
        (None, random_text(n, 10)) for n in range(60)
    ]
    docs = make_documents(
        spark, with_edge_case_rows(["b" * 2000, random_text(0, 20)]) + skewed_rows
    )
    written = write_shards(docs, str(tmp_path / "shards"), 1000).collect()
    assert sort_rows(row[:-1] for row in written) == sort_rows(docs.collect())
    sizes_by_shard = defaultdict(list)
    for row in written:
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard) < 30


def test_existing_shard_column_is_replaced(spark):
    docs = make_documents(spark, [(1, "text", 5)], ", shard INT")
    assigned = assign_shards(docs, 100)
    assert assigned.columns == docs.columns and assigned.first().shard == "h"


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(make_documents(spark, []), str(tmp_path / "shards"), 100).collect()
        == []
    )


def test_sample_shards_contain_each_document_once_within_size_limit(
    spark, large_tables
):
    assignments = queries.document_shards(spark, large_tables).toPandas()
    assert assignments.doc_id.is_unique
    assert len(assignments) == queries.load_table(spark, large_tables).count()
    assert assignments.groupby("shard").n_bytes.sum().max() <= queries.SHARD_BYTES
