"""Test SimHash fingerprints and the Gray-order index against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from roamlake.llm import queries
from roamlake.llm.gray_index import find_hamming_edges
from roamlake.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    split_words,
    random_text,
    with_edge_case_rows,
)


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    bits = [2 * np.count_nonzero(hashes >> bit & 1) > len(hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(63) if bits[bit]) - (
        1 << 63 if bits[63] else 0
    )


def component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close_pairs(values: list[int], max_bits: int) -> list[tuple[int, int]]:
    bits = np.array(values, np.int64).view(np.uint64)
    pair_indices = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_bits)
    return [(values[a], values[b]) for a, b in pair_indices]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = component_roots(fingerprints, close_pairs(fingerprints, 2))
    ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            ids[roots[value]] = min(doc_id, ids.get(roots[value], doc_id))
    return [
        (doc_id, value, ids.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(("max_bits", "page_size"), [(2, 4096), (3, 21)])
def test_hamming_edges_preserve_connected_components(spark, max_bits, page_size):
    rng = random.Random(max_bits)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    while len(values) < 1500:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    values = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint LONG")
    edges = find_hamming_edges(df, max_bits, page_size).collect()
    expected = component_roots(values, close_pairs(values, max_bits))
    assert component_roots(values, edges) == expected


@pytest.fixture
def rows() -> list[tuple]:
    long_text = random_text(0, 20_000)
    return with_edge_case_rows(
        [random_text(1, 30), long_text, f"{long_text} more", long_text.upper(), "A b c"]
    )


def test_clusters_match_brute_force(spark, rows):
    actual = cluster_by_simhash(make_documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(expected_groups(rows))


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    expected = {
        row for row, group in zip(rows, expected_groups(rows)) if group[0] == group[2]
    }
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated.collect()) == sort_rows(expected)


def test_deduplication_shuffles_text_once(spark, rows, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drop_near_duplicates(make_documents(spark, rows)).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("row#" in columns or "text#" in columns for columns in shuffle_inputs) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(make_documents(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, sample_tables):
    rows = queries.load_table(spark, sample_tables).select("doc_id", "text").collect()
    expected = [
        (n, f"{value % 2**64:016x}", group) for n, value, group in expected_groups(rows)
    ]
    assert sorted(queries.simhash_duplicates(spark, sample_tables).collect()) == sorted(
        expected
    )
