"""Test token ID round trips and Hilbert curve ordering in sequence packing."""

from __future__ import annotations

import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roamlake.llm import queries, token_ids, word_memory
from roamlake.llm.packing import hilbert_keys, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)


@pytest.fixture
def path() -> str:
    return queries.vocabulary_path(queries.PACKING_TOKENIZER)


def reference_token_ids(path: str, texts) -> list[list[int]]:
    batch = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(batch, add_special_tokens=False)
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(word_memory, "REMEMBERED_WORDS", 50)
    parts = [*"   \n\t'sé.1a   　\x85\x1c漢🙂à", "'ll", "<|endoftext|>", "word"]
    rng = random.Random(0)
    path = queries.vocabulary_path(name)
    encoder = token_ids.TokenEncoder(Path(path).read_text(encoding="utf-8"))
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(parts, k=n % 30)) for n in range(1000)),
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [
            tokens.tolist() for tokens in np.split(ids, bounds[1:-1])
        ] == reference_token_ids(path, texts)


def test_sequences_are_full_and_contain_each_token_once(spark, path):
    rows = with_edge_case_rows(
        [random_text(0, 30), random_text(1, 5000), *["one of many copies"] * 200]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        packing = pack_documents(make_documents(spark, rows), path, sequence_length=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stream, rebuilt_docs = [], []
    for piece in sorted(
        packing.pieces.collect(), key=lambda p: (p.sequence_id, p.offset)
    ):
        ids = np.frombuffer(piece.ids, packing.dtype).tolist()
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(len(stream), 100)
        assert (piece.start, piece.length) == (len(rebuilt_docs[-1][2]), len(ids))
        assert 0 < piece.length <= 100 - piece.offset
        rebuilt_docs[-1][2].extend(ids)
        stream += ids
    expected = zip(rows, reference_token_ids(path, [text for _, text in rows]))
    assert sort_rows(rebuilt_docs) == sort_rows(
        (r[0], len(i) + 1, [*i, 0]) for r, i in expected
    )
    sequences = b"".join(
        row.ids for row in sorted(packing.sequences(pad_id=7).collect())
    )
    assert np.frombuffer(sequences, packing.dtype).tolist() == stream + [7] * (
        -len(stream) % 100
    )


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, path):
    (sequence,) = (
        pack_documents(make_documents(spark, [(1, None)] * 4), path)
        .sequences()
        .collect()
    )
    assert sequence == (0, 4, [0, 1, 2, 3], bytes(8))


def test_same_topic_documents_are_packed_together(spark, path):
    topics = ["ka ri mo", "ten su la", "pe dor vin", "zu gal hot"]
    docs = make_documents(
        spark, [(n, random_text(n, 200, topics[n % 4])) for n in range(200)]
    )
    doc_starts = (
        pack_documents(docs, path)
        .pieces.filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert (
        np.count_nonzero(np.diff([row.doc_id % 4 for row in doc_starts.collect()])) < 20
    )


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(make_documents(spark, []), path).pieces.collect() == []


def test_sample_manifest_matches_reference_token_ids(spark, sample_tables, path):
    texts = dict(
        queries.load_table(spark, sample_tables).select("doc_id", "text").collect()
    )
    with_eos = (
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids(path, texts.values())
    )
    ids = dict(zip(texts, with_eos))
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
