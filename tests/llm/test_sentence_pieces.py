"""Test the shared-prefix encoder against the SentencePiece library, including round trips."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from roamlake.llm import queries, sentence_pieces
from tests.llm.corpora import make_documents, random_text, with_edge_case_rows

TEXTS = [
    "the them theme themes thermal therefore there",
    "a literal ▁ mark",
    "".join(" " * run + "x" for run in range(40)),
    random_text(1, 20_000),
]


@pytest.fixture
def model() -> str:
    return queries.vocabulary_path(queries.PIECE_MODEL)


def encode_documents(docs, model_path):
    result = sentence_pieces.encode(col("text"), model_path).alias("result")
    return docs.select("text", result).select("text", "result.*")


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model):
    reference = SentencePieceProcessor(model_file=model)
    rows = with_edge_case_rows(TEXTS)
    decoded = sentence_pieces.decode(col("ids"), model)
    result = (
        encode_documents(make_documents(spark, rows), model)
        .withColumn("back", decoded)
        .collect()
    )
    assert len(result) == len(rows)
    for row in result:
        text = row.text or ""
        assert row.ids == reference.encode(text)
        assert row.back == text.replace("▁", " ")
        assert row.lossless == ("▁" not in text)


def test_unigram_scores_match_or_exceed_sentencepiece(spark, model, tmp_path):
    # An appended protobuf field overrides the trainer's model type with "unigram".
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(model).read_bytes() + bytes([0x12, 0x02, 0x18, 0x01]))
    reference = SentencePieceProcessor(model_file=str(unigram_path))
    words = sorted({*random_text(2, 500).split(), *TEXTS[0].split(), "te🙂漢字st"})
    result = encode_documents(
        make_documents(spark, list(enumerate(words))), str(unigram_path)
    ).collect()
    for row in result:
        best_ids = reference.nbest_encode_as_ids(row.text, 2)[0]
        score, reference_score = (
            sum(reference.get_score(ids)) for ids in (row.ids, best_ids)
        )
        assert row.lossless
        # SentencePiece's float32 sums miss the best path after a large unknown-character penalty.
        assert (
            score == reference_score if row.text.isascii() else score >= reference_score
        )
    bpe_reference = SentencePieceProcessor(model_file=model)
    assert any(row.ids != bpe_reference.encode(row.text) for row in result)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = SentencePieceProcessor(model_file=model).encode("hello")
    rows = [(None,), ([],), ([1, *hello_ids, None, -5, 10**6, 2],), ([3 + 0xFF],)]
    ids_df = spark.createDataFrame(rows, "ids ARRAY<INT>").coalesce(1)
    texts = ids_df.select(sentence_pieces.decode(col("ids"), model)).collect()
    assert [text for (text,) in texts] == ["", "", "hello", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert encode_documents(make_documents(spark, []), model).collect() == []


def test_sample_token_ids_match_sentencepiece(spark, sample_tables, model):
    reference = SentencePieceProcessor(model_file=model)
    texts = queries.load_table(spark, sample_tables).select("doc_id", "text").collect()
    result = queries.sentence_piece_ids(spark, sample_tables).collect()
    assert {row.doc_id: row.ids for row in result} == {
        n: reference.encode(t) for n, t in texts
    }
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in result)
