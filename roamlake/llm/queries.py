"""Queries that apply each operator to a full table, called as ``query(spark, tables_dir)``.

``tables_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding, label). Vocabulary files are read from the directory
in the ``TOKENIZER_DIR`` environment variable. Queries that train a model hold out a fifth of the
ids for evaluation.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from roamlake.llm import sentence_pieces
from roamlake.llm.embedding_dedup import cluster_embeddings
from roamlake.llm.frames import assign_fold
from roamlake.llm.graph_search import search_graph
from roamlake.llm.language_id import train_language_identifier
from roamlake.llm.language_model import train_language_model
from roamlake.llm.neighbour_graph import build_neighbour_graph
from roamlake.llm.packing import Packing, pack_documents
from roamlake.llm.secret_scan import BASE_RULES, SecretLedger
from roamlake.llm.sharding import write_shards
from roamlake.llm.simhash import cluster_by_simhash
from roamlake.llm.toxicity import train_toxicity_model
from roamlake.sources.scratch import new_scratch_path
from roamlake.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SHARD_BYTES = 16 << 20


def load_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, under ``TOKENIZER_DIR`` by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(fold: int = 0) -> Column:
    """Return whether a row's ``doc_id`` is in the given fold. Null ids belong to no fold."""
    return assign_fold().eqNullSafe(fold)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus spans for all rules."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return ledger.scan(load_table(spark, tables_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = sentence_pieces.encode(col("text"), vocabulary_path(PIECE_MODEL))
    return (
        load_table(spark, tables_dir)
        .select("doc_id", encoded.alias("encoded"))
        .selectExpr("doc_id", "bigint(size(encoded.ids)) AS n_tokens", "encoded.*")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is a multiple of 100."""
    vectors = load_table(spark, tables_dir, "embeddings")
    result = search_graph(
        build_neighbour_graph(vectors), vectors.filter("vec_id % 100 = 0")
    )
    return result.neighbours.selectExpr(
        "query_id",
        "rank",
        "id AS vec_id",
        "distance AS score",
        f"{result.recall}D AS recall",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and hidden Markov models."""
    docs = load_table(spark, tables_dir)
    model = train_language_model(docs.filter(~held_out(1)))
    return model.score(docs).select(
        "doc_id",
        held_out(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score, with the supporting terms and labelled examples."""
    docs = load_table(spark, tables_dir)
    model = train_toxicity_model(
        docs, load_table(spark, tables_dir, "labels").filter(~held_out())
    )
    return docs.select("doc_id", model.assess(col("text")).alias("verdict")).select(
        "doc_id",
        held_out().alias("held_out"),
        "verdict.score",
        expr("int(verdict.score >= 0.5) AS predicted"),
        "verdict.terms",
        "verdict.evidence",
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return cluster_embeddings(vectors, label_col="label", min_cosine=0.93)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language as the one that encodes it in the fewest phrases."""
    docs = load_table(spark, tables_dir)
    identifier = train_language_identifier(docs.filter(~held_out()))
    return docs.select(
        "doc_id", identifier.identify(col("text")).alias("verdict")
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.bits_per_byte",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    docs = load_table(spark, tables_dir)
    return build_piece_manifest(
        pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))
    ).drop("ids")


def build_piece_manifest(packing: Packing) -> DataFrame:
    """Return the pieces with ``ids_crc32``, a checksum of their token ids as 32-bit integers."""
    dtype = packing.dtype

    @arrow_udf("long")
    def checksum(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), dtype).astype("<u4") for ids in pieces
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return packing.pieces.select(
        "doc_id",
        "start",
        "length",
        checksum("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text, and return their shard assignments."""
    docs = load_table(spark, tables_dir)
    shards = write_shards(docs, new_scratch_path(spark, "shards"), SHARD_BYTES)
    return shards.selectExpr(
        "doc_id", "shard", "coalesce(octet_length(text), 0L) AS n_bytes"
    )


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 2)."""
    clusters = cluster_by_simhash(
        load_table(spark, tables_dir), shingle_words=3, max_bits=2
    )
    return clusters.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
